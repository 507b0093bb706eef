"""Rule changes, longer promises and hot groups against plain counts of made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from promiselens.config import PromiseConfig
from promiselens.operators import attribution, whatif
from tests import builders

D, TS = dt.date, dt.datetime
CFG = PromiseConfig(as_of=TS(2026, 2, 10, 12, 0), window_months=24)


def test_grace_moves_only_lines_shipped_within_it(spark):
    cutoff = TS(2026, 1, 8, 16, 0)
    minutes = lambda n: {"shipped_at": cutoff + dt.timedelta(minutes=n)}
    rows = [minutes(0), minutes(1), minutes(45), {**minutes(45), "customer_choice": 1}, {**minutes(30), "late_active": 0},
            {**minutes(45), "shipped_at": cutoff + dt.timedelta(minutes=45, seconds=1)}, {**minutes(9), "inbound_late": 1}]
    facts = builders.lines(spark, rows + rows[1:2]).withColumns({
        "po_delay_cause": F.lit(0), "collateral_it": F.lit(0), "collateral_stockout": F.lit(0), "late_kpi": F.col("late_active")})
    facts = facts.withColumn("responsibility", attribution.responsibility_column(CFG))
    assert {tuple(r) for r in whatif.rule_change_impact(facts, CFG, 45).collect()} == {
        ("WH_OUTBOUND_LATE", "TPT_TRANSIT_LATE", 4, 3, 3), ("WH_OUTBOUND_LATE", "TPT_CUSTOMER_CHOICE", 1, 1, 0)}
    assert whatif.rule_change_impact(facts, CFG, 0).count() == 0


def test_buffers_match_a_search(spark):
    rng = random.Random(1)
    rows = []
    for k in range(300):
        late = rng.choice([0, 0, 0, 1, None])
        days = rng.randint(0, 5)
        rows.append({"order_no": k, "warehouse": rng.choice(["A", None]), "promised_date": rng.choice([None, *[D(2025, m, 9) for m in (1, 2, 3, 8, 9, 10, 11)]]),
                     "cancelled": rng.choice([0, 0, 1, None]), "late_active": late, **{f"late_active_d{n}": int(n <= days) for n in range(1, 6)}})
    held = [(r["warehouse"], r["promised_date"].replace(day=1), max(1, sum(r[f"late_active_d{n}"] for n in range(1, 6))) if r["late_active"] else 0)
            for r in rows if r["promised_date"] and r["cancelled"] != 1]
    want = {}
    for warehouse, month in {(w, m) for w, m, _ in held}:
        own = [d for w, m, d in held if (w, m) == (warehouse, month)]
        past = [d for w, m, d in held if w == warehouse and 1 <= month.month - m.month <= 6]
        buffer = next((b for b in range(5) if past and 10 * sum(d <= b for d in past) >= 8 * len(past)), None)
        want[warehouse, month] = (buffer, len(own), own.count(0), None if buffer is None else sum(d <= buffer for d in own))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in whatif.promise_buffer_backtest(builders.lines(spark, rows + rows[:30])).collect()}
    assert got == want and {v[0] for v in want.values()} > {None}


def test_hotspots_match_a_search_of_all_groups(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(900):
        store, warehouse, carrier = rng.choice(["1", "2", None]), rng.choice(["A", "B", None]), rng.choice(["x", "X"])
        odds = 0.7 if store is None and warehouse == "A" else 0.4 if carrier == "x" else 0.2
        rows.append((store, "WEB", warehouse, carrier, None, rng.choice([1, 2, None]), int(rng.random() < odds)))
    facts = spark.createDataFrame(rows, "store string, channel string, warehouse string, carrier string, reservation_type string, "
                                        "supplier bigint, late_kpi bigint")
    lines, late = Counter(), Counter()
    places = range(6)
    for r in rows:
        for size in range(4):
            for chosen in combinations(places, size):
                key = (chosen, tuple(r[k] if k in chosen else None for k in places))
                lines[key] += 1
                late[key] += r[6]
    share = {k: Fraction(late[k], lines[k]) for k in lines}
    want = set()
    for chosen, values in lines:
        key = (chosen, values)
        around = [(tuple(c for c in chosen if c != k), tuple(None if c == k else v for c, v in enumerate(values))) for k in chosen]
        if chosen and lines[key] >= 20 and late[key] and all(share[key] >= Fraction(5, 4) * share[a] for a in around):
            want.add((",".join(whatif.ATTRIBUTES[k] for k in chosen), *values, lines[key], late[key]))
    got = whatif.late_hotspots(facts).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 1
    assert whatif.late_hotspots(facts.limit(0)).count() == 0
