"""Backlog, waits, survival, deliveries and line versions against day-by-day searches of made-up rows."""

from __future__ import annotations

import collections
import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from promiselens.config import PO_RESERVATION, PromiseConfig
from promiselens.operators import attribution, reports, snapshots, supply, waiting
from promiselens.operators.quantiles import exact_quantiles
from tests import builders

D, TS, DAY = dt.date, dt.datetime, dt.timedelta(days=1)
CFG = PromiseConfig(as_of=TS(2026, 2, 10, 12, 0), window_months=24)
TODAY = D(2026, 2, 10)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    times = lambda: rng.choice([None, TS(2026, 1, 5) + dt.timedelta(minutes=rng.randint(0, 60000), microseconds=rng.choice([0, 7]))])
    days = lambda: rng.choice([None, *[D(2026, 1, 5) + DAY * rng.randint(0, 45)] * 6])
    found = [{"order_no": k, "warehouse": rng.choice(["A", "B", "b", None]), "order_date": days(), "promised_date": days(),
              "cancelled": rng.choice([0, 0, 0, 1, None]), "late_active": rng.choice([0, 1, 1, None]), "shipped_at": times(),
              "validated_at": times(), "allocated_at": times(), "received_at": times(), "dispatch_created_at": times(),
              "picking_started_at": times(), "reservation_type": rng.choice([PO_RESERVATION, PO_RESERVATION, PO_RESERVATION + " ", None]),
              "supplier": rng.choice([1, 1, 2, 3, None]), "store": rng.choice(["380", "380", "012", "x", None])} for k in range(250)]
    return found + found[:40]


@pytest.fixture(scope="module")
def lines(spark, rows):
    return builders.lines(spark, rows).cache()


def _distinct(rows):
    return [dict(r) for r in {tuple(r.items()) for r in rows}]


def _ordered(rows):
    return [r for r in _distinct(rows) if r["order_date"] and r["cancelled"] != 1]


def test_backlog_matches_a_count_of_every_day(lines, rows):
    want = {}
    for warehouse in {r["warehouse"] for r in _ordered(rows)}:
        held = [r for r in _ordered(rows) if r["warehouse"] == warehouse]
        day = min(r["order_date"] for r in held)
        while day <= TODAY:
            waits = [r for r in held if r["order_date"] <= day and (r["shipped_at"] is None or r["shipped_at"].date() > day)]
            want[warehouse, day] = len(waits), sum(r["promised_date"] is not None and r["promised_date"] < day for r in waits)
            day += DAY
    assert {(r[0], r[1]): (r[2], r[3]) for r in waiting.daily_backlog(lines, CFG).collect()} == want


def test_backlog_of_days_without_events(spark):
    # shipped on the order date: never open, but the warehouse's days begin there
    lines = builders.lines(spark, [{"order_date": D(2026, 2, 8), "shipped_at": TS(2026, 2, 8, 9)}])
    assert [tuple(r)[1:] for r in waiting.daily_backlog(lines, CFG).orderBy("day").collect()] == [
        (D(2026, 2, 8), 0, 0), (D(2026, 2, 9), 0, 0), (D(2026, 2, 10), 0, 0)]


def _quantile(values, share):
    place = Fraction(share) * (len(values) - 1)
    low = int(place)
    high = min(low + 1, len(values) - 1)
    return float(values[low] + (place - low) * (values[high] - values[low]))


def test_milestone_waits_match_sorted_lists(lines, rows):
    waits = collections.defaultdict(list)
    for r in _distinct(rows):
        before = r["validated_at"]
        for name, column in waiting.MILESTONES.items():
            if r[column] is not None:
                if before is not None:
                    waits[r["warehouse"], name, r["late_active"]].append((r[column] - before) // dt.timedelta(microseconds=1))
                before = r[column]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in waiting.milestone_waits(lines).collect()}
    assert got.keys() == waits.keys()
    for key, values in waits.items():
        values.sort()
        assert got[key] == (len(values), sum(v < 0 for v in values), pytest.approx(_quantile(values, "0.5") / 3.6e9),
                            pytest.approx(_quantile(values, "0.9") / 3.6e9))


def test_quantiles_of_many_equal_values(spark):
    values = [5] * 7 + [-3, 12, 12, 400]
    rows = spark.createDataFrame([(None, v) for v in values] + [("x", 8)], "g string, v bigint")
    found = exact_quantiles(rows, ["g"], "v", {"low": 0.0, "middle": 0.5, "high": 0.95, "top": 1.0}, 10)
    assert {r.g: tuple(r)[1:] for r in found.collect()} == {
        None: (-3, 5, pytest.approx(_quantile(sorted(values), "0.95")), 400), "x": (8, 8, 8, 8)}


def test_survival_of_three_lines(spark):
    ordered = D(2026, 2, 1)
    rows = [{"order_no": k, "order_date": ordered, "shipped_at": at} for k, at in enumerate(
        [TS(2026, 2, 3, 8), TS(2026, 2, 3, 20), TS(2026, 2, 7), None, TS(2026, 2, 11), TS(2026, 1, 30)])]
    # line 4 ships after the run's clock, line 5 before its order
    got = [tuple(r)[1:] for r in waiting.shipping_survival(builders.lines(spark, rows + rows[:1]), CFG).orderBy("days").collect()]
    assert got == [(0, 6, 1, pytest.approx(5 / 6)), (2, 5, 2, pytest.approx(1 / 2)), (6, 3, 1, pytest.approx(1 / 3))]


def test_next_delivery_matches_a_search_through_the_days(spark, lines, rows):
    hours = ["hour_mon", "hour_tue", "hour_wed", "hour_thu", "hour_fri"]
    cadence = [{"store_no": 380, "supplier": 1, "flow": "CC", "hour_mon": 8}, {"store_no": 380, "supplier": 1, "flow": "CC", "hour_thu": 8, "hour_mon": 0},
               {"store_no": 380, "supplier": 2, "flow": "CC", "hour_fri": 0}, {"store_no": 12, "supplier": 2, "flow": "CC", "hour_wed": 1},
               {"store_no": 380, "supplier": 3, "flow": "cc", "hour_mon": 8}, {"store_no": 12, "supplier": 1, "flow": "CC", "hour_mon": 9}]
    free = [D(2026, 1, 5) + 7 * DAY * k for k in range(9)] + [D(2026, 1, 8), None]
    holidays = [{"holiday": h} for h in free + free[:2]]
    want = collections.Counter()
    for r in rows:
        if r["late_active"] != 1 or r["reservation_type"] != PO_RESERVATION:
            continue
        store = int(r["store"]) if r["store"] and r["store"].isdigit() else None
        days = {k for c in cadence if c["flow"] == "CC" and (c["store_no"], c["supplier"]) == (store, r["supplier"])
                for k, h in enumerate(hours) if c.get(h)}
        first = missed = None
        if r["order_date"] and days:
            end, missed, day = r["received_at"].date() if r["received_at"] else TODAY, 0, r["order_date"] + DAY
            while first is None or day < end:
                if day.weekday() in days and day not in free:
                    first = first or day
                    missed += day < end
                day += DAY
        want[r["order_no"], first, missed] += 1
    found = supply.next_supplier_delivery(lines, builders.table(spark, "supplier_cadence", cadence + cadence[:1]),
                                          builders.table(spark, "public_holidays", holidays), CFG)
    assert collections.Counter((r.order_no, r.next_delivery, r.missed_deliveries) for r in found.collect()) == want
    assert len({k for k in want if k[1] is not None}) > 10


def test_line_versions_match_a_search(spark):
    rng = random.Random(2)
    created = [None, TS(2026, 1, 1), TS(2026, 1, 2)]
    items = [{"order_id": rng.choice([1, None]), "item_id": rng.randint(1, 6), "line_ref": rng.choice(["1", "2", None]), "sku": rng.choice(["7", None]),
              "created_at": rng.choice(created), "snapshot_date": D(2019, 12, 29) + DAY * rng.randint(0, 14)} for _ in range(150)]
    allocations = [{"order_id": rng.choice(["1", "+1", "1x", None]), "item_id": str(rng.randint(1, 8)), "reservation_id": rng.choice(["R", None]),
                    "reserved_at": rng.choice([None, TS(2019, 12, 28, 23) + DAY * rng.randint(0, 20)]),
                    "snapshot_date": D(2019, 12, 31) + DAY * rng.randint(0, 9)} for _ in range(200)]
    floor = D(2020, 1, 1)
    last = lambda x, up=True: (x is None, x or "")
    versions = {}
    for item in range(1, 7):
        states = {}
        for i in items:
            if i["order_id"] == 1 and i["item_id"] == item and i["snapshot_date"] >= floor:
                states.setdefault(i["snapshot_date"], []).append((i["line_ref"], i["sku"], i["created_at"]))
        held = []
        for day, found in sorted(states.items()):
            state = min(found, key=lambda s: (s[2] is None, -(s[2] or TS(2000, 1, 1)).toordinal(), last(s[0]), last(s[1])))
            if not held or held[-1][1] != state:
                held.append((day, state))
        versions[item] = held
    want = set()
    for a in allocations:
        if a["order_id"] in ("1", "+1") and a["reserved_at"] and a["snapshot_date"] >= floor and versions.get(int(a["item_id"])):
            held = versions[int(a["item_id"])]
            k = max([k for k, (day, _) in enumerate(held) if day <= a["reserved_at"].date()], default=0)
            want.add((1, int(a["item_id"]), a["reservation_id"], a["reserved_at"], *held[k][1], held[k][0],
                      held[k + 1][0] - DAY if k + 1 < len(held) else None))
    got = snapshots.allocation_line_version(builders.table(spark, "allocation_snapshots", allocations),
                                            builders.table(spark, "order_line_snapshots", items)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


# ---------------------------------------------------------------- causes over time

def _late(spark, weeks):
    """Made-up late fact rows: per code, how many in each week."""
    data = [(code, D(2026, 1, 7) + 7 * DAY * k, 1) for code, counts in weeks.items() for k, n in enumerate(counts) for _ in range(n)]
    return spark.createDataFrame([*data, ("QUIET", D(2020, 1, 1), 0)], "responsibility string, promised_date date, late_kpi bigint")


def test_alerts_need_more_than_the_baseline_and_its_spread(spark):
    steady, mixed = [2] * 8, [1, 3] * 4  # mixed: mean 2, standard deviation 1
    weeks = {"STEADY": [*steady, 2, 3], "EQUAL": [*mixed, 5], "OVER": [*mixed, 6], "NEW": [0] * 9 + [1], "EARLY": [0] * 7 + [9, 0, 0]}
    got = sorted(tuple(r) for r in reports.responsibility_alerts(_late(spark, weeks)).collect())
    monday = D(2026, 1, 5)
    assert got == [("NEW", monday + 63 * DAY, 1, 0.0, 0.0), ("OVER", monday + 56 * DAY, 6, 2.0, 1.0), ("STEADY", monday + 63 * DAY, 3, 2.0, 0.0)]
    assert reports.responsibility_alerts(_late(spark, {})).count() == 0


def test_masked_causes_show_the_second_cause(spark):
    kinds = [{}, {"promise_date_error": 1}, {"promise_date_error": 1, "damaged": 1, "inbound_late": 1}, {"inbound_late": 1, "customer_choice": 1},
             {"inbound_late": 1, "order_no": None}, {"cancelled": 1}]
    rows = [{"order_no": k, **kind} for k, kind in enumerate(kinds)]
    facts = builders.lines(spark, rows).withColumns({
        "late_kpi": F.lit(1), "order_uid": F.col("order_no").cast("string"), "po_delay_cause": F.lit(0),
        "collateral_it": F.lit(0), "collateral_stockout": F.lit(0)})
    facts = facts.withColumn("responsibility", attribution.responsibility_column(CFG))
    assert {tuple(r) for r in attribution.masked_causes(facts, CFG).collect()} == {
        ("TPT_TRANSIT_LATE", None, 1, 1), ("IT_PROMISE_CALC", "TPT_TRANSIT_LATE", 1, 1), ("IT_PROMISE_CALC", "WH_INBOUND_LATE", 1, 1),
        ("WH_INBOUND_LATE", "TPT_CUSTOMER_CHOICE", 1, 1), ("WH_INBOUND_LATE", "TPT_TRANSIT_LATE", 1, 0)}
