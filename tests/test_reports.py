"""Every report against a plain count of made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from promiselens.config import PO_RESERVATION, PromiseConfig
from promiselens.operators import collateral, reports, supply
from promiselens.sources import schemas
from tests import builders

D, TS = dt.date, dt.datetime
LAGS = ["collateral_it", "collateral_stockout", "reservation_lag", "po_delay_cause"]
SCHEMA = ("store string, order_no bigint, order_date date, line_no bigint, article bigint, container_uid string, supplier bigint, "
          "carrier string, warehouse string, reservation_type string, channel string, promised_date date, shipped_at timestamp_ntz, "
          "late bigint, late_active bigint, cancelled bigint, responsibility string, collateral_it bigint, collateral_stockout bigint, "
          "reservation_lag bigint, po_delay_cause bigint, payment_hold bigint, late_kpi bigint, late_kpi_d1 bigint, late_kpi_d2 bigint, "
          "late_kpi_d3 bigint, late_kpi_d4 bigint, late_kpi_d5 bigint, order_uid string, late_order_uid string, business_days bigint")
CODES = ["SUPPLY_PO_LATE", "SUPPLY_COLLATERAL", "WH_INBOUND_LATE", "TPT_CUSTOMER_CHOICE", "TPT_TRANSIT_LATE", "IT_COLLATERAL",
         "SALES_PAYMENT_HOLD", "ON_TIME", "CANCELLED"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    found = []
    for _ in range(300):
        store, order_no, day = rng.choice(["380", "012", None]), rng.choice([1, 2, 3, 4, 5, None]), rng.choice([D(2025, 12, 30), D(2026, 1, 5), None])
        uid = f"{store}-{order_no}-{day}" if store and order_no and day else None
        late = rng.choice([0, 0, 1, 2])
        found.append({
            "store": store, "order_no": order_no, "order_date": day, "line_no": rng.randint(1, 3), "article": rng.choice([7, 8, 9, None]),
            "container_uid": rng.choice(["A", "B", None]), "supplier": rng.choice([*range(30), None]), "carrier": rng.choice(["X", "x", "x ", None]),
            "warehouse": rng.choice(["W", None]), "reservation_type": rng.choice([PO_RESERVATION, PO_RESERVATION.lower(), None]),
            "channel": rng.choice(["WEB", None]), "promised_date": rng.choice([D(2025, 12, 31), D(2026, 1, 1), D(2026, 1, 4), D(2026, 1, 5)]),
            "shipped_at": rng.choice([None, TS(2026, 1, 1)]), "late": rng.choice([0, 1, None]), "late_active": rng.choice([0, 1, None]),
            "cancelled": rng.choice([0, 1, None]), "responsibility": rng.choice(CODES), "payment_hold": rng.choice([0, 1, None]),
            "late_kpi": late, "order_uid": uid, "late_order_uid": uid if rng.random() < 0.3 else None, "business_days": rng.randint(0, 9),
            **{c: rng.choice([0, 1, 2, None]) for c in LAGS}, **{f"late_kpi_d{n}": rng.randint(0, late) for n in range(1, 6)}})
    return [tuple(r[n] for n in names) for r in found + found[:50]]


@pytest.fixture(scope="module")
def facts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def held(facts):
    return facts.collect()


def _groups(rows, key, value):
    found = defaultdict(list)
    for r in rows:
        found[key(r)].append(r)
    return {k: value(v) for k, v in found.items()}


def _same(df, width, want):
    """``df`` has one row for each key in ``want``, its first ``width`` columns, with the values that follow."""
    got = df.collect()
    assert len(got) == len(want)
    assert {tuple(r)[:width]: tuple(r)[width:] for r in got} == {k: pytest.approx(v) for k, v in want.items()}


def _distinct(values):
    return len(set(values) - {None})


def month(day):
    return day.replace(day=1)


def week(day):
    return day - dt.timedelta(days=day.weekday())


def test_counts_of_late_lines(facts, held):
    late = lambda v: sum(r.late_kpi > 0 for r in v)
    blamed = lambda v, family: sum(r.late_kpi > 0 and r.responsibility.startswith(family) for r in v)
    _same(reports.carrier_lateness(facts), 1, _groups(held, lambda r: (r.carrier,), lambda v: (
        len(v), sum(r.shipped_at is not None for r in v), late(v), blamed(v, "TPT_"))))
    _same(reports.warehouse_lateness_by_month(facts), 2, _groups(held, lambda r: (r.warehouse, month(r.promised_date)), lambda v: (
        len(v), late(v), blamed(v, "WH_"))))
    active = lambda v: sum(r.late_active == 1 for r in v)
    _same(reports.late_rate_by_store_week(facts), 2, _groups(held, lambda r: (r.store, week(r.promised_date)), lambda v: (
        len(v), active(v), active(v) / len(v))))
    _same(reports.kpi_day_buckets_by_store(facts), 1, _groups(held, lambda r: (r.store,), lambda v: (
        len(v), sum(r.late_kpi for r in v), *[sum(r[f"late_kpi_d{n}"] for r in v) for n in range(1, 6)])))


@pytest.mark.parametrize("report, key, family", [(reports.top_late_suppliers, "supplier", "SUPPLY_"), (reports.top_late_articles, "article", "")])
def test_rankings_break_ties_by_the_smaller_key(facts, held, report, key, family):
    counts = _groups([r for r in held if r.late_kpi > 0 and r.responsibility.startswith(family) and r[key] is not None], lambda r: r[key], len)
    ranked = sorted(counts, key=lambda k: (-counts[k], k))[:20]
    assert [tuple(r) for r in report(facts).orderBy("rank").collect()] == [(k, counts[k], n) for n, k in enumerate(ranked, 1)]


def test_shares_of_a_month_or_week(facts, held):
    months = _groups(held, lambda r: month(r.promised_date), len)
    _same(reports.responsibility_mix_by_month(facts), 2, {
        k: (*v, v[0] / months[k[0]]) for k, v in
        _groups(held, lambda r: (month(r.promised_date), r.responsibility), lambda v: (len(v), sum(r.late_kpi > 0 for r in v))).items()})
    names = {"SALES": "SALES", "IT": "IT", "SUPPLY": "SUPPLY", "WH": "WAREHOUSE", "TPT": "TRANSPORT"}
    late = [r for r in held if r.late_kpi > 0]
    weeks = _groups(late, lambda r: week(r.promised_date), len)
    family = lambda r: names.get(r.responsibility.split("_")[0], "OTHER") if r.responsibility != "ON_TIME" else "OTHER"
    _same(reports.cause_family_share_by_week(facts), 2, {
        k: (n, n / weeks[k[0]]) for k, n in _groups(late, lambda r: (week(r.promised_date), family(r)), len).items()})


def test_reports_on_orders(facts, held):
    order = lambda r: (r.store, r.order_no, r.order_date)
    _same(reports.order_lateness_summary(facts), 4, _groups(held, lambda r: (*order(r), r.order_uid), lambda v: (
        len(v), sum(r.late == 1 for r in v), sum(r.cancelled == 1 for r in v), sum(r.responsibility == "TPT_CUSTOMER_CHOICE" for r in v),
        len({r.responsibility for r in v}), int(any(r.late_order_uid for r in v)))))
    impact = _groups(held, order, lambda v: (len(v), sum(r.collateral_stockout == 1 for r in v), sum(r.collateral_it == 1 for r in v)))
    _same(reports.collateral_impact_by_order(facts), 3, {k: v for k, v in impact.items() if v[1] or v[2]})
    rates = _groups([r for r in held if r.order_date], lambda r: (month(r.order_date),), lambda v: (
        _distinct(r.order_uid for r in v), _distinct(r.late_order_uid for r in v)))
    _same(reports.late_order_rate_by_month(facts), 1, {k: (*v, v[1] / v[0]) for k, v in rates.items()})


def test_means_and_rates(facts, held):
    mean = lambda values: sum(values) / len(values)
    po = [r for r in held if r.reservation_type == PO_RESERVATION and r.reservation_lag is not None]
    _same(reports.supplier_reservation_lag_stats(facts), 1, _groups(po, lambda r: (r.supplier,), lambda v: (
        len(v), mean([r.reservation_lag for r in v]), max(r.reservation_lag for r in v), sum((r.po_delay_cause or 0) >= 1 for r in v),
        mean([(r.po_delay_cause or 0) >= 1 for r in v]))))
    _same(reports.payment_hold_rate_by_channel(facts), 1, _groups(held, lambda r: (r.channel,), lambda v: (
        len(v), sum(r.payment_hold == 1 for r in v), mean([r.payment_hold == 1 for r in v]))))
    _same(reports.promise_horizon_by_store(facts), 2, _groups(
        [r for r in held if r.order_date], lambda r: (r.store, month(r.order_date)), lambda v: (
            len(v), mean([r.business_days for r in v]), max(r.business_days for r in v))))


def test_repeated_row_keys(facts, held):
    complete = [r for r in held if None not in (r.store, r.order_no, r.order_date, r.article, r.container_uid)]
    groups = _groups(complete, lambda r: (r.store, r.order_no, r.order_date, r.article, r.container_uid), lambda v: (
        len(v), _distinct(r.reservation_lag for r in v), _distinct(r.po_delay_cause for r in v)))
    _same(reports.fact_row_multiplication(facts), 5, {k: v for k, v in groups.items() if v[0] > 1})


def test_first_reservations_kept_twice_or_missing(spark):
    created = TS(2026, 1, 1)
    found = spark.createDataFrame(
        [(380, 1, 1, 7, "R1", created), (380, 1, 1, 7, "R2", created), (380, 1, 1, 7, None, None), (380, 2, None, 7, "R", created),
         (380, 2, None, 7, "R", created), (380, 3, 1, 7, "R", created)],
        "store_no bigint, order_no bigint, line_no bigint, article bigint, reservation_id string, created_at timestamp_ntz")
    _same(reports.first_reservation_ties(found), 4, {(380, 1, 1, 7): (3, 2, 1), (380, 2, None, 7): (2, 1, 1)})
    lines = builders.lines(spark, [
        {"order_no": 1, "article": 7}, {"order_no": 1, "article": 8}, {"order_no": 1, "article": 8}, {"order_no": 2, "line_no": None, "article": 7},
        {"order_no": 3, "article": 7, "store": "381"}, {"order_no": 3, "article": 7}, {"order_no": None}])
    day = D(2026, 1, 5)
    _same(reports.unmatched_reservations(lines, found), 4, {(1, day, 1, 8): (2,), (2, day, None, 7): (1,), (None, day, 1, 100): (1,)})


def test_culprits_with_the_lines_they_held_up(spark):
    culprit, victim = {"line_no": 1, "article": 1, "reservation_type": PO_RESERVATION}, {"dispatch_late": 1}
    lines = builders.lines(spark, [
        culprit, culprit, {"line_no": 2, **victim}, {"line_no": 2, "container_uid": "U2", **victim}, {"line_no": 3, **victim},
        {"line_no": 4}, {"line_no": 5, "warehouse": "W2", **victim}, {"order_no": 2, **culprit},
        {"order_no": 3, **culprit, "late_active": 0}, {"order_no": 3, "line_no": 2, **victim}])
    coded = spark.createDataFrame([], schemas.T.StructType([*[schemas.PROMISE_LINES[c] for c in schemas.ROW_KEY],
                                                            schemas.T.StructField("reservation_lag", schemas.L),
                                                            schemas.T.StructField("po_delay_cause", schemas.L)]))
    found = collateral.collateral_culprits(lines, coded, PromiseConfig(as_of=TS(2026, 2, 1))).collect()
    assert [(r.order_no, r.culprit_line_no, r.culprit_article, r.held_lines) for r in found] == [(1, 1, 1, 2)]


def test_repeated_supplier_schedules(spark):
    rows = [{"store_no": 1, "supplier": 5, "flow": "CC", "hour_mon": 8}, {"store_no": 1, "supplier": 5, "flow": "CC", "hour_mon": 8, "hour_fri": 8},
            {"store_no": 1, "supplier": 5, "flow": "cc"}, {"store_no": 2, "supplier": 5, "flow": "CC"}]
    found = supply.supplier_schedule_conflicts(builders.table(spark, "supplier_cadence", rows)).collect()
    assert [tuple(r) for r in found] == [(1, 5, 2, 2, 1, 2)]
