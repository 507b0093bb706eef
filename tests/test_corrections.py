"""Later deliveries of restated orders, and the nightly report, on the stored fact table."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import pytest

from promiselens.operators import reports
from promiselens.operators.orders import current_lines, restatement_bookings
from promiselens.plans import jobs
from promiselens.plans.promise import PromisePlan
from promiselens.sources import fact_store
from promiselens.sources.schemas import FACT_COLUMNS, FACT_VIEW_COLUMNS, ORDER_KEY
from promiselens.sources.tables import read_inputs, read_table
from tests.conftest import AS_OF, WINDOW_MONTHS

INPUTS = ["promise_lines", "order_snapshots", "order_line_snapshots", "allocation_snapshots", "supplier_cadence", "public_holidays"]


def _count(df):
    return collections.Counter(tuple(r) for r in df.select(*FACT_VIEW_COLUMNS).collect())


def test_corrected_table_equals_a_load_of_the_current_lines(spark, small_dir, scratch):
    got = _count(jobs.promise_fact_corrections(spark, small_dir, scratch, AS_OF, WINDOW_MONTHS))
    inputs, cfg = read_inputs(spark, small_dir), jobs.run_config(spark, AS_OF, WINDOW_MONTHS)
    restated = read_table(spark, small_dir, "restated_lines")
    plan = PromisePlan(inputs.with_lines(current_lines(inputs.lines, restated)), cfg, store=scratch + "-plan")
    assert got == _count(plan.fact_rows)
    table = fact_store.FactTable(spark, scratch)
    assert sorted(table.deliveries()) == sorted(r.load_no for r in restated.select("load_no").distinct().collect())
    commits = len(table.commits())
    assert _count(jobs.promise_fact_corrections(spark, small_dir, scratch, AS_OF, WINDOW_MONTHS)) == got
    assert len(table.commits()) == commits


@pytest.fixture(scope="module")
def made_up(spark):
    """Fact rows by order, with the number of the delivery that brought them as line number."""
    def rows(order_no, number, n=1):
        found = [{"store": "380", "order_no": order_no, "order_date": dt.date(2026, 1, 5), "line_no": number,
                  "promised_date": dt.date(2026, 1, 9)}] * n
        data = [tuple(r.get(c) for c in FACT_COLUMNS) for r in found]
        schema = fact_store.FactTable(spark, "unused")._empty_schema()
        return spark.createDataFrame(data, schema)
    return rows


@pytest.mark.parametrize("sequence", list(itertools.permutations([1, 2, 3])))
def test_the_highest_delivery_of_an_order_wins_in_any_sequence(spark, scratch, made_up, sequence):
    table = fact_store.FactTable(spark, scratch)
    fact_store.append(table, made_up(1, 0).union(made_up(None, 0)).union(made_up(9, 0)))
    deliveries = {1: made_up(1, 1).union(made_up(None, 1)), 2: made_up(None, 2, 2), 3: made_up(1, 3).union(made_up(4, 3))}
    for number in [*sequence, sequence[0]]:
        rows = deliveries[number]
        fact_store.apply_delivery(table, number, rows, rows.select(*ORDER_KEY))
    got = sorted((r.order_no or 0, r.line_no) for r in table.read().collect())
    assert got == [(0, 2), (0, 2), (1, 3), (4, 3), (9, 0)]


def test_a_delivery_is_settled_again_when_another_run_commits(spark, scratch, made_up, monkeypatch):
    table = fact_store.FactTable(spark, scratch)
    fact_store.append(table, made_up(1, 0))
    newer, write, meanwhile = made_up(1, 2), table.write_run, []

    def overtaken(*args, **kwargs):
        if not meanwhile:
            meanwhile.append(True)
            fact_store.apply_delivery(fact_store.FactTable(spark, scratch), 2, newer, newer.select(*ORDER_KEY))
        return write(*args, **kwargs)

    monkeypatch.setattr(table, "write_run", overtaken)
    older = made_up(1, 1)
    assert fact_store.apply_delivery(table, 1, older, older.select(*ORDER_KEY)) is True
    assert [r.line_no for r in table.read().collect()] == [2] and table.deliveries() == [2, 1]


def test_nightly_report_counts_the_stored_table(spark, small_dir, scratch):
    names = {}
    for name in INPUTS:
        spark.read.parquet(f"{small_dir}/{name}.parquet").createOrReplaceTempView(f"nightly_{name}")
        names[name] = f"nightly_{name}"
    jobs.nightly_promise_report(spark, names, scratch, as_of=dt.datetime(2026, 1, 15, 12), window_months=24)
    got = jobs.nightly_promise_report(spark, names, scratch, f"{scratch}-report", dt.datetime(2026, 7, 15, 12), 12)
    rows = fact_store.FactTable(spark, scratch).read().where("late_kpi > 0").withColumn("family", reports.family()).collect()
    assert min(r.promised_date for r in rows) < dt.date(2025, 7, 15)
    want = collections.defaultdict(list)
    for r in rows:
        for totals in itertools.product([0, 1], repeat=3):
            key = (r.promised_date.replace(day=1), r.store, r.family)
            want[tuple(None if t else k for k, t in zip(key, totals, strict=True)) + totals].append(r)
    want = {k: (len(v), len({r.order_uid for r in v} - {None}), len({r.container_uid for r in v} - {None})) for k, v in want.items()}
    assert {tuple(r)[:6]: tuple(r)[6:] for r in got.collect()} == want
    assert spark.read.parquet(f"{scratch}-report").count() == len(want)


def test_bookings_add_up_to_every_state(spark):
    rng = random.Random(5)
    versions, held = [], []
    for number in range(5):
        for order in range(6):
            if number and rng.random() < 0.5:
                continue
            held.append((number, "380", order or None, dt.date(2026, 1, 5)))
            for code in ("A", "B"):
                if n := rng.randint(0, 2):
                    versions.append((*held[-1], dt.date(2026, 1, 1), code, n, int(order > 0)))
    key = "load_no bigint, store string, order_no bigint, order_date date"
    changes = restatement_bookings(spark.createDataFrame(versions, f"{key}, month date, responsibility string, late_lines bigint, late_orders bigint"),
                                   spark.createDataFrame(held + held[:3], key)).collect()
    for state in range(5):
        latest = {h[2]: h[0] for h in held if h[0] <= state}
        want, got = collections.Counter(), collections.Counter()
        for number, _, order, _, _, code, lines, orders in versions:
            if latest.get(order) == number:
                want.update({(code, "lines"): lines, (code, "orders"): orders})
        for r in changes:
            if r.load_no <= state:
                for kind, n in (("lines", r.late_lines), ("orders", r.late_orders)):
                    got[r.responsibility, kind] += n
        assert {k: n for k, n in got.items() if n} == {k: n for k, n in want.items() if n}


def test_ledger_ends_at_the_current_counts_and_keeps_its_bookings(spark, small_dir, scratch):
    found = jobs.restatement_ledger(spark, small_dir, scratch, AS_OF, WINDOW_MONTHS)
    rows = sorted(map(tuple, found.collect()), key=str)
    got = collections.Counter()
    for _, month, code, lines, _ in rows:
        got[month, code] += lines
    inputs, cfg = read_inputs(spark, small_dir), jobs.run_config(spark, AS_OF, WINDOW_MONTHS)
    lines = current_lines(inputs.lines, read_table(spark, small_dir, "restated_lines"))
    plan = PromisePlan(inputs.with_lines(lines), cfg, store=scratch + "-plan")
    late = plan.measured.where("late_kpi > 0").select("promised_date", "responsibility").collect()
    assert {k: n for k, n in got.items() if n} == collections.Counter((r.promised_date.replace(day=1), r.responsibility) for r in late)
    # another clock would change every count, but what is booked stays
    again = jobs.restatement_ledger(spark, small_dir, scratch, dt.datetime(2025, 1, 1), 1)
    assert sorted(map(tuple, again.collect()), key=str) == rows
