"""Writing the promise fact: appends, exactly-once restarts and window replacement."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from promiselens.plans import jobs
from promiselens.plans.jobs import plan_for
from promiselens.sources import fact_store
from promiselens.sources.schemas import FACT_COLUMNS, FACT_VIEW_COLUMNS
from tests.conftest import AS_OF, WINDOW_MONTHS


@pytest.fixture(scope="module")
def fact_rows(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("fact") / "rows")
    plan_for(spark, small_dir, AS_OF, WINDOW_MONTHS).fact_rows.write.parquet(path)
    return spark.read.parquet(path)


def _count(df):
    return collections.Counter(tuple(r) for r in df.select(*FACT_VIEW_COLUMNS).collect())


def test_append_twice_doubles(spark, fact_rows, scratch):
    table = fact_store.FactTable(spark, scratch)
    fact_store.append(table, fact_rows)
    fact_store.append(table, fact_rows)
    once = _count(fact_rows)
    assert _count(table.read()) == once + once
    assert table.read().columns == FACT_COLUMNS


def test_unfinished_run_is_invisible(spark, fact_rows, scratch):
    table = fact_store.FactTable(spark, scratch)
    fact_store.append(table, fact_rows)
    # Rows written without their commit entry, as after a stop mid-run.
    fact_rows.write.parquet(f"{table.data_path}/attempt=stopped")
    assert _count(table.read()) == _count(fact_rows)


def test_restart_writes_exactly_once(spark, fact_rows, scratch):
    table = fact_store.FactTable(spark, scratch)
    fact_store.append(table, fact_rows)
    before = _count(table.read())
    # A first attempt stopped after writing part of its rows...
    fact_rows.limit(3).write.parquet(f"{table.data_path}/attempt=stopped")
    # ...then the run is started again, and again after it completed.
    assert fact_store.append_once(table, fact_rows, "daily-1") is True
    assert fact_store.append_once(table, fact_rows, "daily-1") is False
    assert _count(table.read()) == before + _count(fact_rows)


def test_upsert_replaces_only_the_window(spark, fact_rows, scratch):
    table = fact_store.FactTable(spark, scratch)
    fact_store.append(table, fact_rows)
    start = dt.date(2025, 1, 1)
    fact_store.replace_window(table, fact_rows.where(f"promised_date >= DATE'{start}'"), start)
    fact_store.replace_window(table, fact_rows.where(f"promised_date >= DATE'{start}'"), start)
    assert _count(table.read()) == _count(fact_rows)
    old = fact_rows.where(f"promised_date < DATE'{start}'").count()
    assert table.read().where(f"promised_date < DATE'{start}'").count() == old


def test_repeated_run_id_changes_nothing(spark, fact_rows, scratch):
    table = fact_store.FactTable(spark, scratch)
    start = dt.date(2000, 1, 1)
    fact_store.replace_window(table, fact_rows, start, "nightly")
    with pytest.raises(ValueError, match="committed before"):
        fact_store.replace_window(table, fact_rows.limit(3), start, "nightly")
    assert _count(table.read()) == _count(fact_rows)


def test_first_of_two_overlapping_attempts_counts(spark, fact_rows, scratch, monkeypatch):
    table = fact_store.FactTable(spark, scratch)
    # The second attempt starts before the first has committed, so it sees no run yet.
    other = fact_store.FactTable(spark, scratch)
    monkeypatch.setattr(other, "has_run", lambda run_id: False)
    assert fact_store.append_once(table, fact_rows, "nightly") is True
    assert fact_store.append_once(other, fact_rows.limit(3), "nightly") is False
    assert _count(table.read()) == _count(fact_rows)


def test_compaction_changes_nothing_that_readers_see(spark, fact_rows, scratch):
    table = fact_store.FactTable(spark, scratch)
    start = dt.date(2025, 7, 15)
    recent = fact_rows.where(f"promised_date >= DATE'{start}'")
    fact_store.append_once(table, fact_rows, "first")
    fact_store.append(table, fact_rows)
    fact_store.replace_window(table, recent, start)
    before = _count(table.read())
    assert fact_store.compact(table) is True
    assert _count(table.read()) == before
    assert len(table.live()) == 1 and len(table.stale_attempts()) == 3
    assert fact_store.compact(table) is False
    assert fact_store.append_once(table, fact_rows, "first") is False
    # Later runs act on the compacted rows as they would have on the old ones.
    fact_store.replace_window(table, recent.limit(0), start)
    assert _count(table.read()) == _count(fact_rows.where(f"promised_date < DATE'{start}'")) + _count(
        fact_rows.where(f"promised_date < DATE'{start}'"))


def test_revised_orders_lose_their_earlier_rows(spark, fact_rows, scratch):
    table = fact_store.FactTable(spark, scratch)
    fact_store.append(table, fact_rows)
    row = fact_rows.where("order_no is not null").orderBy("order_no").first()
    same = f"order_no <=> {row.order_no} and store <=> '{row.store}' and order_date <=> DATE'{row.order_date}'"
    orders = fact_rows.where(same)
    assert fact_store.revise_orders(table, orders.limit(1), orders, "batch-0") is True
    assert fact_store.revise_orders(table, orders, orders, "batch-0") is False
    assert _count(table.read()) == _count(fact_rows.where(f"not ({same})")) + _count(orders.limit(1))


def test_load_leaves_only_the_fact_table_and_reports_read_it(spark, small_dir, fact_rows, scratch):
    checkpoints = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(checkpoints)) if os.path.isdir(checkpoints) else set()
    loaded = jobs.promise_fact(spark, small_dir, AS_OF, WINDOW_MONTHS, scratch)
    assert _count(loaded) == _count(fact_rows)
    after = set(os.listdir(checkpoints)) if os.path.isdir(checkpoints) else set()
    assert after == before
    # The report needs no staged lines: there are none in the folder it is given.
    got = jobs.late_counts(spark, f"{scratch}/nothing-here", table=scratch).first()
    late = fact_rows.where("late_kpi > 0").select("order_uid", "container_uid").collect()
    assert got.late_orders == len({r.order_uid for r in late} - {None}) > 1
    assert got.late_containers == len({r.container_uid for r in late} - {None})
    ids = sorted({r.order_uid for r in late} - {None})[:2]
    drilled = jobs.order_drilldown(spark, f"{scratch}/nothing-here", ids, table=scratch)
    assert {r.order_uid for r in drilled.select("order_uid").collect()} == set(ids)
