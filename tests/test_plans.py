"""Physical plans and input checks: what the jobs ask of Spark."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promiselens.config import PromiseConfig
from promiselens.plans import jobs
from promiselens.plans.promise import PromisePlan
from promiselens.sources.tables import SchemaMismatch, check_schema, read_inputs
from tests.conftest import AS_OF, WINDOW_MONTHS


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lazy_plan(spark, small_dir):
    from promiselens.config import PromiseConfig
    return PromisePlan(read_inputs(spark, small_dir), PromiseConfig(AS_OF, WINDOW_MONTHS))


def test_no_python_and_no_cartesian_product(lazy_plan):
    text = _plan_text(lazy_plan.fact)
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text
    assert "CartesianProduct" not in text


def test_only_the_calendar_is_a_nested_loop_join(lazy_plan):
    text = _plan_text(lazy_plan.po_rows)
    assert text.count("BroadcastNestedLoopJoin") == 1


def test_snapshot_floor_reaches_the_scan(lazy_plan):
    text = _plan_text(lazy_plan.first_reservation)
    assert "PushedFilters: [IsNotNull(snapshot_date), GreaterThanOrEqual(snapshot_date,2020-01-01)" in text


def test_scans_read_only_needed_columns(lazy_plan):
    text = _plan_text(lazy_plan.first_reservation)
    assert "ReadSchema: struct<order_id:string,item_id:string,reservation_id:string,reserved_at:timestamp_ntz" in text


def test_first_reservation_trims_groups_before_the_shuffle(lazy_plan):
    text = _plan_text(lazy_plan.first_reservation)
    assert "WindowGroupLimit" in text


def test_reports_shuffle_no_stored_fact_rows(spark, small_dir):
    found = jobs.carrier_lateness(spark, small_dir, AS_OF, WINDOW_MONTHS)
    assert not any("/labelled/" in f for f in found.inputFiles())
    stored = jobs.promise_fact(spark, small_dir, AS_OF, WINDOW_MONTHS, target := spark.conf.get("spark.checkpoint.dir") + "/reported")
    assert stored.count() > 0
    assert sorted(map(str, found.collect())) == sorted(map(str, jobs.carrier_lateness(spark, small_dir, table=target).collect()))


def test_whole_lines_are_shuffled_once_to_be_labelled(spark, small_dir):
    broadcasts = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    for k in broadcasts:
        spark.conf.set(k, "-1")
    try:
        labelled = PromisePlan(read_inputs(spark, small_dir), PromiseConfig(AS_OF, WINDOW_MONTHS)).labelled
        text = spark._jvm.PythonSQLUtils.explainString(labelled._jdf.queryExecution(), "formatted")
    finally:
        for k, v in broadcasts.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    shuffled = re.findall(r"\) Exchange\nInput \[(\d+)\]: (.*)", text)
    assert sum(int(n) > 50 or " line#" in columns for n, columns in shuffled) == 1


def test_a_load_shuffles_whole_lines_once(spark, small_dir, scratch):
    inputs = read_inputs(spark, small_dir)
    # Made-up parcels: some lines lose their container, article or order number.
    lines = inputs.lines.withColumns({c: F.when(F.pmod(F.xxhash64("order_no", "line_no"), F.lit(n)) != 0, F.col(c))
                                      for c, n in (("container_uid", 3), ("article", 5), ("order_no", 7))})
    plan = PromisePlan(inputs.with_lines(lines), PromiseConfig(AS_OF, WINDOW_MONTHS), store=scratch)
    rows = plan.loaded_rows
    text = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[(\d+)\]: (.*)", text)
    assert rows.columns == plan.fact_rows.columns
    assert Counter(map(tuple, rows.collect())) == Counter(map(tuple, plan.fact_rows.collect()))
    assert rows.where("late_order_uid is not null and container_uid is null").count() > 0
    # One shuffle for all lines, one for the few that customers may have delayed.
    assert sum(int(n) > 50 or " line#" in columns for n, columns in shuffled) <= 2
    assert not any("/labelled/" in f for f in rows.inputFiles())


def test_stored_reservations_are_not_held_whole_in_memory(spark, small_dir, lazy_plan, scratch):
    lazy_plan.first_reservation.write.parquet(f"{scratch}/reservations")
    first = spark.read.parquet(f"{scratch}/reservations")
    text = _plan_text(PromisePlan(lazy_plan.inputs, lazy_plan.cfg, first).enriched)
    assert text.count("SortMergeJoin") == 1


def test_stored_plan_reads_back_intermediates(spark, small_dir):
    plan = jobs.plan_for(spark, small_dir, AS_OF, WINDOW_MONTHS)
    assert plan.run_folder is not None
    files = plan.fact.inputFiles()
    assert files and all("/labelled/" in f for f in files)


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1,)], "order_id bigint")
    with pytest.raises(SchemaMismatch, match="missing column order_ref"):
        check_schema(df, T.StructType([T.StructField("order_id", T.LongType()),
                                       T.StructField("order_ref", T.StringType())]), "order_snapshots")


def test_mistyped_column_fails(spark):
    df = spark.createDataFrame([("1",)], "order_id string")
    with pytest.raises(SchemaMismatch, match="order_id is string, expected bigint"):
        check_schema(df, T.StructType([T.StructField("order_id", T.LongType())]), "order_snapshots")


def test_validation_counts_and_quarantines_bad_text(spark, scratch):
    from promiselens.operators.quality import raw_input_validation
    from tests import builders
    # Made-up rows: two bad stores, one bad clock time, one bad sku, one bad allocation id.
    inputs = builders.inputs(
        spark,
        [{"store": "38O"}, {"store": " 380"}, {"order_time": "25:00:00"}, {"store": None}, {"store": "00000000000000000380"}],
        items=[{"order_id": 1, "item_id": 1, "line_ref": "3:1", "sku": "12a",
                "snapshot_date": dt.date(2022, 1, 1)}],
        allocations=[{"order_id": "1x", "item_id": "2", "snapshot_date": dt.date(2022, 1, 1)},
                     {"order_id": "1x", "item_id": "2", "snapshot_date": dt.date(2019, 1, 1)}],
    )
    got = {(r.table_name, r.reason): r.bad_rows
           for r in raw_input_validation(inputs, scratch + "/quarantine").collect()}
    assert got == {("promise_lines", "store"): 2, ("promise_lines", "order_time"): 1,
                   ("order_line_snapshots", "sku"): 1, ("allocation_snapshots", "allocation_id"): 1}
    assert spark.read.parquet(scratch + "/quarantine").count() == 5
