"""Every job with an exact answer against its plain-SQL restatement run by DuckDB.

The SQL statements live beside the jobs; they share no code with them, so an
agreement on the real tables (and on the copy with nulls and repeated keys)
checks both readings of each rule.
"""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from promiselens.operators import (
    calendar,
    quality,
    reports,
    reservations,
    snapshots,
)
from promiselens.plans import jobs
from promiselens.plans.sqltext import render
from promiselens.sources.schemas import INPUTS
from tests.conftest import AS_OF, WINDOW_MONTHS

CASES = {
    "snapshot_scan": (jobs.snapshot_scan_job, reservations.SNAPSHOT_SCAN_SQL),
    "order_ref_decode": (jobs.order_ref_decode, reservations.ORDER_REF_DECODE_SQL),
    "line_ref_decode": (jobs.line_ref_decode, reservations.LINE_REF_DECODE_SQL),
    "allocation_join": (jobs.allocation_join, reservations.ALLOCATION_JOIN_SQL),
    "order_scope_filter": (jobs.order_scope_filter, reservations.ORDER_SCOPE_FILTER_SQL),
    "holiday_calendar": (jobs.holiday_calendar, calendar.HOLIDAY_CALENDAR_SQL),
    "raw_input_validation": (jobs.raw_input_validation, quality.RAW_INPUT_VALIDATION_SQL),
    "duplicate_staging_rows": (jobs.duplicate_staging_rows, reports.DUPLICATE_STAGING_ROWS_SQL),
    "cadence_coverage_gaps": (jobs.cadence_coverage_gaps, reports.CADENCE_COVERAGE_GAPS_SQL),
    "latest_order_snapshot": (jobs.latest_order_snapshot, snapshots.LATEST_ORDER_SNAPSHOT_SQL),
    "recreated_lines": (jobs.recreated_lines, snapshots.RECREATED_LINES_SQL),
    "allocation_history": (jobs.allocation_history, snapshots.ALLOCATION_HISTORY_SQL),
    "orphan_allocations": (jobs.orphan_allocations, snapshots.ORPHAN_ALLOCATIONS_SQL),
    "snapshot_arrival_delay": (jobs.snapshot_arrival_delay, snapshots.SNAPSHOT_ARRIVAL_DELAY_SQL),
}


def _norm(rows):
    def value(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, list):
            return tuple(v)
        return v
    return collections.Counter(tuple(value(x) for x in r) for r in rows)


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(data_dir, name)}.parquet'")
    return con


@pytest.fixture(scope="module", autouse=True)
def _clock(spark):
    spark.conf.set("spark.promiselens.asOf", AS_OF.isoformat(sep=" "))
    spark.conf.set("spark.promiselens.windowMonths", str(WINDOW_MONTHS))
    yield
    spark.conf.unset("spark.promiselens.asOf")
    spark.conf.unset("spark.promiselens.windowMonths")


def _check(spark, data_dir, name):
    job, sql = CASES[name]
    df = job(spark, data_dir)
    res = _duck(data_dir).execute(render(sql, AS_OF, WINDOW_MONTHS))
    assert df.columns == [c[0] for c in res.description]
    assert _norm(df.collect()) == _norm(res.fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", ["allocation_join", "raw_input_validation", "duplicate_staging_rows",
                                  "latest_order_snapshot"])
def test_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
