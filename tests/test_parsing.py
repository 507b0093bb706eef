"""Text ids, line numbers, clock times and hour or minute boundaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from promiselens.functions.parsing import (
    clock_seconds,
    date_at_clock,
    decimal_text_rounded,
    integer_text,
)
from promiselens.functions.timeparts import hour_boundaries, minute_boundaries
from promiselens.operators.reservations import line_ref_decode, order_ref_decode
from tests import builders


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_integer_text(spark):
    got = _one(spark, ["12", "+12", "-3", "012", " 12", "12.0", "1e3", "", None,
                       "99999999999999999999", "00000000000000000380", "-9223372036854775808"], integer_text)
    assert got == [12, 12, -3, 12, None, None, None, None, None, None, 380, -9223372036854775808]


def test_decimal_line_numbers_round_half_away_from_zero(spark):
    got = _one(spark, ["3", "3.0", "2.5", "-2.5", ".5", "3:1", "x", None, "2.4999999999", "2.", "-0.49",
                       "00000000000000000000000000000000000000000007.5", "9223372036854775807.5", "9" * 60], decimal_text_rounded)
    assert got == [3, 3, 3, -3, 1, None, None, None, 2, 2, 0, 8, None, None]


def test_clock_text(spark):
    got = _one(spark, ["16:00:00", "7:05:00", "9:5:3", "24:00:00", "12:60:00", "1:02", None],
               clock_seconds)
    assert got == [57600, 25500, 32703, None, None, None, None]


def test_date_at_clock(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 3), "7:05:00"), (dt.date(2022, 1, 3), "bad")],
                               "d date, t string")
    got = [r[0] for r in df.select(date_at_clock("d", "t")).collect()]
    assert got == [dt.datetime(2022, 1, 3, 7, 5), None]


def test_boundaries_count_crossings(spark):
    ts = dt.datetime
    df = spark.createDataFrame(
        [(ts(2022, 1, 1, 10, 59), ts(2022, 1, 1, 11, 1)), (ts(2022, 1, 1, 10, 0, 59), ts(2022, 1, 1, 11, 1)),
         (ts(2022, 1, 1, 10, 0, 59), ts(2022, 1, 1, 11, 0, 59)), (ts(2022, 1, 2, 0, 30), ts(2022, 1, 1, 23, 59))],
        "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(hour_boundaries("a", "b").alias("h"), minute_boundaries("a", "b").alias("m")).collect()
    assert [(r.h, r.m) for r in rows] == [(1, 2), (1, 61), (1, 60), (-1, -31)]


def test_order_ref_decode(spark):
    rows = [{"order_id": 1, "order_ref": r, "business_unit": "001", "snapshot_date": dt.date(2022, 1, 1)}
            for r in ["001-380-1234", "001-380-X12", "001-OC--1", "001-380-SIMU1", "00", None]]
    out = order_ref_decode(builders.table(spark, "order_snapshots", rows)).collect()
    got = [(r.unit_code, r.store_code, r.store_no, r.order_no) for r in out]
    assert got == [("001", "380", 380, 1234), ("001", "380", 380, None), ("001", "OC-", None, 1),
                   ("001", "380", 380, None), ("00", "", None, None), (None, None, None, None)]


def test_line_ref_decode(spark):
    rows = [{"order_id": 1, "item_id": 2, "line_ref": lr, "sku": sku, "snapshot_date": dt.date(2022, 1, 1)}
            for lr, sku in [("2.0", "015206426"), ("2.5", "x1"), ("3:1", "7"), (None, None)]]
    out = line_ref_decode(builders.table(spark, "order_line_snapshots", rows)).collect()
    assert [(r.line_no, r.article) for r in out] == [(2, 15206426), (3, None), (None, 7), (None, None)]


def test_ids_stay_in_generated_code(spark):
    df = spark.createDataFrame([("12",)], "s string").select(
        integer_text("s"), decimal_text_rounded("s"), clock_seconds(F.lit("7:05:00")))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text


def test_text_before_a_line_break_is_no_value(spark):
    df = spark.createDataFrame([("12\n", "9:30:00\n")], "number string, clock string")
    row = df.select(integer_text("number").alias("i"), decimal_text_rounded("number").alias("d"),
                    clock_seconds("clock").alias("c")).first()
    assert (row.i, row.d, row.c) == (None, None, None)
