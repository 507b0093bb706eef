"""Business-day counts: fixed cases, laws, and agreement with numpy on random ranges."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promiselens.functions.calendar import business_days
from promiselens.operators.calendar import calendar_index, holiday_calendar, with_calendar
from tests import builders

D = dt.date
# Saturday 2022-01-01 and Thursday 2022-01-06, plus a repeated date and a null.
HOLIDAYS = [D(2022, 1, 1), D(2022, 1, 6), D(2022, 1, 6), None]


def _calendar(spark, holidays):
    rows = [{"holiday": h, "label": "made up"} for h in holidays]
    return calendar_index(holiday_calendar(builders.table(spark, "public_holidays", rows)))


def _count(spark, pairs, holidays=HOLIDAYS):
    schema = T.StructType([T.StructField("a", T.DateType()), T.StructField("b", T.DateType())])
    df = spark.createDataFrame(pairs, schema)
    out = with_calendar(df, _calendar(spark, holidays)).select(
        "a", "b", business_days("a", "b").alias("n"))
    return [r.n for r in out.collect()]


def test_fixed_ranges(spark):
    pairs = [
        (D(2022, 1, 3), D(2022, 1, 10)),   # Monday to Monday, Thursday is a holiday
        (D(2021, 12, 31), D(2022, 1, 3)),  # Friday counts, weekend does not
        (D(2022, 1, 8), D(2022, 1, 10)),   # a weekend only
        (D(2022, 1, 3), D(2022, 1, 3)),    # empty
        (D(2022, 1, 10), D(2022, 1, 3)),   # reversed
        (None, D(2022, 1, 3)),
        (D(2022, 1, 3), None),
    ]
    assert _count(spark, pairs) == [4, 1, 0, 0, 0, 0, 0]


def test_dates_outside_the_calendar(spark):
    pairs = [(D(1999, 12, 27), D(2000, 1, 3)), (D(2030, 1, 7), D(2030, 1, 14)),
             (D(2021, 12, 1), D(2022, 2, 1))]
    got = _count(spark, pairs)
    assert got == [5, 5, int(np.busday_count("2021-12-01", "2022-02-01", holidays=["2022-01-06"]))]


def test_empty_calendar(spark):
    assert _count(spark, [(D(2022, 1, 3), D(2022, 1, 10))], holidays=[]) == [5]


def test_calendar_job_sorted_distinct(spark):
    rows = [{"holiday": h} for h in [D(2022, 1, 6), D(2021, 5, 1), D(2022, 1, 6), None]]
    cal = holiday_calendar(builders.table(spark, "public_holidays", rows)).collect()
    assert len(cal) == 1 and cal[0].holidays == [D(2021, 5, 1), D(2022, 1, 6)]


dates = st.dates(min_value=D(2018, 1, 1), max_value=D(2028, 12, 31))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(hols=st.lists(dates, max_size=40), pairs=st.lists(st.tuples(dates, dates), min_size=1, max_size=60))
def test_matches_numpy_busday_count(spark, hols, pairs):
    got = _count(spark, pairs, hols)
    want = [max(0, int(np.busday_count(a, b, holidays=sorted(set(hols))))) if b > a else 0
            for a, b in pairs]
    assert got == want


def test_additive_over_adjacent_ranges(spark):
    a, b, c = D(2021, 11, 29), D(2022, 1, 4), D(2022, 3, 1)
    got = _count(spark, [(a, b), (b, c), (a, c)])
    assert got[0] + got[1] == got[2]


def test_placeholder_dates_do_not_disturb_the_calendar(spark):
    far = [D(2022, 1, 6), D(9999, 12, 31), D(1, 1, 2)]
    assert _count(spark, [(D(2022, 1, 3), D(2022, 1, 10)), (D(9999, 12, 27), D(9999, 12, 31))], far) == [4, 4]


def test_calendar_of_many_dates(spark):
    # every day from 1700 on is a holiday, about 110,000 dates
    days = spark.range((D(2001, 1, 1) - D(1700, 1, 1)).days).select(
        F.date_add(F.lit("1700-01-01").cast("date"), F.col("id").cast("int")).alias("holiday"))
    df = spark.createDataFrame([(D(1850, 1, 1), D(2001, 1, 8))], "a date, b date")
    index = calendar_index(holiday_calendar(days))
    assert with_calendar(df, index).select(business_days("a", "b").alias("n")).first().n == 5


def test_no_python_in_business_days(spark):
    df = spark.range(3).select(F.lit(D(2022, 1, 3)).alias("a"), F.lit(D(2022, 1, 10)).alias("b"))
    plan = with_calendar(df, _calendar(spark, HOLIDAYS)).select(business_days("a", "b"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "BatchEval" not in text
