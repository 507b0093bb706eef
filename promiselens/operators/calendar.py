"""Holiday calendar and business-day horizons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from promiselens.functions.calendar import (
    CAL_FIRST_YEAR,
    CAL_TOTAL,
    CAL_YEARS,
    business_days,
    is_weekday,
)

CALENDAR_COLUMN = "holidays"


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """One row holding the distinct non-null holiday dates, ascending."""
    return holidays.agg(F.array_sort(F.collect_set("holiday")).alias(CALENDAR_COLUMN))


def calendar_index(calendar: DataFrame) -> DataFrame:
    """The one-row calendar indexed by year.

    Entry ``i`` of the index holds the weekday holidays of the year
    ``first + i`` and how many lie before that year.  A year has at most 262 of
    them, so the range of valid dates bounds the row's size, whatever the table
    holds.
    """
    days = calendar.select(F.explode(CALENDAR_COLUMN).alias("day")).where(is_weekday("day"))
    years = days.groupBy(F.year("day").alias("year")).agg(F.array_sort(F.collect_set("day")).alias("days"))
    span = years.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    every = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("year"))
    filled = every.join(years, "year", "left").withColumn("days", F.coalesce("days", F.array().cast("array<date>")))
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    counted = filled.withColumn("before", F.coalesce(F.sum(F.size("days")).over(earlier), F.lit(0)))
    indexed = F.array_sort(F.collect_list(F.struct("year", "before", "days")))
    return counted.agg(
        F.min("year").alias(CAL_FIRST_YEAR),
        indexed.alias(CAL_YEARS),
        F.coalesce(F.sum(F.size("days")), F.lit(0)).alias(CAL_TOTAL),
    )


def with_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach the one-row indexed calendar to every row (a broadcast of one row, no shuffle)."""
    return df.crossJoin(F.broadcast(calendar))


def business_day_diff(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each staged line's promise horizon: business days from order date to promised date."""
    return with_calendar(lines, calendar).select(
        "store", "order_no", "line_no", "container_uid", "order_date", "promised_date",
        business_days("order_date", "promised_date").alias("business_days"),
    )


HOLIDAY_CALENDAR_SQL = """
SELECT COALESCE(list_sort(list(DISTINCT holiday) FILTER (WHERE holiday IS NOT NULL)),
                CAST([] AS DATE[])) AS holidays
FROM public_holidays
"""
