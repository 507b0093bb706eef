"""Business-day arithmetic.

A business day is a Monday to Friday that is not a public holiday.  The count
of business days in ``[start, end)`` is computed in closed form:

    bd(start, end) = W(end) - W(start) - (H(end) - H(start))   when end > start, else 0

where ``W(d)`` counts weekdays before ``d`` from the day number of ``d``, and
``H(d)`` counts weekday holidays before ``d``.  ``H`` is read from the one-row
calendar (see :func:`promiselens.operators.calendar.calendar_index`), which
holds for every year the holidays before it and its own ones: a row looks up
one year and compares its few holidays.  A reversed, empty or null range
counts 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns of the indexed calendar row.
CAL_FIRST_YEAR = "_cal_first_year"
CAL_YEARS = "_cal_years"
CAL_TOTAL = "_cal_total"


def _monday() -> Column:
    """1900-01-01, a Monday: day numbers from it give the weekday directly."""
    return F.lit("1900-01-01").cast("date")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekdays_before(d) -> Column:
    """Monday-to-Friday days from Monday 1900-01-01 up to, not including, ``d``."""
    n = F.datediff(_col(d), _monday()).cast("bigint")
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def is_weekday(d) -> Column:
    return F.dayofweek(_col(d)).between(2, 6)


def holidays_before(d) -> Column:
    """Weekday holidays strictly before ``d``, from the indexed calendar columns."""
    d = _col(d)
    first, years = F.col(CAL_FIRST_YEAR), F.col(CAL_YEARS)
    year = F.get(years, F.year(d) - first)
    within = F.size(F.filter(year["days"], lambda h: h < d))
    return (
        F.when(first.isNull() | (F.year(d) < first), F.lit(0))
        .when(year.isNull(), F.col(CAL_TOTAL))
        .otherwise(year["before"] + within)
    )


def business_days(start, end) -> Column:
    """Business days ``d`` with ``start <= d < end``; 0 when ``end <= start`` or a bound is null.

    Needs the indexed calendar columns on the row.
    """
    start, end = _col(start), _col(end)
    raw = (weekdays_before(end) - weekdays_before(start)
           - (holidays_before(end) - holidays_before(start)))
    return F.when(end > start, raw).otherwise(F.lit(0)).cast("bigint")
