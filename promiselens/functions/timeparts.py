"""Clock-boundary differences between zoneless timestamps.

A difference "in hours" counts the hour boundaries crossed from one time to
another (10:59 to 11:01 is one hour), and likewise for minutes.  Both are
computed from the calendar day and the clock fields, which keeps them
independent of the session time zone and inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1900-01-01").cast("date")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_index(ts) -> Column:
    """Number of whole hours from 1900-01-01 00:00 to the start of ``ts``'s hour."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), _epoch()).cast("bigint")
    return days * 24 + F.hour(ts)


def minute_index(ts) -> Column:
    """Number of whole minutes from 1900-01-01 00:00 to the start of ``ts``'s minute."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), _epoch()).cast("bigint")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def hour_boundaries(start, end) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return hour_index(end) - hour_index(start)


def minute_boundaries(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return minute_index(end) - minute_index(start)


def microseconds_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    def within_minute(ts) -> Column:
        return (F.date_part(F.lit("SECOND"), _col(ts)) * 1_000_000).cast("bigint")

    return minute_boundaries(start, end) * 60_000_000 + within_minute(end) - within_minute(start)
