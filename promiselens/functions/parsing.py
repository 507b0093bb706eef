"""Text-to-value conversions used by the load, as Spark column expressions.

Upstream ids and clock times arrive as text.  The load reads them with strict
rules; here every rule is a pattern test followed by a ``try_cast``, so a bad
value becomes null instead of failing the job, and the whole conversion stays
inside whole-stage code generation.  Patterns end at the very end of the text
(``\\z``), so a text with a line break after its last digit is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign then digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Clock time hour:minute:second, one or two digits each, within a day.
CLOCK_TEXT = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c) -> Column:
    """The integer value of an integer text within 64 bits, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def decimal_text_rounded(c) -> Column:
    """A decimal text rounded half away from zero to a 64-bit integer, else null.

    The first digit after the point decides, so no digit behind it can round the
    value twice.
    """
    c = _col(c)
    whole = F.concat(F.lit("0"), F.regexp_extract(c, r"^[+-]?([0-9]*)", 1)).try_cast("decimal(38,0)")
    size = whole + F.when(c.rlike(r"\.[5-9]"), 1).otherwise(0)
    return F.when(c.rlike(DECIMAL_TEXT), F.when(c.startswith("-"), -size).otherwise(size).try_cast("bigint"))


def is_clock_text(c) -> Column:
    return _col(c).rlike(CLOCK_TEXT)


def clock_seconds(c) -> Column:
    """Seconds since midnight of a clock text 'H:m:s', null if it is not one."""
    c = _col(c)
    h = F.regexp_extract(c, CLOCK_TEXT, 1).cast("int")
    m = F.regexp_extract(c, CLOCK_TEXT, 2).cast("int")
    s = F.regexp_extract(c, CLOCK_TEXT, 3).cast("int")
    return F.when(c.rlike(CLOCK_TEXT), h * 3600 + m * 60 + s)


def date_at_clock(date_col, clock_col) -> Column:
    """A date combined with a clock text into a timestamp without time zone."""
    d = _col(date_col)
    secs = clock_seconds(clock_col)
    return F.timestamp_add("SECOND", secs, d.cast("timestamp_ntz"))


def order_ref_parts(order_ref) -> dict[str, Column]:
    """Split an order id 'UUU-SSS-NNNN': unit (chars 1-3), store (5-7), number (9 on)."""
    ref = _col(order_ref)
    store_code = F.substring(ref, 5, 3)
    number_text = F.substring(ref, 9, 2147483647)
    return {
        "unit_code": F.substring(ref, 1, 3),
        "store_code": store_code,
        "store_no": integer_text(store_code),
        "number_text": number_text,
        "order_no": integer_text(number_text),
    }
