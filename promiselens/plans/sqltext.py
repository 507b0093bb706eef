"""Plain-SQL statements of the jobs, kept beside the DataFrame code they restate.

The statements are written for DuckDB over the six input tables registered as
views under their own names.  They are a second, independent formulation of
each job, used by the tests to check the DataFrame code.
"""

from __future__ import annotations

import datetime as dt
from string import Template


def render(sql: str, as_of: dt.datetime, window_months: int) -> str:
    """Fill in the run's clock and look-back window."""
    return Template(sql).substitute(
        as_of=as_of.strftime("%Y-%m-%d %H:%M:%S"), window_months=int(window_months)
    )
