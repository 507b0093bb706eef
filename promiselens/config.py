"""Business settings of the delivery-promise load.

Every constant of the load is a field here, so a run can be reproduced from its
settings alone.  ``as_of`` is read once per run and every time-dependent value
(reservation lag to today, payment hold to now, the look-back window) uses it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reservation type of a line served from stock that has not arrived yet.
PO_RESERVATION = "PO (stock futur)"
# Warehouse category of partner warehouses.
PARTNER_WAREHOUSE = "Autres"
# Carrier placeholder while no carrier has been assigned.
CARRIER_PENDING = "En attente"
# Blocked-stock causes, exact text as loaded upstream.
BLOCK_CAUSE_PROCUREMENT = "Cause stock bloqué Appro"
BLOCK_CAUSE_SUPPLIER = "Cause stock bloqué fournisseur"
BLOCK_CAUSE_WAREHOUSE = "Cause stock bloqué entrepôt"
# Channel of orders keyed in a store.
STORE_CHANNEL = "MAG"


@dataclass(frozen=True)
class PromiseConfig:
    """Settings of one promise-fact run.

    ``as_of`` stands for "now" (the load's clock); ``window_months`` is the
    look-back of the output window.  The remaining fields default to the
    values the load has always used.
    """

    as_of: dt.datetime
    window_months: int = 24
    snapshot_floor: dt.date = dt.date(2020, 1, 1)
    business_unit: str = "001"
    web_store: str = "380"
    cadence_flow: str = "CC"
    # Reservation lag limits (business days) for delay codes 1, 2 and 3.
    lag_limit_weekly: int = 5
    lag_limit_frequent: int = 3
    lag_limit_unknown: int = 3
    # Reservations made in this clock hour count one business day less.
    early_reservation_hour: int = 6
    payment_hold_minutes: int = 60
    picking_start_hours: int = 24
    cutoff_grace_minutes: int = 0
    default_plan_date: dt.date = dt.date(2000, 1, 1)
    default_receipt_date: dt.date = dt.date(2099, 1, 1)

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()

    @property
    def window_start(self) -> dt.date:
        """``date(as_of)`` minus ``window_months`` months, day clamped to month end."""
        d = self.as_of_date
        total = d.year * 12 + (d.month - 1) - self.window_months
        year, month = divmod(total, 12)
        month += 1
        for day in range(d.day, 0, -1):
            try:
                return dt.date(year, month, day)
            except ValueError:
                continue
        raise ValueError("unreachable")


def as_of_literal(cfg: PromiseConfig) -> Column:
    """The run's clock as a zoneless timestamp literal, independent of any time zone."""
    return F.lit(cfg.as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_as_of(value) -> dt.datetime:
    """Accept a datetime, a date or an ISO text as the run's clock."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
