"""Small hand-built input tables for unit tests.

Every value here is made up for the tests: order numbers, articles, stores
and times are invented to pin one rule each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from promiselens.sources import schemas
from promiselens.sources.tables import Inputs

D = dt.date
TS = dt.datetime

# A line that matches no delay rule unless a test sets one: late, not
# cancelled, shipped before cutoff, carrier known.
LINE_DEFAULTS = {
    "store": "380", "order_no": 1, "order_date": D(2026, 1, 5), "order_time": "10:00:00",
    "line_no": 1, "article": 100, "supplier": 7, "container_uid": "U1", "container_no": "C1",
    "warehouse": "W1", "warehouse_category": "Entrepot", "reservation_type": "OH (on hand)",
    "channel": "WEB", "availability_code": None, "order_line_count": 1,
    "validated_at": TS(2026, 1, 5, 10, 0), "allocated_at": TS(2026, 1, 5, 10, 5),
    "promised_date": D(2026, 1, 12), "planned_receipt_at": None, "received_at": None,
    "dispatch_created_at": TS(2026, 1, 6, 7, 0), "dispatch_date": D(2026, 1, 6),
    "picking_started_at": None, "cutoff_date": D(2026, 1, 8), "cutoff_time": "16:00:00",
    "shipped_at": TS(2026, 1, 8, 14, 0), "warehouse_shipped_at": TS(2026, 1, 8, 14, 0),
    "carrier": "CARRIER", "block_code": None, "blocked_days": None, "block_cause": None,
    "cancelled": 0, "late": 1, "late_active": 1, "late_active_d1": 0, "late_active_d2": 0,
    "late_active_d3": 0, "late_active_d4": 0, "late_active_d5": 0,
    **{c: 0 for c in [
        "dispatch_late", "outbound_late", "handover_issue", "promise_date_error", "stuck_sourced",
        "back_ordered", "stock_supply_issue", "dispatch_cancelled", "inbound_late", "picking_late",
        "cause_undecided", "shipping_data_missing", "flow_desync", "not_loaded", "pickup_late",
        "appointment_late", "customer_choice", "damaged"]},
}


def table(spark: SparkSession, name: str, rows: list[dict], defaults: dict | None = None) -> DataFrame:
    schema = schemas.INPUTS[name]
    base = defaults or {}
    data = [tuple({**base, **r}.get(f) for f in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(data, schema)


def lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, "promise_lines", rows, LINE_DEFAULTS)


def inputs(spark: SparkSession, line_rows: list[dict], orders: list[dict] | None = None,
           items: list[dict] | None = None, allocations: list[dict] | None = None,
           cadence: list[dict] | None = None, holidays: list[dict] | None = None) -> Inputs:
    return Inputs(
        lines=lines(spark, line_rows),
        orders=table(spark, "order_snapshots", orders or []),
        items=table(spark, "order_line_snapshots", items or []),
        allocations=table(spark, "allocation_snapshots", allocations or []),
        cadence=table(spark, "supplier_cadence", cadence or []),
        holidays=table(spark, "public_holidays", holidays or []),
    )
