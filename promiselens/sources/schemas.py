"""Required columns of the six raw inputs and of the promise fact.

Inputs may carry more columns than listed; the required ones must be present
with exactly these types, otherwise the load stops before reading any row.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROMISE_LINES = _schema(
    ("store", S), ("order_no", L), ("order_date", D), ("order_time", S),
    ("line_no", L), ("article", L), ("supplier", L), ("container_uid", S),
    ("container_no", S), ("warehouse", S), ("warehouse_category", S),
    ("reservation_type", S), ("channel", S), ("availability_code", S),
    ("order_line_count", L), ("validated_at", TS), ("allocated_at", TS),
    ("promised_date", D), ("planned_receipt_at", TS), ("received_at", TS),
    ("dispatch_created_at", TS), ("dispatch_date", D), ("picking_started_at", TS),
    ("cutoff_date", D), ("cutoff_time", S), ("shipped_at", TS),
    ("warehouse_shipped_at", TS), ("carrier", S), ("block_code", S),
    ("blocked_days", L), ("block_cause", S), ("cancelled", L), ("late", L),
    ("late_active", L), ("late_active_d1", L), ("late_active_d2", L),
    ("late_active_d3", L), ("late_active_d4", L), ("late_active_d5", L),
    ("dispatch_late", L), ("outbound_late", L), ("handover_issue", L),
    ("promise_date_error", L), ("stuck_sourced", L), ("back_ordered", L),
    ("stock_supply_issue", L), ("dispatch_cancelled", L), ("inbound_late", L),
    ("picking_late", L), ("cause_undecided", L), ("shipping_data_missing", L),
    ("flow_desync", L), ("not_loaded", L), ("pickup_late", L),
    ("appointment_late", L), ("customer_choice", L), ("damaged", L),
)

ORDER_SNAPSHOTS = _schema(
    ("order_id", L), ("order_ref", S), ("business_unit", S), ("snapshot_date", D),
)

ORDER_LINE_SNAPSHOTS = _schema(
    ("order_id", L), ("item_id", L), ("line_ref", S), ("sku", S),
    ("created_at", TS), ("snapshot_date", D),
)

ALLOCATION_SNAPSHOTS = _schema(
    ("order_id", S), ("item_id", S), ("reservation_id", S), ("reserved_at", TS),
    ("snapshot_date", D),
)

SUPPLIER_CADENCE = _schema(
    ("store_no", L), ("supplier", L), ("flow", S), ("hour_mon", L),
    ("hour_tue", L), ("hour_wed", L), ("hour_thu", L), ("hour_fri", L),
)

PUBLIC_HOLIDAYS = _schema(("holiday", D), ("label", S))

# Later deliveries of whole orders, each with its number.
RESTATED_LINES = T.StructType([T.StructField("load_no", L, True), *PROMISE_LINES.fields])

INPUTS: dict[str, T.StructType] = {
    "promise_lines": PROMISE_LINES,
    "order_snapshots": ORDER_SNAPSHOTS,
    "order_line_snapshots": ORDER_LINE_SNAPSHOTS,
    "allocation_snapshots": ALLOCATION_SNAPSHOTS,
    "supplier_cadence": SUPPLIER_CADENCE,
    "public_holidays": PUBLIC_HOLIDAYS,
}

LINE_COLUMNS: list[str] = PROMISE_LINES.fieldNames()

# Columns the load adds to every staged line, in output order.
DERIVED_COLUMNS: list[str] = [
    "lines_in_order", "collateral_it", "collateral_stockout", "reservation_lag",
    "po_delay_cause", "responsibility", "late_kpi", "late_kpi_d1", "late_kpi_d2",
    "late_kpi_d3", "late_kpi_d4", "late_kpi_d5", "order_uid", "late_order_uid",
]

# The full promise fact row: staged columns then derived ones.
FACT_COLUMNS: list[str] = LINE_COLUMNS + DERIVED_COLUMNS

# The columns the promise-fact queries return.
FACT_VIEW_COLUMNS: list[str] = [
    "store", "order_no", "order_date", "line_no", "article", "container_uid",
    "promised_date", "lines_in_order", "collateral_it", "collateral_stockout",
    "reservation_lag", "po_delay_cause", "responsibility", "late_kpi",
    "late_kpi_d1", "late_kpi_d2", "late_kpi_d3", "late_kpi_d4", "late_kpi_d5",
    "order_uid", "late_order_uid",
]

# Identifying columns repeated at the front of most per-line outputs.
LINE_ID = ["store", "order_no", "order_date", "line_no", "article", "container_uid"]
ORDER_KEY = ["store", "order_no", "order_date"]
ARTICLE_KEY = ORDER_KEY + ["article"]
ROW_KEY = ARTICLE_KEY + ["container_uid"]
