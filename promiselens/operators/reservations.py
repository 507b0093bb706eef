"""First stock reservation of each web-store order line.

The order management system keeps dated snapshots of order headers, order
lines and stock allocations.  These jobs decode the text ids of those
snapshots, attach allocations to their line and order, keep the web store's
real orders, and find the earliest allocation of each line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promiselens.config import PromiseConfig
from promiselens.functions.parsing import decimal_text_rounded, integer_text, order_ref_parts
from promiselens.sources.tables import snapshot_scan


def order_ref_decode(orders: DataFrame) -> DataFrame:
    """Split each order snapshot's id 'UUU-SSS-NNNN' into unit, store and order number.

    Characters 4 and 8 are ignored; a position past the end reads as ''.  The
    store and order number are null unless they are integer texts.
    """
    parts = order_ref_parts("order_ref")
    return orders.select(
        "order_id", "order_ref", "business_unit", "snapshot_date",
        parts["unit_code"].alias("unit_code"),
        parts["store_code"].alias("store_code"),
        parts["store_no"].alias("store_no"),
        parts["order_no"].alias("order_no"),
    )


def line_ref_decode(items: DataFrame) -> DataFrame:
    """Read each order line snapshot's line number and article as integers.

    ``line_no`` is the line text read as a decimal and rounded half away from
    zero; split lines ('3:1') and non-numbers give null.  ``article`` is the
    sku read as an integer (leading zeros allowed).
    """
    return items.withColumns({
        "line_no": decimal_text_rounded("line_ref"),
        "article": integer_text("sku"),
    })


def allocation_join(allocations: DataFrame, items: DataFrame, orders: DataFrame,
                    since: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Every allocation snapshot with every snapshot of its order line and of its order.

    Ids stored as text on the allocation side are read as integers; null and
    non-integer ids never match.  Snapshot dates need not agree, so repeated
    snapshots multiply.
    """
    a = snapshot_scan(allocations, since).select(
        integer_text("order_id").alias("a_order_id"),
        integer_text("item_id").alias("a_item_id"),
        "reservation_id", "reserved_at",
        F.col("snapshot_date").alias("allocation_snapshot_date"),
    )
    i = snapshot_scan(items, since).select(
        "order_id", "item_id", "line_ref", "sku", "created_at",
        F.col("snapshot_date").alias("line_snapshot_date"),
    )
    h = snapshot_scan(orders, since).select(
        F.col("order_id").alias("h_order_id"), "order_ref", "business_unit",
        F.col("snapshot_date").alias("order_snapshot_date"),
    )
    joined = (
        a.join(i, (a.a_order_id == i.order_id) & (a.a_item_id == i.item_id), "inner")
        .join(h, i.order_id == h.h_order_id, "inner")
    )
    return joined.select(
        "order_id", "item_id", "order_ref", "business_unit", "line_ref", "sku",
        "created_at", "reservation_id", "reserved_at", "allocation_snapshot_date",
        "line_snapshot_date", "order_snapshot_date",
    )


def _scope_predicates(cfg: PromiseConfig):
    number_text = F.substring(F.col("order_ref"), 9, 2147483647)
    headers = (
        (F.col("business_unit") == F.lit(cfg.business_unit))
        & (F.substring(F.col("order_ref"), 5, 3) == F.lit(cfg.web_store))
        & ~number_text.startswith("SIMU")
        & ~number_text.startswith("LS")
    )
    lines = ~F.col("line_ref").contains(":")
    allocs = F.col("reservation_id").isNotNull()
    return headers, lines, allocs


def order_scope_filter(joined: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Keep allocation rows of real web-store orders with a reservation id.

    Drops other units and stores, simulations ('SIMU', 'LS' numbers), split
    lines (a ':' in the line id) and allocations without a reservation id.  A
    null in any tested column drops the row; nothing raises.
    """
    headers, lines, allocs = _scope_predicates(cfg)
    return joined.where(headers & lines & allocs)


def _first_rows(df: DataFrame) -> DataFrame:
    """Rows of each (order_ref, line_ref, created_at) group with the earliest reservation.

    A null reservation time counts as earliest and ties are all kept.  The
    rank-one filter is planned as a window group limit, which also trims each
    group before the shuffle, so a very large group does not travel whole.
    """
    w = Window.partitionBy("order_ref", "line_ref", "created_at").orderBy(
        F.col("reserved_at").asc_nulls_first()
    )
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _decode_first(df: DataFrame) -> DataFrame:
    parts = order_ref_parts("order_ref")
    return df.select(
        parts["unit_code"].alias("business_unit"),
        parts["store_no"].alias("store_no"),
        parts["order_no"].alias("order_no"),
        decimal_text_rounded("line_ref").alias("line_no"),
        "created_at",
        integer_text("sku").alias("article"),
        "reserved_at",
        "reservation_id",
    ).distinct()


def scoped_items(items: DataFrame, orders: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """In-scope order lines joined to their order header, one row per distinct line version.

    Each snapshot table is filtered and deduplicated before the join, which
    keeps repeated snapshots from multiplying through it.
    """
    headers, lines, _ = _scope_predicates(cfg)
    i = (
        snapshot_scan(items, cfg.snapshot_floor)
        .where(lines & F.col("order_id").isNotNull() & F.col("item_id").isNotNull())
        .select("order_id", "item_id", "line_ref", "sku", "created_at")
        .distinct()
    )
    h = (
        snapshot_scan(orders, cfg.snapshot_floor)
        .where(headers & F.col("order_id").isNotNull())
        .select(F.col("order_id").alias("h_order_id"), "order_ref")
        .distinct()
    )
    return i.join(h, i.order_id == h.h_order_id, "inner").select(
        "order_id", "item_id", "order_ref", "line_ref", "sku", "created_at")


def allocations_on(allocations: DataFrame, lines: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Allocations with a reservation id attached to in-scope lines (see :func:`scoped_items`)."""
    _, _, allocs = _scope_predicates(cfg)
    a = (
        snapshot_scan(allocations, cfg.snapshot_floor)
        .where(allocs)
        .select(
            integer_text("order_id").alias("a_order_id"),
            integer_text("item_id").alias("a_item_id"),
            "reservation_id", "reserved_at",
        )
        .where(F.col("a_order_id").isNotNull() & F.col("a_item_id").isNotNull())
        .distinct()
    )
    return a.join(lines, (a.a_order_id == lines.order_id) & (a.a_item_id == lines.item_id), "inner").select(
        "order_ref", "line_ref", "sku", "created_at", "reservation_id", "reserved_at")


def scoped_allocations(allocations: DataFrame, items: DataFrame, orders: DataFrame,
                       cfg: PromiseConfig) -> DataFrame:
    """In-scope allocations joined to their line and order, one row per distinct fact.

    Same rows as :func:`order_scope_filter` over :func:`allocation_join`, less
    the snapshot dates and the copies repeated snapshots create.
    """
    return allocations_on(allocations, scoped_items(items, orders, cfg), cfg)


def first_rows(df: DataFrame) -> DataFrame:
    """Public name of the earliest-reservation filter, for incremental use."""
    return _first_rows(df)


def first_reservation(allocations: DataFrame, items: DataFrame, orders: DataFrame,
                      cfg: PromiseConfig) -> DataFrame:
    """Earliest stock allocation of each web-store order line, ties kept.

    Lines are grouped by their raw ids and creation time, so a line re-created
    with a new creation time keeps one first reservation per creation time.
    """
    return _decode_first(_first_rows(scoped_allocations(allocations, items, orders, cfg)))


def first_reservation_of(first: DataFrame) -> DataFrame:
    """Decoded distinct output rows of already selected earliest reservations."""
    return _decode_first(first)


# Plain-SQL statements of jobs above (DuckDB, over the raw tables), used by the
# tests as a second formulation.
ORDER_REF_DECODE_SQL = """
SELECT order_id, order_ref, business_unit, snapshot_date,
       substring(order_ref, 1, 3) AS unit_code, substring(order_ref, 5, 3) AS store_code,
       CASE WHEN regexp_full_match(substring(order_ref, 5, 3), '[+-]?[0-9]+')
            THEN TRY_CAST(substring(order_ref, 5, 3) AS BIGINT) END AS store_no,
       CASE WHEN regexp_full_match(substring(order_ref, 9), '[+-]?[0-9]+')
            THEN TRY_CAST(substring(order_ref, 9) AS BIGINT) END AS order_no
FROM order_snapshots
"""

LINE_REF_DECODE_SQL = r"""
SELECT *,
       CASE WHEN regexp_full_match(line_ref, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(round(TRY_CAST(line_ref AS DECIMAL(38, 18)), 0) AS BIGINT) END AS line_no,
       CASE WHEN regexp_full_match(sku, '[+-]?[0-9]+') THEN TRY_CAST(sku AS BIGINT) END AS article
FROM order_line_snapshots
"""

ALLOCATION_JOIN_SQL = """
SELECT i.order_id, i.item_id, h.order_ref, h.business_unit, i.line_ref, i.sku, i.created_at,
       a.reservation_id, a.reserved_at, a.snapshot_date AS allocation_snapshot_date,
       i.snapshot_date AS line_snapshot_date, h.snapshot_date AS order_snapshot_date
FROM allocation_snapshots a
JOIN order_line_snapshots i
  ON (CASE WHEN regexp_full_match(a.order_id, '[+-]?[0-9]+') THEN TRY_CAST(a.order_id AS BIGINT) END) = i.order_id
 AND (CASE WHEN regexp_full_match(a.item_id, '[+-]?[0-9]+') THEN TRY_CAST(a.item_id AS BIGINT) END) = i.item_id
JOIN order_snapshots h ON i.order_id = h.order_id
WHERE a.snapshot_date >= DATE '2020-01-01' AND i.snapshot_date >= DATE '2020-01-01'
  AND h.snapshot_date >= DATE '2020-01-01'
"""

ORDER_SCOPE_FILTER_SQL = """
SELECT * FROM (""" + ALLOCATION_JOIN_SQL + """)
WHERE reservation_id IS NOT NULL AND business_unit = '001' AND substring(order_ref, 5, 3) = '380'
  AND NOT starts_with(substring(order_ref, 9), 'SIMU') AND NOT starts_with(substring(order_ref, 9), 'LS')
  AND NOT contains(line_ref, ':')
"""

SNAPSHOT_SCAN_SQL = """
SELECT * FROM allocation_snapshots WHERE snapshot_date >= DATE '2020-01-01'
"""
