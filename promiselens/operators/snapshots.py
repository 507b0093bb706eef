"""Health of the order management snapshots the load reads.

The load trusts snapshots to describe each order line once per day.  These
jobs measure where that fails: headers seen in many snapshots, lines
re-created with a new creation time, allocations pointing nowhere, and
snapshots arriving days after the allocation they record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promiselens.functions.parsing import integer_text
from promiselens.sources.tables import snapshot_scan


def latest_order_snapshot(orders: DataFrame) -> DataFrame:
    """The latest snapshot of each order header, as a current view of orders.

    On the latest date the smallest order id text then business unit win
    (nulls last).  Written as one aggregation over an ordering key, so Spark
    pre-aggregates each order before the shuffle.
    """
    newest_first = -F.datediff(F.col("snapshot_date"), F.lit("1900-01-01").cast("date"))
    pick = F.min(F.struct(
        newest_first.alias("k"),
        F.col("order_ref").isNull().alias("ref_null"), F.col("order_ref").alias("order_ref"),
        F.col("business_unit").isNull().alias("bu_null"), F.col("business_unit").alias("business_unit"),
        F.col("snapshot_date").alias("snapshot_date"),
    ))
    agg = orders.groupBy("order_id").agg(
        pick.alias("_latest"), F.count_distinct("snapshot_date").alias("snapshots"))
    return agg.select(
        "order_id", F.col("_latest.order_ref").alias("order_ref"),
        F.col("_latest.business_unit").alias("business_unit"),
        F.col("_latest.snapshot_date").alias("snapshot_date"), "snapshots",
    )


LATEST_ORDER_SNAPSHOT_SQL = """
SELECT order_id, order_ref, business_unit, snapshot_date, snapshots
FROM (SELECT *, count(DISTINCT snapshot_date) OVER (PARTITION BY order_id) AS snapshots,
             row_number() OVER (PARTITION BY order_id
                                ORDER BY snapshot_date DESC, order_ref ASC NULLS LAST,
                                         business_unit ASC NULLS LAST) AS k
      FROM order_snapshots)
WHERE k = 1
"""


def recreated_lines(items: DataFrame) -> DataFrame:
    """Order lines whose creation time changed between snapshots."""
    agg = items.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.min("order_id").alias("order_id"),
        F.count_distinct("created_at").alias("versions"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    return agg.where(F.col("versions") >= 2)


RECREATED_LINES_SQL = """
SELECT item_id, min(order_id) AS order_id, count(DISTINCT created_at) AS versions,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM order_line_snapshots WHERE item_id IS NOT NULL
GROUP BY item_id HAVING count(DISTINCT created_at) >= 2
"""


def allocation_history(allocations: DataFrame, since: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Per order line (integer ids): allocations, first and last reservation time, snapshot counts."""
    rows = snapshot_scan(allocations, since).select(
        integer_text("order_id").alias("order_id"), integer_text("item_id").alias("item_id"),
        "reservation_id", "reserved_at", "snapshot_date",
    ).where(F.col("order_id").isNotNull() & F.col("item_id").isNotNull())
    return rows.groupBy("order_id", "item_id").agg(
        F.count_distinct("reservation_id").alias("allocations"),
        F.min("reserved_at").alias("first_reserved_at"),
        F.max("reserved_at").alias("last_reserved_at"),
        F.count_distinct("snapshot_date").alias("snapshot_days"),
        F.count(F.lit(1)).alias("snapshot_rows"),
    )


ALLOCATION_HISTORY_SQL = """
SELECT TRY_CAST(order_id AS BIGINT) AS order_id, TRY_CAST(item_id AS BIGINT) AS item_id,
       count(DISTINCT reservation_id) AS allocations, min(reserved_at) AS first_reserved_at,
       max(reserved_at) AS last_reserved_at, count(DISTINCT snapshot_date) AS snapshot_days,
       count(*) AS snapshot_rows
FROM allocation_snapshots
WHERE snapshot_date >= DATE '2020-01-01'
  AND regexp_full_match(order_id, '[+-]?[0-9]+') AND regexp_full_match(item_id, '[+-]?[0-9]+')
  AND TRY_CAST(order_id AS BIGINT) IS NOT NULL AND TRY_CAST(item_id AS BIGINT) IS NOT NULL
GROUP BY 1, 2
"""


def orphan_allocations(allocations: DataFrame, items: DataFrame,
                       since: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Allocation snapshots whose ids match no order line snapshot, counted per id pair."""
    a = snapshot_scan(allocations, since).select(
        "order_id", "item_id",
        integer_text("order_id").alias("_oid"), integer_text("item_id").alias("_iid"),
    )
    known = snapshot_scan(items, since).select(
        F.col("order_id").alias("k_order_id"), F.col("item_id").alias("k_item_id")).distinct()
    orphans = a.join(known, (a._oid == known.k_order_id) & (a._iid == known.k_item_id), "left_anti")
    return orphans.groupBy("order_id", "item_id").agg(F.count(F.lit(1)).alias("rows"))


ORPHAN_ALLOCATIONS_SQL = """
SELECT order_id, item_id, count(*) AS rows
FROM allocation_snapshots a
WHERE snapshot_date >= DATE '2020-01-01'
  AND NOT EXISTS (SELECT 1 FROM order_line_snapshots i
                  WHERE i.snapshot_date >= DATE '2020-01-01'
                    AND i.order_id = (CASE WHEN regexp_full_match(a.order_id, '[+-]?[0-9]+') THEN TRY_CAST(a.order_id AS BIGINT) END)
                    AND i.item_id = (CASE WHEN regexp_full_match(a.item_id, '[+-]?[0-9]+') THEN TRY_CAST(a.item_id AS BIGINT) END))
GROUP BY order_id, item_id
"""


def snapshot_arrival_delay(allocations: DataFrame) -> DataFrame:
    """Days from an allocation to each of its snapshot rows, to size late data."""
    rows = allocations.where(F.col("reserved_at").isNotNull()).withColumn(
        "delay_days", F.datediff(F.col("snapshot_date"), F.to_date("reserved_at")).cast("bigint"))
    return rows.groupBy("delay_days").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.count_distinct(F.struct("order_id", "item_id", "reservation_id", "reserved_at")).alias("allocations"),
    )


SNAPSHOT_ARRIVAL_DELAY_SQL = """
SELECT CAST(date_diff('day', CAST(reserved_at AS DATE), snapshot_date) AS BIGINT) AS delay_days,
       count(*) AS snapshot_rows,
       count(DISTINCT (order_id, item_id, reservation_id, reserved_at)) AS allocations
FROM allocation_snapshots WHERE reserved_at IS NOT NULL GROUP BY 1
"""


def allocation_daily_counts(allocations: DataFrame) -> DataFrame:
    """Distinct allocations per allocation day, each counted once however often it was snapshotted."""
    distinct = allocations.where(
        F.col("reservation_id").isNotNull() & F.col("reserved_at").isNotNull()
    ).select("order_id", "item_id", "reservation_id", "reserved_at").distinct()
    return distinct.groupBy(F.to_date("reserved_at").alias("day")).agg(
        F.count(F.lit(1)).alias("allocations"))


ALLOCATION_DAILY_COUNTS_SQL = """
SELECT CAST(reserved_at AS DATE) AS day, count(*) AS allocations
FROM (SELECT DISTINCT order_id, item_id, reservation_id, reserved_at FROM allocation_snapshots
      WHERE reservation_id IS NOT NULL AND reserved_at IS NOT NULL)
GROUP BY 1
"""


def line_versions(items: DataFrame, since: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Per order line its ``versions``, ascending: the states it was seen in, each with its first and last valid day.

    Snapshots of one day are settled first: the latest creation time wins, then
    the smallest line text and sku (nulls last).  A state that comes back later
    is a new version, and the last version has no end.  A line has at most one
    version for each day, so they fit in one row.
    """
    line = Window.partitionBy("order_id", "item_id")
    kept = snapshot_scan(items, since).where(F.col("order_id").isNotNull() & F.col("item_id").isNotNull())
    best = Window.partitionBy("order_id", "item_id", "snapshot_date").orderBy(
        F.desc_nulls_last("created_at"), F.asc_nulls_last("line_ref"), F.asc_nulls_last("sku"))
    state = F.struct("line_ref", "sku", "created_at")
    days = kept.withColumn("_k", F.row_number().over(best)).where("_k = 1").withColumn("state", state)
    by_day = line.orderBy("snapshot_date")
    changed = days.withColumn("_before", F.lag(F.struct("state")).over(by_day)).where(
        F.col("_before").isNull() | ~F.col("_before.state").eqNullSafe(F.col("state")))
    ranged = changed.withColumn("valid_to", F.date_sub(F.lead("snapshot_date").over(by_day), 1))
    return ranged.groupBy("order_id", "item_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("snapshot_date").alias("valid_from"), "valid_to", "line_ref", "sku", "created_at"))).alias("versions"))


def allocation_line_version(allocations: DataFrame, items: DataFrame, since: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Each distinct allocation with the version of its order line that was valid when the stock was reserved.

    Stock reserved before the line's first version gets that one.  Allocations
    without a time, or of unknown lines, are left out.
    """
    reserved = snapshot_scan(allocations, since).where(F.col("reserved_at").isNotNull()).select(
        integer_text("order_id").alias("order_id"), integer_text("item_id").alias("item_id"), "reservation_id", "reserved_at").distinct()
    lines = line_versions(items, since)
    day = F.to_date("reserved_at")
    valid = F.filter("versions", lambda v: v["valid_from"] <= day)
    # null-safe keys give the lines their own shuffle, so that a common line's allocations can be split
    same = reserved.order_id.eqNullSafe(lines.order_id) & reserved.item_id.eqNullSafe(lines.item_id)
    version = F.coalesce(F.try_element_at(valid, F.lit(-1)), F.get("versions", F.lit(0)))
    return reserved.join(lines, same).select(
        reserved.order_id, reserved.item_id, "reservation_id", "reserved_at", version.alias("v")).select(
        "order_id", "item_id", "reservation_id", "reserved_at", "v.line_ref", "v.sku", "v.created_at", "v.valid_from", "v.valid_to")
