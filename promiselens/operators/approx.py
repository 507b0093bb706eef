"""Approximate answers with bounded error, and a reproducible audit sample.

Distinct counts use HyperLogLog sketches, which merge across partitions, so the
estimate costs one pass and a small shuffle whatever the data size.  Quantiles
use Spark's percentile sketch with a rank error of at most 1/10,000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promiselens.operators.reports import late, month_of, ratio
from promiselens.sources.schemas import FACT_VIEW_COLUMNS

# Size of the distinct-count sketches, as a power of two: small groups are
# counted exactly, and large ones with a relative standard deviation of 0.4%.
SKETCH_BITS = 16
# Rank accuracy of the quantile sketch (rank error at most 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_late_order_count(fact: DataFrame) -> DataFrame:
    """Estimated distinct late orders and late containers (one row, 0 when none)."""
    lt = fact.where(late())
    return lt.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_uid", SKETCH_BITS)).cast("double").alias("late_orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("container_uid", SKETCH_BITS)).cast("double").alias("late_containers"),
    )


def approx_reservation_lag_quantiles(po_rows: DataFrame) -> DataFrame:
    """Per store: row count and estimated median, 90th and 99th percentile of the reservation lag."""
    q = F.percentile_approx("reservation_lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = po_rows.groupBy("store").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "store", "rows",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_late_articles(fact: DataFrame) -> DataFrame:
    """Per promised month: estimated number of distinct articles with late lines."""
    lt = fact.where(late() & F.col("article").isNotNull())
    return lt.groupBy(month_of("promised_date").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("article", SKETCH_BITS)).cast("double").alias("articles"))


def heavy_hitter_suppliers(fact_rows: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Suppliers holding at least ``threshold`` of the late lines blamed on supply.

    Counts are exact: per-supplier partial aggregation is cheap even for a
    dominant supplier, and the total is one more aggregate over the counts.
    """
    supply_late = fact_rows.where(late() & F.col("responsibility").startswith("SUPPLY_"))
    counts = supply_late.groupBy("supplier").agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    shares = counts.crossJoin(F.broadcast(total)).select(
        "supplier", ratio(F.col("_rows"), F.col("_total")).alias("share"))
    return shares.where(F.col("supplier").isNotNull() & (F.col("share") >= threshold))


def stratified_audit_sample(fact: DataFrame, n: int = 5, seed: int = 7) -> DataFrame:
    """``min(n, count)`` fact rows of each responsibility code, the same for the same seed.

    Rows are ordered within their code by a seeded hash of their content (the
    full row breaks hash ties), and the first ``n`` kept.  The rank filter is
    planned as a window group limit, so each partition forwards at most ``n``
    rows per code and a dominant code never reaches one task whole.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in FACT_VIEW_COLUMNS])
    w = Window.partitionBy("responsibility").orderBy(key, *[F.col(c) for c in FACT_VIEW_COLUMNS])
    ranked = fact.withColumn("_k", F.row_number().over(w))
    return ranked.where(F.col("_k") <= n).select(*FACT_VIEW_COLUMNS)
