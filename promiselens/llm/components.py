"""Connected components of a table of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promiselens.llm.rows import stored



def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes of ``links`` but the roots.

    ``links`` has the columns ``a`` and ``b``.  Each round ties the larger
    neighbours of every node to the smallest one, then the smaller ones too
    (Kiveris et al., "Connected components in MapReduce and beyond").  A round
    never makes more links than there were, and nodes with very many links are
    aggregated before they are shuffled.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
        both = stars.union(stars.select(F.col("root"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.col("node"), F.min("root")).alias("least"))
        larger = (stars.select(F.col("root").alias("node"), F.col("node").alias("other")).join(least, "node")
                  .select(F.col("other").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        stars = stored(smaller.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                       .union(least.select("node", "least")).distinct())
