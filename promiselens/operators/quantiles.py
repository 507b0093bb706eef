"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, shares: dict[str, float], width: int) -> DataFrame:
    """Per group of ``keys`` (nulls alike) its quantiles, one column for each of ``shares``.

    ``value`` is a whole number, not null.  With the values numbered from 0 in
    ascending order, a quantile is the one at ``share * (count - 1)``,
    interpolated between its neighbours.

    Equal values are counted first.  The counts of steps of ``width`` then tell
    in which steps the neighbours lie, and only the values of those steps are
    put in order, so no task ever holds or sorts a whole group.
    """
    keys = list(keys)
    same = {k: f"_k{i}" for i, k in enumerate(keys)}
    counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_step", F.floor(F.col(value) / width))
    steps = counts.groupBy(*keys, "_step").agg(F.sum("_n").alias("_in"))
    group = Window.partitionBy(*keys)
    steps = steps.withColumns({
        "_before": F.sum("_in").over(group.orderBy("_step")) - F.col("_in"), "_all": F.sum("_in").over(group)})
    places = {name: F.lit(share) * (F.col("_all") - 1) for name, share in shares.items()}
    wanted = F.lit(False)
    for place in places.values():
        # the place and its upper neighbour
        wanted = wanted | ((F.floor(place) < F.col("_before") + F.col("_in")) & (F.ceil(place) >= F.col("_before")))
    steps = steps.where(wanted).select(*[F.col(k).alias(a) for k, a in same.items()], F.col("_step").alias("_s"), "_before", "_all")
    match = F.col("_step") == F.col("_s")
    for k, a in same.items():
        match = match & F.col(k).eqNullSafe(F.col(a))
    held = counts.join(steps, match).withColumn(
        "_end", F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_step").orderBy(value)))

    def at(place: Column) -> Column:
        return F.max(F.when((place >= F.col("_end") - F.col("_n")) & (place < F.col("_end")), F.col(value)))

    found = held.groupBy(*keys).agg(
        F.max("_all").alias("_all"),
        *[at(F.floor(p)).alias(f"_{name}_low") for name, p in places.items()],
        *[at(F.ceil(p)).alias(f"_{name}_high") for name, p in places.items()])
    return found.select(*keys, *[
        (F.col(f"_{name}_low") + (places[name] - F.floor(places[name])) * (F.col(f"_{name}_high") - F.col(f"_{name}_low"))).alias(name)
        for name in shares])
