"""Look-back window, order roll-up and lateness measures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiselens.config import PromiseConfig
from promiselens.operators.attribution import CUSTOMER_CHOICE
from promiselens.sources.schemas import LINE_ID, ORDER_KEY
from promiselens.sources.tables import lit_date


def rolling_window(lines: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Lines promised on or after ``date(as_of)`` minus the window's months; no upper bound."""
    return lines.where(F.col("promised_date") >= lit_date(cfg.window_start))


def order_uid() -> Column:
    """'store-order_no-yyyy-MM-dd', null when any part is null."""
    return F.concat(
        F.col("store"), F.lit("-"), F.col("order_no").cast("string"), F.lit("-"),
        F.date_format(F.col("order_date"), "yyyy-MM-dd"),
    )


def late_orders(labelled: DataFrame) -> DataFrame:
    """Orders with a late line, no cancelled line and no customer-choice line.

    Lines with a null key part group together.  Partial aggregation runs
    before the shuffle, so a very large order reaches its reducer as a few
    pre-aggregated rows.
    """
    is_choice = F.col("responsibility") == F.lit(CUSTOMER_CHOICE)
    agg = labelled.groupBy(*ORDER_KEY).agg(
        F.max(F.when(is_choice, 1).otherwise(0)).alias("_choice"),
        F.max(F.when(F.col("late") == 1, 1).otherwise(0)).alias("_late"),
        F.max(F.when(F.col("cancelled") == 1, 1).otherwise(0)).alias("_cancelled"),
    )
    return agg.where(
        (F.col("_choice") == 0) & (F.col("_late") == 1) & (F.col("_cancelled") == 0)
    ).select(order_uid().alias("order_uid"), *ORDER_KEY)


def kpi_columns() -> dict[str, Column]:
    """Lateness measures excluding customer choice, overall and one to five days late.

    Every measure returns the line's ``late_active`` value when its own test
    holds, else 0.
    """
    not_choice = F.col("responsibility") != F.lit(CUSTOMER_CHOICE)
    active = F.col("late_active")
    out = {"late_kpi": F.when((active > 0) & not_choice, active).otherwise(0).cast("bigint")}
    for n in range(1, 6):
        test = (F.col(f"late_active_d{n}") > 0) & not_choice
        out[f"late_kpi_d{n}"] = F.when(test, active).otherwise(0).cast("bigint")
    return out


def lateness_kpis(labelled: DataFrame) -> DataFrame:
    return labelled.select(*LINE_ID, "responsibility", *[c.alias(n) for n, c in kpi_columns().items()])


def tag_late_orders(labelled: DataFrame, late: DataFrame | None = None) -> DataFrame:
    """Every labelled line with its order id, and a copy of it when the order is late.

    The late orders are joined back on the order key; a null part never
    matches.  The late orders carry no null key part, so the join can use
    null-safe equality without changing any match; that gives the small side
    its own shuffle, which lets adaptive execution split the partition of a
    very large order across tasks.
    """
    late = late_orders(labelled) if late is None else late
    tags = late.where(
        F.col("store").isNotNull() & F.col("order_no").isNotNull() & F.col("order_date").isNotNull()
    ).select(*[F.col(k).alias(f"t_{k}") for k in ORDER_KEY], F.lit(True).alias("_late_order"))
    cond = None
    for k in ORDER_KEY:
        c = labelled[k].eqNullSafe(tags[f"t_{k}"])
        cond = c if cond is None else cond & c
    uid = order_uid()
    return labelled.join(tags, cond, "left").drop(*[f"t_{k}" for k in ORDER_KEY]).withColumns({
        "order_uid": uid,
        "late_order_uid": F.when(F.col("_late_order"), uid),
    }).drop("_late_order")


def tag_columns(tagged: DataFrame) -> DataFrame:
    return tagged.select(*LINE_ID, "order_uid", "late_order_uid")


def same_order(prefix: str) -> Column:
    """Whether the order key equals its columns with ``prefix``, nulls alike."""
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in ORDER_KEY])


def latest_deliveries(restated: DataFrame) -> DataFrame:
    """The restated lines of each order's delivery with the highest ``load_no``."""
    latest = restated.groupBy(*[F.col(k).alias(f"l_{k}") for k in ORDER_KEY]).agg(F.max("load_no").alias("l_load_no"))
    return restated.join(latest, same_order("l_") & (F.col("load_no") == F.col("l_load_no")), "left_semi")


def current_lines(lines: DataFrame, restated: DataFrame) -> DataFrame:
    """Staged lines with restated orders replaced by their delivery of the highest ``load_no``.

    A delivery holds its orders complete, so lines that it leaves out vanish.
    """
    orders = restated.select(*[F.col(k).alias(f"l_{k}") for k in ORDER_KEY]).distinct()
    return lines.join(orders, same_order("l_"), "left_anti").unionByName(latest_deliveries(restated).drop("load_no"))


def late_by_order(fact_rows: DataFrame) -> DataFrame:
    """Per order, promised month and responsibility: its late lines, and 1 as ``late_orders`` if the order has an id."""
    return fact_rows.where(F.col("late_kpi") > 0).groupBy(
        *ORDER_KEY, F.trunc("promised_date", "month").alias("month"), "responsibility").agg(
        F.count(F.lit(1)).alias("late_lines"), F.max(F.col("order_uid").isNotNull().cast("long")).alias("late_orders"))


def restatement_bookings(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """What each delivery changes in the late lines and orders per month and responsibility.

    ``versions`` holds ``late_by_order`` of every delivery with its ``load_no``, 0 for
    the lines staged first, and ``orders`` each delivery's orders.  An order's
    counts are added by the delivery that brings them and taken back by the next
    one that holds the order.  Orders have ids of their own, so their numbers add up.
    """
    following = Window.partitionBy(*ORDER_KEY).orderBy("load_no")
    ends = orders.select("load_no", *ORDER_KEY).distinct().withColumn("ends", F.lead("load_no").over(following)).where(
        F.col("ends").isNotNull()).select("ends", F.col("load_no").alias("e_load_no"), *[F.col(k).alias(f"e_{k}") for k in ORDER_KEY])
    counts = ["late_lines", "late_orders"]
    gone = versions.join(ends, same_order("e_") & (F.col("load_no") == F.col("e_load_no"))).select(
        F.col("ends").alias("load_no"), "month", "responsibility", *[(-F.col(c)).alias(c) for c in counts])
    return versions.select(*gone.columns).unionByName(gone).groupBy("load_no", "month", "responsibility").agg(
        *[F.sum(c).alias(c) for c in counts]).where((F.col("late_lines") != 0) | (F.col("late_orders") != 0))
