"""Collateral delay: lines held up by another line of the same order.

A late line reserved on future stock (the *culprit*) can hold up the other
lines of its order that leave from the same warehouse with the same dispatch
day (the *victims*).  A victim is flagged when its culprit had a supply
problem (``collateral_stockout``) or a systems problem (``collateral_it``).

The pairs themselves are only materialised by :func:`sibling_pairs`.  The
flags need only know whether a qualifying culprit with another line number
exists in the victim's group, so culprits are first reduced to one row per
(order, warehouse, dispatch day) holding the smallest and largest culprit
line numbers of each kind.  The victim test is then an equi-join against
that reduced table: its cost grows with the number of lines, not with the
square of an order's size, and partial aggregation keeps a very large order
from reaching one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promiselens.config import PARTNER_WAREHOUSE, PO_RESERVATION, PromiseConfig, as_of_literal
from promiselens.functions.parsing import date_at_clock
from promiselens.functions.timeparts import hour_index
from promiselens.operators.supply import supply_signal_columns

GROUP = ["store", "order_no", "order_date", "warehouse", "dispatch_date"]
VICTIM_KEY = ["store", "order_no", "order_date", "article", "container_no"]


def is_po() -> Column:
    return F.col("reservation_type") == F.lit(PO_RESERVATION)


def _culprits(lines: DataFrame) -> DataFrame:
    """Late future-stock lines that can hold up siblings (non-null keys only)."""
    return lines.where(
        is_po() & (F.col("late_active") == 1) & F.col("line_no").isNotNull()
        & F.col("store").isNotNull() & F.col("order_no").isNotNull()
        & F.col("order_date").isNotNull() & F.col("warehouse").isNotNull()
    )


def _victims(lines: DataFrame) -> DataFrame:
    """Lines late at dispatch that are not on future stock and can be held up."""
    return lines.where(
        (F.col("dispatch_late") == 1) & F.col("reservation_type").isNotNull() & ~is_po()
        & F.col("line_no").isNotNull() & F.col("store").isNotNull()
        & F.col("order_no").isNotNull() & F.col("order_date").isNotNull()
        & F.col("warehouse").isNotNull()
    )


def sibling_pairs(lines: DataFrame) -> DataFrame:
    """Each late future-stock line paired with the lines of its order it may have held up.

    Pairs share the order, the warehouse and the dispatch day (both null
    counts as equal), differ in reservation type and line number, and the
    victim was late at dispatch.  Distinct pairs of identifying columns.
    """
    c = _culprits(lines).select(
        *[F.col(k).alias(f"c_{k}") for k in GROUP], F.col("reservation_type").alias("c_type"),
        F.col("line_no").alias("culprit_line_no"), F.col("article").alias("culprit_article"),
        F.col("container_no").alias("culprit_container_no"),
        F.col("container_uid").alias("culprit_container_uid"),
    ).distinct()
    v = _victims(lines).select(
        *GROUP, F.col("reservation_type").alias("v_type"),
        F.col("line_no").alias("victim_line_no"), F.col("article").alias("victim_article"),
        F.col("container_no").alias("victim_container_no"),
        F.col("container_uid").alias("victim_container_uid"),
    ).distinct()
    cond = (
        (c.c_store == v.store) & (c.c_order_no == v.order_no) & (c.c_order_date == v.order_date)
        & (c.c_warehouse == v.warehouse) & c.c_dispatch_date.eqNullSafe(v.dispatch_date)
        & (c.c_type != v.v_type) & (c.culprit_line_no != v.victim_line_no)
    )
    return c.join(v, cond, "inner").select(
        "store", "order_no", "order_date", "culprit_line_no", "culprit_article",
        "culprit_container_no", "culprit_container_uid", "victim_line_no", "victim_article",
        "victim_container_no", "victim_container_uid",
    ).distinct()


def _supply_culprit(cfg: PromiseConfig, coded: Column) -> Column:
    """A culprit with a supply problem: partner warehouse, coded wait, plan or receipt issue."""
    sig = supply_signal_columns(cfg)
    return (
        (F.col("warehouse_category") == F.lit(PARTNER_WAREHOUSE))
        | coded
        | (sig["plan"] >= F.col("promised_date"))
        | (sig["recv"] > sig["plan"])
        | (sig["blocked_overrun"] == 1)
        | (F.col("dispatch_late") == 1)
    )


def _systems_flag() -> Column:
    return (
        (F.col("promise_date_error") == 1) | (F.col("stuck_sourced") == 1)
        | (F.col("back_ordered") == 1) | (F.col("stock_supply_issue") == 1)
    )


def _hours(cfg: PromiseConfig) -> tuple[Column, Column]:
    """Hour indexes of the order time and of the allocation (now when missing)."""
    ordered = hour_index(date_at_clock("order_date", "order_time"))
    alloc = hour_index(F.coalesce(F.col("allocated_at"), as_of_literal(cfg)))
    return ordered, alloc


def _coded_articles(po_rows: DataFrame) -> DataFrame:
    """Article keys with a coded reservation wait on any of their containers."""
    return (
        po_rows.where(F.col("po_delay_cause") >= 1)
        .select("store", "order_no", "order_date", "article")
        .distinct()
        .withColumn("_coded", F.lit(True))
    )


def victim_keys(lines: DataFrame, po_rows: DataFrame | None, cfg: PromiseConfig) -> DataFrame:
    """Parcels (order, article, container number) held up by a sibling, per kind of problem.

    One row per distinct parcel key with ``stockout_victim`` and ``it_victim``
    booleans; the container number is compared null-safely afterwards.
    Without ``po_rows`` the supply test ignores coded reservation waits, which
    only the systems flag can afford.
    """
    ordered, alloc = _hours(cfg)
    culprits = _culprits(lines)
    if po_rows is None:
        culprits = culprits.withColumn("_coded", F.lit(False))
    else:
        culprits = culprits.join(
            _coded_articles(po_rows), ["store", "order_no", "order_date", "article"], "left"
        )
    stock = _supply_culprit(cfg, F.coalesce(F.col("_coded"), F.lit(False)))
    strong = _systems_flag()
    timed = alloc > ordered
    line = F.col("line_no")
    groups = culprits.groupBy(*GROUP).agg(
        F.min(F.when(stock, line)).alias("stock_min"),
        F.max(F.when(stock, line)).alias("stock_max"),
        F.min(F.when(strong, line)).alias("strong_min"),
        F.max(F.when(strong, line)).alias("strong_max"),
        F.min(F.when(strong | timed, line)).alias("any_min"),
        F.max(F.when(strong | timed, line)).alias("any_max"),
    )
    v_ordered, v_alloc = _hours(cfg)
    victims = _victims(lines).select(
        *GROUP, "line_no", "article", "container_no",
        F.coalesce(v_alloc == v_ordered, F.lit(False)).alias("_same_hour"),
    )
    g = groups.select(*[F.col(k).alias(f"g_{k}") for k in GROUP],
                      "stock_min", "stock_max", "strong_min", "strong_max", "any_min", "any_max")
    joined = victims.join(
        g,
        (victims.store == g.g_store) & (victims.order_no == g.g_order_no)
        & (victims.order_date == g.g_order_date) & (victims.warehouse == g.g_warehouse)
        & victims.dispatch_date.eqNullSafe(g.g_dispatch_date),
        "inner",
    )

    def other_line(lo: str, hi: str) -> Column:
        return (F.col(lo) != F.col("line_no")) | (F.col(hi) != F.col("line_no"))

    stockout = F.coalesce(other_line("stock_min", "stock_max"), F.lit(False))
    it = F.coalesce(other_line("strong_min", "strong_max"), F.lit(False)) | (
        F.col("_same_hour") & F.coalesce(other_line("any_min", "any_max"), F.lit(False))
    )
    return (
        joined.select(*VICTIM_KEY, stockout.alias("stockout_victim"), it.alias("it_victim"))
        .where(F.col("stockout_victim") | F.col("it_victim"))
        .groupBy(*VICTIM_KEY)
        .agg(F.max("stockout_victim").alias("stockout_victim"), F.max("it_victim").alias("it_victim"))
    )


def line_flags(lines: DataFrame, victims: DataFrame, columns: list[str]) -> DataFrame:
    """Every line with its two collateral flags (1 when its parcel holds a victim, else 0)."""
    v = victims.select(*[F.col(k).alias(f"v_{k}") for k in VICTIM_KEY],
                       "stockout_victim", "it_victim")
    base = lines.select(*columns)
    joined = base.join(
        v,
        (base.store == v.v_store) & (base.order_no == v.v_order_no)
        & (base.order_date == v.v_order_date) & (base.article == v.v_article)
        & base.container_no.eqNullSafe(v.v_container_no),
        "left",
    )
    return joined.select(
        *columns,
        F.when(F.col("stockout_victim"), 1).otherwise(0).cast("bigint").alias("collateral_stockout"),
        F.when(F.col("it_victim"), 1).otherwise(0).cast("bigint").alias("collateral_it"),
    )


def collateral_stockout(lines: DataFrame, po_rows: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Distinct (line key, reservation type, flag) where the flag marks a supply-collateral victim."""
    cols = ["store", "order_no", "order_date", "reservation_type", "article", "container_no",
            "container_uid"]
    victims = victim_keys(lines, po_rows, cfg).where(F.col("stockout_victim"))
    flags = line_flags(lines, victims, cols)
    return flags.select(
        "store", "order_no", "order_date", "reservation_type", "article", "container_uid",
        "collateral_stockout",
    ).distinct()


def collateral_it(lines: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Distinct (line key, reservation type, parcel, flag) where the flag marks a systems-collateral victim."""
    cols = ["store", "order_no", "order_date", "reservation_type", "article", "container_no",
            "container_uid"]
    victims = victim_keys(lines, None, cfg).where(F.col("it_victim"))
    flags = line_flags(lines, victims, cols)
    return flags.select(
        "store", "order_no", "order_date", "reservation_type", "article", "container_no",
        "container_uid", "collateral_it",
    ).distinct()


def collateral_culprits(lines: DataFrame, po_rows: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Late future-stock lines that held up siblings, with how many lines each held up.

    Per distinct culprit (order, line number, article, warehouse, dispatch
    day): ``held_lines`` = distinct victim line numbers in its group other
    than its own, ``supply_problem`` and ``systems_problem`` as in the two
    collateral flags (the systems test here uses the culprit's own flags
    only).  Counted from per-group aggregates, so no pair of lines is ever
    materialised.
    """
    victims = _victims(lines).select(*GROUP, "line_no").distinct()
    per_group = victims.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_victim_lines"))
    same_line = victims.select(*[F.col(k).alias(f"s_{k}") for k in GROUP],
                               F.col("line_no").alias("s_line_no"), F.lit(1).alias("_own"))
    coded = _coded_articles(po_rows)
    culprits = _culprits(lines).join(coded, ["store", "order_no", "order_date", "article"], "left")
    supply = F.coalesce(_supply_culprit(cfg, F.coalesce(F.col("_coded"), F.lit(False))), F.lit(False))
    systems = F.coalesce(_systems_flag(), F.lit(False))
    c = culprits.groupBy(*GROUP, "line_no", "article").agg(
        F.max(supply).alias("supply_problem"), F.max(systems).alias("systems_problem"))
    g = per_group.select(*[F.col(k).alias(f"g_{k}") for k in GROUP], "_victim_lines")
    joined = c.join(
        g,
        (c.store == g.g_store) & (c.order_no == g.g_order_no) & (c.order_date == g.g_order_date)
        & (c.warehouse == g.g_warehouse) & c.dispatch_date.eqNullSafe(g.g_dispatch_date),
        "inner",
    )
    joined = joined.join(
        same_line,
        (joined.store == same_line.s_store) & (joined.order_no == same_line.s_order_no)
        & (joined.order_date == same_line.s_order_date) & (joined.warehouse == same_line.s_warehouse)
        & joined.dispatch_date.eqNullSafe(same_line.s_dispatch_date)
        & (joined.line_no == same_line.s_line_no),
        "left",
    )
    held = (F.col("_victim_lines") - F.coalesce(F.col("_own"), F.lit(0))).cast("bigint")
    return joined.select(
        "store", "order_no", "order_date", "warehouse", "dispatch_date",
        F.col("line_no").alias("culprit_line_no"), F.col("article").alias("culprit_article"),
        held.alias("held_lines"), "supply_problem", "systems_problem",
    ).where(F.col("held_lines") > 0)
