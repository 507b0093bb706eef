"""Reports over the promise fact and its intermediate results.

Each report is a grouped aggregation that Spark runs with partial
(map-side) aggregation, so a dominant key (one store, one carrier, one very
large order) reaches its reducer as a handful of pre-aggregated rows.  Shares
divide by totals computed on the already aggregated rows, never by a second
pass over the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiselens.config import PO_RESERVATION
from promiselens.functions.parsing import integer_text
from promiselens.operators.supply import flag
from promiselens.sources.schemas import LINE_COLUMNS, LINE_ID, ORDER_KEY, ROW_KEY


def month_of(c: str) -> Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(c), "month")


def week_of(c: str) -> Column:
    """The Monday on or before a date column."""
    return F.trunc(F.col(c), "week")


def late() -> Column:
    return F.col("late_kpi") > 0


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def top_n(counts: DataFrame, key: str, value: str, n: int = 20) -> DataFrame:
    """The ``n`` largest counts, ties broken by the smaller key, ranked 1 to ``n``.

    The ordered limit runs per partition first, so only ``n`` rows per
    partition reach the final ranking.
    """
    top = counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(key, value, F.row_number().over(w).cast("bigint").alias("rank"))


# ---------------------------------------------------------------- supplier and article rankings

def supplier_reservation_lag_stats(labelled: DataFrame) -> DataFrame:
    """Per supplier: future-stock lines in the window, their mean and longest wait, coded share."""
    po = labelled.where(
        (F.col("reservation_type") == F.lit(PO_RESERVATION)) & F.col("reservation_lag").isNotNull()
    )
    agg = po.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("po_lines"),
        F.avg("reservation_lag").alias("mean_lag"),
        F.max("reservation_lag").alias("max_lag"),
        F.sum(flag(F.col("po_delay_cause") >= 1)).alias("coded_lines"),
    )
    return agg.select("supplier", "po_lines", "mean_lag", "max_lag", "coded_lines",
                      ratio(F.col("coded_lines"), F.col("po_lines")).alias("coded_share"))


def top_late_suppliers(fact_rows: DataFrame, n: int = 20) -> DataFrame:
    """The suppliers with the most late lines blamed on supply."""
    counts = (
        fact_rows.where(late() & F.col("responsibility").startswith("SUPPLY_")
                        & F.col("supplier").isNotNull())
        .groupBy("supplier").agg(F.count(F.lit(1)).alias("late_lines"))
    )
    return top_n(counts, "supplier", "late_lines", n)


def top_late_articles(fact: DataFrame, n: int = 20) -> DataFrame:
    """The articles with the most late lines, customer choice excluded by the measure."""
    counts = (
        fact.where(late() & F.col("article").isNotNull())
        .groupBy("article").agg(F.count(F.lit(1)).alias("late_lines"))
    )
    return top_n(counts, "article", "late_lines", n)


# ---------------------------------------------------------------- carriers, warehouses, channels

def carrier_lateness(fact_rows: DataFrame) -> DataFrame:
    """Per carrier text: lines, shipped lines, late lines and those blamed on transport."""
    return fact_rows.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("shipped_at").alias("shipped_lines"),
        F.sum(flag(late())).alias("late_lines"),
        F.sum(flag(late() & F.col("responsibility").startswith("TPT_"))).alias("transport_late_lines"),
    )


def warehouse_lateness_by_month(fact_rows: DataFrame) -> DataFrame:
    """Per warehouse and promised month: lines, late lines, late lines blamed on the warehouse."""
    return fact_rows.groupBy("warehouse", month_of("promised_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(flag(late())).alias("late_lines"),
        F.sum(flag(late() & F.col("responsibility").startswith("WH_"))).alias("warehouse_late_lines"),
    )


def payment_hold_rate_by_channel(held: DataFrame) -> DataFrame:
    """Per channel: lines in the window, lines held for payment, and their share.

    ``held`` is the payment-hold output over the windowed lines; lines
    without a validation time count in ``lines`` only.
    """
    agg = held.groupBy("channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(flag(F.col("payment_hold") == 1)).alias("held_lines"),
    )
    return agg.withColumn("hold_rate", ratio(F.col("held_lines"), F.col("lines")))


# ---------------------------------------------------------------- orders

def order_lateness_summary(fact_rows: DataFrame) -> DataFrame:
    """Per order: lines, late, cancelled and customer-choice lines, codes, late-order flag."""
    return fact_rows.groupBy(*ORDER_KEY).agg(
        F.max("order_uid").alias("order_uid"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(flag(F.col("late") == 1)).alias("late_lines"),
        F.sum(flag(F.col("cancelled") == 1)).alias("cancelled_lines"),
        F.sum(flag(F.col("responsibility") == F.lit("TPT_CUSTOMER_CHOICE"))).alias("choice_lines"),
        F.count_distinct("responsibility").alias("codes"),
        F.max(flag(F.col("late_order_uid").isNotNull())).alias("is_late_order"),
    )


def collateral_impact_by_order(labelled: DataFrame) -> DataFrame:
    """Orders in the window where a sibling's supply or systems problem held up lines."""
    agg = labelled.groupBy(*ORDER_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(flag(F.col("collateral_stockout") == 1)).alias("stockout_lines"),
        F.sum(flag(F.col("collateral_it") == 1)).alias("it_lines"),
    )
    return agg.where((F.col("stockout_lines") > 0) | (F.col("it_lines") > 0))


def late_order_rate_by_month(fact: DataFrame) -> DataFrame:
    """Per order month: distinct orders, distinct late orders and their rate."""
    agg = fact.where(F.col("order_date").isNotNull()).groupBy(month_of("order_date").alias("month")).agg(
        F.count_distinct("order_uid").alias("orders"),
        F.count_distinct("late_order_uid").alias("late_orders"),
    )
    return agg.withColumn("late_order_rate", ratio(F.col("late_orders"), F.col("orders")))


# ---------------------------------------------------------------- mixes and rates over time

def responsibility_mix_by_month(fact: DataFrame) -> DataFrame:
    """Per promised month and code: lines, late lines, and the code's share of the month."""
    agg = fact.groupBy(month_of("promised_date").alias("month"), "responsibility").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(flag(late())).alias("late_lines"),
    )
    month_total = F.sum("lines").over(Window.partitionBy("month"))
    return agg.withColumn("share", ratio(F.col("lines"), month_total))


def late_rate_by_store_week(fact_rows: DataFrame) -> DataFrame:
    """Per store and promised week: lines, late lines and their rate."""
    agg = fact_rows.groupBy("store", week_of("promised_date").alias("week")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(flag(F.col("late_active") == 1)).alias("late_lines"),
    )
    return agg.withColumn("late_rate", ratio(F.col("late_lines"), F.col("lines")))


# Responsibility families by code prefix.
FAMILY_PREFIXES = [("SALES_", "SALES"), ("IT_", "IT"), ("SUPPLY_", "SUPPLY"), ("WH_", "WAREHOUSE"),
                   ("TPT_", "TRANSPORT")]


def family() -> Column:
    expr = None
    for prefix, name in FAMILY_PREFIXES:
        cond = F.col("responsibility").startswith(prefix)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("OTHER"))


def cause_family_share_by_week(fact: DataFrame) -> DataFrame:
    """Per promised week: how late lines split across the five responsible families."""
    agg = fact.where(late()).groupBy(week_of("promised_date").alias("week"), family().alias("family")).agg(
        F.count(F.lit(1)).alias("late_lines")
    )
    week_total = F.sum("late_lines").over(Window.partitionBy("week"))
    return agg.withColumn("share", ratio(F.col("late_lines"), week_total))


def late_summary(fact: DataFrame) -> DataFrame:
    """Late lines, orders and containers by promised month, store and responsible family, with all subtotals.

    A subtotal has null in the columns it sums over and 1 in their ``_total``
    columns, which tells it from the group of a null store.
    """
    groups = ["month", "store", "family"]
    rows = fact.where(late()).select(month_of("promised_date").alias("month"), "store", family().alias("family"), "order_uid", "container_uid")
    return rows.cube(*groups).agg(
        *[F.grouping(g).cast("long").alias(f"{g}_total") for g in groups], F.count(F.lit(1)).alias("late_lines"),
        F.count_distinct("order_uid").alias("late_orders"), F.count_distinct("container_uid").alias("late_containers"))


def responsibility_alerts(fact: DataFrame, weeks: int = 8, width: int = 3) -> DataFrame:
    """Weeks in which a responsibility code had far more late lines than in the ``weeks`` before.

    That is, more than their mean plus ``width`` times their standard deviation.
    Weeks without late lines count as 0.  Sums of whole numbers are compared, so
    rounding can't turn equality into an alert.
    """
    counts = fact.where(late()).groupBy("responsibility", week_of("promised_date").alias("week")).agg(F.count(F.lit(1)).alias("late_lines"))
    codes = counts.groupBy("responsibility").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    all_codes = Window.partitionBy(F.lit(0))
    weeks_of_all = F.sequence(F.min("first").over(all_codes), F.max("last").over(all_codes), F.expr("INTERVAL 7 DAYS"))
    every = codes.select("responsibility", weeks_of_all.alias("weeks")).select(
        "responsibility", F.posexplode("weeks").alias("number", "week"), F.lit(0).cast("long").alias("late_lines"))
    filled = every.unionByName(counts.withColumn("number", F.lit(None).cast("int"))).groupBy("responsibility", "week").agg(
        F.sum("late_lines").alias("late_lines"), F.max("number").alias("number"))
    baseline = Window.partitionBy("responsibility").orderBy("week").rowsBetween(-weeks, -1)
    n = F.col("late_lines")
    judged = filled.withColumns({"_sum": F.sum(n).over(baseline), "_squares": F.sum(n * n).over(baseline)})
    over, spread = weeks * n - F.col("_sum"), weeks * F.col("_squares") - F.col("_sum") * F.col("_sum")
    return judged.where((F.col("number") >= weeks) & (over > 0) & (over * over > width * width * spread)).select(
        "responsibility", "week", "late_lines", (F.col("_sum") / weeks).alias("baseline_mean"), (F.sqrt(spread) / weeks).alias("baseline_sd"))


def kpi_day_buckets_by_store(fact: DataFrame) -> DataFrame:
    """Per store: lines and the sums of the six lateness measures."""
    sums = [F.sum("late_kpi").alias("late")] + [
        F.sum(f"late_kpi_d{n}").alias(f"late_d{n}") for n in range(1, 6)
    ]
    return fact.groupBy("store").agg(F.count(F.lit(1)).alias("lines"), *sums)


def promise_horizon_by_store(horizons: DataFrame) -> DataFrame:
    """Per store and order month: lines and the mean and longest promised horizon in business days."""
    return (
        horizons.where(F.col("order_date").isNotNull() & F.col("promised_date").isNotNull())
        .groupBy("store", month_of("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("business_days").alias("mean_business_days"),
            F.max("business_days").alias("max_business_days"),
        )
    )


# ---------------------------------------------------------------- audits of the load

def late_counts(fact: DataFrame) -> DataFrame:
    """Distinct late orders and late containers (measure above 0); one row, 0 when none."""
    lt = fact.where(late())
    return lt.agg(
        F.count_distinct("order_uid").alias("late_orders"),
        F.count_distinct("container_uid").alias("late_containers"),
    )


def order_drilldown(fact: DataFrame, order_uids: list[str] | None = None) -> DataFrame:
    """Fact rows of the chosen orders with their late order and late container ids.

    ``order_uids`` are matched exactly.  Without a list, every order counted
    late is audited; its ids are found with a semi-join, not collected.
    """
    lt = late()
    rows = fact
    if order_uids is None:
        late_ids = fact.where(F.col("late_order_uid").isNotNull()).select(
            F.col("late_order_uid").alias("_uid")).distinct()
        rows = fact.join(late_ids, fact.order_uid == late_ids._uid, "left_semi")
    else:
        rows = fact.where(F.col("order_uid").isin(list(order_uids)))
    return rows.withColumns({
        "late_order_id": F.when(lt, F.col("order_uid")),
        "late_container_id": F.when(lt, F.col("container_uid")),
    })


def duplicate_staging_rows(lines: DataFrame) -> DataFrame:
    """Staged rows loaded more than once, identical in every column."""
    groups = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(*LINE_ID, "copies")


DUPLICATE_STAGING_ROWS_SQL = """
SELECT store, order_no, order_date, line_no, article, container_uid, copies
FROM (SELECT *, count(*) AS copies FROM promise_lines GROUP BY ALL)
WHERE copies > 1
"""


def fact_row_multiplication(fact: DataFrame) -> DataFrame:
    """Row keys the fact repeats, with their distinct lags and codes."""
    keyed = fact
    for k in ROW_KEY:
        keyed = keyed.where(F.col(k).isNotNull())
    groups = keyed.groupBy(*ROW_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("reservation_lag").alias("lags"),
        F.count_distinct("po_delay_cause").alias("codes"),
    )
    return groups.where(F.col("rows") > 1)


def cadence_coverage_gaps(lines: DataFrame, cadence: DataFrame, flow: str = "CC") -> DataFrame:
    """Store and supplier pairs of late lines with no customer-order delivery schedule."""
    sched = cadence.where(F.col("flow") == F.lit(flow)).select(
        F.col("store_no").alias("k_store_no"), F.col("supplier").alias("k_supplier"))
    late_lines = lines.where(
        (F.col("late_active") == 1) & F.col("store").isNotNull() & F.col("supplier").isNotNull()
    ).select("store", "supplier")
    gaps = late_lines.join(
        sched,
        (sched.k_store_no == integer_text(late_lines.store)) & (sched.k_supplier == late_lines.supplier),
        "left_anti",
    )
    return gaps.groupBy("store", "supplier").agg(F.count(F.lit(1)).alias("late_lines"))


CADENCE_COVERAGE_GAPS_SQL = """
SELECT store, supplier, count(*) AS late_lines
FROM promise_lines l
WHERE late_active = 1 AND store IS NOT NULL AND supplier IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM supplier_cadence c
                  WHERE c.flow = 'CC' AND c.supplier = l.supplier
                    AND c.store_no = (CASE WHEN regexp_full_match(l.store, '[+-]?[0-9]+')
                                           THEN TRY_CAST(l.store AS BIGINT) END))
GROUP BY store, supplier
"""


def unmatched_reservations(lines: DataFrame, first_res: DataFrame, web_store: str = "380") -> DataFrame:
    """Web-store lines with no first reservation, whose wait therefore runs to today."""
    res = first_res.select(
        F.lpad(F.col("store_no").cast("string"), 3, "0").alias("r_store"),
        F.col("order_no").alias("r_order_no"), F.col("line_no").alias("r_line_no"),
        F.col("article").alias("r_article"),
    )
    web = lines.where(F.col("store") == F.lit(web_store)).select(
        "store", "order_no", "order_date", "line_no", "article")
    missing = web.join(
        res,
        (web.store == res.r_store) & (web.order_no == res.r_order_no)
        & (web.line_no == res.r_line_no) & (web.article == res.r_article),
        "left_anti",
    )
    return missing.groupBy("order_no", "order_date", "line_no", "article").agg(
        F.count(F.lit(1)).alias("rows"))


def first_reservation_ties(first_res: DataFrame) -> DataFrame:
    """Web-store lines that kept more than one first reservation."""
    groups = first_res.groupBy("store_no", "order_no", "line_no", "article").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("reservation_id").alias("reservations"),
        F.count_distinct("created_at").alias("creation_times"),
    )
    return groups.where(F.col("rows") > 1)


def responsibility_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines of both runs whose distinct responsibility codes differ, with the codes of each run.

    Lines are compared exactly, nulls alike; how often their rows repeat does not matter.
    """
    cols = [*LINE_ID, "responsibility"]
    rows = before.select(*cols, F.lit(False).alias("_after")).unionByName(
        after.select(*cols, F.lit(True).alias("_after")))
    codes = {name: F.sort_array(F.collect_set(F.when(side, F.col("responsibility"))))
             for name, side in (("before_codes", ~F.col("_after")), ("after_codes", F.col("_after")))}
    lines = rows.groupBy(*LINE_ID).agg(
        *[c.alias(name) for name, c in codes.items()],
        (F.max("_after") & ~F.min("_after")).alias("_both"))
    return lines.where(F.col("_both") & (F.col("before_codes") != F.col("after_codes"))).drop("_both")
