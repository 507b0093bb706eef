"""Supply-side delay: how long a line waited for stock, judged against its supplier's rhythm."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiselens.config import PO_RESERVATION, PromiseConfig
from promiselens.functions.calendar import business_days
from promiselens.functions.parsing import integer_text
from promiselens.operators.calendar import with_calendar
from promiselens.sources.tables import lit_date

WEEKDAY_HOURS = ["hour_mon", "hour_tue", "hour_wed", "hour_thu", "hour_fri"]


def delivery_cadence(cadence: DataFrame, flow: str = "CC") -> DataFrame:
    """Customer-order schedule rows with the number of weekdays the supplier delivers.

    A weekday counts when its delivery hour is non-null and not 0.  The flow
    is matched exactly, so 'cc' or 'CC ' rows are not customer-order rows.
    """
    delivers = [F.when(F.col(h) != 0, 1).otherwise(0) for h in WEEKDAY_HOURS]
    total = delivers[0]
    for d in delivers[1:]:
        total = total + d
    return cadence.where(F.col("flow") == F.lit(flow)).select(
        "store_no", "supplier", *WEEKDAY_HOURS, total.cast("bigint").alias("weekly_deliveries"),
    )


def line_enrichment(lines: DataFrame, reservations: DataFrame, cadence: DataFrame,
                    columns: list[str] | None = None) -> DataFrame:
    """Attach first reservations to every line, and the delivery count to late lines only.

    Reservations match on the store (their number left-padded to three
    characters), order number, line number and article.  The schedule matches
    on store number and supplier, and only when the line is late and not
    cancelled; other lines keep their row with a null count.  Missing matches
    keep the line; several matches give one row per combination.
    """
    cols = columns or [
        "store", "order_no", "order_date", "line_no", "article", "supplier",
        "container_uid", "late_active",
    ]
    res = reservations.select(
        F.lpad(F.col("store_no").cast("string"), 3, "0").alias("r_store"),
        F.col("order_no").alias("r_order_no"),
        F.col("line_no").alias("r_line_no"),
        F.col("article").alias("r_article"),
        "reserved_at", "reservation_id",
    ).hint("merge")  # a stored table is many times larger in a broadcast than its files, and can't spill there
    cad = cadence.select(
        F.col("store_no").alias("k_store_no"),
        F.col("supplier").alias("k_supplier"),
        "weekly_deliveries",
    )
    base = lines.select(*cols)
    with_res = base.join(
        res,
        (base.store == res.r_store) & (base.order_no == res.r_order_no)
        & (base.line_no == res.r_line_no) & (base.article == res.r_article),
        "left",
    )
    with_cad = with_res.join(
        cad,
        (cad.k_store_no == integer_text(with_res.store)) & (cad.k_supplier == with_res.supplier)
        & (with_res.late_active == 1),
        "left",
    )
    return with_cad.select(*cols, "reserved_at", "reservation_id", "weekly_deliveries")


def reservation_lag_column(cfg: PromiseConfig) -> Column:
    """Business days from order date to first reservation, or to today when there is none.

    A reservation made in the early hour counts one day less, which can give -1.
    """
    reserved_day = F.to_date("reserved_at")
    until = F.coalesce(reserved_day, lit_date(cfg.as_of_date))
    early = F.hour("reserved_at") == F.lit(cfg.early_reservation_hour)
    return F.when(
        early, business_days("order_date", reserved_day) - 1
    ).otherwise(business_days("order_date", until)).cast("bigint")


def po_delay_code(cfg: PromiseConfig, lag: Column, weekly: Column) -> Column:
    """Code a reservation wait against the supplier's weekly deliveries.

    1: one delivery a week and a wait over the weekly limit; 2: several
    deliveries and a wait over the frequent limit; 3: no schedule attached and
    a wait over the unknown limit; 0 otherwise (also for 0 deliveries).
    """
    return (
        F.when((weekly == 1) & (lag > cfg.lag_limit_weekly), 1)
        .when((weekly > 1) & (lag > cfg.lag_limit_frequent), 2)
        .when(weekly.isNull() & (lag > cfg.lag_limit_unknown), 3)
        .otherwise(0)
        .cast("bigint")
    )


def reservation_lag(enriched: DataFrame, calendar: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Business days each enriched line waited for its first stock reservation."""
    return with_calendar(enriched, calendar).select(
        "store", "order_no", "order_date", "line_no", "article", "container_uid",
        "reserved_at", reservation_lag_column(cfg).alias("reservation_lag"),
    )


def po_delay_cause(enriched: DataFrame, calendar: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Distinct (row key, reservation lag, delay code) of every enriched line."""
    lagged = with_calendar(enriched, calendar).select(
        "store", "order_no", "order_date", "article", "container_uid", "weekly_deliveries",
        reservation_lag_column(cfg).alias("reservation_lag"),
    )
    return lagged.select(
        "store", "order_no", "order_date", "article", "container_uid", "reservation_lag",
        po_delay_code(cfg, F.col("reservation_lag"), F.col("weekly_deliveries")).alias("po_delay_cause"),
    ).distinct()


def receipt_date(cfg: PromiseConfig) -> Column:
    """Day the goods reached the warehouse, or the far-future default when unknown."""
    return F.coalesce(F.to_date("received_at"), lit_date(cfg.default_receipt_date))


def plan_date(cfg: PromiseConfig) -> Column:
    """Day the supplier planned to deliver, or the far-past default when unknown."""
    return F.coalesce(F.to_date("planned_receipt_at"), lit_date(cfg.default_plan_date))


def flag(predicate: Column) -> Column:
    """1 when ``predicate`` is true, else 0 (also when it is null)."""
    return F.when(predicate, 1).otherwise(0).cast("bigint")


def supply_signal_columns(cfg: PromiseConfig) -> dict[str, Column]:
    """Supplier-side signals of a staged line, each 1 or 0 (0 on null comparisons).

    ``blocked_overrun``: blocked stock whose block days, added to the receipt
    day, pass the plan day; written as a day-count comparison so no date is
    ever moved out of range.
    """
    recv, plan = receipt_date(cfg), plan_date(cfg)
    days = F.coalesce(F.col("blocked_days"), F.lit(0))
    overrun = F.col("block_code").isNotNull() & (days > F.datediff(plan, recv))
    return {
        "recv": recv,
        "plan": plan,
        "planned_after_promise": flag(plan >= F.col("promised_date")),
        "receipt_late": flag(recv > plan),
        "blocked_overrun": flag(overrun),
    }


def supply_delay_signals(lines: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Each staged line's plan-after-promise, late-receipt and blocked-overrun flags."""
    sig = supply_signal_columns(cfg)
    return lines.select(
        "store", "order_no", "order_date", "line_no", "article", "container_uid",
        *[c.alias(n) for n, c in sig.items()],
    )


def supplier_schedule_conflicts(cadence: DataFrame, flow: str = "CC") -> DataFrame:
    """Store and supplier pairs with several customer-order schedule rows.

    Each repeat attaches again to every late line of the pair and multiplies
    it in the load; differing rows also disagree on the weekly deliveries.
    One row per repeated pair: rows, distinct weekday-hour schedules, and the
    smallest and largest weekly delivery count among them.
    """
    sched = delivery_cadence(cadence, flow)
    agg = sched.groupBy("store_no", "supplier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*WEEKDAY_HOURS)).alias("schedules"),
        F.min("weekly_deliveries").alias("min_weekly_deliveries"),
        F.max("weekly_deliveries").alias("max_weekly_deliveries"),
    )
    return agg.where(F.col("rows") > 1)


def _delivery_days(holidays: DataFrame, span: DataFrame) -> DataFrame:
    """``weekdays``, ``day``, ``before`` and ``next``: a calendar for each of the 31 sets of delivery weekdays.

    ``before`` counts the delivery days up to and including ``day``, ``next`` is the
    first one after it.  ``span`` holds the ``first`` and ``last`` day that is looked
    up.  The calendar runs on for one week more than there are holidays, within
    which every weekday has at least one day that is none.
    """
    free = holidays.where(F.col("holiday").isNotNull()).select(F.col("holiday").alias("day"), F.lit(True).alias("free")).distinct()
    margin = free.agg((7 * (F.count(F.lit(1)) + 1)).cast("int")).scalar()
    days = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", F.date_add("last", margin))).alias("day"))
    every = days.join(free, "day", "left").select("*", F.explode(F.sequence(F.lit(1), F.lit(31))).alias("weekdays"))
    # Monday is bit 0; weekends have no bit
    delivers = F.col("free").isNull() & F.get(F.array(*[F.col("weekdays").bitwiseAND(1 << k) > 0 for k in range(5)], F.lit(False), F.lit(False)),
                                              F.weekday("day"))
    by_day = Window.partitionBy("weekdays").orderBy("day")
    return every.withColumn("delivers", delivers).select(
        "weekdays", "day", F.count_if("delivers").over(by_day).alias("before"),
        F.min(F.when(F.col("delivers"), F.col("day"))).over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("next"))


def next_supplier_delivery(lines: DataFrame, cadence: DataFrame, holidays: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Late future-stock lines with their supplier's first delivery day after the order, and the missed ones.

    A supplier delivers on the weekdays of its customer-order schedule for the
    line's store, except on holidays.  A delivery is missed when it falls after
    the order date and before the goods arrived, or before the run's day if they
    haven't.  Both are null without an order date or a schedule.

    Delivery days are numbered in a calendar, so each line needs two look-ups in
    it instead of a search through its days.
    """
    delivers = [F.when(F.col(h) != 0, 1 << k).otherwise(0) for k, h in enumerate(WEEKDAY_HOURS)]
    schedules = delivery_cadence(cadence, cfg.cadence_flow).groupBy(
        F.col("store_no").alias("s_store"), F.col("supplier").alias("s_supplier")).agg(
        F.bit_or(reduce(Column.bitwiseOR, delivers)).alias("weekdays"))
    wanted = lines.where((F.col("late_active") == 1) & (F.col("reservation_type") == F.lit(PO_RESERVATION))).select(
        "store", "order_no", "order_date", "line_no", "article", "supplier", "container_uid", "promised_date",
        F.date_sub(F.coalesce(F.to_date("received_at"), lit_date(cfg.as_of_date)), 1).alias("_last"))
    span = wanted.where(F.col("order_date").isNotNull()).agg(
        F.min(F.least("order_date", "_last")).alias("first"), F.max(F.greatest("order_date", "_last")).alias("last"))
    days = _delivery_days(holidays, span)
    start = days.select(F.col("weekdays").alias("w1"), F.col("day").alias("d1"), F.col("before").alias("n1"), F.col("next").alias("next_delivery"))
    end = days.select(F.col("weekdays").alias("w2"), F.col("day").alias("d2"), F.col("before").alias("n2"))
    found = (wanted.join(schedules, (integer_text("store") == F.col("s_store")) & (F.col("supplier") == F.col("s_supplier")), "left")
             .join(start, (F.col("weekdays") == F.col("w1")) & (F.col("order_date") == F.col("d1")), "left")
             .join(end, (F.col("w1") == F.col("w2")) & (F.col("_last") == F.col("d2")), "left"))
    return found.select(*[c for c in wanted.columns if c != "_last"], "next_delivery",
                        F.greatest(F.col("n2") - F.col("n1"), F.when(F.col("n1").isNotNull(), F.lit(0))).cast("long").alias("missed_deliveries"))
