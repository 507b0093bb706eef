"""Attribution: attach the computed causes to every line and give it one responsibility code.

The responsibility of a line is the code of the first true rule of an ordered
list; a null condition is not true.  The list is kept as data (pairs of
condition and code) folded into a single ``CASE`` expression, so the whole
attribution is one projection inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promiselens.config import (
    BLOCK_CAUSE_PROCUREMENT,
    BLOCK_CAUSE_SUPPLIER,
    BLOCK_CAUSE_WAREHOUSE,
    CARRIER_PENDING,
    PARTNER_WAREHOUSE,
    STORE_CHANNEL,
    PromiseConfig,
    as_of_literal,
)
from promiselens.functions.parsing import date_at_clock
from promiselens.functions.timeparts import hour_boundaries, minute_boundaries
from promiselens.operators.collateral import is_po
from promiselens.operators.supply import flag, supply_signal_columns
from promiselens.sources.schemas import LINE_COLUMNS, LINE_ID, ROW_KEY

Rule = tuple[Column, str]

ATTACHED_COLUMNS = ["lines_in_order", "reservation_lag", "po_delay_cause",
                    "collateral_stockout", "collateral_it"]

# Responsibility codes, one per label of the lateness report, in rule order.
CANCELLED = "CANCELLED"
ON_TIME = "ON_TIME"
CUSTOMER_CHOICE = "TPT_CUSTOMER_CHOICE"


def _is(c: str, value=1) -> Column:
    return F.col(c) == F.lit(value)


def first_match(rules: list[Rule], otherwise: Column | None = None) -> Column:
    """Code of the first rule whose condition is true; ``otherwise`` (default null) if none."""
    expr = None
    for cond, code in rules:
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if otherwise is not None:
        expr = expr.otherwise(otherwise)
    return expr


# ---------------------------------------------------------------- signals

def hold_minutes(cfg: PromiseConfig) -> Column:
    """Minute boundaries from order validation to first allocation (now when missing)."""
    alloc = F.coalesce(F.col("allocated_at"), as_of_literal(cfg))
    return minute_boundaries(F.col("validated_at"), alloc)


def with_payment_hold(lines: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Add ``hold_minutes`` and ``payment_hold`` (both null without a validation time)."""
    minutes = hold_minutes(cfg)
    return lines.withColumns({
        "hold_minutes": minutes,
        "payment_hold": F.when(minutes.isNotNull(), flag(minutes > cfg.payment_hold_minutes)),
    })


def payment_hold(lines: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Flag lines whose allocation came over an hour after validation: a payment hold."""
    return with_payment_hold(lines, cfg).select(
        *LINE_ID, "validated_at", "allocated_at", "hold_minutes", "payment_hold")


def warehouse_signal_columns(cfg: PromiseConfig) -> dict[str, Column]:
    """Warehouse-side signals of a staged line, each 1 or 0 (0 on null comparisons)."""
    cutoff_at = date_at_clock("cutoff_date", "cutoff_time")
    deadline = F.timestamp_add("MINUTE", F.lit(cfg.cutoff_grace_minutes), cutoff_at)
    shipped_after = F.col("shipped_at") > deadline
    picking = F.col("picking_started_at")
    picking_late = picking.isNotNull() & (
        (hour_boundaries(F.col("dispatch_created_at"), picking) > cfg.picking_start_hours)
        | (picking > cutoff_at)
    )
    blocked_days = F.col("blocked_days")
    blocked_exit = (F.col("outbound_late") == 1) & (
        ((F.col("block_cause") == F.lit(BLOCK_CAUSE_WAREHOUSE)) & (blocked_days > 0))
        | (F.col("block_cause").isNotNull() & (blocked_days > 1))
    )
    return {
        "cutoff_at": cutoff_at,
        "shipped_after_cutoff": flag(shipped_after),
        "picking_start_late": flag(picking_late),
        "blocked_at_exit": flag(blocked_exit),
    }


def warehouse_delay_signals(lines: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Each staged line's cutoff time and shipping, picking and blocked-stock flags."""
    sig = warehouse_signal_columns(cfg)
    return lines.select(*LINE_ID, *[c.alias(n) for n, c in sig.items()])


# ---------------------------------------------------------------- attaching causes

def has_row_key() -> Column:
    """Whether no part of the row key is null, as a line needs to have causes attached."""
    return reduce(Column.__and__, [F.col(k).isNotNull() for k in ROW_KEY])


def row_key_flags(flags: DataFrame, of_order: Sequence[str] = ()) -> DataFrame:
    """Each pair of collateral flags of every row key ``f_key``; one row per key unless its lines disagree.

    A flag is 0 or 1, so its smallest and largest value are all it has.  A row key
    with a null part has null flags, but keeps the columns ``of_order``.
    """
    names = ["collateral_stockout", "collateral_it"]
    known = {n: F.when(has_row_key(), F.col(n)) for n in names}
    found = flags.groupBy(F.struct(*ROW_KEY).alias("f_key")).agg(
        *[F.array(F.min(c), F.max(c)).alias(n) for n, c in known.items()], *[F.max(c).alias(c) for c in of_order])
    for n in names:
        found = found.withColumn(n, F.explode(F.array_distinct(n)))
    return found


def distinct_lines(lines: DataFrame) -> DataFrame:
    """The row ``key`` and the whole ``line`` of each staged line without exact copies, dealt to tasks and sorted by row key.

    Taking the first of equal lines makes Spark group by sorting, which the joins
    on the row key need anyway, and not in a hash table that would hold a task's
    lines once more.  As one value, a line is passed on without touching its columns.
    """
    whole = lines.select(F.struct(*ROW_KEY).alias("key"), F.struct(*LINE_COLUMNS).alias("line")).repartition("key")
    return whole.groupBy("key", F.col("line").alias("copies")).agg(F.first("line").alias("line")).select("key", "line")


def attach_causes(lines: DataFrame, po_rows: DataFrame, flags: DataFrame, of_order: Sequence[str] = ()) -> DataFrame:
    """Every staged line with its reservation lag, delay code and collateral flags.

    ``po_rows`` holds distinct (row key, lag, code) and ``flags`` (row key, both
    collateral flags) per line.  A row key with a null part, such as a null
    container id, gets nulls rather than 0.  A row key with several values gives
    one row per combination, and exact copies collapse.  ``of_order`` names further
    columns of ``flags``, equal for all lines of an order; every line gets them.

    Whole lines are shuffled once: copies are removed where the row key takes
    them, and both joins find them there.  A row key is one article in one parcel
    of an order, so even a very large order is spread over many tasks.  As one
    value, keys with null parts are equal too.
    """
    base = distinct_lines(lines)
    lags = po_rows.where(has_row_key()).select(F.struct(*ROW_KEY).alias("p_key"), "reservation_lag", "po_delay_cause")
    found = row_key_flags(flags, of_order)
    return base.join(lags, F.col("key") == F.col("p_key"), "left").join(found, F.col("key") == F.col("f_key"), "left").select(
        "line.*",
        F.col("line.order_line_count").alias("lines_in_order"),
        "reservation_lag", "po_delay_cause", "collateral_stockout", "collateral_it", *of_order,
    )


# ---------------------------------------------------------------- rules

def sales_it_rules(cfg: PromiseConfig) -> list[Rule]:
    """Rules 3 to 8: payment hold, promise-date errors, stock mismatch, systems collateral."""
    error = _is("promise_date_error")
    store_order = F.col("channel") == F.lit(STORE_CHANNEL)
    return [
        (hold_minutes(cfg) > cfg.payment_hold_minutes, "SALES_PAYMENT_HOLD"),
        (error & store_order & F.col("availability_code").isNotNull(), "IT_AVAILABILITY_CALL"),
        (error & store_order & F.col("availability_code").isNull(), "SALES_DATE_FORCED"),
        (error, "IT_PROMISE_CALC"),
        (_is("back_ordered"), "IT_STOCK_MISMATCH"),
        (_is("collateral_it"), "IT_COLLATERAL"),
    ]


def supply_rules(cfg: PromiseConfig) -> list[Rule]:
    """Rules 9 to 16: partner warehouse, late purchase order, plan and receipt, blocked stock."""
    po = is_po()
    sig = supply_signal_columns(cfg)
    recv_late = sig["recv"] > sig["plan"]
    overrun = sig["blocked_overrun"] == 1
    cause = F.col("block_cause")
    return [
        (po & (F.col("warehouse_category") == F.lit(PARTNER_WAREHOUSE)), "SUPPLY_OTHER_WAREHOUSE"),
        (po & (F.col("po_delay_cause") >= 1) & recv_late, "SUPPLY_PO_LATE"),
        (po & (sig["plan"] >= F.col("promised_date")), "SUPPLY_PLAN_AFTER_PROMISE"),
        (po & recv_late, "SUPPLY_RECEIPT_LATE"),
        (po & overrun & (cause == F.lit(BLOCK_CAUSE_PROCUREMENT)), "SUPPLY_BLOCKED_PROCUREMENT"),
        (po & overrun & (cause == F.lit(BLOCK_CAUSE_SUPPLIER)), "SUPPLY_BLOCKED_SUPPLIER"),
        (po & _is("dispatch_late"), "SUPPLY_DISPATCH_LATE"),
        (_is("collateral_stockout"), "SUPPLY_COLLATERAL"),
    ]


def warehouse_rules(cfg: PromiseConfig) -> list[Rule]:
    """Rules 17 to 22: cancelled dispatch, inbound, picking, blocked stock, outbound.

    The rule "undecided and shipped after cutoff" would follow rule 22 and can
    never be first, so it is left out.
    """
    sig = warehouse_signal_columns(cfg)
    shipped_after = sig["shipped_after_cutoff"] == 1
    return [
        (_is("dispatch_cancelled"), "WH_DISPATCH_CANCELLED"),
        (_is("inbound_late"), "WH_INBOUND_LATE"),
        (_is("picking_late"), "WH_PICKING_LATE"),
        (sig["blocked_at_exit"] == 1, "WH_STOCK_BLOCKED"),
        ((sig["picking_start_late"] == 1) & shipped_after, "WH_PICKING_NOT_STARTED"),
        (shipped_after, "WH_OUTBOUND_LATE"),
    ]


def transport_rules() -> list[Rule]:
    """Rules 24 to 34: shipping data, carrier handover, pickup, customer choice, damage."""
    return [
        (_is("shipping_data_missing"), "IT_SHIPPING_DATA_LOST"),
        (_is("flow_desync"), "TPT_FLOW_DESYNC"),
        (_is("handover_issue", 1), "TPT_HANDOVER_OVER_12H"),
        (_is("handover_issue", 2), "TPT_EDI_LATE"),
        (_is("handover_issue", 3), "TPT_EDI_ACK_MISSING"),
        (_is("not_loaded"), "TPT_SCANNED_NOT_LOADED"),
        (_is("pickup_late"), "TPT_PICKUP_LATE"),
        (_is("appointment_late"), "TPT_APPOINTMENT_LATE"),
        (_is("customer_choice"), CUSTOMER_CHOICE),
        (_is("damaged"), "TPT_DAMAGE_OR_LOSS"),
        ((F.col("carrier") == F.lit(CARRIER_PENDING)) & F.col("warehouse_shipped_at").isNull(),
         "WH_PICKING_NOT_STARTED"),
    ]


# Rule 35: a late line no other rule explains spent its delay in transit.
TRANSIT_LATE = "TPT_TRANSIT_LATE"


def responsibility_rules(cfg: PromiseConfig) -> list[Rule]:
    """The whole ordered rule list, rules 1 to 34; rule 35 is the fallback."""
    return (
        [(_is("cancelled"), CANCELLED), (_is("late", 0), ON_TIME)]
        + sales_it_rules(cfg) + supply_rules(cfg) + warehouse_rules(cfg) + transport_rules()
    )


def responsibility_column(cfg: PromiseConfig) -> Column:
    """The responsibility code of a line; never null."""
    return first_match(responsibility_rules(cfg), F.lit(TRANSIT_LATE))


def family_cause(attached: DataFrame, rules: list[Rule], name: str,
                 otherwise: Column | None = None) -> DataFrame:
    """Each attached line with the first matching code of one family of rules."""
    return attached.select(*LINE_ID, first_match(rules, otherwise).alias(name))


def sales_it_cause(attached: DataFrame, cfg: PromiseConfig) -> DataFrame:
    return family_cause(attached, sales_it_rules(cfg), "sales_it_cause")


def supply_cause(attached: DataFrame, cfg: PromiseConfig) -> DataFrame:
    return family_cause(attached, supply_rules(cfg), "supply_cause")


def warehouse_cause(attached: DataFrame, cfg: PromiseConfig) -> DataFrame:
    return family_cause(attached, warehouse_rules(cfg), "warehouse_cause")


def transport_cause(attached: DataFrame, cfg: PromiseConfig) -> DataFrame:
    return family_cause(attached, transport_rules(), "transport_cause", F.lit(TRANSIT_LATE))


def responsibility(attached: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Every attached line with exactly one responsibility code."""
    return attached.select(*LINE_ID, responsibility_column(cfg).alias("responsibility"))


def masked_causes(fact_rows: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Late lines and orders per responsibility and the cause that would follow if that one were solved.

    The causes of a line are the first matching one of sales and systems, of
    supply, of the warehouse and of transport, in this order.  ``next_cause`` is
    null when transport is the only one.
    """
    causes = F.array_compact(F.array(*[first_match(rules) for rules in (sales_it_rules(cfg), supply_rules(cfg), warehouse_rules(cfg))],
                                     first_match(transport_rules(), F.lit(TRANSIT_LATE))))
    blamed = fact_rows.where((F.col("late_kpi") > 0) & ~F.col("responsibility").isin(CANCELLED, ON_TIME))
    return blamed.groupBy("responsibility", F.get(causes, F.lit(1)).alias("next_cause")).agg(
        F.count(F.lit(1)).alias("late_lines"), F.count_distinct("order_uid").alias("late_orders"))
