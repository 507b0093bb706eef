"""Entry points: every job as a function of a Spark session and a data folder.

Each function reads the inputs it needs from ``data_dir`` (a folder of Parquet
tables named after the inputs, or a mapping from their names to those of catalog
tables) and returns a DataFrame.  Jobs that need an intermediate result
more than once store it as soon as they are called; the others run when the
caller acts on the result.

Reports on the promise fact read the stored fact table when ``table`` names
one (all rows that its readers see), and compute the fact rows from
``data_dir`` otherwise.  The run's clock and look-back window come from the arguments, else
from the session settings ``spark.promiselens.asOf`` and
``spark.promiselens.windowMonths``, else from the environment variables
``PROMISELENS_AS_OF`` and ``PROMISELENS_WINDOW_MONTHS``, else "now" and 24
months.  The clock is read once per call, so every time-dependent value of a
run uses the same instant.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promiselens.config import PromiseConfig, parse_as_of
from promiselens.operators import (
    approx,
    attribution,
    calendar,
    collateral,
    orders,
    quality,
    reports,
    reservations,
    snapshots,
    supply,
    waiting,
    whatif,
)
from promiselens.plans.promise import (
    PromisePlan,
    attached_view,
    labelled_view,
    responsibility_view,
)
from promiselens.session import checkpoint_dir
from promiselens.sources import fact_store
from promiselens.sources.files import delete_folder
from promiselens.sources.ledger import Ledger
from promiselens.sources.schemas import FACT_COLUMNS, FACT_VIEW_COLUMNS, LINE_COLUMNS, ORDER_KEY
from promiselens.sources.tables import Inputs, read_inputs, read_table, snapshot_scan

DEFAULT_WINDOW_MONTHS = 24


def run_config(spark: SparkSession, as_of=None, window_months=None) -> PromiseConfig:
    """Settings of one run, resolved once."""
    if as_of is None:
        as_of = spark.conf.get("spark.promiselens.asOf", None) or os.environ.get("PROMISELENS_AS_OF")
    if window_months is None:
        window_months = (spark.conf.get("spark.promiselens.windowMonths", None)
                         or os.environ.get("PROMISELENS_WINDOW_MONTHS") or DEFAULT_WINDOW_MONTHS)
    clock = parse_as_of(as_of) if as_of else dt.datetime.now().replace(microsecond=0)
    return PromiseConfig(as_of=clock, window_months=int(window_months))


def plan_for(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
             stored: bool = True) -> PromisePlan:
    """The load over ``data_dir``; with ``stored`` its shared intermediates go to a run folder.

    The run folder lies under the session's shared checkpoint folder, so every
    executor (and a retried task) reads the same stored intermediates.
    """
    return PromisePlan(read_inputs(spark, data_dir), run_config(spark, as_of, window_months),
                       store=checkpoint_dir(spark) if stored else None)


def _fact_rows(spark: SparkSession, data_dir: str, as_of, window_months, table: str | None) -> DataFrame:
    """The rows a fact report is about: those of the stored ``table``, else computed ones."""
    if table is not None:
        return fact_store.FactTable(spark, table).read()
    return plan_for(spark, data_dir, as_of, window_months).fact_rows


def _fact(spark: SparkSession, data_dir: str, as_of, window_months, table: str | None) -> DataFrame:
    return _fact_rows(spark, data_dir, as_of, window_months, table).select(*FACT_VIEW_COLUMNS)


def _measured(spark: SparkSession, data_dir: str, as_of, window_months, table: str | None) -> DataFrame:
    """Like ``_fact_rows``, for reports that don't ask which orders are late as a whole."""
    if table is not None:
        return fact_store.FactTable(spark, table).read()
    return plan_for(spark, data_dir, as_of, window_months).measured


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return read_inputs(spark, data_dir)


# ---------------------------------------------------------------- snapshots and reservations

def snapshot_scan_job(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Allocation snapshots dated on or after ``since``."""
    return snapshot_scan(read_table(spark, data_dir, "allocation_snapshots"), since)


def order_ref_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return reservations.order_ref_decode(read_table(spark, data_dir, "order_snapshots"))


def line_ref_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return reservations.line_ref_decode(read_table(spark, data_dir, "order_line_snapshots"))


def allocation_join(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return reservations.allocation_join(i.allocations, i.items, i.orders)


def order_scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    cfg = run_config(spark)
    return reservations.order_scope_filter(
        reservations.allocation_join(i.allocations, i.items, i.orders, cfg.snapshot_floor), cfg)


def first_reservation(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return plan_for(spark, data_dir, as_of, window_months).first_reservation


def first_reservation_ties(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return reports.first_reservation_ties(plan_for(spark, data_dir, as_of, window_months).first_reservation)


def latest_order_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.latest_order_snapshot(read_table(spark, data_dir, "order_snapshots"))


def recreated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.recreated_lines(read_table(spark, data_dir, "order_line_snapshots"))


def allocation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.allocation_history(read_table(spark, data_dir, "allocation_snapshots"))


def orphan_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.orphan_allocations(read_table(spark, data_dir, "allocation_snapshots"),
                                        read_table(spark, data_dir, "order_line_snapshots"))


def snapshot_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.snapshot_arrival_delay(read_table(spark, data_dir, "allocation_snapshots"))


def unmatched_reservations(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return reports.unmatched_reservations(plan.inputs.lines, plan.first_reservation, plan.cfg.web_store)


# ---------------------------------------------------------------- calendar and supply

def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.holiday_calendar(read_table(spark, data_dir, "public_holidays"))


def business_day_diff(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return calendar.business_day_diff(plan.inputs.lines, plan.calendar)


def promise_horizon_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.promise_horizon_by_store(business_day_diff(spark, data_dir))


def delivery_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.delivery_cadence(read_table(spark, data_dir, "supplier_cadence"))


def cadence_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return reports.cadence_coverage_gaps(i.lines, i.cadence)


def line_enrichment(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return plan_for(spark, data_dir, as_of, window_months).enriched


def reservation_lag(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return supply.reservation_lag(plan.enriched, plan.calendar, plan.cfg)


def po_delay_cause(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return plan_for(spark, data_dir, as_of, window_months).po_rows


def supply_delay_signals(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return supply.supply_delay_signals(plan.inputs.lines, plan.cfg)


def warehouse_delay_signals(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return attribution.warehouse_delay_signals(plan.inputs.lines, plan.cfg)


def payment_hold(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return attribution.payment_hold(plan.inputs.lines, plan.cfg)


def payment_hold_rate_by_channel(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    windowed = orders.rolling_window(plan.inputs.lines, plan.cfg)
    return reports.payment_hold_rate_by_channel(attribution.with_payment_hold(windowed, plan.cfg))


def rolling_window(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return orders.rolling_window(plan.inputs.lines, plan.cfg).select(*LINE_COLUMNS)


def next_supplier_delivery(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """When each late future-stock line's supplier could first deliver, and the deliveries missed since."""
    i = _inputs(spark, data_dir)
    return supply.next_supplier_delivery(i.lines, i.cadence, i.holidays, run_config(spark, as_of))


def allocation_line_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock allocation with its order line as it was on the day of the reservation."""
    return snapshots.allocation_line_version(read_table(spark, data_dir, "allocation_snapshots"),
                                             read_table(spark, data_dir, "order_line_snapshots"))


# ---------------------------------------------------------------- waiting

def daily_backlog(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Lines waiting to ship, and those overdue, per warehouse and calendar day."""
    return waiting.daily_backlog(read_table(spark, data_dir, "promise_lines"), run_config(spark, as_of))


def milestone_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long lines wait before each fulfilment milestone, late and other lines apart."""
    return waiting.milestone_waits(read_table(spark, data_dir, "promise_lines"))


def shipping_survival(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The share of lines still waiting to ship, by days since the order."""
    return waiting.shipping_survival(read_table(spark, data_dir, "promise_lines"), run_config(spark, as_of))


# ---------------------------------------------------------------- collateral

def sibling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return collateral.sibling_pairs(_inputs(spark, data_dir).lines)


def collateral_stockout(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return collateral.collateral_stockout(plan.inputs.lines, plan.po_rows, plan.cfg)


def collateral_it(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return collateral.collateral_it(plan.inputs.lines, plan.cfg)


def collateral_culprits(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return collateral.collateral_culprits(plan.inputs.lines, plan.po_rows, plan.cfg)


def supplier_schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.supplier_schedule_conflicts(read_table(spark, data_dir, "supplier_cadence"))


# ---------------------------------------------------------------- attribution

def attach_causes(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return attached_view(plan_for(spark, data_dir, as_of, window_months))


def sales_it_cause(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return attribution.sales_it_cause(plan.attached, plan.cfg)


def supply_cause(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return attribution.supply_cause(plan.attached, plan.cfg)


def warehouse_cause(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return attribution.warehouse_cause(plan.attached, plan.cfg)


def transport_cause(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    plan = plan_for(spark, data_dir, as_of, window_months)
    return attribution.transport_cause(plan.attached, plan.cfg)


def responsibility(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return responsibility_view(plan_for(spark, data_dir, as_of, window_months))


def labelled_lines(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return labelled_view(plan_for(spark, data_dir, as_of, window_months))


# ---------------------------------------------------------------- orders and fact

def late_orders(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return plan_for(spark, data_dir, as_of, window_months).late_orders


def lateness_kpis(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return orders.lateness_kpis(plan_for(spark, data_dir, as_of, window_months).labelled)


def tag_late_orders(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return orders.tag_columns(plan_for(spark, data_dir, as_of, window_months).tagged)


def promise_fact(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                 target: str | None = None) -> DataFrame:
    """The flagship load: build the window's promise fact rows and append them to ``target``.

    The full 71-column rows are appended (one all-or-nothing run) to the fact
    table at ``target``, or to a fresh table under the session's checkpoint
    folder; the run's rows are returned in the fact's returned columns.
    """
    plan = plan_for(spark, data_dir, as_of, window_months)
    table = _target(spark, target)
    run_id = _load(plan, lambda rows: fact_store.append(table, rows))
    return table.read_run(run_id).select(*FACT_VIEW_COLUMNS)


def late_counts(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                table: str | None = None) -> DataFrame:
    return reports.late_counts(_measured(spark, data_dir, as_of, window_months, table))


def order_drilldown(spark: SparkSession, data_dir: str, order_uids: list[str] | None = None, as_of=None, window_months=None,
                    table: str | None = None) -> DataFrame:
    return reports.order_drilldown(_fact(spark, data_dir, as_of, window_months, table), order_uids)


def duplicate_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_staging_rows(read_table(spark, data_dir, "promise_lines"))


def fact_row_multiplication(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                            table: str | None = None) -> DataFrame:
    return reports.fact_row_multiplication(_measured(spark, data_dir, as_of, window_months, table))


def raw_input_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rejected input rows counted per table and reason; the rows go to a quarantine table."""
    inputs = _inputs(spark, data_dir)
    return quality.raw_input_validation(inputs, quarantine_path or _fresh_target(spark, "quarantine"))


# ---------------------------------------------------------------- reports

def supplier_reservation_lag_stats(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return reports.supplier_reservation_lag_stats(plan_for(spark, data_dir, as_of, window_months).labelled)


def top_late_suppliers(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                       table: str | None = None) -> DataFrame:
    return reports.top_late_suppliers(_measured(spark, data_dir, as_of, window_months, table))


def top_late_articles(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                      table: str | None = None) -> DataFrame:
    return reports.top_late_articles(_measured(spark, data_dir, as_of, window_months, table))


def carrier_lateness(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                     table: str | None = None) -> DataFrame:
    return reports.carrier_lateness(_measured(spark, data_dir, as_of, window_months, table))


def warehouse_lateness_by_month(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                                table: str | None = None) -> DataFrame:
    return reports.warehouse_lateness_by_month(_measured(spark, data_dir, as_of, window_months, table))


def order_lateness_summary(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                           table: str | None = None) -> DataFrame:
    return reports.order_lateness_summary(_fact_rows(spark, data_dir, as_of, window_months, table))


def collateral_impact_by_order(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return reports.collateral_impact_by_order(plan_for(spark, data_dir, as_of, window_months).labelled)


def responsibility_mix_by_month(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                                table: str | None = None) -> DataFrame:
    return reports.responsibility_mix_by_month(_measured(spark, data_dir, as_of, window_months, table))


def late_rate_by_store_week(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                            table: str | None = None) -> DataFrame:
    return reports.late_rate_by_store_week(_measured(spark, data_dir, as_of, window_months, table))


def cause_family_share_by_week(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                               table: str | None = None) -> DataFrame:
    return reports.cause_family_share_by_week(_measured(spark, data_dir, as_of, window_months, table))


def late_order_rate_by_month(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                             table: str | None = None) -> DataFrame:
    return reports.late_order_rate_by_month(_fact(spark, data_dir, as_of, window_months, table))


def kpi_day_buckets_by_store(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                             table: str | None = None) -> DataFrame:
    return reports.kpi_day_buckets_by_store(_measured(spark, data_dir, as_of, window_months, table))


def responsibility_alerts(spark: SparkSession, data_dir: str, weeks: int = 8, width: int = 3, as_of=None, window_months=None,
                          table: str | None = None) -> DataFrame:
    """Weeks in which a responsibility code caused far more late lines than in the ``weeks`` before."""
    return reports.responsibility_alerts(_measured(spark, data_dir, as_of, window_months, table), weeks, width)


def masked_causes(spark: SparkSession, data_dir: str, as_of=None, window_months=None, table: str | None = None) -> DataFrame:
    """The cause late lines would be blamed on next if their first one were solved."""
    return attribution.masked_causes(_measured(spark, data_dir, as_of, window_months, table),
                                     run_config(spark, as_of, window_months))


def rule_change_impact(spark: SparkSession, data_dir: str, grace_minutes: int = 45, as_of=None, window_months=None,
                       table: str | None = None) -> DataFrame:
    """Which responsibilities would move if lines could ship ``grace_minutes`` after the cutoff."""
    return whatif.rule_change_impact(_measured(spark, data_dir, as_of, window_months, table),
                                     run_config(spark, as_of, window_months), grace_minutes)


def promise_buffer_backtest(spark: SparkSession, data_dir: str, share: str = "0.8", months: int = 6) -> DataFrame:
    """How many days longer each warehouse should have promised, and the lines that would have kept."""
    return whatif.promise_buffer_backtest(read_table(spark, data_dir, "promise_lines"), share, months)


def late_hotspots(spark: SparkSession, data_dir: str, least_lines: int = 20, factor: str = "1.25", as_of=None, window_months=None,
                  table: str | None = None) -> DataFrame:
    """Groups of lines that are late far more often than the groups around them."""
    return whatif.late_hotspots(_measured(spark, data_dir, as_of, window_months, table), least_lines, factor)


# ---------------------------------------------------------------- estimates and samples

def approx_late_order_count(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                            table: str | None = None) -> DataFrame:
    return approx.approx_late_order_count(_measured(spark, data_dir, as_of, window_months, table))


def approx_reservation_lag_quantiles(spark: SparkSession, data_dir: str, as_of=None, window_months=None) -> DataFrame:
    return approx.approx_reservation_lag_quantiles(plan_for(spark, data_dir, as_of, window_months).po_rows)


def approx_distinct_late_articles(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                                  table: str | None = None) -> DataFrame:
    return approx.approx_distinct_late_articles(_measured(spark, data_dir, as_of, window_months, table))


def heavy_hitter_suppliers(spark: SparkSession, data_dir: str, as_of=None, window_months=None,
                           table: str | None = None) -> DataFrame:
    return approx.heavy_hitter_suppliers(_measured(spark, data_dir, as_of, window_months, table))


def stratified_audit_sample(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 7, as_of=None, window_months=None,
                            table: str | None = None) -> DataFrame:
    return approx.stratified_audit_sample(_fact(spark, data_dir, as_of, window_months, table), n, seed)


# ---------------------------------------------------------------- writing the fact table

def _fresh_target(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _load(plan: PromisePlan, write: Callable[[DataFrame], object]):
    """Hand the run's fact rows to ``write``, then delete the intermediates they were made from."""
    try:
        return write(plan.loaded_rows)
    finally:
        plan.release()


def _target(spark: SparkSession, target: str | None) -> fact_store.FactTable:
    return fact_store.FactTable(spark, target or _fresh_target(spark, "promise_fact"))


def promise_fact_append(spark: SparkSession, data_dir: str, target: str | None = None,
                        as_of=None, window_months=None) -> DataFrame:
    """Append this run's fact rows to ``target`` and return the whole target."""
    table = _target(spark, target)
    _load(plan_for(spark, data_dir, as_of, window_months), lambda rows: fact_store.append(table, rows))
    return table.read().select(*FACT_VIEW_COLUMNS)


def promise_fact_restart(spark: SparkSession, data_dir: str, target: str | None = None,
                         run_id: str | None = None, as_of=None, window_months=None) -> DataFrame:
    """Load this run's fact rows exactly once under ``run_id``, resuming a stopped attempt."""
    plan = plan_for(spark, data_dir, as_of, window_months)
    table = _target(spark, target)
    run_id = run_id or f"load-{plan.cfg.as_of:%Y%m%dT%H%M%S}-{plan.cfg.window_months}"
    if not table.has_run(run_id):
        _load(plan, lambda rows: fact_store.append_once(table, rows, run_id))
    return table.read().select(*FACT_VIEW_COLUMNS)


def promise_fact_upsert(spark: SparkSession, data_dir: str, target: str | None = None,
                        as_of=None, window_months=None) -> DataFrame:
    """Replace the look-back window of ``target`` with this run's fact rows in one commit."""
    plan = plan_for(spark, data_dir, as_of, window_months)
    table = _target(spark, target)
    _load(plan, lambda rows: fact_store.replace_window(table, rows, plan.cfg.window_start))
    return table.read().select(*FACT_VIEW_COLUMNS)


def promise_fact_corrections(spark: SparkSession, data_dir: str, target: str | None = None,
                             as_of=None, window_months=None) -> DataFrame:
    """Bring ``target`` up to date with all deliveries of restated orders; return the whole target.

    An empty target is first loaded from the staged lines.  Each delivery that
    has not been applied yet then replaces its orders in one commit, which
    records the delivery.

    The fact rows of all new deliveries are worked out together, for the latest
    one of each order.  They are applied from the highest number down, so that
    the table never lacks an order that a lower delivery would have brought.
    """
    inputs, cfg, table = _inputs(spark, data_dir), run_config(spark, as_of, window_months), _target(spark, target)
    folder = _fresh_target(spark, "corrections")

    def kept(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    try:
        first = kept("reservations", PromisePlan(inputs, cfg).first_reservation)
        if not table.commits():
            _load(PromisePlan(inputs, cfg, first, checkpoint_dir(spark)), lambda rows: fact_store.append_once(table, rows, "staged"))
        restated = read_table(spark, data_dir, "restated_lines").where(~F.col("load_no").isin(table.deliveries()))
        lines = orders.latest_deliveries(restated)
        delivered = kept("orders", lines.select("load_no", *ORDER_KEY).distinct())
        keys = delivered.select("load_no", *[F.col(k).alias(f"d_{k}") for k in ORDER_KEY])
        plan = PromisePlan(inputs.with_lines(lines.drop("load_no")), cfg, first, checkpoint_dir(spark))
        rows = _load(plan, lambda facts: kept("rows", facts.join(keys, orders.same_order("d_")).select("load_no", *FACT_COLUMNS)))
        # every delivery is recorded, also one whose orders all came again later
        numbers = [r.load_no for r in restated.select("load_no").distinct().collect()]
        for number in sorted(numbers, reverse=True):
            mine = F.col("load_no") == number
            fact_store.apply_delivery(table, number, rows.where(mine), delivered.where(mine))
    finally:
        delete_folder(spark, folder)
    return table.read().select(*FACT_VIEW_COLUMNS)


LEDGER = "load_no bigint, month date, responsibility string, late_lines bigint, late_orders bigint"


def restatement_ledger(spark: SparkSession, data_dir: str, ledger: str | None = None, as_of=None, window_months=None) -> DataFrame:
    """Book what each delivery of restated orders changes in the monthly late counts; return the whole ledger.

    Load 0 books the counts of the lines staged first.  Deliveries that the
    ledger holds already keep their bookings.
    """
    inputs, cfg = _inputs(spark, data_dir), run_config(spark, as_of, window_months)
    book = Ledger(spark, ledger or _fresh_target(spark, "ledger"), T.StructType.fromDDL(LEDGER))
    restated = read_table(spark, data_dir, "restated_lines")
    numbers = [0, *sorted(r.load_no for r in restated.select("load_no").distinct().collect())]
    new = [n for n in numbers if n not in book.deliveries()]
    if new:
        folder = _fresh_target(spark, "restatements")
        try:
            PromisePlan(inputs, cfg).first_reservation.write.parquet(f"{folder}/reservations")
            first = spark.read.parquet(f"{folder}/reservations")
            delivered = inputs.lines.withColumn("load_no", F.lit(0).cast("long")).unionByName(restated.select("load_no", *LINE_COLUMNS), True)
            for number in numbers:  # the load tells orders apart by their key, so each version of an order needs its own
                lines = delivered.where(F.col("load_no") == number).drop("load_no")
                plan = PromisePlan(inputs.with_lines(lines), cfg, first, folder)
                orders.late_by_order(plan.measured).write.parquet(f"{folder}/versions/load_no={number}")
            versions = spark.read.option("basePath", f"{folder}/versions").parquet(f"{folder}/versions")
            versions = versions.withColumn("load_no", F.col("load_no").cast("long"))
            changes = orders.restatement_bookings(versions, delivered)
            for number in new:
                book.book(number, changes)
        finally:
            delete_folder(spark, folder)
    return book.read()


def nightly_promise_report(spark: SparkSession, data_dir: str | Mapping[str, str], target: str | None = None,
                           report: str | None = None, as_of=None, window_months=None) -> DataFrame:
    """Replace the window of ``target`` with this night's load, then report the late lines of the whole stored table.

    The report counts late lines, orders and containers by month, store and
    family, with all subtotals.  It is written as a new table at ``report`` and
    read back.
    """
    promise_fact_upsert(spark, data_dir, target := target or _fresh_target(spark, "promise_fact"), as_of, window_months)
    found = reports.late_summary(fact_store.FactTable(spark, target).read())
    report = report or _fresh_target(spark, "nightly-report")
    found.write.parquet(report)
    return spark.read.schema(found.schema).parquet(report)


def promise_fact_compaction(spark: SparkSession, target: str) -> DataFrame:
    """Store the visible rows of ``target`` as one run and return the whole target."""
    table = fact_store.FactTable(spark, target)
    fact_store.compact(table)
    return table.read().select(*FACT_VIEW_COLUMNS)


def responsibility_changes(spark: SparkSession, target: str, before: str, after: str) -> DataFrame:
    """Lines whose responsibility code differs between two runs of the fact table ``target``."""
    table = fact_store.FactTable(spark, target)
    return reports.responsibility_changes(table.read_run(before), table.read_run(after))
