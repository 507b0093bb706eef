"""The promise-fact load, composed from the operators.

:class:`PromisePlan` names every intermediate result of the load once, so
each job (and each report built on the fact) reuses the same logical plan
rather than re-deriving it.  Nothing is computed until an action runs;
Catalyst then prunes columns and pushes filters down to the Parquet scans.

Data flow::

    snapshots ─► first_reservation ─┐
    cadence ──► delivery_cadence ───┼─► line_enrichment ─► po rows (lag, code)
    holidays ─► calendar ───────────┘                        │
    lines ──────────────────────────► collateral flags ◄─────┘
    lines + po rows + flags ─► attach_causes ─► window ─► responsibility
                                                  ─► late orders ─► fact rows
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promiselens.config import PromiseConfig
from promiselens.operators import attribution, calendar, collateral, orders, reservations, supply
from promiselens.sources.files import delete_folder
from promiselens.sources.schemas import FACT_COLUMNS, FACT_VIEW_COLUMNS, LINE_ID, ORDER_KEY
from promiselens.sources.tables import Inputs

ENRICH_COLUMNS = ["store", "order_no", "order_date", "line_no", "article", "supplier",
                  "container_uid", "late_active"]
FLAG_COLUMNS = ["store", "order_no", "order_date", "article", "container_no", "container_uid"]


class PromisePlan:
    """Every step of one promise-fact run over fixed inputs and settings.

    With a ``store`` folder, the results read by several later steps (the per-line
    delay codes, a load's collateral flags, a report's labelled lines) are written once as
    Parquet, to a new folder of this run below it, and read back.  This cuts
    their lineage: later steps and retries after a lost executor start from
    the stored table instead of recomputing the snapshot joins and sibling
    search.  ``release`` deletes the run's folder once its results are no
    longer read.  Without a ``store`` the plan stays a single lazy DataFrame.
    """

    def __init__(self, inputs: Inputs, cfg: PromiseConfig,
                 first_reservation: DataFrame | None = None, store: str | None = None):
        self.inputs = inputs
        self.cfg = cfg
        self.run_folder = f"{store.rstrip('/')}/promise-run-{uuid.uuid4().hex}" if store else None
        if first_reservation is not None:
            # A first-reservation table computed once and reused (incremental runs).
            self.__dict__["first_reservation"] = first_reservation

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        if self.run_folder is None:
            return df
        path = f"{self.run_folder}/{name}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete what this run stored; its DataFrames can't be read afterwards."""
        if self.run_folder is not None:
            delete_folder(self.inputs.lines.sparkSession, self.run_folder)

    # -- reference data
    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.calendar_index(
            calendar.holiday_calendar(self.inputs.holidays))

    @cached_property
    def cadence(self) -> DataFrame:
        return supply.delivery_cadence(self.inputs.cadence, self.cfg.cadence_flow)

    @cached_property
    def first_reservation(self) -> DataFrame:
        i = self.inputs
        return reservations.first_reservation(i.allocations, i.items, i.orders, self.cfg)

    # -- supply delay
    @cached_property
    def enriched(self) -> DataFrame:
        return supply.line_enrichment(self.inputs.lines, self.first_reservation, self.cadence,
                                      ENRICH_COLUMNS)

    @cached_property
    def po_rows(self) -> DataFrame:
        return self._stored("po_rows", supply.po_delay_cause(self.enriched, self.calendar, self.cfg))

    # -- collateral
    @cached_property
    def victims(self) -> DataFrame:
        return collateral.victim_keys(self.inputs.lines, self.po_rows, self.cfg)

    @cached_property
    def flags(self) -> DataFrame:
        return collateral.line_flags(self.inputs.lines, self.victims, FLAG_COLUMNS)

    # -- attribution
    @cached_property
    def attached(self) -> DataFrame:
        return attribution.attach_causes(self.inputs.lines, self.po_rows, self.flags)

    @cached_property
    def labelled(self) -> DataFrame:
        """Attached lines in the look-back window with their responsibility code.

        The window applies to a line's own promised date, so it filters the
        lines before the attach join and distinct; the sibling search above
        still sees every line.
        """
        windowed = orders.rolling_window(self.inputs.lines, self.cfg)
        attached = attribution.attach_causes(windowed, self.po_rows, self.flags)
        return attached.withColumn("responsibility", attribution.responsibility_column(self.cfg))

    @cached_property
    def late_orders(self) -> DataFrame:
        return orders.late_orders(self.labelled)

    @cached_property
    def measured(self) -> DataFrame:
        """The fact rows without ``late_order_uid``, which takes a second look at each order.

        Nothing of them is stored, so a report that aggregates them reads and
        shuffles only the columns it needs.
        """
        return self.labelled.withColumns({**orders.kpi_columns(), "order_uid": orders.order_uid()})

    @cached_property
    def tagged(self) -> DataFrame:
        lines = self._stored("labelled", self.labelled)
        return orders.tag_late_orders(lines, orders.late_orders(lines))

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Full fact rows: the 57 staged columns then the 14 derived ones."""
        return self.tagged.withColumns(orders.kpi_columns()).select(*FACT_COLUMNS)

    @cached_property
    def loaded_rows(self) -> DataFrame:
        """The same rows as ``fact_rows``, for a load that takes all their columns once.

        Late orders are found before whole lines are put together, and reach them
        with the collateral flags.  So whole lines are shuffled once and stored only
        by the load.
        """
        flags = self._stored("flags", self.flags)
        windowed = orders.rolling_window(self.inputs.lines, self.cfg)
        # Only lines marked as the customer's choice can be blamed on it, so the others need no causes here.
        marked = F.coalesce(F.col("customer_choice") == 1, F.lit(False))
        columns = [*ORDER_KEY, "late", "cancelled"]
        code = attribution.responsibility_column(self.cfg).alias("responsibility")
        choices = attribution.attach_causes(windowed.where(marked), self.po_rows, flags).select(*columns, code)
        others = windowed.where(~marked).select(*columns, F.lit(None).cast("string").alias("responsibility"))
        late = orders.late_orders(choices.unionByName(others))
        tagged = orders.tag_late_orders(flags, late).withColumn("late_order", F.col("late_order_uid").isNotNull())
        lines = attribution.attach_causes(windowed, self.po_rows, tagged, ["late_order"])
        uid = orders.order_uid()
        return lines.withColumn("responsibility", code).withColumns({
            **orders.kpi_columns(), "order_uid": uid, "late_order_uid": F.when(F.col("late_order"), uid),
        }).select(*FACT_COLUMNS)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact rows in their returned columns."""
        return self.fact_rows.select(*FACT_VIEW_COLUMNS)


def labelled_view(plan: PromisePlan) -> DataFrame:
    return plan.labelled.select(
        *LINE_ID, "promised_date", "lines_in_order", "collateral_it", "collateral_stockout",
        "reservation_lag", "po_delay_cause", "responsibility",
    )


def attached_view(plan: PromisePlan) -> DataFrame:
    return plan.attached.select(*LINE_ID, *attribution.ATTACHED_COLUMNS)


def responsibility_view(plan: PromisePlan) -> DataFrame:
    return attribution.responsibility(plan.attached, plan.cfg)
