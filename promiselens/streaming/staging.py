"""Streaming the staged order lines into the promise outputs.

Every step of the load stays within one order: siblings, collateral flags
and the order roll-up only look at lines of the same (store, order number,
order date), and reservations, schedules and holidays come from reference
tables.  So when a micro-batch of staged lines arrives, only the orders it
touches can change.  Each batch

1. stores its raw rows (keyed by batch id, so a replay rewrites them),
2. gathers every stored row of the touched orders,
3. runs the batch load over those orders only, against a first-reservation
   table computed once per stream, and
4. writes the recomputed rows of those orders as their new version in each
   output table, and as a revision of those orders in the fact table, if the
   stream has one.

A line arriving later can therefore revise earlier rows of its order (a
collateral flag, an order's late status), and an order can leave the late
set.  After every row has arrived the outputs equal the batch load over the
whole table.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from promiselens.config import PromiseConfig
from promiselens.plans.promise import PromisePlan
from promiselens.sources.fact_store import FactTable, compact, revise_orders
from promiselens.sources.schemas import ORDER_KEY, PROMISE_LINES
from promiselens.sources.tables import Inputs, check_schema
from promiselens.streaming.changelog import (
    PART,
    KeyedChangelog,
    month_part,
    null_safe_match,
    part_filter,
    touched_parts,
)

#: Runs of the fact table that readers scan at most; beyond that, a batch stores the visible rows as one run.
MOST_RUNS = 100

OutputBuilder = Callable[[PromisePlan], DataFrame]


class StagingStream:
    """Promise outputs kept current from a stream of staged lines."""

    def __init__(self, spark: SparkSession, folder: str, reference: Inputs, cfg: PromiseConfig,
                 outputs: dict[str, OutputBuilder], fact: FactTable | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.reference = reference
        self.cfg = cfg
        self.outputs = outputs
        self.fact = fact
        first_path = f"{self.folder}/first_reservation-{uuid.uuid4().hex}"
        PromisePlan(reference, cfg).first_reservation.write.parquet(first_path)
        self.first_reservation = spark.read.parquet(first_path)
        empty = spark.createDataFrame([], PROMISE_LINES)
        self.tables = {}
        for name, build in outputs.items():
            schema = build(self._plan(empty)).schema
            self.tables[name] = KeyedChangelog(spark, f"{self.folder}/{name}", ORDER_KEY, schema,
                                               self.part)

    # Staged rows and outputs are laid out by order month: a batch mostly
    # touches recent orders, so it reads back only a few months of history.
    part = staticmethod(month_part("order_date"))

    def _plan(self, lines: DataFrame, store: str | None = None) -> PromisePlan:
        return PromisePlan(self.reference.with_lines(lines), self.cfg, self.first_reservation, store)

    @property
    def staged_path(self) -> str:
        return f"{self.folder}/staged"

    def staged(self, parts: list | None = None) -> DataFrame:
        """Stored staged rows, of the given order months only when ``parts`` is given."""
        schema = T.StructType(list(PROMISE_LINES.fields) + [
            T.StructField(PART, T.StringType()), T.StructField("batch", T.LongType())])
        df = (self.spark.read.schema(schema).option("basePath", self.staged_path)
              .parquet(self.staged_path))
        if parts is not None:
            df = df.where(part_filter(parts))
        return df.drop(PART, "batch")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        check_schema(batch, PROMISE_LINES, "promise_lines")
        (batch.select(*PROMISE_LINES.fieldNames()).withColumn(PART, self.part())
         .write.mode("overwrite").partitionBy(PART).parquet(f"{self.staged_path}/batch={batch_id}"))
        touched = batch.select(*ORDER_KEY).distinct()
        parts = touched_parts(touched, self.part)
        wanted = touched.select(*[F.col(k).alias(f"w_{k}") for k in ORDER_KEY])
        staged = self.staged(parts)
        rows = staged.join(wanted, null_safe_match(staged, wanted, ORDER_KEY, "w_"), "left_semi")
        plan = self._plan(rows, store=self.folder)
        try:
            for name, build in self.outputs.items():
                self.tables[name].write_version(batch_id, touched, build(plan))
            if self.fact is not None:
                revise_orders(self.fact, plan.loaded_rows, touched, f"{self.folder}#{batch_id}")
                if len(self.fact.live()) > MOST_RUNS:
                    compact(self.fact)
        finally:
            plan.release()

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.folder}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def current(self, name: str) -> DataFrame:
        return self.tables[name].current()
