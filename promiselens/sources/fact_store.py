"""The promise fact table on plain Parquet, with all-or-nothing runs.

Each attempt of a load run writes its rows to a folder of its own and then
records a small numbered commit entry under ``_commits/`` that names the folder.
Readers only see rows of committed attempts, so one that stops half-way is
invisible.  When several attempts of one run commit, the first one counts and
the others are ignored; no attempt ever touches the rows of another.

There are four kinds of runs:

* *append*: its rows add to the table;
* *replace*: hides every earlier row promised on or after a window start, which
  is how the look-back window is replaced in one commit;
* *revise*: hides every earlier row of the orders it lists, which is how a
  stream corrects orders that receive more lines;
* *compact*: stands for all runs up to a certain one and holds the rows that
  were visible then, so readers stop scanning hidden rows.  The old files stay
  on storage; ``stale_attempts`` names those that no reader needs.

On a cluster with a transactional table format (Delta Lake, Iceberg) the same
operations are ``INSERT INTO``, an idempotent insert keyed by run id,
``replaceWhere``, ``MERGE`` and ``OPTIMIZE``; this module gives the same guarantees on plain Parquet
and any Hadoop-compatible file system.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promiselens.sources.files import file_system
from promiselens.sources.schemas import FACT_COLUMNS, ORDER_KEY

KINDS = ("append", "replace", "revise", "compact")


class Overtaken(RuntimeError):
    """Another run committed while this one worked on what it had read."""


@dataclass(frozen=True)
class Commit:
    """The commit record of one attempt: its run, kind, window start, commit order and folder.

    ``upto`` is the last run that a compaction stands for, ``delivery`` the number
    of the delivery of restated orders that the run applied.
    """

    run_id: str
    kind: str
    window_start: dt.date | None
    seq: int
    attempt: str
    upto: int | None = None
    delivery: int | None = None

    @property
    def position(self) -> int:
        """Where the rows stand among the runs: later ones may hide them."""
        return self.seq if self.upto is None else self.upto

    def to_json(self) -> str:
        start = self.window_start.isoformat() if self.window_start else None
        return json.dumps({"run_id": self.run_id, "kind": self.kind, "window_start": start,
                           "seq": self.seq, "attempt": self.attempt, "upto": self.upto,
                           "delivery": self.delivery})

    @staticmethod
    def from_json(text: str) -> "Commit":
        d = json.loads(text)
        start = dt.date.fromisoformat(d["window_start"]) if d["window_start"] else None
        return Commit(d["run_id"], d["kind"], start, int(d["seq"]), d["attempt"], d.get("upto"),
                      d.get("delivery"))


def _write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small new file at once: to a hidden temporary name, then rename; false if the name is taken."""
    fs, final = file_system(spark, path)
    tmp = final.getParent().suffix(f"/_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(final) and fs.rename(tmp, final):
        return True
    fs.delete(tmp, False)
    return False


def _read_new(spark: SparkSession, folder: str, known: dict[str, str]) -> None:
    """Add the contents of the committed small files of ``folder`` to ``known``, by name (hidden names skipped).

    Such files never change, so those known already aren't read again.
    """
    fs, p = file_system(spark, folder)
    if not fs.exists(p):
        return
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name in known or name.startswith(("_", ".")):
            continue
        stream = fs.open(status.getPath())
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            known[name] = reader.readLine()
        finally:
            stream.close()


class FactTable:
    """A promise fact table stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._texts: dict[str, str] = {}

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def orders_path(self) -> str:
        return f"{self.path}/orders"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/_commits"

    def commits(self) -> list[Commit]:
        """The first commit of every run, in commit order (small records, read by the driver)."""
        first: dict[str, Commit] = {}
        for record in sorted(self._records(), key=lambda r: r.seq):
            first.setdefault(record.run_id, record)
        return list(first.values())

    def _records(self) -> list[Commit]:
        _read_new(self.spark, self.commits_path, self._texts)
        return [Commit.from_json(t) for t in self._texts.values()]

    def last_number(self) -> int:
        """The number of the latest commit, 0 if there is none."""
        return max((r.seq for r in self._records()), default=0)

    def deliveries(self) -> list[int]:
        """The numbers of the deliveries that have been applied, in the order of their commits."""
        return [c.delivery for c in self.commits() if c.delivery is not None]

    def orders_delivered_after(self, number: int) -> DataFrame:
        """The orders in applied deliveries with a higher number."""
        later = [c.attempt for c in self.commits() if c.delivery is not None and c.delivery > number]
        schema = T.StructType([self._empty_schema()[k] for k in ORDER_KEY])
        if not later:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.orders_path}/attempt={a}" for a in later])

    def has_run(self, run_id: str) -> bool:
        return any(r.run_id == run_id for r in self.commits())

    def live(self) -> list[Commit]:
        """The runs that readers scan: the widest compaction, then those after it."""
        commits = self.commits()
        whole = max((c for c in commits if c.kind == "compact"), key=lambda c: (c.upto, -c.seq), default=None)
        later = [c for c in commits if c.kind != "compact" and (whole is None or c.seq > whole.upto)]
        return later if whole is None else [whole, *later]

    def stale_attempts(self) -> list[str]:
        """Folders of committed runs that a compaction has replaced."""
        live = {c.attempt for c in self.live()}
        return [c.attempt for c in self.commits() if c.attempt not in live]

    def _visibility(self, commits: list[Commit]) -> Column:
        """Filter keeping rows of committed runs not hidden by a later replace."""
        cuts: dict[dt.date | None, list[str]] = {}
        for i, run in enumerate(commits):
            later = [c.window_start for c in commits[i + 1:] if c.kind == "replace"]
            cut = min(later) if later else None
            cuts.setdefault(cut, []).append(run.attempt)
        cond = F.lit(False)
        for cut, runs in cuts.items():
            term = F.col("attempt").isin(runs)
            if cut is not None:
                pd = F.col("promised_date")
                term = term & (pd.isNull() | (pd < F.lit(cut.isoformat()).cast("date")))
            cond = cond | term
        return cond

    def _without_revised(self, rows: DataFrame, commits: list[Commit]) -> DataFrame:
        """Drop the rows of orders that a later run revised."""
        revisions = [c.attempt for c in commits if c.kind == "revise"]
        if not revisions:
            return rows
        places = self.spark.createDataFrame([(c.attempt, c.position) for c in commits],
                                            "attempt string, position long")
        schema = T.StructType([*(self._empty_schema()[k] for k in ORDER_KEY), T.StructField("attempt", T.StringType())])
        listed = self.spark.read.schema(schema).option("basePath", self.orders_path).parquet(self.orders_path)
        last = (listed.where(F.col("attempt").isin(revisions)).join(places, "attempt")
                .groupBy(*[F.col(k).alias(f"r_{k}") for k in ORDER_KEY]).agg(F.max("position").alias("revised")))
        hidden = F.col("revised") > F.col("position")
        for k in ORDER_KEY:
            hidden = hidden & F.col(k).eqNullSafe(F.col(f"r_{k}"))
        return rows.join(places, "attempt").join(last, hidden, "left_anti")

    def read(self, commits: list[Commit] | None = None) -> DataFrame:
        """The visible fact rows, in fact column order; ``commits`` are the runs to go by, if not the live ones."""
        commits = self.live() if commits is None else commits
        if not commits:
            return self.spark.createDataFrame([], self._empty_schema())
        schema = T.StructType(self._empty_schema().fields + [T.StructField("attempt", T.StringType())])
        df = self.spark.read.schema(schema).option("basePath", self.data_path).parquet(self.data_path)
        return self._without_revised(df.where(self._visibility(commits)), commits).select(*FACT_COLUMNS)

    def read_run(self, run_id: str) -> DataFrame:
        """The rows one committed run wrote, whatever later runs hid."""
        attempt = next((c.attempt for c in self.commits() if c.run_id == run_id), None)
        if attempt is None:
            raise ValueError(f"run {run_id} has not committed")
        return self.spark.read.schema(self._empty_schema()).parquet(
            f"{self.data_path}/attempt={attempt}").select(*FACT_COLUMNS)

    def _empty_schema(self) -> T.StructType:
        from promiselens.sources.schemas import DERIVED_COLUMNS, PROMISE_LINES
        derived = {"responsibility": T.StringType(), "order_uid": T.StringType(),
                   "late_order_uid": T.StringType()}
        fields = list(PROMISE_LINES.fields) + [
            T.StructField(c, derived.get(c, T.LongType())) for c in DERIVED_COLUMNS
        ]
        return T.StructType(fields)

    def write_run(self, rows: DataFrame, run_id: str, kind: str = "append",
                  window_start: dt.date | None = None, orders: DataFrame | None = None,
                  upto: int | None = None, delivery: int | None = None, after: int | None = None) -> bool:
        """Write a run's rows, then commit them; false, without effect, if the run has committed before.

        With ``after``, the run only commits as the next one after that number, and
        raises ``Overtaken`` if another one did.
        """
        if kind not in KINDS:
            raise ValueError(f"unknown run kind {kind}")
        if self.has_run(run_id):
            return False
        attempt = f"a-{uuid.uuid4().hex}"
        rows.select(*FACT_COLUMNS).write.parquet(f"{self.data_path}/attempt={attempt}")
        if orders is not None:
            orders.select(*ORDER_KEY).distinct().write.parquet(f"{self.orders_path}/attempt={attempt}")
        while True:  # another run may take the next number at the same time
            seq = (self.last_number() if after is None else after) + 1
            record = Commit(run_id, kind, window_start, seq, attempt, upto, delivery)
            if _write_new(self.spark, f"{self.commits_path}/{seq:012d}.json", record.to_json()):
                return any(c.attempt == attempt for c in self.commits())
            if after is not None:
                raise Overtaken(f"another run has committed as number {seq}")


def append(table: FactTable, rows: DataFrame) -> str:
    """Append a run's rows under a fresh run id; repeating it appends them again."""
    run_id = uuid.uuid4().hex
    table.write_run(rows, run_id, "append")
    return run_id


def append_once(table: FactTable, rows: DataFrame, run_id: str) -> bool:
    """Append a run's rows unless ``run_id`` already committed; True when it wrote."""
    return table.write_run(rows, run_id, "append")


def replace_window(table: FactTable, rows: DataFrame, window_start: dt.date,
                   run_id: str | None = None) -> str:
    """Replace every row promised on or after ``window_start`` with ``rows`` in one commit."""
    run_id = run_id or uuid.uuid4().hex
    if not table.write_run(rows, run_id, "replace", window_start):
        raise ValueError(f"run {run_id} has committed before")
    return run_id


def revise_orders(table: FactTable, rows: DataFrame, orders: DataFrame, run_id: str) -> bool:
    """Replace every row of ``orders`` with ``rows``, once per ``run_id``; True when it wrote."""
    return table.write_run(rows, run_id, "revise", orders=orders)


def apply_delivery(table: FactTable, number: int, rows: DataFrame, orders: DataFrame) -> bool:
    """Replace every row of a delivery's ``orders`` with ``rows``; False if it has been applied before.

    Orders that a delivery with a higher number has already replaced stay as
    they are, so deliveries may come in any sequence.  If another run commits
    meanwhile, this is settled again.
    """
    run_id = f"delivery-{number}"
    while not table.has_run(run_id):
        last = table.last_number()
        newer = table.orders_delivered_after(number).distinct().select(*[F.col(k).alias(f"n_{k}") for k in ORDER_KEY])
        settled = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"n_{k}")) for k in ORDER_KEY])
        try:
            return table.write_run(rows.join(newer, settled, "left_anti"), run_id, "revise",
                                   orders=orders.join(newer, settled, "left_anti"), delivery=number, after=last)
        except Overtaken:
            continue
    return False


def compact(table: FactTable) -> bool:
    """Store the visible rows as one run; False if they are one already.

    Runs that commit meanwhile stay visible: the compaction only stands for
    those it has read.
    """
    commits = table.live()
    if len(commits) < 2:
        return False
    return table.write_run(table.read(commits), uuid.uuid4().hex, "compact", upto=commits[-1].seq)
