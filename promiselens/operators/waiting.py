"""Where ordered lines wait: backlog by day, waits before each milestone, and time to shipping.

The jobs read the staged lines alone.  Exactly repeated rows count once; rows
that differ in any column are different lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiselens.config import PromiseConfig, as_of_literal
from promiselens.functions.timeparts import microseconds_between
from promiselens.operators.quantiles import exact_quantiles
from promiselens.sources.schemas import LINE_COLUMNS
from promiselens.sources.tables import lit_date

MICROS_PER_HOUR = 3_600_000_000
#: The steps of a line's way to the customer, with the time each was reached.
MILESTONES = {"allocated": "allocated_at", "received": "received_at", "dispatched": "dispatch_created_at",
              "picking": "picking_started_at", "shipped": "shipped_at"}


def distinct_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of the distinct rows.

    Rows are told apart by a digest of all columns, so that the shuffle carries
    32 bytes for them instead of the whole row.
    """
    texts = F.array(*[F.col(c).cast("string") for c in LINE_COLUMNS])
    return lines.select(*columns, F.unhex(F.sha2(F.to_json(texts), 256)).alias("_row")).distinct().drop("_row")


def _ordered(lines: DataFrame) -> DataFrame:
    """Distinct lines that have an order date and weren't cancelled."""
    kept = lines.where(F.col("order_date").isNotNull() & ~F.coalesce(F.col("cancelled") == 1, F.lit(False)))
    return distinct_lines(kept, ["warehouse", "order_date", "promised_date", "shipped_at"])


def daily_backlog(lines: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Per warehouse and day up to the run's: lines ordered but not shipped by the end of the day, and those overdue.

    Each line opens on its order date, becomes overdue the day after its
    promised date, and leaves both counts on the day it ships.  Running sums
    over these events give the counts, so a line costs at most four events
    however long it waits.
    """
    today = lit_date(cfg.as_of_date)
    shipped = F.to_date("shipped_at")
    opened = F.col("order_date")
    overdue = F.greatest(opened, F.date_add("promised_date", 1))

    def event(day: Column, open_lines: int, overdue_lines: int) -> Column:
        return F.struct(day.alias("day"), F.lit(open_lines).alias("open_lines"), F.lit(overdue_lines).alias("overdue_lines"))

    def while_open(start: Column, *counts: int) -> list[Column]:
        waits = start.isNotNull() & (shipped.isNull() | (shipped > start))
        return [F.when(waits, event(start, *counts)), F.when(waits & shipped.isNotNull(), event(shipped, *[-n for n in counts]))]

    # greatest() skips nulls, but a line without a promised date is never overdue
    overdue = F.when(F.col("promised_date").isNotNull(), overdue)
    events = F.filter(F.array(event(opened, 0, 0), *while_open(opened, 1, 0), *while_open(overdue, 0, 1)), lambda e: e["day"] <= today)
    changes = (_ordered(lines).select("warehouse", F.inline(events)).groupBy("warehouse", "day")
               .agg(F.sum("open_lines").alias("open_lines"), F.sum("overdue_lines").alias("overdue_lines")))
    every_day = changes.groupBy("warehouse").agg(F.min("day").alias("first")).select(
        "warehouse", F.explode(F.sequence("first", today)).alias("day"), F.lit(0).cast("long").alias("open_lines"),
        F.lit(0).cast("long").alias("overdue_lines"))
    until = Window.partitionBy("warehouse").orderBy("day")
    return (changes.unionByName(every_day).groupBy("warehouse", "day")
            .agg(F.sum("open_lines").alias("open_lines"), F.sum("overdue_lines").alias("overdue_lines"))
            .select("warehouse", "day", F.sum("open_lines").over(until).alias("open_lines"),
                    F.sum("overdue_lines").over(until).alias("overdue_lines")))


def milestone_waits(lines: DataFrame) -> DataFrame:
    """Per warehouse, milestone and lateness: how many hours lines waited since the milestone before.

    That is the nearest earlier one a line has reached, order validation
    included.  Waits are negative where events were recorded out of order.
    """
    rows = distinct_lines(lines, ["warehouse", "late_active", "validated_at", *MILESTONES.values()])
    waits, before = [], [F.col("validated_at")]
    for name, column in MILESTONES.items():
        wait = microseconds_between(F.coalesce(*before), F.col(column))
        waits.append(F.struct(F.lit(name).alias("milestone"), wait.alias("wait")))
        before.insert(0, F.col(column))
    rows = rows.select("warehouse", "late_active", F.inline(F.array(*waits))).where(F.col("wait").isNotNull())
    keys = ["warehouse", "milestone", "late_active"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("waits"), F.count_if(F.col("wait") < 0).alias("negative_waits"))
    middle = exact_quantiles(rows, keys, "wait", {"median": 0.5, "p90": 0.9}, MICROS_PER_HOUR)
    same = F.lit(True)
    for k in keys:
        same = same & counts[k].eqNullSafe(middle[k])
    return counts.join(middle, same).select(
        *[counts[k] for k in keys], "waits", "negative_waits",
        (F.col("median") / MICROS_PER_HOUR).alias("median_hours"), (F.col("p90") / MICROS_PER_HOUR).alias("p90_hours"))


def shipping_survival(lines: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Per warehouse and number of days after the order: the share of lines that still waits to ship.

    This is the Kaplan-Meier estimate: a line that hasn't shipped counts as
    waiting up to the run's day, and no longer after it.
    """
    today = lit_date(cfg.as_of_date)
    shipped = F.col("shipped_at") <= as_of_literal(cfg)
    end = F.when(shipped, F.to_date("shipped_at")).otherwise(today)
    days = F.greatest(F.datediff(end, "order_date"), F.lit(0)).cast("long")
    counts = (_ordered(lines).where(F.col("order_date") <= today).groupBy("warehouse", days.alias("days"))
              .agg(F.count(F.lit(1)).alias("lines"), F.count_if(shipped).alias("shipped")))
    onward = Window.partitionBy("warehouse").orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("lines").over(onward)).where("shipped > 0")
    until = Window.partitionBy("warehouse").orderBy("days")
    return at_risk.select("warehouse", "days", "at_risk", "shipped",
                          F.product(1 - F.col("shipped") / F.col("at_risk")).over(until).alias("waiting_share"))
