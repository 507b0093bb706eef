"""What would change: another grace period, longer promises, and the groups of lines worth a look first."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promiselens.config import PromiseConfig
from promiselens.operators.attribution import CUSTOMER_CHOICE, responsibility_column
from promiselens.operators.reports import late, month_of
from promiselens.operators.waiting import distinct_lines

ATTRIBUTES = ("store", "channel", "warehouse", "carrier", "reservation_type", "supplier")
#: The most days late that the staged lines tell apart.
MOST_DAYS = 5


def rule_change_impact(fact_rows: DataFrame, cfg: PromiseConfig, grace_minutes: int) -> DataFrame:
    """Fact rows whose responsibility moves if lines may ship ``grace_minutes`` after the cutoff, by old and new code.

    ``new_late_lines`` leaves out lines that become the customer's choice.
    """
    moved = responsibility_column(replace(cfg, cutoff_grace_minutes=grace_minutes))
    changed = fact_rows.withColumn("new_responsibility", moved).where(F.col("responsibility") != F.col("new_responsibility"))
    return changed.groupBy("responsibility", "new_responsibility").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late()).alias("late_lines"),
        F.count_if((F.col("late_active") > 0) & (F.col("new_responsibility") != CUSTOMER_CHOICE)).alias("new_late_lines"))


def promise_buffer_backtest(lines: DataFrame, share: str = "0.8", months: int = 6) -> DataFrame:
    """Per warehouse and month: the days its promises should have been longer, and how many lines that would have kept.

    ``buffer_days`` is the least number with which at least ``share`` of the
    warehouse's lines of the ``months`` before would have been on time; null if
    even ``MOST_DAYS`` - 1 days wouldn't have been enough or there were no lines.
    """
    days = [f"late_active_d{n}" for n in range(1, MOST_DAYS + 1)]
    kept = lines.where(F.col("promised_date").isNotNull() & ~F.coalesce(F.col("cancelled") == 1, F.lit(False)))
    delay = F.greatest(F.lit(1), *[F.when(F.col(d) > 0, n).otherwise(1) for n, d in enumerate(days, 1)])
    delay = F.when(F.col("late_active") > 0, delay).otherwise(0)
    within = [F.count_if(delay <= n).alias(f"within_{n}") for n in range(MOST_DAYS)]
    counts = distinct_lines(kept, ["warehouse", "promised_date", "late_active", *days]).groupBy(
        "warehouse", month_of("promised_date").alias("month")).agg(F.count(F.lit(1)).alias("lines"), *within)
    number = F.year("month") * 12 + F.month("month")
    earlier = Window.partitionBy("warehouse").orderBy(number).rangeBetween(-months, -1)
    needed = F.sum("lines").over(earlier) * F.lit(Decimal(share))
    enough = [F.when(F.sum(f"within_{n}").over(earlier) >= needed, n) for n in range(MOST_DAYS)]
    judged = counts.withColumn("buffer_days", F.coalesce(*enough).cast("long"))
    buffered = F.get(F.array(*[f"within_{n}" for n in range(MOST_DAYS)]), F.col("buffer_days").cast("int"))
    return judged.select("warehouse", "month", "buffer_days", "lines", F.col("within_0").alias("kept_lines"),
                         buffered.alias("buffered_kept_lines"))


def late_hotspots(fact_rows: DataFrame, least_lines: int = 20, factor: str = "1.25", attributes: Sequence[str] = ATTRIBUTES,
                  most: int = 3) -> DataFrame:
    """Groups of lines with equal values of up to ``most`` attributes that are late far more often than those around them.

    A group's share of late lines must be at least ``factor`` times that of every
    group that one attribute less describes.  Lines are counted once for each
    combination of all attributes; the groups are made from these counts.
    """
    names = list(attributes)
    cells = fact_rows.groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.count_if(late()).alias("l"))
    sets = [list(chosen) for size in range(most + 1) for chosen in combinations(names, size)]
    # an attribute that isn't part of a group has its bit set
    groups = cells.groupingSets([[F.col(c) for c in s] for s in sets], *names).agg(
        F.grouping_id(*names).alias("without"), F.sum("n").alias("lines"), F.sum("l").alias("late_lines"))
    bit = {name: 1 << (len(names) - 1 - k) for k, name in enumerate(names)}

    def has(name: str) -> Column:
        return F.col("without").bitwiseAND(bit[name]) == 0

    def key(left_out: str | None) -> Column:
        """The group itself, or the one without the attribute ``left_out``."""
        without = F.col("without") + (bit[left_out] if left_out else 0)
        return F.struct(without.alias("without"), *[(F.lit(None).cast(fact_rows.schema[n].dataType) if n == left_out else F.col(n)).alias(n)
                                                     for n in names])

    around = groups.select(key(None).alias("key"), F.col("lines").alias("n"), F.col("late_lines").alias("l"))
    parents = F.array_compact(F.array(*[F.when(has(n), key(n)) for n in names]))
    hot = groups.where((F.col("lines") >= least_lines) & (F.col("late_lines") > 0)).select("*", F.explode(parents).alias("parent"))
    exact = lambda c: F.col(c).cast("decimal(16,0)")
    over = exact("late_lines") * exact("n") >= exact("l") * exact("lines") * F.lit(Decimal(factor))
    attributes_text = F.concat_ws(",", *[F.when(has(n), F.lit(n)) for n in names])
    compared = hot.join(around, F.col("parent") == F.col("key")).groupBy("without", *names, "lines", "late_lines").agg(F.min(over).alias("hot"))
    return compared.where("hot").select(attributes_text.alias("attributes"), *names, "lines", "late_lines")
