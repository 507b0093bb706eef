"""One order holding a third of all lines: results stay exact and the hot key is split.

The input is derived from the small data set: a third of the staged lines are
moved into one web order.  Joins are forced to shuffle (no broadcast) and the
skew thresholds lowered, so adaptive execution must split the hot order's
partition; the load must still give the rows that it gives with usual settings.
"""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.sql import functions as F

from promiselens.plans.jobs import plan_for
from promiselens.sources.schemas import INPUTS
from tests.conftest import AS_OF, WINDOW_MONTHS

# A skewed partition is split along the map tasks that wrote it, so the tiny
# test tables are also read in many small splits, as large tables are.
SKEW_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "2k",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def hot_dir(spark, small_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("hot"))
    for name in INPUTS:
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "promise_lines":
            hot = F.pmod(F.xxhash64("order_no", "line_no", "article"), F.lit(3)) == 0
            df = df.withColumns({
                "store": F.when(hot, F.lit("380")).otherwise(F.col("store")),
                "order_no": F.when(hot, F.lit(99999999).cast("bigint")).otherwise(F.col("order_no")),
                "order_date": F.when(hot, F.lit("2025-03-03").cast("date")).otherwise(F.col("order_date")),
            })
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.fixture(scope="module")
def usual_rows(spark, hot_dir):
    return collections.Counter(map(tuple, plan_for(spark, hot_dir, AS_OF, WINDOW_MONTHS).fact.collect()))


@pytest.fixture()
def skew_settings(spark, usual_rows):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_order_is_exact_and_split(spark, hot_dir, usual_rows, skew_settings):
    plan = plan_for(spark, hot_dir, AS_OF, WINDOW_MONTHS)
    fact = plan.fact
    rows = fact.collect()
    assert collections.Counter(map(tuple, rows)) == usual_rows
    assert sum(1 for r in rows if r.order_no == 99999999) > len(rows) // 5
    final = fact._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in final
