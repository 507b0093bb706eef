"""Estimates against exact answers, the audit sample's laws, and the learned jobs."""

from __future__ import annotations

import collections

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from promiselens.config import PO_RESERVATION
from promiselens.models import forecast, lateness
from promiselens.operators import approx, reports
from promiselens.plans.jobs import plan_for
from promiselens.sources.schemas import LINE_ID
from tests.conftest import AS_OF, WINDOW_MONTHS


@pytest.fixture(scope="module")
def plan(spark, mid_dir):
    return plan_for(spark, mid_dir, AS_OF, WINDOW_MONTHS)


def test_distinct_estimates_within_two_percent(plan):
    est = approx.approx_late_order_count(plan.fact).collect()[0]
    exact = reports.late_counts(plan.fact).collect()[0]
    assert abs(est.late_orders - exact.late_orders) <= 0.02 * exact.late_orders
    assert abs(est.late_containers - exact.late_containers) <= 0.02 * exact.late_containers


def test_distinct_articles_per_month(plan):
    est = {r.month: r.articles for r in approx.approx_distinct_late_articles(plan.fact).collect()}
    exact = (plan.fact.where((F.col("late_kpi") > 0) & F.col("article").isNotNull())
             .groupBy(F.trunc("promised_date", "month").alias("month"))
             .agg(F.count_distinct("article").alias("n")).collect())
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[r.month] - r.n) <= 0.02 * r.n


def test_quantiles_are_exact_within_rank_tolerance(plan):
    rows = {r.store: r for r in approx.approx_reservation_lag_quantiles(plan.po_rows).collect()}
    lags = collections.defaultdict(list)
    for r in plan.po_rows.select("store", "reservation_lag").collect():
        lags[r.store].append(r.reservation_lag)
    for store, values in lags.items():
        values = sorted(v for v in values if v is not None)
        got = rows[store]
        for q, v in [(0.5, got.p50), (0.9, got.p90), (0.99, got.p99)]:
            at_most = sum(1 for x in values if x <= v) / len(values)
            below = sum(1 for x in values if x < v) / len(values)
            # v is an exact q'-quantile for some q' within q +- 0.01.
            assert below < q + 0.01 and at_most >= q - 0.01


def test_heavy_hitters(plan):
    hitters = {r.supplier: r.share for r in approx.heavy_hitter_suppliers(plan.fact_rows).collect()}
    rows = plan.fact_rows.where((F.col("late_kpi") > 0) & F.col("responsibility").startswith("SUPPLY_"))
    total = rows.count()
    for r in rows.groupBy("supplier").count().collect():
        share = r["count"] / total
        if r.supplier is not None and share >= 0.05:
            assert abs(hitters[r.supplier] - share) <= 0.1 * share
        if share < 0.045:
            assert r.supplier not in hitters


def test_audit_sample_laws(plan):
    sample = approx.stratified_audit_sample(plan.fact, n=5, seed=11)
    rows = sample.collect()
    again = approx.stratified_audit_sample(plan.fact, n=5, seed=11).collect()
    assert collections.Counter(map(tuple, rows)) == collections.Counter(map(tuple, again))
    fact = collections.Counter(map(tuple, plan.fact.collect()))
    for row, k in collections.Counter(map(tuple, rows)).items():
        assert fact[row] >= k
    per_code = collections.Counter(r.responsibility for r in rows)
    for r in plan.fact.groupBy("responsibility").count().collect():
        assert per_code[r.responsibility] == min(5, r["count"])


def test_late_line_model_beats_chance_on_held_out_orders(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/promise_lines.parquet")
    model = lateness.fit(lines.where(F.col("order_no") % 2 == 0))
    test = lines.where((F.col("order_no") % 2 == 1) & F.col("late").isNotNull())
    scored = model.transform(lateness.features(test)).withColumn("label", (F.col("late") == 1).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    assert auc >= 0.65


def test_late_line_scores_are_reproducible(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/promise_lines.parquet")
    a = lateness.late_line_classifier(lines).collect()
    b = lateness.late_line_classifier(lines).collect()
    assert len(a) == lines.count()
    assert all(0.0 <= r.p_late <= 1.0 for r in a)
    assert collections.Counter(map(tuple, a)) == collections.Counter(map(tuple, b))


def test_forecast_counts_waiting_lines(spark):
    waits = spark.createDataFrame(
        [("fast", 2, True)] * 10 + [("slow", 2, True)] * 5 + [("slow", 20, False)] * 5 + [("new", 4, False)],
        "supplier string, wait long, reserved boolean")
    rows = {r.supplier: r for r in forecast.reservation_lag_forecast(waits, prior_weight=5.0).collect()}
    prior = (20 + 10 + 100 + 4) / 15
    assert rows["fast"].forecast_lag == pytest.approx((20 + 5 * prior) / 15)
    assert rows["slow"].forecast_lag == pytest.approx((110 + 5 * prior) / 10)
    assert rows["new"].forecast_lag == pytest.approx((4 + 5 * prior) / 5)
    assert (rows["slow"].lines, rows["slow"].waiting_lines, rows["slow"].mean_lag) == (10, 5, 2.0)
    assert rows["new"].mean_lag is None and rows["new"].p50_lag is None


def test_forecast_covers_every_line_once(plan):
    waits = forecast.line_waits(plan.inputs.lines, plan.first_reservation, plan.cadence, plan.calendar, plan.cfg)
    po = plan.inputs.lines.where(F.col("reservation_type") == F.lit(PO_RESERVATION))
    assert waits.count() == po.select(*LINE_ID, "supplier").distinct().count()


def test_distinct_estimates_of_small_groups(spark):
    rows = spark.range(40_000).selectExpr("cast(id as string) value", "id % 1000 as grp")
    from promiselens.operators.approx import SKETCH_BITS
    counts = rows.groupBy("grp").agg(F.hll_sketch_estimate(F.hll_sketch_agg("value", SKETCH_BITS)).alias("n"))
    assert counts.where("abs(n - 40) > 0.8").count() == 0
