"""Entry points of the learned jobs, as functions of a Spark session and a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promiselens.models import forecast, lateness
from promiselens.plans.jobs import plan_for
from promiselens.sources.tables import read_table


def late_line_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of lateness for every staged line, from a model trained on all labelled lines."""
    return lateness.late_line_classifier(read_table(spark, data_dir, "promise_lines"))


def reservation_lag_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per-supplier forecast of the wait for a first reservation, in business days."""
    plan = plan_for(spark, data_dir, as_of)
    waits = forecast.line_waits(plan.inputs.lines, plan.first_reservation, plan.cadence,
                                plan.calendar, plan.cfg)
    return forecast.reservation_lag_forecast(waits)
