"""Lateness risk of a staged line, learned with Spark ML.

Features are what is known before delivery: the order's channel, store and
size, the reservation type and warehouse, the promised horizon, how long the
allocation took, supplier plan and receipt dates, blocked stock, and the
warehouse's cutoff and shipping times.  The label is ``late``; lines with a
null label are not trained on.  Lateness outcomes (``late_active`` and its
day buckets), cancellation and the upstream cause flags are never features.

The model is a logistic regression over hashed categories and standardised
numbers, trained by distributed L-BFGS: deterministic for the same inputs,
and scoring is a per-row projection with no shuffle.  Hashing keeps the model's
width fixed, however many stores, warehouses and carriers the lines name.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promiselens.config import CARRIER_PENDING, PO_RESERVATION
from promiselens.functions.parsing import date_at_clock
from promiselens.functions.timeparts import hour_boundaries, minute_boundaries
from promiselens.sources.schemas import LINE_ID

CATEGORIES = ["channel", "warehouse_category", "store", "warehouse", "carrier"]

# Slots that the category values are hashed into.
CATEGORY_SLOTS = 4096


def _days(a: str, b: str) -> Column:
    return F.datediff(F.to_date(F.col(b)), F.to_date(F.col(a))).cast("double")


def feature_columns() -> dict[str, Column]:
    """Numeric features; each null becomes 0 with a separate missing indicator."""
    cutoff = date_at_clock("cutoff_date", "cutoff_time")
    raw = {
        "is_po": (F.col("reservation_type") == F.lit(PO_RESERVATION)).cast("double"),
        "order_lines": F.col("order_line_count").cast("double"),
        "horizon_days": _days("order_date", "promised_date"),
        "alloc_minutes": minute_boundaries(F.col("validated_at"), F.col("allocated_at")).cast("double"),
        "plan_vs_promise": _days("promised_date", "planned_receipt_at"),
        "receipt_vs_plan": _days("planned_receipt_at", "received_at"),
        "receipt_vs_promise": _days("promised_date", "received_at"),
        "blocked": F.col("block_code").isNotNull().cast("double"),
        "blocked_days": F.col("blocked_days").cast("double"),
        "dispatch_vs_promise": _days("promised_date", "dispatch_date"),
        "picking_hours": hour_boundaries(F.col("dispatch_created_at"), F.col("picking_started_at")).cast("double"),
        "ship_vs_cutoff_hours": hour_boundaries(cutoff, F.col("shipped_at")).cast("double"),
        "warehouse_ship_vs_cutoff_hours": hour_boundaries(cutoff, F.col("warehouse_shipped_at")).cast("double"),
        "ship_vs_promise": _days("promised_date", "shipped_at"),
        "carrier_pending": (F.col("carrier") == F.lit(CARRIER_PENDING)).cast("double"),
        "has_availability_code": F.col("availability_code").isNotNull().cast("double"),
    }
    out = {}
    for name, expr in raw.items():
        out[f"f_{name}"] = F.coalesce(expr, F.lit(0.0))
        out[f"m_{name}"] = expr.isNull().cast("double")
    return out


def features(lines: DataFrame) -> DataFrame:
    cats = {f"c_{c}": F.coalesce(F.col(c), F.lit("<null>")) for c in CATEGORIES}
    return lines.withColumns({**feature_columns(), **cats})


def _pipeline(numeric: list[str]) -> Pipeline:
    hasher = FeatureHasher(inputCols=[f"c_{c}" for c in CATEGORIES], outputCol="_categories",
                           numFeatures=CATEGORY_SLOTS)
    assembler = VectorAssembler(inputCols=numeric, outputCol="_numeric")
    scaler = StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True)
    full = VectorAssembler(inputCols=["_scaled", "_categories"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001,
                            elasticNetParam=0.0)
    return Pipeline(stages=[hasher, assembler, scaler, full, lr])


def fit(lines: DataFrame) -> PipelineModel:
    """Train on lines with a non-null ``late`` label."""
    feats = features(lines.where(F.col("late").isNotNull())).withColumn(
        "label", (F.col("late") == 1).cast("double"))
    numeric = sorted(c for c in feats.columns if c.startswith(("f_", "m_")))
    return _pipeline(numeric).fit(feats)


def score(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Every line with its probability of being late."""
    scored = model.transform(features(lines))
    return scored.select(*LINE_ID, vector_to_array("probability")[1].alias("p_late"))


def late_line_classifier(lines: DataFrame) -> DataFrame:
    """Train on every labelled line and score every line, repeated rows kept."""
    return score(fit(lines), lines)
