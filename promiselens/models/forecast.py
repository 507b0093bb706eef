"""Per-supplier forecast of the wait for a first stock reservation.

Learned from all future-stock lines.  A line with a reservation tells its
whole wait; one still waiting only tells that its wait is longer than the days
so far.  Leaving the latter out would make slow suppliers look fast, so the
mean wait is estimated as all days waited divided by the reservations they
led to.  That estimate is shrunk toward the one of all suppliers, weighted by
how many reservations back it: a supplier seen on three of them is mostly
forecast by the overall mean, one seen on three hundred by its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promiselens.config import PO_RESERVATION, PromiseConfig
from promiselens.operators import supply
from promiselens.operators.calendar import with_calendar
from promiselens.sources.schemas import LINE_ID

# Reservations' worth of weight given to the all-supplier mean.
PRIOR_WEIGHT = 10.0


def line_waits(lines: DataFrame, reservations: DataFrame, cadence: DataFrame,
               calendar: DataFrame, cfg: PromiseConfig) -> DataFrame:
    """Each future-stock line once, with its wait in business days and whether it has ended."""
    po = lines.where(F.col("reservation_type") == F.lit(PO_RESERVATION))
    enriched = supply.line_enrichment(po, reservations, cadence, [*LINE_ID, "supplier", "late_active"])
    lag = F.greatest(supply.reservation_lag_column(cfg), F.lit(0))
    return with_calendar(enriched, calendar).groupBy(*LINE_ID, "supplier").agg(
        F.min(lag).alias("wait"),
        F.max(F.col("reserved_at").isNotNull()).alias("reserved"),
    )


def reservation_lag_forecast(waits: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """One row per supplier: its lines, those still waiting, observed waits and the forecast.

    The mean and the quantiles are those of ended waits, null where none has
    ended.  The forecast is null only if no line of any supplier has a reservation.
    """
    reserved = F.col("reserved")
    ended = F.when(reserved, F.col("wait"))
    per_supplier = waits.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~reserved).alias("waiting_lines"),
        F.avg(ended).alias("mean_lag"),
        F.percentile_approx(ended, [0.5, 0.9], 10_000).alias("_q"),
        F.sum("wait").alias("_days"),
    )
    overall = waits.agg(F.try_divide(F.sum("wait"), F.count_if(reserved)).alias("_prior"))
    k = F.lit(float(prior_weight))
    return per_supplier.crossJoin(F.broadcast(overall)).select(
        "supplier", "lines", "waiting_lines", "mean_lag",
        F.col("_q")[0].cast("bigint").alias("p50_lag"),
        F.col("_q")[1].cast("bigint").alias("p90_lag"),
        ((F.col("_days") + k * F.col("_prior")) / (F.col("lines") - F.col("waiting_lines") + k))
        .alias("forecast_lag"),
    )
