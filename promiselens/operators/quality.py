"""Input validation: rows whose text the load's strict conversions would reject.

The load reads store numbers, ids, line numbers, skus and clock times from
text.  Bad text does not stop it (each conversion yields null), but those rows
silently lose their reservation, cadence or timing.  This job counts them by
table and reason and can keep the rows themselves in a quarantine table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promiselens.functions.parsing import DECIMAL_TEXT, integer_text, is_clock_text
from promiselens.sources.tables import Inputs, snapshot_scan


def _bad(c: str, good: Column) -> Column:
    return F.col(c).isNotNull() & ~F.coalesce(good, F.lit(False))


def _bad_integer(c: str) -> Column:
    return _bad(c, integer_text(c).isNotNull())


def rejected_rows(inputs: Inputs, since: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Every rejected row as (table_name, reason, row as JSON); a row counts once per reason."""
    def rejected(df: DataFrame, table: str, reasons: dict[str, Column]) -> DataFrame:
        found = F.array_compact(F.array(*[F.when(bad, F.lit(reason)) for reason, bad in reasons.items()]))
        return df.withColumn("_reasons", found).where(F.size("_reasons") > 0).select(
            F.lit(table).alias("table_name"), F.explode("_reasons").alias("reason"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"))

    parts = [
        rejected(snapshot_scan(inputs.allocations, since), "allocation_snapshots",
                 {"allocation_id": _bad_integer("order_id") | _bad_integer("item_id")}),
        rejected(snapshot_scan(inputs.items, since), "order_line_snapshots",
                 {"line_ref": _bad("line_ref", F.col("line_ref").rlike(DECIMAL_TEXT) | F.col("line_ref").contains(":")),
                  "sku": _bad_integer("sku")}),
        rejected(inputs.lines, "promise_lines",
                 {"store": _bad_integer("store"), "order_time": _bad("order_time", is_clock_text("order_time")),
                  "cutoff_time": _bad("cutoff_time", is_clock_text("cutoff_time"))}),
    ]
    return reduce(DataFrame.unionByName, parts)


def count_rejections(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("bad_rows"))


def raw_input_validation(inputs: Inputs, quarantine_path: str | None = None,
                         since: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Rejected rows counted per table and reason; none when the inputs are clean.

    Reading the inputs already failed on a missing or mistyped column.  With
    ``quarantine_path`` the rejected rows are first appended there, stamped
    with a run id and time, and the counts are read back from what was written.
    """
    rejected = rejected_rows(inputs, since)
    if quarantine_path is None:
        return count_rejections(rejected)
    run_id = uuid.uuid4().hex
    stamped = rejected.withColumns({
        "run_id": F.lit(run_id),
        "quarantined_at": F.lit(dt.datetime.now().replace(microsecond=0)).cast("timestamp_ntz"),
    })
    stamped.write.mode("append").parquet(quarantine_path)
    written = rejected.sparkSession.read.schema(stamped.schema).parquet(quarantine_path)
    return count_rejections(written.where(F.col("run_id") == F.lit(run_id)))


RAW_INPUT_VALIDATION_SQL = """
SELECT table_name, reason, count(*) AS bad_rows FROM (
    SELECT 'allocation_snapshots' AS table_name, 'allocation_id' AS reason FROM allocation_snapshots
    WHERE snapshot_date >= DATE '2020-01-01'
      AND ((order_id IS NOT NULL AND NOT (regexp_full_match(order_id, '[+-]?[0-9]+') AND TRY_CAST(order_id AS BIGINT) IS NOT NULL))
        OR (item_id IS NOT NULL AND NOT (regexp_full_match(item_id, '[+-]?[0-9]+') AND TRY_CAST(item_id AS BIGINT) IS NOT NULL)))
    UNION ALL
    SELECT 'order_line_snapshots', 'line_ref' FROM order_line_snapshots
    WHERE snapshot_date >= DATE '2020-01-01' AND line_ref IS NOT NULL AND NOT contains(line_ref, ':')
      AND NOT regexp_full_match(line_ref, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
    UNION ALL
    SELECT 'order_line_snapshots', 'sku' FROM order_line_snapshots
    WHERE snapshot_date >= DATE '2020-01-01' AND sku IS NOT NULL
      AND NOT (regexp_full_match(sku, '[+-]?[0-9]+') AND TRY_CAST(sku AS BIGINT) IS NOT NULL)
    UNION ALL
    SELECT 'promise_lines', 'store' FROM promise_lines
    WHERE store IS NOT NULL AND NOT (regexp_full_match(store, '[+-]?[0-9]+') AND TRY_CAST(store AS BIGINT) IS NOT NULL)
    UNION ALL
    SELECT 'promise_lines', 'order_time' FROM promise_lines
    WHERE order_time IS NOT NULL AND NOT regexp_full_match(order_time, '([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])')
    UNION ALL
    SELECT 'promise_lines', 'cutoff_time' FROM promise_lines
    WHERE cutoff_time IS NOT NULL AND NOT regexp_full_match(cutoff_time, '([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])')
) GROUP BY table_name, reason
"""
