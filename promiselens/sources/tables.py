"""Reading the raw inputs.

Each input is a Parquet table in one folder, or a named table of the session's
catalog.  Reading checks the required columns against
:mod:`promiselens.sources.schemas` and fails fast on a missing or mistyped
column; extra columns pass through.  Snapshot tables are read from a floor date
on, which Spark turns into a pushed-down filter (or partition pruning when the
table is partitioned by ``snapshot_date``).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promiselens.sources import schemas


class SchemaMismatch(ValueError):
    """A required input column is missing or has another type."""


def check_schema(df: DataFrame, required: T.StructType, table: str) -> DataFrame:
    """Fail when ``df`` lacks a required column or holds it with another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in required.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``name.parquet`` or a folder ``name``."""
    single = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(single):
        return single
    return os.path.join(base, name)


def read_table(spark: SparkSession, base: str | Mapping[str, str], name: str) -> DataFrame:
    """Read one input table and check its required columns.

    ``base`` is the folder that holds the tables, or gives each input's table name.
    """
    df = spark.table(base[name]) if isinstance(base, Mapping) else spark.read.parquet(table_path(base, name))
    required = schemas.RESTATED_LINES if name == "restated_lines" else schemas.INPUTS[name]
    return check_schema(df, required, name)


def snapshot_scan(df: DataFrame, since: dt.date | str) -> DataFrame:
    """Keep snapshot rows dated on or after ``since``; all columns unchanged."""
    return df.where(F.col("snapshot_date") >= F.lit(since).cast("date"))


@dataclass(frozen=True)
class Inputs:
    """The six raw inputs of the promise load."""

    lines: DataFrame
    orders: DataFrame
    items: DataFrame
    allocations: DataFrame
    cadence: DataFrame
    holidays: DataFrame

    def with_lines(self, lines: DataFrame) -> "Inputs":
        return Inputs(lines, self.orders, self.items, self.allocations, self.cadence, self.holidays)

    def with_allocations(self, allocations: DataFrame) -> "Inputs":
        return Inputs(self.lines, self.orders, self.items, allocations, self.cadence, self.holidays)


def read_inputs(spark: SparkSession, base: str | Mapping[str, str]) -> Inputs:
    """Read and check the six inputs, from a folder or by their table names."""
    return Inputs(
        lines=read_table(spark, base, "promise_lines"),
        orders=read_table(spark, base, "order_snapshots"),
        items=read_table(spark, base, "order_line_snapshots"),
        allocations=read_table(spark, base, "allocation_snapshots"),
        cadence=read_table(spark, base, "supplier_cadence"),
        holidays=read_table(spark, base, "public_holidays"),
    )


def lit_date(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")
