"""A ledger of bookings on plain Parquet: each delivery is booked once, whole, and never changed.

A booking's rows go to a folder of their own.  A small record named after the
delivery then makes them visible; a delivery whose record exists is booked.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promiselens.sources.fact_store import _read_new, _write_new


class Ledger:
    """Bookings with the columns of ``schema``, one of which is ``load_no``, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _booked(self) -> dict[int, str]:
        """The folder of each booked delivery's rows."""
        records: dict[str, str] = {}
        _read_new(self.spark, f"{self.path}/_bookings", records)
        return {int(name): folder for name, folder in records.items()}

    def deliveries(self) -> set[int]:
        return set(self._booked())

    def book(self, load_no: int, rows: DataFrame) -> bool:
        """Store a delivery's bookings; False, without effect, if it has been booked before."""
        if load_no in self._booked():
            return False
        folder = f"rows-{uuid.uuid4().hex}"
        rows.where(F.col("load_no") == load_no).select(*self.schema.fieldNames()).write.parquet(f"{self.path}/{folder}")
        return _write_new(self.spark, f"{self.path}/_bookings/{load_no}", folder)

    def read(self) -> DataFrame:
        """All bookings."""
        folders = [f"{self.path}/{folder}" for folder in self._booked().values()]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)
