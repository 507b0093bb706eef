"""Running a function of texts over every row of a table."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promiselens.llm.texts import slices
from promiselens.session import checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """A copy of the rows in the checkpoint folder, which cuts lineage.

    The shuffle files that led to the rows are deleted at once instead of when
    the driver happens to collect its garbage; for that, a setting of the
    session changes while the rows are written.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    clean = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(clean, "false")
    spark.conf.set(clean, "true")
    try:
        return df.select("*").checkpoint()  # a new plan, as the setting counts when a plan is made
    finally:
        spark.conf.set(clean, before)


def written(df: DataFrame) -> DataFrame:
    """The rows as a new table in the checkpoint folder, for joins that should know its size."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(docs: DataFrame, result: str, f: Callable[[pa.Array], list], *,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text: its id and the columns that ``f`` returns for a slice of texts.

    ``result`` declares these columns.  Other columns of ``docs`` are not
    read, so their names can't clash with the result's.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(x) for x in f(part.column("text")))], names=names)

    kept = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = kept.schema["id"].dataType.simpleString()
    names = [id_column, *(x.split()[0] for x in result.split(", "))]
    return kept.mapInArrow(run, f"`{id_column}` {kind}, {result}")


def where_text(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray], text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, for whose text ``keep`` says true."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            yield part.filter(pa.array(keep(part.column(text_column)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, *,
                    id_column: str = "doc_id", text_column: str = "text") -> pa.Table:
    """Texts and labels of at most ``per_label`` documents of each label, the same ones in every run.

    ``labels`` holds ids and a ``label``; rows without a label are left out.
    """
    spread = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (labels.select(F.col(id_column).alias("id"), "label").where(F.col("label").isNotNull())
              .withColumn("n", F.row_number().over(spread)).where(F.col("n") <= per_label).drop("n"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "id").toArrow().combine_chunks().sort_by("id")


def one_array(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
