"""Prepares the documents of a corpus for training, stage by stage.

Each stage works on what the one before kept, written as Parquet and read
again.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm import contamination, line_overlap, packing, simhash, toxicity
from promiselens.llm.rows import read_table, stored
from promiselens.session import checkpoint_dir


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the toxicity model rejects."""
    model = toxicity.fit_on(docs, toxicity.learning_labels(spark, data_dir))
    return toxicity.drop_toxic(docs, model)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes passages of lines that earlier documents have, and the documents of which nothing is left."""
    cut = line_overlap.remove_repeated_lines(docs)
    changed = F.col("lines_removed") > 0
    length = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return cut.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", length).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near duplicates.

    Rows are grouped by numbers of their own, so one of several rows with the
    same id or with none stays too.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = simhash.group(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")))
    ids = rows.select("row", F.col("doc.doc_id").alias("id"))
    first = (groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row").groupBy("component_id")
             .agg(F.min(F.struct(F.isnull("id"), "id", "row"))["row"].alias("row")))
    return rows.join(first.select("row"), "row", "left_semi").select("doc.*")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold passages of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the remaining texts into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``; returns the training sequences."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
