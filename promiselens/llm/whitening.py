"""Whitens embeddings with the distributed block matrices of Spark MLlib.

Whitened vectors have no correlated components, and each has a variance of one.
The rows are centred, numbered and cut into the blocks of a ``BlockMatrix``.  The
product of its transpose with itself is the scatter matrix, whose eigenvectors
fit on the driver: they only grow with the length of a vector.  A second product
projects all rows on the strongest of them.

Entries are whole numbers, so that sums over any number of rows are exact.  Null
vectors, those with null or non-finite entries, and those of another length than
most (of equally common lengths, the longer) are left out.  A component along
which the vectors don't vary can't be whitened and is left out too, so that a
single vector, or copies of one, have no rows.  Repeated rows are kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm.rows import read_table, stored

COMPONENTS = 32
#: Rows of a block, and blocks that one task multiplies.
BLOCK_ROWS = 4096
TASK_BLOCKS = 8
#: Spark numbers rows from this multiple of their partition's number on.
_PARTITION = 1 << 33


@dataclass(frozen=True)
class Whitened:
    """``rows`` hold the id, ``deviation`` and ``whitened``, an array by component.

    ``deviation`` is the sum of ``(count * entry - sum) ** 2`` over a vector's
    entries, null beyond 64 bits.  ``explained`` is each component's share of the
    variance, ``error`` the largest difference of the result's covariance from
    the identity matrix.
    """

    rows: DataFrame
    count: int
    explained: list[float]
    error: float


def whole_entries(vectors: DataFrame, scale: int, offset: int, *, vector_column: str = "embedding") -> DataFrame:
    """The rows whose vector is complete and finite, with ``entries``, floor(``scale`` * entry) + ``offset``."""
    entries = F.col(vector_column).cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return vectors.where(entries.isNotNull() & finite).withColumn(
        "entries", F.transform(entries, lambda c: F.floor(c * scale).cast("long") + offset))


def _numbered(vectors: DataFrame, id_column: str) -> tuple[DataFrame, int, int]:
    """``id``, ``entries`` and ``row``, counted from 0, of vectors of the most common length; their count and length."""
    vectors = vectors.where(F.size("entries") > 0)
    sizes = vectors.groupBy(F.size("entries").alias("size")).count()
    top = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = top["size"] if top else 0
    # the numbers depend on the partitions, which are fixed once stored
    kept = stored(vectors.where(F.size("entries") == size).select(
        F.col(id_column).alias("id"), "entries", F.monotonically_increasing_id().alias("place")))
    part = F.floor(F.col("place") / _PARTITION).cast("int")
    counts = dict(kept.groupBy(part.alias("part")).count().collect())
    before = [0, *accumulate(counts.get(k, 0) for k in range(max(counts, default=0)))]
    row = F.get(F.lit(before).cast("array<long>"), part) + F.col("place") % _PARTITION
    return kept.select("id", "entries", row.alias("row")), sum(counts.values()), size


def _product(a: BlockMatrix, b: BlockMatrix, parts: int) -> BlockMatrix:
    """``a`` times ``b``, the side they share dealt to ``parts`` tasks.

    PySpark's own ``multiply`` lacks that argument of MLlib's and would send all
    blocks of a scatter matrix to a single task.
    """
    found = a._java_matrix_wrapper.call("multiply", b._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(found, a.rowsPerBlock, b.colsPerBlock)


def _covariance(centred: BlockMatrix, count: int) -> np.ndarray:
    parts = -(-count // (BLOCK_ROWS * TASK_BLOCKS))
    return _product(centred.transpose(), centred, parts).toLocalMatrix().toArray() / count


def whiten(vectors: DataFrame, components: int = COMPONENTS, *, id_column: str = "vec_id") -> Whitened:
    """Whitens the vectors in ``entries``, an array of whole numbers, along the strongest components."""
    spark = vectors.sparkSession
    rows, count, size = _numbered(vectors, id_column)
    totals = dict(rows.select(F.posexplode("entries")).groupBy("pos").agg(F.sum("col")).collect())
    sums = F.lit([totals[k] for k in range(size)] if totals else []).cast("array<long>")
    apart = F.zip_with("entries", sums, lambda x, s: x * count - s)
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"),
                          lambda a, d: (a + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    told = rows.select(F.col("id").alias(id_column), "row", squares.try_cast("long").alias("deviation"))

    strongest: list[int] = []
    if count:
        centred = rows.select("row", array_to_vector(F.transform(apart, lambda d: d.cast("double") / count)).alias("vector"))
        blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), count, size).toBlockMatrix(BLOCK_ROWS, size)
        values, axes = np.linalg.eigh(_covariance(blocks, count))
        strongest = [int(k) for k in np.argsort(-values)[:components] if values[k] > size * np.finfo(float).eps * values.max()]
    if not strongest:
        return Whitened(told.select(id_column, "deviation", F.lit([]).cast("array<double>").alias("whitened")).limit(0), count, [], 0.0)

    onto = axes[:, strongest] / np.sqrt(values[strongest])
    turn = spark.sparkContext.parallelize([((0, 0), Matrices.dense(*onto.shape, onto.ravel("F")))], 1)
    projected = blocks.multiply(BlockMatrix(turn, size, len(strongest)))
    error = np.abs(_covariance(projected, count) - np.eye(len(strongest))).max()
    numbered = projected.toIndexedRowMatrix()  # Spark forgets the matrix as soon as Python holds no reference to it
    whitened = callMLlibFunc("getIndexedRows", numbered._java_matrix_wrapper._java_model)
    found = whitened.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))
    return Whitened(told.join(found, "row").drop("row"), count, (values[strongest] / values.sum()).tolist(), float(error))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each embedding and component, with the component's share of the variance."""
    found = whiten(whole_entries(read_table(spark, data_dir, "embeddings"), 64, 1_000_000))
    return found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(found.explained).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(found.error).alias("identity_error"))
