"""Whiten vectors: principal components of equal variance.

The centred vectors form a distributed block matrix.  Its product with its own
transpose is the scatter matrix, as large as a vector is long, whose
eigenvectors are found locally.  A second product with the whitening matrix
projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.parts import part_starts
from tillroll.session import materialize

# Rows of a block, blocks that a task multiplies, and tasks whose products are added up at once.
BLOCK, TOGETHER, TASKS = 1024, 16, 1024
# Variance, relative to the largest, from which a direction counts as a component.
LEAST = 1e-12


@dataclass
class Whitening:
    """What was learned: ``count`` vectors, the ``sums`` of their entries, the
    ``components`` (columns), and the ``variances`` and shares of the whole
    variance (``explained``) along them, largest first.  ``error`` is the
    largest entry by which the whitened vectors' covariance differs from the
    identity matrix."""

    count: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    error: float


def numbered(rows: DataFrame) -> DataFrame:
    """``rows``, written once, with a ``place`` from 0 without gaps."""
    marked = materialize(rows.withColumn("mark", F.monotonically_increasing_id()))
    part = F.shiftright("mark", 33)
    starts = part_starts(marked.groupBy(part.alias("part")).agg(F.count("*").alias("size")))
    # One row per task that wrote rows.
    return marked.withColumn("part", part).join(F.broadcast(starts), "part") \
        .withColumn("place", F.col("start") + F.col("mark").bitwiseAND((1 << 33) - 1)).drop("mark", "part", "start")


def block_matrix(rows: DataFrame, width: int) -> BlockMatrix:
    """The matrix of rows (place, vector array<double>)."""
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("place", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(indexed, numCols=width).toBlockMatrix(BLOCK, width)


def scatter(rows: DataFrame, count: int, width: int) -> np.ndarray:
    """Sum over ``rows`` (place below ``count``, vector) of every product of two entries."""
    total = np.zeros((width, width))
    for first in range(0, count, BLOCK * TOGETHER * TASKS):
        size = min(count - first, BLOCK * TOGETHER * TASKS)
        some = rows.where(F.col("place").between(first, first + size - 1)).withColumn("place", F.col("place") - first)
        matrix = block_matrix(some, width)
        # The last argument deals the blocks to that many tasks; without it, one task would get them all.
        product = matrix.transpose()._java_matrix_wrapper.call(
            "multiply", matrix._java_matrix_wrapper._java_model, -(-size // (BLOCK * TOGETHER)))
        total += BlockMatrix(product, width, width).toLocalMatrix().toArray()
    return total


def _rows(block: tuple) -> Iterator[tuple[int, list[float]]]:
    (number, _), values = block
    for place, row in enumerate(values.toArray(), number * BLOCK):
        yield place, row.tolist()


def whiten(vectors: DataFrame, components: int = 32) -> tuple[DataFrame, Whitening]:
    """Rotate and scale ``vectors`` so that their covariance is the identity.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers; other
    columns are ignored.  Rows whose vector is null or holds a null or
    non-finite entry are left out; shorter vectors end in zeros; repeated rows
    and ids count as often as they occur.  Sums of whole numbers are exact, so
    they don't depend on the order of rows.

    Returns ``vec_id``, ``embedding`` and ``whitened``, its values along the
    ``components`` directions of the largest variance (fewer if the vectors
    vary in fewer), and what was learned.
    """
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    rows = numbered(vectors.where(F.col("embedding").isNotNull()).where(usable).select("vec_id", "embedding"))
    sums = {r["at"]: r["total"] for r in rows.select(F.posexplode("embedding").alias("at", "value"))
            .groupBy("at").agg(F.sum("value").alias("total")).collect()}  # one row per dimension
    count, width = rows.count(), len(sums)
    sums = [sums[i] for i in range(width)]
    if not width:
        empty = np.zeros(0)
        return rows.select("vec_id", "embedding", F.array().cast("array<double>").alias("whitened")), \
            Whitening(count, sums, np.zeros((0, 0)), empty, empty, 0.0)
    padded = F.concat("embedding", F.array_repeat(F.lit(0), F.lit(width) - F.size("embedding")))
    centred = F.zip_with(padded, F.lit(sums), lambda value, total: (F.lit(count) * value - total) / F.lit(float(count)))
    centred = materialize(rows.select("place", centred.cast("array<double>").alias("vector")))

    variances, directions = np.linalg.eigh(scatter(centred, count, width) / count)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST * variances.max()] if variances.max() > 0 else order[:0]
    found = Whitening(count, sums, directions[:, order], variances[order], variances[order] / max(variances.sum(), 1e-300), 0.0)
    if not len(order):
        return rows.select("vec_id", "embedding", F.array().cast("array<double>").alias("whitened")), found

    spark = vectors.sparkSession
    matrix = found.components / np.sqrt(found.variances)
    matrix = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), Matrices.dense(*matrix.shape, matrix.ravel("F").tolist()))], 1), width, len(order))
    projected = materialize(spark.createDataFrame(
        block_matrix(centred, width).multiply(matrix).blocks.flatMap(_rows), "place long, vector array<double>"))
    found.error = float(np.abs(scatter(projected.where(F.col("place") < count), count, len(order)) / count - np.eye(len(order))).max())
    return rows.join(projected.withColumnRenamed("vector", "whitened"), "place").select("vec_id", "embedding", "whitened"), found
