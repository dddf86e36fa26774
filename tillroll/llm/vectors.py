"""Vectors of an embedding column as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_id(embeddings: DataFrame) -> DataFrame:
    """(vec_id long, embedding array<float>), one row for each id.

    Of rows with the same id the smallest vector stays; rows without an id are
    left out, as no result could name them.
    """
    return embeddings.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")) \
        .agg(F.min(F.col("embedding").cast("array<float>")).alias("embedding"))


def usable(ids: pa.ChunkedArray, column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors (float32 rows) that can be compared.

    Null and zero vectors and those that hold a null, infinite or non-number
    component are left out.  Shorter vectors are padded with zeros.
    """
    ids = ids.to_numpy()
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(pc.list_flatten(column), float("nan")).to_numpy(zero_copy_only=False)
    out = np.zeros((len(ids), int(lengths.max(initial=0))), np.float32)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    good = np.isfinite(out).all(1) & out.any(1)
    return ids[good], out[good]


def widen(matrix: np.ndarray, columns: int) -> np.ndarray:
    """``matrix`` with zero columns added up to ``columns``."""
    return np.pad(matrix, ((0, 0), (0, columns - matrix.shape[1]))) if matrix.shape[1] < columns else matrix
