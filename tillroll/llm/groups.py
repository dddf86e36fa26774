"""Streaming access to key groups inside Arrow map functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` and sorted by them, so equal keys follow
    one another within one partition."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield one table per run of equal ``key`` values (64-bit integers; nulls
    are equal to each other)."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(key)
        values, null = pc.fill_null(column, 0).to_numpy(), column.is_null().to_numpy(zero_copy_only=False)
        changes = (values[1:] != values[:-1]) | (null[1:] != null[:-1])
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(values)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and (values[start], null[start]) != current:
                yield pa.Table.from_batches(held)
                held = []
            current = values[start], null[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
