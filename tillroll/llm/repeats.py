"""One row for each document id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def one_row_per_id(documents: DataFrame) -> DataFrame:
    """``documents`` with a unique, non-null ``doc_id`` (long).

    A row without an id gets a hash of its other columns as one, so its copies
    count as repeats.  Of rows with the same id the smallest, column by column,
    stays.  Only the rows of repeated ids are shuffled whole.
    """
    others = [c for c in documents.columns if c != "doc_id"]
    named = documents.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(*others)))
    repeated = materialize(named.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return named
    first = named.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*others)).alias("row"))
    return named.join(repeated, "doc_id", "left_anti").select(documents.columns) \
        .unionAll(materialize(first.select("doc_id", "row.*").select(documents.columns)))
