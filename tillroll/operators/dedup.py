"""Duplicate detection and removal.

Keyed deduplication is an aggregation, not a window: ``min(struct(...))`` per
key is computed partially on the map side, so repeated lines collapse before
the shuffle, and the choice is a total order that does not depend on row order
or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import clean_text, to_sale_date
from tillroll.operators.validation import split_invalid
from tillroll.schemas import SALES_COLUMNS


def _nulls_last_key(columns: Sequence[str]) -> Column:
    """Struct ordering the columns ascending with NULLs last."""
    parts = []
    for c in columns:
        parts.append(F.col(c).isNull().alias(f"_null_{c}"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None,
                order_by: Sequence[str] | None = None) -> DataFrame:
    """Remove exact copies, or keep one row per key.

    Without ``keys`` this is ``deduplicate_exact`` (NULL equals NULL).  With keys, the
    kept row is the smallest by ``order_by`` (default: every other column in
    schema order), ascending, NULLs last.
    """
    if not keys:
        return deduplicate_exact(df)
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else others
    rest = [c for c in others if c not in order]
    best = F.min(F.struct(_nulls_last_key(order).alias("_k"),
                          *[F.col(c) for c in order + rest]).alias("_row"))
    picked = df.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]) \
                 .select(*df.columns)


def deduplicate_exact(df: DataFrame) -> DataFrame:
    """Distinct rows; lines appended twice collapse, re-sent lines stay.

    Nearly all rows differ, so collapsing them before the shuffle would only fill
    the memory of each scan task with its whole input.  They are dealt first.
    """
    return df.repartition(*df.columns).distinct()


def duplicate_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys found on two or more rows, with ``copies`` (row count) and
    ``variants`` (distinct combinations of the other columns, NULL equal to
    NULL).  ``variants > 1`` means the copies conflict.

    Exact distinct variants are counted by first collapsing identical rows
    (a partial aggregation), then counting per key, so no per-key set of rows
    is ever held in memory.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    per_variant = (df.groupBy(*keys, *others)
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (per_variant.groupBy(*keys)
            .agg(F.sum("_n").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).alias("variants"))
            .filter(F.col("copies") > 1))


def pick_smallest_sale(valid: DataFrame, first_arrival: bool = False) -> DataFrame:
    """One typed line per transaction_id: the smallest by (store_id,
    product_id, quantity, transaction_date, price).

    With ``first_arrival`` the result also has ``sale_arrival``, the least
    loaded_at among the transaction's lines, from the same aggregation.
    """
    order = SALES_COLUMNS[1:]
    aggs = [F.min(F.struct(*[F.col(c) for c in order])).alias("_b")]
    extra = []
    if first_arrival:
        aggs.append(F.min("loaded_at").alias("sale_arrival"))
        extra.append("sale_arrival")
    return (valid.groupBy("transaction_id").agg(*aggs)
            .select("transaction_id", *[F.col(f"_b.{c}").alias(c) for c in order], *extra))


def clean_sales_with_rejects(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned sales, rejected lines) from raw sales lines.

    Validation first, then one row per transaction: two spellings of one date
    compare equal once typed, and an invalid copy can never displace a valid
    one.
    """
    valid, rejected = split_invalid(raw)
    return pick_smallest_sale(valid.select(*SALES_COLUMNS)), rejected


def clean_sales(raw: DataFrame) -> DataFrame:
    """One trusted, typed row per transaction_id that has a valid line."""
    return clean_sales_with_rejects(raw)[0]


def resend_kinds(raw: DataFrame) -> DataFrame:
    """How sales lines were sent again, per store of the original line.

    A transaction's positions are its distinct (source_file, line_no); the
    earliest by (loaded_at, source_file, line_no) is the original.  Each
    later position is a re-send: 'unchanged' when its six texts equal the
    original's (NULL equal to NULL), 'date respelled' when only the date text
    differs but both parse to the same date, 'corrected' otherwise.  Extra
    copies of one position count as 'appended twice'.

    Lines are dealt by transaction once.  Positions and originals are aggregates
    of these partitions and are joined there, so no step shuffles the lines again
    or gathers those of a transaction in a window partition.
    """
    texts = F.struct(*SALES_COLUMNS)
    positions = (raw.repartition("transaction_id").groupBy("transaction_id", "source_file", "line_no")
                 .agg(F.count(F.lit(1)).alias("_copies"), F.min("loaded_at").alias("_at"),
                      F.min(texts).alias("_t")))
    order = F.struct("_at", "source_file", "line_no")
    originals = (positions.groupBy("transaction_id")
                 .agg(F.min_by("_t", order).alias("_o"), F.min(order).alias("_first")))
    joined = positions.join(originals, "transaction_id")
    later = joined.filter(F.struct("_at", "source_file", "line_no") != F.col("_first"))
    same_text = F.col("_t").eqNullSafe(F.col("_o"))
    others = [c for c in SALES_COLUMNS if c != "transaction_date"]
    same_but_date = F.struct(*[F.col(f"_t.{c}") for c in others]).eqNullSafe(
        F.struct(*[F.col(f"_o.{c}") for c in others]))
    same_date = to_sale_date(F.col("_t.transaction_date")).eqNullSafe(
        to_sale_date(F.col("_o.transaction_date")))
    kind = (F.when(same_text, F.lit("unchanged"))
            .when(same_but_date & same_date, F.lit("date respelled"))
            .otherwise(F.lit("corrected")))
    resent = later.select(clean_text(F.col("_o.store_id")).alias("store_id"), kind.alias("kind"),
                          F.lit(1).cast("bigint").alias("_n"))
    appended = (joined.filter(F.col("_copies") > 1)
                .select(clean_text(F.col("_o.store_id")).alias("store_id"),
                        F.lit("appended twice").alias("kind"),
                        (F.col("_copies") - 1).cast("bigint").alias("_n")))
    return (resent.unionByName(appended).groupBy("store_id", "kind")
            .agg(F.sum("_n").cast("bigint").alias("line_count")))
