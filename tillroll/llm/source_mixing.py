"""Mix document sources to target weights, to the word.

Every document gets a key from a hash of its id.  Within each source the
documents are range-sorted by that key and their word counts summed up from the
first; the source's budget cuts that order at one place.  A budget above the
source's size takes whole passes over it first.  The sums are computed in
ranges of the key (a sum within each range plus the total of the ranges before
it), so one source may hold most of the corpus.  Only DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.repeats import one_row_per_id
from tillroll.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
# Leading bits of the key that name its range: 4096 ranges a source.
RANGE_BITS = 12


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from rows (source, source_size).

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on
    and share the total size by weight.  No target exceeds ``MAX_PASSES`` times
    its source's size; the excess goes to the others by weight.
    """
    ranked = sizes.withColumn("weight", (F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    # In this order the limited sources come first; `level` is the share of one
    # unit of weight if exactly the sources before this one are at their limit.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    levels = ranked.withColumn("total", F.sum("source_size").over(Window.partitionBy())) \
        .withColumn("level", (F.col("total") - MAX_PASSES * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                    / F.sum("weight").over(after)) \
        .withColumn("free", MAX_PASSES * F.col("source_size") / F.col("weight") > F.col("level")) \
        .withColumn("level", F.first(F.when(F.col("free"), F.col("level")), ignorenulls=True)
                    .over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    limit = (MAX_PASSES * F.col("source_size")).cast("double")
    return levels.select("source", "source_size",
                         F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit).alias("target"))


def take_words(documents: DataFrame) -> DataFrame:
    """How many words of each document the mix takes.

    ``documents`` needs a non-null ``doc_id``, ``text`` and ``source``; other
    columns are ignored.  Returns ``doc_id``, ``size`` (words, 0 for a null
    text), ``source_size``, ``target`` (both of its source) and ``taken``.  The
    taken words of a source add up to its target, rounded to a word; the
    document at the cut is taken in part.  Equal keys are ordered by id, so a
    rerun takes the same words.  A null source is a source of its own.
    """
    sized = materialize(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("key")).withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS)))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))) \
        .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))) \
        .select(F.col("source").alias("s"), F.col("range").alias("r"), "start", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    return sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))) \
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))) \
        .withColumn("passes", passes) \
        .select("doc_id", "size", "source_size", "target", (
            F.col("passes") * F.col("size")
            + F.greatest(F.lit(0), F.least("size", rest - F.col("start") - F.col("before")))).cast("long").alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    Documents stay whole: one that a budget cuts is kept in full, so a source
    exceeds its target by less than one document.  Columns stay as they are.
    Documents without words have no part in the mix.  Repeated rows count once,
    and documents without an id get one.
    """
    documents = one_row_per_id(documents)
    taken = take_words(documents).where("taken > 0") \
        .select(F.col("doc_id").alias("taken_id"), F.ceil(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return documents.join(taken, documents.doc_id == F.col("taken_id")) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*[documents[c] for c in documents.columns])
