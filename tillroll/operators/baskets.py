"""Which product customers add to two or more others on a receipt."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

# A set counts as frequent from so many receipts and from this share of them, one in.
MIN_RECEIPTS, ONE_IN = 5, 200
# So many frequent sets are sent to all tasks; for more, the receipts are shuffled.
FEW_SETS = 50_000


def next_product_rules(items: DataFrame, min_receipts: int = MIN_RECEIPTS, one_in: int = ONE_IN) -> DataFrame:
    """Rules "customers with this ``basket`` add this ``suggestion``" from all
    frequent sets of three or more products.

    Sets grow level by level: a set can only be frequent if it is so without its
    last product, and if its last two products are together often enough.  Each
    level keeps the receipts of its frequent sets, so the next one looks only at
    those.  Counts are summed up before the shuffle, and a receipt of any
    length takes part in full.
    """
    baskets = materialize(items.select("receipt_id", "product_id").distinct())
    receipts = baskets.select("receipt_id").distinct().count()
    enough = F.col("together") >= max(min_receipts, -(-receipts // one_in))

    def frequent(found: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Frequent sets with their count, and the receipts that hold them."""
        counts = materialize(found.groupBy("set").agg(F.count("*").alias("together")).filter(enough))
        sets = counts.select("set")
        sets = F.broadcast(sets) if sets.count() <= FEW_SETS else sets
        return counts, materialize(found.join(sets, "set", "left_semi"))

    counts, held = frequent(baskets.select("receipt_id", F.array("product_id").alias("set")))
    levels, single = [counts], held.select("receipt_id", F.col("set")[0].alias("next"))
    pairs = None
    while not counts.isEmpty():
        last = F.element_at("set", -1)
        grown = held.join(single, "receipt_id").filter(F.col("next") > last)
        if pairs is not None:
            grown = grown.withColumn("pair", F.array(last, "next")).join(pairs, "pair", "left_semi")
        counts, held = frequent(grown.select("receipt_id", F.concat("set", F.array("next")).alias("set")))
        pairs = counts.select(F.col("set").alias("pair")) if pairs is None else pairs
        levels.append(counts)

    known = reduce(DataFrame.unionAll, levels)
    rules = known.filter(F.size("set") > 2).select("together", "set", F.explode("set").alias("suggestion")) \
        .select(F.array_remove("set", F.col("suggestion")).alias("basket"), "suggestion", "together")
    alone = levels[0].select(F.col("set")[0].alias("suggestion"), F.col("together").alias("_suggested"))
    confidence = F.col("together") / F.col("_basket")
    return rules.join(known.toDF("basket", "_basket"), "basket").join(alone, "suggestion").select(
        "basket", "suggestion", "together", confidence.alias("confidence"),
        (confidence * receipts / F.col("_suggested")).alias("lift"))
