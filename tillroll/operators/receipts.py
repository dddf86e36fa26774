"""Till receipts: cleaned items, receipt sizes and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reports import revenue
from tillroll.operators.validation import split_invalid
from tillroll.schemas import RECEIPTS
from tillroll.session import materialize


def clean_receipts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one typed row per receipt item, rejected lines with their reasons).

    A receipt sent again replaces the earlier one: the latest valid line of an
    item counts, by arrival, file and line.  Lines are dealt by receipt, so reports
    that look at whole receipts don't shuffle the items again.
    """
    valid, rejected = split_invalid(raw, schema=RECEIPTS)
    keys = ["receipt_id", "item_no"]
    rest = [c for c in RECEIPTS.names if c not in keys]
    latest = F.max(F.struct("loaded_at", "source_file", "line_no", *rest)).alias("_r")
    items = valid.repartition("receipt_id").groupBy(*keys).agg(latest).select(*keys, *[f"_r.{c}" for c in rest])
    return items, rejected


def receipt_sizes(items: DataFrame) -> DataFrame:
    """Items, units and value per receipt in each store.

    A receipt whose rows name two stores counts in each with that store's rows.
    The median is exact: it keeps a count per distinct number of items.
    """
    per_receipt = (items.groupBy("store_id", "receipt_id")
                   .agg(F.count(F.lit(1)).alias("_items"), F.sum("quantity").alias("_units"),
                        F.sum(revenue()).alias("_value")))
    receipts = F.count(F.lit(1))
    return (per_receipt.groupBy("store_id")
            .agg(receipts.alias("receipts"), F.avg("_items").alias("avg_items"),
                 F.median("_items").alias("median_items"), F.max("_items").alias("max_items"),
                 F.avg("_units").alias("avg_units"),
                 (F.sum("_value").cast("double") / receipts).alias("avg_value")))


def products_bought_together(items: DataFrame, min_receipts: int = 5) -> DataFrame:
    """Pairs of products that stand together on at least ``min_receipts``
    receipts, with confidence both ways and lift.

    A product counts once per receipt.  Only products that are on enough
    receipts themselves can form such a pair, so the others are left out before
    receipts are joined with themselves; the pairs are then counted on the map
    side.  Adaptive execution splits the join where one receipt is very long.
    """
    baskets = materialize(items.select("receipt_id", "product_id").distinct())
    receipts = baskets.agg(F.count_distinct("receipt_id").alias("_all"))
    sold = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= min_receipts))
    common = baskets.join(sold, "product_id", "left_semi")
    a = common.withColumnRenamed("product_id", "product_a")
    b = common.withColumnRenamed("product_id", "product_b")
    pairs = (a.join(b, "receipt_id").filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
             .filter(F.col("together") >= min_receipts))
    together = F.col("together").cast("double")
    return (pairs.join(sold.toDF("product_a", "_a"), "product_a")
            .join(sold.toDF("product_b", "_b"), "product_b")
            .crossJoin(F.broadcast(receipts))
            .select("product_a", "product_b", "together",
                    (together / F.col("_a")).alias("confidence_ab"),
                    (together / F.col("_b")).alias("confidence_ba"),
                    (together * F.col("_all") / (F.col("_a").cast("double") * F.col("_b")))
                    .alias("lift")))
