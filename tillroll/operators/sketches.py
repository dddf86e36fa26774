"""Approximate reports that stay cheap as sales grow.

Every sketch here is mergeable: each task summarises its own rows, only the
summaries are shuffled, and a hot store, product or category never sends its
sales to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HLL register count 2^12: relative standard error about 1.6%; small sets
# are counted exactly by the sketch's list and set modes.
HLL_LG_K = 12
# Counters kept per task by the heavy-hitter summary; an estimate is at most
# (all units) / (counters + 1) below the true total.
TOP_COUNTERS = 2000


def approx_distinct_products_per_store(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct products each store sold."""
    return (sales.groupBy("store_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k))
                 .cast("bigint").alias("approx_products")))


def approx_price_quantiles_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile unit price per category (each sale
    counts once).  Each value is a price that occurs in the category.

    Sales are counted per product and price before the product join, and the
    quantiles read from cumulative counts: the window holds one row per distinct
    price of a category, not per sale.
    """
    counts = (sales.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("_n"))
              .join(products.select("product_id", "category"), "product_id", "left")
              .groupBy("category", "price").agg(F.sum("_n").alias("_n")))
    category = Window.partitionBy("category")
    ranked = (counts.withColumn("_rank", F.sum("_n").over(category.orderBy("price")))
              .withColumn("_all", F.sum("_n").over(category)))
    return ranked.groupBy("category").agg(*[
        F.min(F.when(F.col("_rank") * 100 >= F.col("_all") * percent, F.col("price"))).alias(f"p{percent}")
        for percent in (50, 90, 99)])


def _heavy_hitters(counters: int):
    """Weighted Misra-Gries summary of one partition's (product_id, units).

    Per Arrow batch the units are summed per product (vectorised) and merged
    into the running summary; whenever it exceeds ``counters`` entries the
    (counters+1)-th largest count is subtracted from all and non-positive
    entries are dropped.  The total subtracted from any one product is at
    most the partition's units / (counters + 1).
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        for pdf in batches:
            part = pdf.groupby("product_id", sort=False)["units"].sum()
            acc = acc.add(part, fill_value=0)
            if len(acc) > counters:
                cut = acc.nlargest(counters + 1).iloc[-1]
                acc = acc - cut
                acc = acc[acc > 0]
        yield pd.DataFrame({"product_id": acc.index.astype(str),
                            "units": acc.values.astype("int64")})
    return summarise


def approx_top_products_by_units(sales: DataFrame, top_n: int = 20,
                                 counters: int = TOP_COUNTERS) -> DataFrame:
    """The ``top_n`` products by units from merged heavy-hitter summaries.

    Only products that survive some task's summary are ever counted; the
    summaries (at most ``counters`` rows per task) are merged by a sum per
    product and the top ``top_n`` taken.
    """
    units = sales.select("product_id", F.col("quantity").cast("long").alias("units"))
    summaries = units.mapInPandas(_heavy_hitters(counters), "product_id string, units long")
    merged = summaries.groupBy("product_id").agg(F.sum("units").alias("units_estimate"))
    return (merged.orderBy(F.col("units_estimate").desc(), F.col("product_id"))
            .limit(top_n))
