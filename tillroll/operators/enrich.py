"""Joins of sales to the product and store dimensions.

Dimension keys are unique after cleaning, so every join is many-to-one and a
left join keeps the fact row count.  No join is forced to broadcast: Catalyst
broadcasts a dimension only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (a size check it performs from
statistics), adaptive execution re-checks that at run time from the real
shuffle size, and otherwise the join is a sort-merge join whose skewed fact
partitions (a flagship store, best-selling products) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import clean_text
from tillroll.operators.reports import revenue
from tillroll.schemas import ENRICHED_COLUMNS


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Attach a unique-keyed dimension to a fact table on ``key``."""
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type: {how!r}")
    return fact.join(dim, on=key, how=how)


def enrich_sales(sales: DataFrame, products: DataFrame, stores: DataFrame,
                 how: str = "left", keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales with store name and location and product name and category.

    ``keep`` names further columns of the sales that stay.
    """
    joined = join_dimension(join_dimension(sales, products, "product_id", how),
                            stores, "store_id", how)
    return joined.select(*ENRICHED_COLUMNS, *keep)


def dimension_keys(raw: DataFrame, key: str) -> DataFrame:
    """Distinct trimmed, non-empty keys of a delivery feed."""
    return raw.select(clean_text(key).alias(key)).filter(F.col(key).isNotNull()).distinct()


def orphan_sales(sales: DataFrame, product_keys: DataFrame, store_keys: DataFrame) -> DataFrame:
    """One row per sale and dimension whose key has no dimension row."""
    stores = (sales.join(store_keys, "store_id", "left_anti")
              .select("transaction_id", F.lit("store").alias("dimension"),
                      F.col("store_id").alias("missing_key")))
    products = (sales.join(product_keys, "product_id", "left_anti")
                .select("transaction_id", F.lit("product").alias("dimension"),
                        F.col("product_id").alias("missing_key")))
    return stores.unionByName(products)


def orphan_key_summary(sales: DataFrame, product_keys: DataFrame,
                       store_keys: DataFrame) -> DataFrame:
    """Per missing key: orphaned cleaned sales and their revenue.

    Sales are first aggregated per store and per product (partial
    aggregation), so the anti joins see one row per key, not per sale.
    """
    def per_key(col: str, keys: DataFrame, dim: str) -> DataFrame:
        totals = (sales.groupBy(col)
                  .agg(F.count(F.lit(1)).alias("sale_count"),
                       F.sum(revenue()).alias("_rev")))
        return (totals.join(keys, col, "left_anti")
                .select(F.lit(dim).alias("dimension"), F.col(col).alias("missing_key"),
                        "sale_count", F.col("_rev").cast("decimal(38,2)").alias("revenue_at_stake")))
    return (per_key("store_id", store_keys, "store")
            .unionByName(per_key("product_id", product_keys, "product")))


def first_delivery(raw: DataFrame, key: str) -> DataFrame:
    """Least loaded_at per trimmed key of a delivery feed."""
    return (raw.select(clean_text(key).alias(key), "loaded_at")
            .filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.min("loaded_at").alias("first_seen")))


def late_dimension_sales(sales_arrival: DataFrame, product_raw: DataFrame,
                         store_raw: DataFrame) -> DataFrame:
    """Cleaned sales that arrived before their store or product was first
    delivered.  ``sales_arrival`` has transaction_id, store_id, product_id and
    sale_arrival."""
    def late(col: str, raw: DataFrame, dim: str) -> DataFrame:
        return (sales_arrival.join(first_delivery(raw, col), col, "inner")
                .filter(F.col("first_seen") > F.col("sale_arrival"))
                .select("transaction_id", F.lit(dim).alias("dimension"),
                        F.col(col).alias("key"), "sale_arrival", "first_seen"))
    return late("store_id", store_raw, "store").unionByName(late("product_id", product_raw, "product"))


def unsold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Products of the current catalogue that no cleaned sale names."""
    return products.join(sales.select("product_id").distinct(), "product_id", "left_anti")


def stores_without_sales(stores: DataFrame, sales: DataFrame) -> DataFrame:
    """Stores of the current store list that no cleaned sale names."""
    return stores.join(sales.select("store_id").distinct(), "store_id", "left_anti")


def _version_at(sales: DataFrame, history: DataFrame, key: str, cols: tuple[str, str]) -> DataFrame:
    """Attach the version of ``key`` valid at each sale's ``sale_arrival``."""
    h = history.select(F.col(key).alias("_k"), *cols, "valid_from", "valid_to")
    cond = ((sales[key] == h["_k"]) & (h["valid_from"] <= sales["sale_arrival"])
            & (h["valid_to"].isNull() | (sales["sale_arrival"] < h["valid_to"])))
    return sales.join(h, cond, "left").drop("_k", "valid_from", "valid_to")


def enrich_sales_as_of(sales_arrival: DataFrame, product_history: DataFrame,
                       store_history: DataFrame) -> DataFrame:
    """Enriched sales with the product and store versions that were current
    when each sale arrived (point-in-time join).

    The join is an equi-join on the key with a range condition on the
    arrival time, so each sale meets only its own key's few versions.  A sale
    that arrived before its product or store was first delivered gets NULLs
    for that dimension.
    """
    with_product = _version_at(sales_arrival, product_history, "product_id",
                               ("product_name", "category"))
    with_store = _version_at(with_product, store_history, "store_id", ("store_name", "location"))
    return with_store.select(*ENRICHED_COLUMNS)
