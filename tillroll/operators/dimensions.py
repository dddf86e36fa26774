"""Product and store dimensions from master-data deliveries.

A product or store may be delivered many times; the latest line (greatest
loaded_at, then line_no) is current.  Text is trimmed, empty text is NULL, and
category / location are capitalised per word so spelling variants collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import clean_text, title_words

# (key, name column, attribute column, attribute cleaned per word?)
PRODUCT_SPEC = ("product_id", "product_name", "category")
STORE_SPEC = ("store_id", "store_name", "location")


def trimmed_deliveries(raw: DataFrame, key: str, name: str, attr: str) -> DataFrame:
    """Delivery lines with cleaned text; lines whose key is blank dropped."""
    return (raw.select(clean_text(key).alias(key), clean_text(name).alias(name),
                       title_words(attr).alias(attr), "source_file", "line_no",
                       "loaded_at")
            .filter(F.col(key).isNotNull()))


# Order of deliveries: the greatest is the latest line.
DELIVERY_ORDER = ("loaded_at", "line_no", "source_file")


def latest_version(raw: DataFrame, key: str, name: str, attr: str) -> DataFrame:
    """Current row per key: the latest delivery line wins, NULLs included.

    One ``max_by`` per attribute (partial aggregation: each map task keeps
    one row per key before the shuffle).  Separate aggregates let Catalyst
    drop an attribute, and its scan column, when the caller does not use it.
    """
    lines = trimmed_deliveries(raw, key, name, attr)
    order = F.struct(*DELIVERY_ORDER)
    return (lines.groupBy(key)
            .agg(F.max_by(name, order).alias(name), F.max_by(attr, order).alias(attr)))


def clean_products(product_raw: DataFrame) -> DataFrame:
    """Current product dimension: product_id, product_name, category."""
    return latest_version(product_raw, *PRODUCT_SPEC)


def clean_stores(store_raw: DataFrame) -> DataFrame:
    """Current store dimension: store_id, store_name, location."""
    return latest_version(store_raw, *STORE_SPEC)


def delivery_span(raw: DataFrame, key: str, name: str, attr: str) -> DataFrame:
    """Current row per key plus first_loaded_at and updated_at."""
    lines = trimmed_deliveries(raw, key, name, attr)
    order = F.struct(*DELIVERY_ORDER)
    return (lines.groupBy(key)
            .agg(F.max_by(name, order).alias(name), F.max_by(attr, order).alias(attr),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("updated_at")))


def merge_products_latest(product_raw: DataFrame) -> DataFrame:
    """Product dimension with first and last delivery times."""
    return delivery_span(product_raw, *PRODUCT_SPEC)


def category_spelling_variants(product_raw: DataFrame) -> DataFrame:
    """Each raw category spelling, its cleaned form and how many lines use it."""
    return (product_raw.groupBy(F.col("category").alias("raw_category"))
            .agg(F.count(F.lit(1)).alias("line_count"))
            .select("raw_category", title_words("raw_category").alias("clean_category"),
                    "line_count"))


def _conflicts(raw: DataFrame, dimension: str, key: str, name: str, attr: str) -> DataFrame:
    lines = raw.select(clean_text(key).alias("key"), clean_text(name).alias("_a"),
                       clean_text(attr).alias("_b"), "loaded_at").filter(F.col("key").isNotNull())
    per_version = (lines.groupBy("key", "_a", "_b")
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("loaded_at").alias("_first"),
                        F.max("loaded_at").alias("_last")))
    return (per_version.groupBy("key")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").cast("bigint").alias("lines"),
                 F.min("_first").alias("first_loaded_at"), F.max("_last").alias("last_loaded_at"))
            .filter(F.col("versions") > 1)
            .select(F.lit(dimension).alias("dimension"), "key", "versions", "lines",
                    "first_loaded_at", "last_loaded_at"))


def dimension_conflicts(product_raw: DataFrame, store_raw: DataFrame) -> DataFrame:
    """Products and stores delivered in two or more differing versions.

    A version is a distinct (name, attribute) pair after trimming, compared
    exactly (case significant, NULL equal to NULL).
    """
    return (_conflicts(product_raw, "product", *PRODUCT_SPEC)
            .unionByName(_conflicts(store_raw, "store", *STORE_SPEC)))


def versions(raw: DataFrame, key: str, name: str, attr: str) -> DataFrame:
    """Name and attribute history of each key as validity intervals.

    A version starts at a key's first line and at each line whose (name,
    attribute) differs from the previous line's, NULL equal to NULL.  The
    window is partitioned by key, so each task sorts only its own keys'
    lines.  Columns: key, name, attr, valid_from, valid_to (the next
    version's start, NULL for the current one), is_current.
    """
    lines = trimmed_deliveries(raw, key, name, attr)
    w = Window.partitionBy(key).orderBy(*DELIVERY_ORDER)
    prev = F.struct(F.lag(name).over(w), F.lag(attr).over(w))
    first = F.row_number().over(w) == 1
    changed = first | ~F.struct(F.col(name), F.col(attr)).eqNullSafe(prev)
    starts = lines.withColumn("_start", changed).filter("_start")
    return starts.select(
        key, name, attr, F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
        F.lead("loaded_at").over(w).isNull().alias("is_current"))


def product_versions(product_raw: DataFrame) -> DataFrame:
    """Product name and category history as validity intervals."""
    return versions(product_raw, *PRODUCT_SPEC)


def store_versions(store_raw: DataFrame) -> DataFrame:
    """Store name and location history as validity intervals."""
    return versions(store_raw, *STORE_SPEC)
