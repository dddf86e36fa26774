"""Reports over one tables folder.

Each function takes a session and the folder holding ``txn_raw``,
``product_raw`` and ``store_raw`` Parquet tables (and ``receipt_raw`` for the
receipt reports) and returns a DataFrame; the
caller decides whether to show, write or collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.bands import price_band
from tillroll.operators import (assortment, baskets, changes, dedup, dimensions, enrich, learning, receipts, reports,
                                sketches, validation)
from tillroll.plans.tables import Tables
from tillroll.schemas import SALES_COLUMNS
from tillroll.session import materialize


# Cleaning and validation -------------------------------------------------

def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One trusted row per transaction_id that has a valid line."""
    return Tables(spark, folder).sales


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).products


def clean_stores(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).stores


def split_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected lines with their reasons (valid lines: ``valid_lines``)."""
    raw = Tables(spark, folder).txn_raw
    return validation.split_invalid(raw, keep=("source_file", "line_no"))[1]


def valid_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).valid_lines


def enforce_types(spark: SparkSession, folder: str) -> DataFrame:
    return validation.enforce_types(Tables(spark, folder).txn_raw)


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """transaction_id, the date text as given and its parsed date."""
    raw = Tables(spark, folder).txn_raw.select(
        "transaction_id", F.col("transaction_date").alias("date_text"))
    return validation.normalize_dates(raw, "date_text", "transaction_date")


def normalize_dates_day_first(spark: SparkSession, folder: str) -> DataFrame:
    """As ``normalize_dates``, reading NN-NN-NNNN and NN/NN/NNNN day-first."""
    raw = Tables(spark, folder).txn_raw.select(
        "transaction_id", F.col("transaction_date").alias("date_text"))
    return validation.normalize_dates(raw, "date_text", "transaction_date",
                                      day_first=("-", "/"))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return (validation.null_profile(t.txn_raw, "txn_raw")
            .unionByName(validation.null_profile(t.product_raw, "product_raw"))
            .unionByName(validation.null_profile(t.store_raw, "store_raw")))


def format_profile(spark: SparkSession, folder: str) -> DataFrame:
    return validation.format_profile(Tables(spark, folder).txn_raw)


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return validation.reject_reason_counts(Tables(spark, folder).rejected_lines)


def ambiguous_date_rows(spark: SparkSession, folder: str) -> DataFrame:
    return validation.ambiguous_date_rows(Tables(spark, folder).txn_raw)


def date_format_mix_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return validation.date_format_mix_by_store(Tables(spark, folder).txn_raw)


def unrecovered_sales(spark: SparkSession, folder: str) -> DataFrame:
    checked = validation.with_validation(Tables(spark, folder).txn_raw, keep=("loaded_at",))
    return validation.unrecovered_sales(checked)


def schema_drift_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return validation.inferred_types(Tables(spark, folder).txn_raw, SALES_COLUMNS)


def daily_feed_volume_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return validation.daily_feed_volume(Tables(spark, folder).txn_raw)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = Tables(spark, folder).txn_raw.select(*SALES_COLUMNS)
    return dedup.duplicate_report(raw, ["transaction_id"])


def deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    raw = Tables(spark, folder).txn_raw.select(*SALES_COLUMNS)
    return dedup.deduplicate(raw, ["transaction_id"])


def resend_kinds_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.resend_kinds(Tables(spark, folder).txn_raw)


def deduplicate_exact(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.deduplicate_exact(Tables(spark, folder).txn_raw)


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dimensions.dimension_conflicts(t.product_raw, t.store_raw)


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.category_spelling_variants(Tables(spark, folder).product_raw)


def product_versions(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.product_versions(Tables(spark, folder).product_raw)


def store_versions(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.store_versions(Tables(spark, folder).store_raw)


def enrich_sales_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales with the product and store versions current at arrival."""
    t = Tables(spark, folder)
    return enrich.enrich_sales_as_of(t.sales_arrival, dimensions.product_versions(t.product_raw),
                                     dimensions.store_versions(t.store_raw))


def merge_products_latest(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.merge_products_latest(Tables(spark, folder).product_raw)


# Joins -----------------------------------------------------------------------

def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).enriched("left")


def enrich_sales_inner(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).enriched("inner")


def price_category(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line's typed price and its band."""
    typed = validation.enforce_types(Tables(spark, folder).txn_raw)
    return typed.select("transaction_id", "price", price_band("price").alias("price_category"))


def banded_enriched(spark: SparkSession, folder: str) -> DataFrame:
    enriched = Tables(spark, folder).enriched("left")
    return enriched.withColumn("price_category", price_band("price"))


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enrich.orphan_sales(t.sales, t.product_keys, t.store_keys)


def orphan_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enrich.orphan_key_summary(t.sales, t.product_keys, t.store_keys)


def late_dimension_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enrich.late_dimension_sales(t.sales_arrival, t.product_raw, t.store_raw)


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enrich.unsold_products(t.products, t.sales)


def stores_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enrich.stores_without_sales(t.stores, t.sales)


# Aggregations ---------------------------------------------------------------

def revenue_by_store_category(spark: SparkSession, folder: str) -> DataFrame:
    """Over valid lines, repeated lines included (not deduplicated)."""
    t = Tables(spark, folder)
    return reports.revenue_by_store_category(t.valid_typed, t.products)


def monthly_quantity_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Over valid lines, repeated lines included (not deduplicated)."""
    t = Tables(spark, folder)
    return reports.monthly_quantity_by_category(t.valid_typed, t.products)


def cleaned_revenue_by_store_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.revenue_by_store_category(t.sales, t.products)


def cleaned_monthly_quantity_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.monthly_quantity_by_category(t.sales, t.products)


def daily_sales_by_store_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.daily_sales_by_store_category(t.sales, t.products)


def band_summary_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.band_summary_from_sales(t.sales, t.products)


def top_products_by_revenue_per_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.top_products_by_revenue_per_category(t.sales, t.products)


def store_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_revenue_rank(Tables(spark, folder).sales)


def revenue_rollup_store_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.revenue_rollup_store_category(t.sales, t.products)


def monthly_quantity_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_quantity_change(cleaned_monthly_quantity_by_category(spark, folder))


def monthly_revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_by_store(Tables(spark, folder).sales)


def cumulative_revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_revenue_by_store(monthly_revenue_by_store(spark, folder))


def product_price_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_price_range(Tables(spark, folder).sales)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_outliers(Tables(spark, folder).sales)


def late_arrivals_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_arrivals_by_store(Tables(spark, folder).valid_with_arrival)


def basket_lines_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.basket_lines_by_store(Tables(spark, folder).valid_typed)


def price_changes_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_changes(Tables(spark, folder).sales)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_abc_classes(Tables(spark, folder).sales)


def monthly_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_restatement(Tables(spark, folder).valid_lines)


def revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.revenue_by_store(t.sales, t.stores)


def revenue_by_location_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.revenue_by_location_category_from_sales(t.sales, t.products, t.stores)


def monthly_category_share(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.monthly_category_share(t.sales, t.products)


def weekly_revenue_by_location(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.weekly_revenue_by_location(t.sales, t.stores)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row of control totals from raw lines to grouped revenue.

    Line counts come from one pass over the validated lines.  Revenue is summed
    per store and product once, and each figure takes these sums through its own
    joins; the one-row results are joined side by side.
    """
    t = Tables(spark, folder)
    sums = materialize(reports.revenue_by_store_product(t.sales))
    lines = validation.with_validation(t.txn_raw, keep=()).agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.size("reasons") == 0).alias("valid_lines"),
        F.count_if(F.size("reasons") > 0).alias("rejected_lines"))

    def total(df: DataFrame, name: str, column: str = "_rev") -> DataFrame:
        return df.agg(reports.money(F.coalesce(F.sum(column), F.lit(0))).alias(name))

    def joined(how: str) -> DataFrame:
        with_product = enrich.join_dimension(sums, t.products, "product_id", how)
        return enrich.join_dimension(with_product, t.stores, "store_id", how)

    grouped = reports.group_by_store_category(sums, t.products)
    return (lines.crossJoin(sums.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("cleaned_sales")))
            .crossJoin(total(sums, "cleaned_revenue"))
            .crossJoin(total(joined("left"), "left_revenue"))
            .crossJoin(total(joined("inner"), "inner_revenue"))
            .crossJoin(total(grouped, "grouped_revenue", "total_revenue")))


# Receipts -------------------------------------------------------------------

def receipt_sizes_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.receipt_sizes(Tables(spark, folder).receipts)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return receipts.products_bought_together(Tables(spark, folder).receipts)


# Sketches and models ----------------------------------------------------------

def approx_distinct_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_products_per_store(Tables(spark, folder).sales)


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sketches.approx_price_quantiles_by_category(t.sales, t.products)


def approx_top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_products_by_units(Tables(spark, folder).sales)


def store_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return learning.store_segments(t.sales, t.products).select(
        "store_id", "segment", "total_revenue", "dominant_category")


def product_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return learning.fill_missing_categories(Tables(spark, folder).products)


def product_category_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the category classifier (one row)."""
    return learning.holdout_accuracy(Tables(spark, folder).products)


def monthly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learning.monthly_demand_forecast(cleaned_monthly_quantity_by_category(spark, folder))


def monthly_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast against actual units on the last three months of history."""
    return learning.forecast_backtest(cleaned_monthly_quantity_by_category(spark, folder))


def recommend_store_assortment(spark: SparkSession, folder: str) -> DataFrame:
    """Products that each store lacks and stores with similar sales sell well."""
    t = Tables(spark, folder)
    sales, products = materialize(t.sales), materialize(t.products)
    return assortment.recommend_products(sales, learning.store_segments(sales, products), products)


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why each category's monthly revenue changed."""
    t = Tables(spark, folder)
    return changes.revenue_change_drivers(t.sales, t.products)


def next_product_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers add to two or more others on a receipt."""
    return baskets.next_product_rules(Tables(spark, folder).receipts)
