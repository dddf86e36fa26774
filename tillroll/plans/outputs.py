"""Jobs that write outputs and return what they wrote, read back.

Outputs go under the shared folder named by the session's
``spark.checkpoint.dir`` (see ``tillroll.session.shared_dir``), one
sub-folder per job; rerunning a job replaces its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import changes, learning, receipts, recovery, reports
from tillroll.plans import exports
from tillroll.plans import incremental as inc
from tillroll.plans import reports as reports_plan
from tillroll.plans import refresh
from tillroll.plans.etl import run_etl
from tillroll.plans.tables import Tables
from tillroll.plans.warehouse import load_warehouse, read_warehouse
from tillroll.schemas import RECEIPTS
from tillroll.session import fresh_dir, materialize, shared_dir
from tillroll.sources.files import write_table

# Slice read back from the enriched export.
SLICE_CATEGORIES = ("Bakery", "Meat & Seafood")
SLICE_FROM = "2024-02-01"
SLICE_TO = "2024-02-07"

# Arrival period loaded per batch by the incremental jobs.
BATCH_PERIOD = "quarter"
# Arrival period per refresh of the partitioned export, which has a folder per day.
REFRESH_PERIOD = "year"


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected lines with their reasons and the cleaned sales, and
    return the sales as written.  ``read_sales_quarantine`` has the rejects."""
    write_table(reports_plan.split_invalid(spark, folder), shared_dir(spark, "clean_sales", "quarantine"))
    path = shared_dir(spark, "clean_sales", "sales")
    exports.write_sales_parquet(Tables(spark, folder).sales, path)
    return exports.read_sales_parquet(spark, path)


def read_sales_quarantine(spark: SparkSession) -> DataFrame:
    """The lines that the last ``clean_sales`` run rejected."""
    return spark.read.parquet(shared_dir(spark, "clean_sales", "quarantine"))


def clean_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected receipt lines with their reasons and the cleaned
    receipt items, and return the items as written."""
    items, rejected = receipts.clean_receipts(Tables(spark, folder).receipt_raw)
    write_table(rejected, shared_dir(spark, "clean_receipts", "quarantine"))
    path = shared_dir(spark, "clean_receipts", "items")
    write_table(items, path)
    return spark.read.schema(RECEIPTS).parquet(path)


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales written as headered CSV parts and read back."""
    path = shared_dir(spark, "sink_csv", "clean_sales")
    exports.write_sales_csv(Tables(spark, folder).sales, path)
    return exports.read_sales_csv(spark, path)


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales written as unpartitioned Parquet and read back."""
    path = shared_dir(spark, "sink_parquet", "clean_sales")
    exports.write_sales_parquet(Tables(spark, folder).sales, path)
    return exports.read_sales_parquet(spark, path)


def export_enriched_parquet(spark: SparkSession, folder: str) -> DataFrame:
    path = shared_dir(spark, "exports", "enriched")
    exports.export_enriched_parquet(Tables(spark, folder).enriched("left"), path)
    return exports.read_enriched_export(spark, path)


def read_enriched_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """A category and date slice of the enriched export (written first)."""
    path = shared_dir(spark, "exports", "enriched_for_slice")
    exports.export_enriched_parquet(Tables(spark, folder).enriched("left"), path)
    return exports.read_enriched_export(spark, path, SLICE_CATEGORIES, SLICE_FROM, SLICE_TO)


def export_revenue_csv(spark: SparkSession, folder: str) -> DataFrame:
    path = shared_dir(spark, "exports", "revenue_csv")
    t = Tables(spark, folder)
    exports.export_revenue_csv(reports.revenue_by_store_category(t.sales, t.products), path)
    return exports.read_revenue_export(spark, path)


def export_price_categories(spark: SparkSession, folder: str) -> DataFrame:
    path = shared_dir(spark, "exports", "price_categories")
    exports.export_price_categories(
        exports.with_price_band(Tables(spark, folder).enriched("left")), path)
    return exports.read_price_categories(spark, path)


def full_retail_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end job and return the banded enriched rows it wrote."""
    t = Tables(spark, folder)
    paths = run_etl(spark, t.txn_raw, t.product_raw, t.store_raw, shared_dir(spark, "etl"))
    return exports.read_price_categories(spark, paths["price_categories"])


def incremental_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load txn_raw quarter of arrival by quarter into a fresh cleaned-sales
    table and return the table."""
    target = fresh_dir(spark, "incremental", "sales")
    inc.load_all(spark, Tables(spark, folder).txn_raw, target, inc.smallest_sale,
                 unit=BATCH_PERIOD)
    return inc.read_table(spark, target, inc.smallest_sale)


def merge_sales_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert txn_raw quarter by quarter keeping each transaction's latest valid
    line; returns the six typed columns and the winning loaded_at."""
    target = fresh_dir(spark, "incremental", "sales_latest")
    inc.load_all(spark, Tables(spark, folder).txn_raw, target, inc.latest_sale,
                 unit=BATCH_PERIOD)
    return inc.read_table(spark, target, inc.latest_sale).select(
        "transaction_id", "store_id", "product_id", "quantity", "transaction_date", "price",
        "loaded_at")


def merge_products_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert product_raw deliveries quarter by quarter into the product
    dimension with first and last delivery times."""
    target = fresh_dir(spark, "incremental", "products")
    inc.load_all(spark, Tables(spark, folder).product_raw, target, inc.product_delivery,
                 validate=False, unit=BATCH_PERIOD)
    return inc.read_table(spark, target, inc.product_delivery).select(
        "product_id", "product_name", "category", "first_loaded_at", "updated_at")


def product_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the category of every product without one.  How the model does on
    labelled products it has not seen is written first; ``read_category_accuracy``
    has it."""
    products = materialize(Tables(spark, folder).products)
    write_table(learning.holdout_accuracy(products), shared_dir(spark, "product_categories", "accuracy"))
    return learning.fill_missing_categories(products)


def read_category_accuracy(spark: SparkSession) -> DataFrame:
    """Hidden products, correct predictions and accuracy of the last
    ``product_category_classifier`` run."""
    return spark.read.parquet(shared_dir(spark, "product_categories", "accuracy"))


def refresh_enriched_export(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a new enriched export up to date year of arrival by year, rewriting
    only the partitions that each year's files change, and return it."""
    target = fresh_dir(spark, "exports", "refreshed")
    t = Tables(spark, folder)
    refresh.refresh_by_arrival(spark, t.txn_raw, t.products, t.stores, target, REFRESH_PERIOD)
    return refresh.read_export(spark, target)


def recover_rejected_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned sales with those that a repaired spelling saves, and the
    lines beyond repair; returns the sales saved.  ``repaired`` marks them in
    the table."""
    sales, rejected = recovery.recovered_sales(Tables(spark, folder).txn_raw)
    write_table(rejected, shared_dir(spark, "recovered_sales", "quarantine"))
    path = shared_dir(spark, "recovered_sales", "sales")
    write_table(sales, path)
    return spark.read.parquet(path).filter("repaired").drop("repaired")


def redate_ambiguous_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned sales with ambiguous dates read by their arrival."""
    path = shared_dir(spark, "redated_sales")
    exports.write_sales_parquet(recovery.redate_ambiguous(Tables(spark, folder).txn_raw), path)
    return exports.read_sales_parquet(spark, path)


def export_sales_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write what is new or changed in the sales, one delivery per arrival day."""
    target = fresh_dir(spark, "exports", "sales_changes")
    exports.deliver_changes(changes.sales_changes(Tables(spark, folder).valid_lines), target)
    return exports.read_changes(spark, target)


def load_sales_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds into a new warehouse, with the rejected lines of each set aside."""
    target = fresh_dir(spark, "warehouse")
    t = Tables(spark, folder)
    items, rejected = receipts.clean_receipts(t.receipt_raw)
    write_table(t.rejected_lines, f"{target}/quarantine/sales")
    write_table(rejected, f"{target}/quarantine/receipts")
    load_warehouse(spark, t.sales, items, t.products, t.stores, target)
    return read_warehouse(spark, target)
