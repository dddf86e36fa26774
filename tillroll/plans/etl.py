"""The end-to-end job: validate, type and deduplicate the three feeds, enrich
the sales, band prices and write every output.

Outputs under ``out_dir``:

=====================  ====================================================
quarantine/            rejected sales lines with their reasons (Parquet)
clean_sales/           one typed row per transaction (Parquet)
products/, stores/     current dimensions (Parquet)
enriched/              enriched sales, partitioned by category, then date
revenue_csv/           revenue per store and category (CSV)
price_categories/      enriched sales with their price band (Parquet)
=====================  ====================================================

Each stage reads the previous stage's written output, so lineage stays
short and a failed stage reruns from its inputs.  The joined sales are kept by
the executors until their exports are written, so all three exports share one
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import dedup, dimensions, enrich, reports, validation
from tillroll.plans import exports
from tillroll.sources.files import write_table


def run_etl(spark: SparkSession, txn_raw: DataFrame, product_raw: DataFrame,
            store_raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Run every stage; returns the output paths by name."""
    out = out_dir.rstrip("/")
    paths = {name: f"{out}/{name}" for name in
             ("quarantine", "clean_sales", "products", "stores", "enriched",
              "revenue_csv", "price_categories")}

    valid, rejected = validation.split_invalid(txn_raw)
    write_table(rejected, paths["quarantine"], "parquet")
    write_table(dedup.pick_smallest_sale(valid), paths["clean_sales"], "parquet")
    write_table(dimensions.clean_products(product_raw), paths["products"], "parquet")
    write_table(dimensions.clean_stores(store_raw), paths["stores"], "parquet")

    sales = spark.read.parquet(paths["clean_sales"])
    products = spark.read.parquet(paths["products"])
    stores = spark.read.parquet(paths["stores"])

    enriched = enrich.enrich_sales(sales, products, stores, "left", keep=("store_id",)).persist()
    try:
        exports.export_price_categories(exports.with_price_band(enriched), paths["price_categories"])
        exports.export_revenue_csv(reports.revenue_by_store_category(enriched), paths["revenue_csv"])
    finally:
        enriched.unpersist()
    # From the flat copy: no day folder is read back.
    exports.export_enriched_parquet(exports.read_price_categories(spark, paths["price_categories"]),
                                    paths["enriched"])
    return paths
