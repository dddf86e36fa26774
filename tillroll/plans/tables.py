"""The cleaned tables every report starts from, built from a tables folder.

``Tables`` reads the three raw feeds once and derives the validated lines, the
cleaned sales and the two dimensions lazily; each property is a DataFrame, so
a report built from several of them is still one plan for Catalyst.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import dedup, dimensions, enrich, receipts, validation
from tillroll.sources.raw import (read_product_raw, read_receipt_raw, read_store_raw,
                                  read_txn_raw)


class Tables:
    """Raw feeds of one tables folder and the cleaned tables built on them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def txn_raw(self) -> DataFrame:
        return read_txn_raw(self.spark, self.folder)

    @cached_property
    def product_raw(self) -> DataFrame:
        return read_product_raw(self.spark, self.folder)

    @cached_property
    def store_raw(self) -> DataFrame:
        return read_store_raw(self.spark, self.folder)

    @cached_property
    def receipt_raw(self) -> DataFrame:
        return read_receipt_raw(self.spark, self.folder)

    @cached_property
    def split(self) -> tuple[DataFrame, DataFrame]:
        return validation.split_invalid(self.txn_raw)

    @property
    def valid_lines(self) -> DataFrame:
        """Typed valid lines with source_file, line_no and loaded_at."""
        return self.split[0]

    @property
    def rejected_lines(self) -> DataFrame:
        return self.split[1]

    @cached_property
    def valid_with_arrival(self) -> DataFrame:
        """Valid typed lines with loaded_at only."""
        return validation.split_invalid(self.txn_raw, keep=("loaded_at",))[0]

    @cached_property
    def valid_typed(self) -> DataFrame:
        """Valid lines with the six typed columns only; the scan then skips
        the landing columns."""
        return validation.split_invalid(self.txn_raw, keep=())[0]

    @cached_property
    def sales(self) -> DataFrame:
        """Cleaned sales: one typed row per transaction.  Validated without
        the landing columns, so the scan reads only the six business ones."""
        return dedup.pick_smallest_sale(self.valid_typed)

    @cached_property
    def products(self) -> DataFrame:
        return dimensions.clean_products(self.product_raw)

    @cached_property
    def stores(self) -> DataFrame:
        return dimensions.clean_stores(self.store_raw)

    @cached_property
    def product_keys(self) -> DataFrame:
        return enrich.dimension_keys(self.product_raw, "product_id")

    @cached_property
    def store_keys(self) -> DataFrame:
        return enrich.dimension_keys(self.store_raw, "store_id")

    def enriched(self, how: str = "left") -> DataFrame:
        return enrich.enrich_sales(self.sales, self.products, self.stores, how)

    @cached_property
    def sales_arrival(self) -> DataFrame:
        """Cleaned sales with sale_arrival, the least loaded_at among the
        transaction's valid lines, computed in the same aggregation."""
        return dedup.pick_smallest_sale(self.valid_with_arrival, first_arrival=True)

    @cached_property
    def receipts(self) -> DataFrame:
        """Cleaned receipts: one typed row per receipt item."""
        return receipts.clean_receipts(self.receipt_raw)[0]
