"""Schemas of the raw feeds and of the typed tables built from them."""

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

PRICE_TYPE = DecimalType(12, 2)
MONEY_TYPE = DecimalType(38, 2)

# Business columns of a sales line, in file order.
SALES_COLUMNS = ["transaction_id", "store_id", "product_id", "quantity",
                 "transaction_date", "price"]
# Landing metadata carried by every raw line.
LANDING_COLUMNS = ["source_file", "line_no", "loaded_at"]

PRODUCT_COLUMNS = ["product_id", "product_name", "category"]
STORE_COLUMNS = ["store_id", "store_name", "location"]

TXN_RAW = StructType(
    [StructField(c, StringType()) for c in SALES_COLUMNS]
    + [StructField("source_file", StringType()),
       StructField("line_no", LongType()),
       StructField("loaded_at", TimestampType())])

PRODUCT_RAW = StructType(
    [StructField(c, StringType()) for c in PRODUCT_COLUMNS]
    + [StructField("source_file", StringType()),
       StructField("line_no", LongType()),
       StructField("loaded_at", TimestampType())])

STORE_RAW = StructType(
    [StructField(c, StringType()) for c in STORE_COLUMNS]
    + [StructField("source_file", StringType()),
       StructField("line_no", LongType()),
       StructField("loaded_at", TimestampType())])

# Typed sales line, the schema of clean sales.
SALES = StructType([
    StructField("transaction_id", StringType()),
    StructField("store_id", StringType()),
    StructField("product_id", StringType()),
    StructField("quantity", IntegerType()),
    StructField("transaction_date", DateType()),
    StructField("price", PRICE_TYPE),
])

# Typed item line of a till receipt.
RECEIPTS = StructType([
    StructField("receipt_id", StringType()),
    StructField("item_no", StringType()),
    StructField("store_id", StringType()),
    StructField("product_id", StringType()),
    StructField("quantity", IntegerType()),
    StructField("transaction_date", DateType()),
    StructField("price", PRICE_TYPE),
])

RECEIPT_RAW = StructType(
    [StructField(c, StringType()) for c in RECEIPTS.names]
    + [StructField("source_file", StringType()),
       StructField("line_no", LongType()),
       StructField("loaded_at", TimestampType())])

PRODUCTS = StructType([StructField(c, StringType()) for c in PRODUCT_COLUMNS])
STORES = StructType([StructField(c, StringType()) for c in STORE_COLUMNS])

# Enriched sale: one row per cleaned sale with its dimension attributes.
ENRICHED_COLUMNS = ["transaction_id", "store_name", "location", "product_name",
                    "category", "quantity", "transaction_date", "price"]

RAW_SCHEMAS = {"txn_raw": TXN_RAW, "product_raw": PRODUCT_RAW,
               "store_raw": STORE_RAW, "receipt_raw": RECEIPT_RAW}
