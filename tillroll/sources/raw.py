"""Readers for the raw feeds as the loader lands them.

A tables folder holds ``txn_raw.parquet``, ``product_raw.parquet``,
``store_raw.parquet`` and, for the receipt reports, ``receipt_raw.parquet``.  Reads use the fixed schemas, so no inference pass runs,
and Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw feed (``txn_raw``, ``product_raw``, ``store_raw`` or ``receipt_raw``)."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_txn_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "txn_raw")


def read_product_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "product_raw")


def read_store_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "store_raw")


def read_receipt_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "receipt_raw")
