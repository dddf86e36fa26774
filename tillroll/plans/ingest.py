"""The landing ingest job: read a landed CSV feed, normalise the sale date
column of sales in place, and write the result.

One function serves the three feeds.  Its keywords are those of a job
configuration (file_type, file_path, output_path, date_column), so a
configuration file maps onto it directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.validation import normalize_dates
from tillroll.schemas import PRODUCT_COLUMNS, SALES_COLUMNS, STORE_COLUMNS
from tillroll.sources.files import read_csv, write_table

FEEDS = {"sales": SALES_COLUMNS, "products": PRODUCT_COLUMNS, "stores": STORE_COLUMNS}


def check_job(file_type: str, date_column: str | None) -> None:
    """Reject a bad configuration before any data is read."""
    if file_type not in FEEDS:
        raise ValueError(f"unknown file_type {file_type!r}; expected one of {sorted(FEEDS)}")
    if file_type == "sales" and not (date_column or "").strip():
        raise ValueError("date_column is required for sales")


def ingest_frame(spark: SparkSession, file_type: str, file_path: str,
                 date_column: str | None = None) -> DataFrame:
    """The landed feed as text columns, with the sales date parsed."""
    check_job(file_type, date_column)
    df = read_csv(spark, file_path)
    if file_type == "sales":
        if date_column not in df.columns:
            raise ValueError(f"date_column {date_column!r} is not a column of {file_path}")
        df = normalize_dates(df, date_column, date_column)
    return df


def ingest(spark: SparkSession, file_type: str, file_path: str, output_path: str,
           date_column: str | None = None, format: str = "csv") -> None:
    """Run one ingest job; a rerun replaces ``output_path``."""
    df = ingest_frame(spark, file_type, file_path, date_column)
    write_table(df, output_path, format=format, mode="overwrite")


def read_ingested(spark: SparkSession, output_path: str, file_type: str,
                  format: str = "csv", date_column: str | None = "transaction_date") -> DataFrame:
    """Read an ingest output back with the feed's columns; the sales date
    column as a date, everything else as text."""
    columns = FEEDS[file_type]
    if format == "parquet":
        return spark.read.parquet(output_path).select(*columns)
    df = read_csv(spark, output_path)
    if file_type == "sales" and date_column:
        df = df.withColumn(date_column, df[date_column].cast("date"))
    return df.select(*columns)
