"""Arrivals and files that don't end where a batch does.  All lines are made
up for the tests."""

import datetime as dt
import os

import pytest

from tillroll.operators.validation import split_invalid
from tillroll.plans import outputs
from tillroll.schemas import TXN_RAW

MARCH = dt.datetime(2024, 3, 31, 23, 59)
APRIL = dt.datetime(2024, 4, 1, 0, 1)


def line(key, arrival, file="f1", number=2, quantity="1", date="2024-03-30", store="s1"):
    values = {"transaction_id": key, "store_id": store, "product_id": "p1", "quantity": quantity,
              "transaction_date": date, "price": "1.50", "source_file": file, "line_no": number,
              "loaded_at": arrival}
    return tuple(values[f.name] for f in TXN_RAW.fields)


def land(spark, folder, number, *lines):
    """One landing file, modified later than those before it."""
    path = f"{folder}/day={number}"
    spark.createDataFrame(list(lines), TXN_RAW).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.utime(f"{path}/{name}", (1_700_000_000 + number,) * 2)


def keys(df):
    return sorted(r["transaction_id"] for r in df.collect())


def test_cleaning_writes_sales_and_rejects(spark, sf001):
    cleaned = outputs.clean_sales(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/txn_raw.parquet")
    rejected = outputs.read_sales_quarantine(spark)
    assert rejected.where("size(reasons) = 0").count() == 0
    assert rejected.count() + split_invalid(raw)[0].count() == raw.count()
    assert cleaned.count() == split_invalid(raw)[0].select("transaction_id").distinct().count()
