"""Warehouse loads: keys that last, ids without a master row, and repairs of
single lines.  All lines are made up for the tests."""

import datetime as dt

import pytest

from tillroll.operators import recovery
from tillroll.plans import outputs
from tillroll.schemas import  TXN_RAW


def test_facts_meet_products_before_stores(spark, sf001):
    found = outputs.load_sales_warehouse(spark, sf001)
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert ["store_key" in line for line in joins] == [True, False]


@pytest.mark.parametrize("column, text, repaired", [
    ("price", " $4.99", "4.99"), ("price", "12,99", "12.99"), ("price", "$1,299.00", "1299.00"), ("price", "1,234,567", "1234567.00"),
    ("price", "12,9", None), ("price", "n/a", None), ("quantity", "1.0", "1"), ("quantity", "2.5", None), ("quantity", "two", None),
    ("transaction_date", "Mar 07, 2024", "2024-03-07"), ("transaction_date", "MAY 7, 2024", "2024-05-07"),
    ("transaction_date", "2024-3-7", "2024-03-07"), ("transaction_date", "2024-03-07 10:11:12", "2024-03-07"),
    ("transaction_date", "Sept 07, 2024", None), ("transaction_date", "2023-02-29", None)])
def test_spellings_that_can_be_repaired(spark, column, text, repaired):
    values = {"transaction_id": "t1", "store_id": "s1", "product_id": "p1", "quantity": "3", "transaction_date": "2024-01-31",
              "price": "1.00", "source_file": "f", "line_no": 2, "loaded_at": dt.datetime(2024, 2, 1)} | {column: text}
    sales, rejected = recovery.recovered_sales(spark.createDataFrame([tuple(values[c] for c in TXN_RAW.names)], TXN_RAW))
    assert [str(r[column]) for r in sales.collect()] == [repaired] * (repaired is not None)
    assert [r[column] for r in rejected.collect()] == [text] * (repaired is None)
