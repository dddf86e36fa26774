"""Laws that hold whatever the data: nothing is lost or invented between the
raw lines and the reports, and the date normaliser works on awkward columns."""

import datetime as dt

import pytest

from tillroll.operators.validation import normalize_dates
from tillroll.plans import reports


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_reconciliation_laws(spark, request, table):
    r = reports.revenue_reconciliation(spark, request.getfixturevalue(table)).first()
    assert r["valid_lines"] + r["rejected_lines"] == r["raw_lines"]
    assert r["cleaned_sales"] <= r["valid_lines"]
    assert r["left_revenue"] == r["cleaned_revenue"] == r["grouped_revenue"]
    assert r["inner_revenue"] <= r["left_revenue"]


def test_left_enrichment_keeps_every_sale(spark, odd):
    assert reports.enrich_sales(spark, odd).count() == reports.clean_sales(spark, odd).count()


def test_column_names_with_spaces(spark):
    df = spark.createDataFrame([("13-01-2024",), ("bad",)], "`sale date` string")
    out = normalize_dates(df, "sale date", "sale date").collect()
    assert [r[0] for r in out] == [dt.date(2024, 1, 13), None]


def test_date_column_already_typed(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2),)], "d date")
    assert normalize_dates(df, "d", "d").first()[0] == dt.date(2024, 1, 2)


def test_ingest_writes_to_its_output_path(spark, tmp_path):
    from tillroll.plans.ingest import ingest, read_ingested
    src = tmp_path / "stores.csv"
    # Made-up store rows for the test.
    src.write_text('store_id,store_name,location\ns1,"North, Ltd",York\n')
    out = str(tmp_path / "stores_out")
    ingest(spark, "stores", str(src), out)
    ingest(spark, "stores", str(src), out)
    rows = read_ingested(spark, out, "stores").collect()
    assert [tuple(r) for r in rows] == [("s1", "North, Ltd", "York")]


def test_enforce_types_on_other_schemas(spark):
    from tillroll.operators.validation import enforce_types
    from tillroll.schemas import STORES
    # Made-up store rows for the test.
    df = spark.createDataFrame([(" s1 ", "North, Ltd ", "", "x")],
                               "store_id string, store_name string, location string, extra string")
    assert [tuple(r) for r in enforce_types(df, STORES).collect()] == [("s1", "North, Ltd", None)]
    with pytest.raises(ValueError):
        enforce_types(df.drop("location"), STORES)


def test_price_category_both_forms(spark):
    from decimal import Decimal
    from tillroll.functions.bands import add_price_category
    df = spark.createDataFrame([(Decimal("20.00"),), (None,)], "p decimal(12,2)")
    assert [r["price_category"] for r in add_price_category(df, "p").collect()] == ["Medium", None]
    assert [r["price_category"] for r in add_price_category(df, "p", use_udf=True).collect()] == \
        ["Medium", None]


def test_custom_ranges_allow_refunds(spark):
    from tillroll.operators.validation import split_invalid
    # Made-up lines for the test: a refund (negative quantity) and a zero line.
    df = spark.createDataFrame(
        [("t1", "s1", "p1", "-2", "2024-01-05", "3.00"), ("t2", "s1", "p1", "0", "2024-01-05", "3.00")],
        "transaction_id string, store_id string, product_id string, quantity string, "
        "transaction_date string, price string")
    refunds = {"quantity": lambda q: q != 0, "price": lambda p: p >= 0}
    valid, rejected = split_invalid(df, ranges=refunds)
    assert [r["transaction_id"] for r in valid.collect()] == ["t1"]
    assert [(r["transaction_id"], r["reasons"]) for r in rejected.collect()] == \
        [("t2", ["range:quantity"])]
    default_valid, _ = split_invalid(df)
    assert default_valid.count() == 0
