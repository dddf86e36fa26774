"""Reports with answers worked out by hand, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from tillroll.operators import dimensions, enrich, reports
from tillroll.schemas import PRODUCT_RAW, PRODUCTS, STORE_RAW
from tillroll.schemas import SALES as TYPED_SALES
from tillroll.sources.files import read_csv


def sale(key, store, product, price, quantity=1):
    return key, store, product, quantity, dt.date(2024, 1, 1), Decimal(price)


def delivery(key, name, attribute, day, line_no=2):
    return key, name, attribute, f"file-{day}", line_no, dt.datetime(2024, 1, day)


def test_tied_stores_share_a_rank(spark):
    sales = spark.createDataFrame(
        [sale("t1", "a", "p", "5.00"), sale("t2", "b", "p", "2.50", 2), sale("t3", "c", "p", "8.00"),
         sale("t4", "d", "p", "2.00")], TYPED_SALES)
    rows = {r["store_id"]: r for r in reports.store_revenue_rank(sales).collect()}
    assert {store: r["revenue_rank"] for store, r in rows.items()} == {"c": 1, "a": 2, "b": 2, "d": 4}


def test_unknown_category_is_not_a_subtotal(spark):
    products = spark.createDataFrame([("p1", "Rye Loaf", "Bakery"), ("p2", "Odd Item", None)], PRODUCTS)
    sales = spark.createDataFrame(
        [sale("t1", "a", "p1", "5.00"), sale("t2", "a", "p2", "1.00"), sale("t3", "b", "p2", "3.00")], TYPED_SALES)
    got = sorted((r["level"], r["store_id"] or "", r["category"] or "", str(r["total_revenue"]))
                 for r in reports.revenue_rollup_store_category(sales, products).collect())
    assert got == [("store", "a", "", "6.00"), ("store", "b", "", "3.00"), ("store_category", "a", "", "1.00"),
                   ("store_category", "a", "Bakery", "5.00"), ("store_category", "b", "", "3.00"),
                   ("total", "", "", "9.00")]


def test_change_after_a_missing_month_is_unknown(spark):
    monthly = spark.createDataFrame(
        [(2023, 12, "Bakery", 4), (2024, 1, "Bakery", 6), (2024, 3, "Bakery", 9), (2023, 12, None, 1), (2024, 1, None, 3)],
        "year int, month int, category string, total_quantity_sold long")
    previous = {(r["year"], r["month"], r["category"]): r["previous_quantity"]
                for r in reports.monthly_quantity_change(monthly).collect()}
    assert previous == {(2023, 12, "Bakery"): None, (2024, 1, "Bakery"): 4, (2024, 3, "Bakery"): None,
                        (2023, 12, None): None, (2024, 1, None): 1}


def test_version_that_changes_back(spark):
    lines = spark.createDataFrame(
        [delivery("p1", "Rye Loaf", "Bakery", 1), delivery("p1", " Rye Loaf ", "Bakery", 2),
         delivery("p1", "Rye Bread", "Bakery", 3), delivery("p1", "Rye Loaf", "Bakery", 5)], PRODUCT_RAW)
    got = [(r["product_name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"])
           for r in dimensions.product_versions(lines).orderBy("valid_from").collect()]
    assert got == [("Rye Loaf", 1, 3, False), ("Rye Bread", 3, 5, False), ("Rye Loaf", 5, None, True)]


def test_sales_before_their_dimension(spark):
    products = spark.createDataFrame([delivery("p1", "Rye Loaf", "Bakery", 5), delivery("p1", "Rye Loaf", "Bakery", 3)], PRODUCT_RAW)
    stores = spark.createDataFrame([delivery("s1", "Corner", "Leeds", 1)], STORE_RAW)
    sales = spark.createDataFrame(
        [("early", "s1", "p1", dt.datetime(2024, 1, 2)), ("same", "s1", "p1", dt.datetime(2024, 1, 3)),
         ("unknown", "s9", "p9", dt.datetime(2024, 1, 1))],
        "transaction_id string, store_id string, product_id string, sale_arrival timestamp")
    got = [(r["transaction_id"], r["dimension"], r["first_seen"].day)
           for r in enrich.late_dimension_sales(sales, products, stores).collect()]
    assert got == [("early", "product", 3)]


def test_inferred_types(spark, tmp_path):
    (tmp_path / "sales.csv").write_text('transaction_id,quantity,price\nt1,2,1.50\n"t,2",3,2\n')
    df = read_csv(spark, str(tmp_path), infer=True)
    assert df.dtypes == [("transaction_id", "string"), ("quantity", "int"), ("price", "double")]
    assert sorted(map(tuple, df.collect())) == [("t,2", 3, 2.0), ("t1", 2, 1.5)]
