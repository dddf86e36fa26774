"""A hand-made three-file case with known answers, read from CSV text.

The rows are made up for the test: two dimensions with awkward text (an
apostrophe, a comma) and sales with a repeated key, conflicting copies, an
unknown store, an unknown product, a missing quantity, an impossible date and
bad price text.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tillroll.operators import dedup, dimensions, enrich, reports, validation
from tillroll.schemas import LANDING_COLUMNS, TXN_RAW
from tillroll.schemas import SALES as TYPED_SALES
from tillroll.sources.files import read_csv

PRODUCTS = """product_id,product_name,category
p1,Rye Loaf,Bakery
p2,Tinned Peas,Canned Goods
p3,Unsold Item,Bakery
"""

STORES = """store_id,store_name,location
s1,Miller's Corner,Leeds
s2,"North, Ltd",York
"""

SALES = """transaction_id,store_id,product_id,quantity,transaction_date,price
t1,s1,p1,2,2024-01-31,19.99
t2,s1,p1,1,"February 29, 2024",20.00
t3,s1,p2,3,03-08-2024,100.00
t4,s2,p2,1,25/03/2024,100.01
t5,s9,p1,4,2024/01/15,1.25
t6,s2,p9,5,01/02/2024,2.00
t1,s1,p1,2,2024-01-31,19.99
t4,s2,p2,7,25/03/2024,100.01
t7,s1,p1,,2024-01-10,3.00
t8,s1,p1,1,2023-02-29,3.00
t9,s1,p1,-1,2024-01-10,n/a
"""


@pytest.fixture(scope="module")
def frames(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("handmade")
    out = {}
    for name, text in (("products", PRODUCTS), ("stores", STORES), ("sales", SALES)):
        (root / f"{name}.csv").write_text(text)
        out[name] = read_csv(spark, str(root / f"{name}.csv"))
    return out


def _dims(frames):
    def as_raw(df):
        from pyspark.sql import functions as F
        return df.select("*", F.lit("f").alias("source_file"), F.lit(1).cast("long").alias("line_no"),
                         F.current_timestamp().alias("loaded_at"))
    return (dimensions.clean_products(as_raw(frames["products"])),
            dimensions.clean_stores(as_raw(frames["stores"])))


def test_rejects(frames):
    _, rejected = validation.split_invalid(frames["sales"])
    got = {r["transaction_id"]: r["reasons"] for r in rejected.collect()}
    assert got == {"t7": ["missing:quantity"], "t8": ["invalid:transaction_date"],
                   "t9": ["range:quantity", "invalid:price"]}


def test_duplicates(frames):
    rep = {r["transaction_id"]: (r["copies"], r["variants"]) for r in
           dedup.duplicate_report(frames["sales"], ["transaction_id"]).collect()}
    assert rep == {"t1": (2, 1), "t4": (2, 2)}


def test_cleaned_and_joins(frames):
    sales = dedup.clean_sales(frames["sales"])
    rows = {r["transaction_id"]: r for r in sales.collect()}
    assert sorted(rows) == ["t1", "t2", "t3", "t4", "t5", "t6"]
    assert rows["t4"]["quantity"] == 1
    assert str(rows["t3"]["transaction_date"]) == "2024-03-08"
    products, stores = _dims(frames)
    assert enrich.enrich_sales(sales, products, stores, "left").count() == 6
    assert enrich.enrich_sales(sales, products, stores, "inner").count() == 4
    orphans = {(r["transaction_id"], r["dimension"], r["missing_key"]) for r in
               enrich.orphan_sales(sales, products.select("product_id"),
                                   stores.select("store_id")).collect()}
    assert orphans == {("t5", "store", "s9"), ("t6", "product", "p9")}
    assert {r["store_name"] for r in enrich.enrich_sales(sales, products, stores).collect()} \
        >= {"Miller's Corner", "North, Ltd"}


def test_reports(frames):
    sales = dedup.clean_sales(frames["sales"])
    products, _ = _dims(frames)
    rev = {(r["store_id"], r["category"]): r["total_revenue"] for r in
           reports.revenue_by_store_category(sales, products).collect()}
    assert rev == {("s1", "Bakery"): Decimal("59.98"), ("s1", "Canned Goods"): Decimal("300.00"),
                   ("s2", "Canned Goods"): Decimal("100.01"), ("s2", None): Decimal("10.00"),
                   ("s9", "Bakery"): Decimal("5.00")}
    monthly = {(r["year"], r["month"], r["category"]): r["total_quantity_sold"] for r in
               reports.monthly_quantity_by_category(sales, products).collect()}
    assert monthly == {(2024, 1, "Bakery"): 6, (2024, 1, None): 5, (2024, 2, "Bakery"): 1,
                       (2024, 3, "Canned Goods"): 4}
    bands = {r["transaction_id"]: r["b"] for r in
             sales.select("transaction_id", reports.price_band("price").alias("b")).collect()}
    assert bands == {"t1": "Low", "t5": "Low", "t6": "Low", "t2": "Medium", "t3": "Medium",
                     "t4": "High"}


def test_price_changes_and_classes(spark):
    def sale(product, day, price, quantity=1):
        return (product, "s1", product, quantity, dt.date(2024, 1, day), Decimal(price))
    sales = spark.createDataFrame(
        [sale("p1", 1, "2.00"), sale("p1", 1, "1.00"), sale("p1", 5, "1.00", 3), sale("p1", 9, "0.00"),
         sale("p1", 10, "3.00", 25), sale("p2", 1, "10.00"), sale("p3", 1, "10.00")], TYPED_SALES)
    # The tie on the first day goes to the lower price, so the fifth is no change.
    got = [(r["change_date"].day, r["previous_price"], r["price_change"], r["change_ratio"])
           for r in reports.price_changes(sales).orderBy("change_date").collect()]
    assert got == [(9, Decimal("1.00"), Decimal("-1.00"), -1.0),
                   (10, Decimal("0.00"), Decimal("3.00"), None)]
    classes = {r["product_id"]: (r["revenue_before"], r["abc_class"])
               for r in reports.product_abc_classes(sales).collect()}
    assert classes == {"p1": (Decimal("0.00"), "A"), "p2": (Decimal("81.00"), "B"),
                       "p3": (Decimal("91.00"), "B")}


def test_restated_months(spark):
    def line(sale, date, price, loaded, line_no=2):
        return (sale, "s1", "p1", 1, date, Decimal(price), "f", line_no, loaded)
    jan, feb = dt.date(2024, 1, 20), dt.date(2024, 2, 3)
    lines = spark.createDataFrame(
        [line("t1", jan, "5.00", dt.datetime(2024, 1, 31, 23)), line("t2", jan, "7.00", dt.datetime(2024, 2, 1)),
         # Later corrected into February, which leaves one January sale.
         line("t1", feb, "6.00", dt.datetime(2024, 4, 2))],
        StructType([*TYPED_SALES.fields, *[TXN_RAW[c] for c in LANDING_COLUMNS]]))
    got = sorted((r["as_of"].month, r["month"], r["sale_count"], str(r["total_revenue"]),
                  r["previous_revenue"] and str(r["previous_revenue"]))
                 for r in reports.monthly_revenue_restatement(lines).collect())
    assert got == [(2, 1, 1, "5.00", None), (3, 1, 2, "12.00", "5.00"), (4, 1, 2, "12.00", "12.00"),
                   (5, 1, 1, "7.00", "12.00"), (5, 2, 1, "6.00", None)]
