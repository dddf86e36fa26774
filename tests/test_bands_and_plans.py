"""Price bands in both forms, and plan properties of the default paths."""

from decimal import Decimal

from tillroll.functions.bands import price_band, price_band_udf
from tillroll.operators.changes import sales_changes
from tillroll.plans import reports
from tillroll.plans.tables import Tables


def test_band_boundaries(spark):
    prices = [None, Decimal("-5.00"), Decimal("0.00"), Decimal("19.99"), Decimal("20.00"),
              Decimal("100.00"), Decimal("100.01"), Decimal("270.00")]
    df = spark.createDataFrame([(p,) for p in prices], "price decimal(12,2)")
    got = [(r["price"], r["n"], r["u"]) for r in
           df.select("price", price_band("price").alias("n"), price_band_udf("price").alias("u")).collect()]
    expected = [None, "Low", "Low", "Low", "Medium", "Medium", "High", "High"]
    assert [n for _, n, _ in got] == expected
    assert [u for _, _, u in got] == expected


def test_band_of_rounded_price(spark):
    from tillroll.functions.text import to_price
    df = spark.createDataFrame([("19.995",), ("19.994",), ("$4.99",), ("1,299.00",)], "p string")
    got = [r["b"] for r in df.select(price_band(to_price("p")).alias("b")).collect()]
    assert got == ["Medium", "Low", None, None]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_paths_stay_in_the_jvm(spark, sf001):
    for name in ["clean_sales", "enrich_sales", "cleaned_revenue_by_store_category",
                 "price_category", "format_profile", "split_invalid"]:
        plan = _plan(getattr(reports, name)(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.cleaned_revenue_by_store_category(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    txn = [s for s in scans if "txn_raw" in s]
    assert txn and all("source_file" not in s and "loaded_at" not in s for s in txn)
    prod = [s for s in scans if "product_raw" in s]
    assert prod and all("product_name" not in s for s in prod)


def test_top_products_limit_before_the_shuffle(spark, sf001):
    df = reports.top_products_by_revenue_per_category(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_revenue_aggregates_before_the_product_join(spark, sf001):
    df = reports.cleaned_revenue_by_store_category(spark, sf001)
    df.collect()
    plan = _plan(df)
    join = plan.index("Join")
    assert "partial_sum" in plan[join:], "sales are summed per store and product below the join"


def _deals_by_transaction(df):
    df.collect()
    return [line for line in _plan(df).splitlines() if "Exchange hashpartitioning(transaction_id" in line]


def test_resent_lines_are_dealt_by_transaction_once(spark, sf001):
    deals = _deals_by_transaction(reports.resend_kinds_by_store(spark, sf001))
    assert deals and all("REPARTITION_BY_COL" in line for line in deals)


def test_changes_deal_lines_by_transaction_once(spark, sf001):
    deals = _deals_by_transaction(sales_changes(Tables(spark, sf001).valid_lines))
    assert deals and all("REPARTITION_BY_COL" in line for line in deals)


def test_exact_copies_are_dealt_before_they_collapse(spark, sf001):
    df = reports.deduplicate_exact(spark, sf001)
    df.collect()
    plan = _plan(df).split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning"):]


def test_whole_receipts_shuffle_their_items_once(spark, sf001):
    df = Tables(spark, sf001).receipts.select("receipt_id", "product_id").distinct()
    df.collect()
    assert _plan(df).split("Initial Plan")[0].count("Exchange hashpartitioning") == 1
