"""Skewed keys in the dimension joins when the dimension is too large to
broadcast: adaptive execution splits the hot partition and the result stays
exact."""

import pytest

from tillroll.operators.enrich import enrich_sales


@pytest.fixture
def no_broadcast_small_skew(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_store_join_is_split_and_exact(spark, no_broadcast_small_skew):
    # Made-up sales for the test: store s0 holds a third of all lines.
    n = 30000
    sales = spark.createDataFrame(
        [(f"t{i}", "s0" if i % 3 == 0 else f"s{1 + i % 50}", f"p{i % 200}", 1,
          None, None) for i in range(n)],
        "transaction_id string, store_id string, product_id string, quantity int, "
        "transaction_date date, price decimal(12,2)")
    stores = spark.createDataFrame([(f"s{i}", f"Store {i}", "Leeds") for i in range(51)],
                                   "store_id string, store_name string, location string")
    products = spark.createDataFrame([(f"p{i}", f"Item {i}", "Bakery") for i in range(200)],
                                     "product_id string, product_name string, category string")
    out = enrich_sales(sales, products, stores, "left")
    rows = out.collect()
    assert len(rows) == n
    assert sum(1 for r in rows if r["store_name"] == "Store 0") == n // 3
    assert all(r["store_name"] is not None and r["category"] == "Bakery" for r in rows)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "skew=true" in plan, plan
