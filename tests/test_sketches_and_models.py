"""Approximate reports and models, checked against brute-force answers
computed with pandas from the exact cleaned tables."""

import os

import numpy as np
import pytest

from tillroll.plans import outputs, reports
from tillroll.plans.tables import Tables


@pytest.fixture(scope="module")
def sf01(sf001):
    return os.path.join(os.path.dirname(sf001), "sf0.01")


def _sales(spark, folder):
    return Tables(spark, folder).sales.toPandas()


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_distinct_products_within_ten_percent(spark, request, table):
    folder = request.getfixturevalue(table)
    approx = reports.approx_distinct_products_per_store(spark, folder).toPandas()
    exact = _sales(spark, folder).groupby("store_id")["product_id"].nunique()
    merged = approx.set_index("store_id")["approx_products"]
    assert set(merged.index) == set(exact.index)
    err = (merged - exact.loc[merged.index]).abs() / exact.loc[merged.index]
    assert err.max() <= 0.10


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_price_quantiles_ranks(spark, request, table):
    folder = request.getfixturevalue(table)
    t = Tables(spark, folder)
    q = reports.approx_price_quantiles_by_category(spark, folder).toPandas()
    sales = t.sales.join(t.products, "product_id", "left").select("category", "price").toPandas()
    for _, row in q.iterrows():
        cat = row["category"]
        prices = np.sort(sales[sales["category"].isna()]["price"].astype(float).values if cat is None
                         else sales[sales["category"] == cat]["price"].astype(float).values)
        n = len(prices)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = float(row[col])
            assert v in set(prices)
            lo = np.searchsorted(prices, v, "left") + 1
            hi = np.searchsorted(prices, v, "right")
            target = p * n
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= max(0.01 * n, 1), (cat, col, v, lo, hi, target)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_top_products_by_units(spark, request, table):
    folder = request.getfixturevalue(table)
    top = reports.approx_top_products_by_units(spark, folder).toPandas()
    exact = _sales(spark, folder).groupby("product_id")["quantity"].sum()
    units = exact.sum()
    ranked = exact.sort_values(ascending=False)
    t20 = ranked.iloc[min(19, len(ranked) - 1)]
    assert len(top) == min(20, len(exact))
    for _, r in top.iterrows():
        assert abs(r["units_estimate"] - exact[r["product_id"]]) <= 0.001 * units
        assert exact[r["product_id"]] >= t20 - 0.002 * units
    must = set(ranked[ranked > t20 + 0.002 * units].index)
    assert must <= set(top["product_id"])


def test_heavy_hitter_summary_on_a_hot_product(spark):
    """A product holding a third of all units, spread over every partition,
    keeps an estimate within the bound."""
    rows = [("hot", 5)] * 3000 + [(f"p{i}", 1 + i % 7) for i in range(6000)]
    df = spark.createDataFrame(rows, "product_id string, quantity int").repartition(8)
    from tillroll.operators.sketches import approx_top_products_by_units
    out = approx_top_products_by_units(df, top_n=5, counters=50).toPandas()
    total = 3000 * 5 + sum(1 + i % 7 for i in range(6000))
    assert out.iloc[0]["product_id"] == "hot"
    assert 15000 - out.iloc[0]["units_estimate"] <= total / 51


def test_classifier_holdout_accuracy(spark, sf01):
    acc = reports.product_category_holdout(spark, sf01).first()
    assert acc["hidden"] > 50 and acc["accuracy"] >= 0.9


def test_classifier_fills_every_missing_category(spark, odd):
    t = Tables(spark, odd)
    missing = t.products.filter("category is null").select("product_id").toPandas()
    out = outputs.product_category_classifier(spark, odd).toPandas()
    assert outputs.read_category_accuracy(spark).first()["hidden"] > 50
    assert sorted(out["product_id"]) == sorted(missing["product_id"])
    known = set(t.products.filter("category is not null").select("category").toPandas()["category"])
    assert out["predicted_category"].notna().all() and set(out["predicted_category"]) <= known


def test_forecast_matches_pandas(spark, sf001):
    monthly = reports.cleaned_monthly_quantity_by_category(spark, sf001).toPandas()
    got = reports.monthly_demand_forecast(spark, sf001).toPandas()
    monthly["m"] = monthly["year"] * 12 + monthly["month"] - 1
    last = monthly["m"].max()
    expected = {}
    for cat, g in monthly.groupby(monthly["category"].fillna("(none)")):
        q = dict(zip(g["m"], g["total_quantity_sold"].astype(float)))
        y1 = sum(v for m, v in q.items() if m > last - 12 and (m - 12) in q)
        y0 = sum(q[m - 12] for m in q if m > last - 12 and (m - 12) in q)
        growth = y1 / y0 if y0 > 0 else 1.0
        recent = [v for m, v in q.items() if m > last - 3]
        for h in (1, 2, 3):
            m = last + h
            f = q[m - 12] * growth if (m - 12) in q else (np.mean(recent) if recent else 0.0)
            expected[(None if cat == "(none)" else cat, m // 12, m % 12 + 1)] = round(f, 1)
    got_map = {(r["category"], r["year"], r["month"]): r["forecast_units"] for _, r in got.iterrows()}
    assert set(got_map) == set(expected)
    for k, v in expected.items():
        assert abs(got_map[k] - v) <= 0.1 + 1e-9, (k, got_map[k], v)
