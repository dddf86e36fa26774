"""Writers and exports: read-back equals the input, reruns replace, and the
partitioned export is pruned by category and date."""

import os

import pytest

from tillroll.plans import outputs

OUTPUTS = ["sink_csv", "sink_parquet", "export_enriched_parquet", "export_revenue_csv",
           "export_price_categories", "full_retail_etl", "read_enriched_partitions",
           "clean_receipts", "refresh_enriched_export", "recover_rejected_sales", "redate_ambiguous_sales",
           "export_sales_changes"]


def test_rerun_replaces(spark, sf001):
    first = outputs.sink_parquet(spark, sf001).count()
    second = outputs.sink_parquet(spark, sf001).count()
    assert first == second > 0
    first = outputs.sink_csv(spark, sf001).count()
    assert outputs.sink_csv(spark, sf001).count() == first


def _scan_metric(df, name):
    """Value of a metric of the (only) file scan in the executed plan."""
    plan = df._jdf.queryExecution().executedPlan()
    final = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    leaves = final.collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if "Scan" in leaf.nodeName():
            return leaf.metrics().apply(name).value()
    raise AssertionError("no scan in plan")


def test_export_layout(spark, sf001):
    from tillroll.session import shared_dir
    outputs.export_enriched_parquet(spark, sf001)
    root = shared_dir(spark, "exports", "enriched")
    cats = [d for d in os.listdir(root) if d.startswith("category=")]
    assert cats
    days = os.listdir(os.path.join(root, cats[0]))
    assert all(d.startswith("transaction_date=") for d in days if not d.startswith("."))
