"""The command line runs reports and the ingest job in-process."""

from tillroll import cli


def test_lists_reports(capsys):
    assert cli.main(["reports"]) == 0
    names = capsys.readouterr().out.split()
    assert "clean_sales" in names and "store_revenue_rank" in names


def test_report_and_ingest(spark, sf001, tmp_path):
    out = str(tmp_path / "revenue")
    assert cli.main(["report", "cleaned_revenue_by_store_category", "--tables", sf001,
                     "--out", out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(out).count() > 0
    src = tmp_path / "stores.csv"
    # Made-up store rows for the test.
    src.write_text("store_id,store_name,location\ns1,Corner,Leeds\n")
    dest = str(tmp_path / "stores_out")
    assert cli.main(["ingest", "--file-type", "stores", "--file-path", str(src),
                     "--output-path", dest]) == 0
    assert spark.read.option("header", True).csv(dest).count() == 1
