"""The seven sale-date rules on hand-made values, with ANSI mode on and off."""

import datetime as dt

import pytest

from tillroll.functions.dates import date_rule_label, is_ambiguous_day_month, parse_sale_date

CASES = [
    ("2024-01-31", dt.date(2024, 1, 31)),
    ("13-01-2024", dt.date(2024, 1, 13)),
    ("12-01-2024", dt.date(2024, 12, 1)),
    ("12-31-2024", dt.date(2024, 12, 31)),
    ("25/12/2024", dt.date(2024, 12, 25)),
    ("01/02/2024", dt.date(2024, 1, 2)),
    ("2024/02/29", dt.date(2024, 2, 29)),
    ("March 05, 2024", dt.date(2024, 3, 5)),
    ("MARCH 05, 2024", dt.date(2024, 3, 5)),
    ("march 05, 2024", dt.date(2024, 3, 5)),
    ("Feb 05, 2024", None),
    ("2024-02-30", None),
    ("2023/02/29", None),
    ("2023-02-29", None),
    ("31/04/2024", None),
    ("13-13-2024", None),
    ("00-05-2024", None),
    ("March 5, 2024", None),
    ("2024-1-5", None),
    (" 2024-01-05", None),
    ("2024-01-05 ", None),
    ("2024-01-05\n", None),
    ("2024-01-05 10:00:00", None),
    ("unknown", None),
    ("", None),
    (None, None),
]

DAY_FIRST = {"12-01-2024": dt.date(2024, 1, 12), "12-31-2024": None,
             "01/02/2024": dt.date(2024, 2, 1)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rules(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
        got = df.select("t", parse_sale_date("t").alias("d"),
                        parse_sale_date("t", ("-", "/")).alias("df")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    expected = dict(CASES)
    for row in got:
        assert row["d"] == expected[row["t"]], row
        want_df = DAY_FIRST.get(row["t"], expected[row["t"]])
        assert row["df"] == want_df, row


def test_labels_and_ambiguity(spark):
    rows = [("2024-01-31",), ("12-01-2024",), ("13-01-2024",), ("01/01/2024",), ("02/01/2024",),
            ("2023-02-29",), ("",), (None,), ("March 05, 2024",)]
    df = spark.createDataFrame(rows, "t string")
    got = {r["t"]: (r["f"], r["a"]) for r in
           df.select("t", date_rule_label("t").alias("f"), is_ambiguous_day_month("t").alias("a")).collect()}
    assert got["2024-01-31"] == ("yyyy-MM-dd", False)
    assert got["12-01-2024"] == ("MM-dd-yyyy", True)
    assert got["13-01-2024"] == ("dd-MM-yyyy", False)
    assert got["01/01/2024"] == ("MM/dd/yyyy", False)
    assert got["02/01/2024"] == ("MM/dd/yyyy", True)
    assert got["2023-02-29"][0] == "invalid"
    assert got[""][0] == "missing" and got[None][0] == "missing"
    assert got["March 05, 2024"][0] == "MMMM dd, yyyy"
