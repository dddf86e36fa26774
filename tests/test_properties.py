"""Property tests: Spark expressions against plain-Python versions of the
same rules on generated text, and results that must not depend on how rows
are partitioned."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.functions.dates import parse_sale_date
from tillroll.functions.text import to_price, to_quantity

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]

SHAPES = [
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", None),
    (r"[0-9]{2}-[0-9]{2}-[0-9]{4}", "-"),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "/"),
    (r"[0-9]{4}/[0-9]{2}/[0-9]{2}", None),
]


def python_date(text):
    """The seven rules, written directly in Python."""
    if text is None:
        return None
    def parse(fmt):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return parse("%Y-%m-%d")
    if re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text):
        return parse("%d-%m-%Y" if int(text[:2]) > 12 else "%m-%d-%Y")
    if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return parse("%d/%m/%Y" if int(text[:2]) > 12 else "%m/%d/%Y")
    if re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2}", text):
        return parse("%Y/%m/%d")
    m = re.fullmatch(r"([A-Za-z]+) ([0-9]{2}), ([0-9]{4})", text)
    if m:
        names = {n.lower(): i + 1 for i, n in enumerate(MONTHS)}
        month = names.get(m.group(1).lower())
        if month is None:
            return None
        try:
            return dt.date(int(m.group(3)), month, int(m.group(2)))
        except ValueError:
            return None
    return None


two = st.integers(0, 39).map(lambda v: f"{v:02d}")
year = st.integers(1900, 2100).map(str)
word = st.sampled_from(MONTHS + ["Feb", "Sept", "Marchh", "MAY", "june"])
date_text = st.one_of(
    st.tuples(year, two, two).map(lambda t: f"{t[0]}-{t[1]}-{t[2]}"),
    st.tuples(two, two, year).map(lambda t: f"{t[0]}-{t[1]}-{t[2]}"),
    st.tuples(two, two, year).map(lambda t: f"{t[0]}/{t[1]}/{t[2]}"),
    st.tuples(year, two, two).map(lambda t: f"{t[0]}/{t[1]}/{t[2]}"),
    st.tuples(word, two, year).map(lambda t: f"{t[0]} {t[1]}, {t[2]}"),
    st.text(alphabet="0123456789-/ ,aM", max_size=12),
    st.none(),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(date_text, min_size=50, max_size=200))
def test_dates_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r["t"], r["d"]) for r in df.select("t", parse_sale_date("t").alias("d")).collect()]
    for text, value in got:
        assert value == python_date(text), text


def python_quantity(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def python_price(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal("1e10") else None


number_text = st.one_of(
    st.integers(-10**12, 10**12).map(str),
    st.decimals(min_value=-10**11, max_value=10**11, allow_nan=False, places=3).map(str),
    st.sampled_from(["", " ", " 3", "+4", "2.5", "1.0", "two", "$4.99", "1,299.00", "n/a",
                     "19.995", "-0.005", "007", "1e3", "2147483648", "-2147483648"]),
    st.none(),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(number_text, min_size=50, max_size=200))
def test_numbers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", to_quantity("t").alias("q"), to_price("t").alias("p")).collect()
    for r in rows:
        assert r["q"] == python_quantity(r["t"]), r["t"]
        assert r["p"] == python_price(r["t"]), r["t"]


def test_cleaning_does_not_depend_on_partitioning(spark, odd):
    from tillroll.operators.dedup import clean_sales, deduplicate
    from tillroll.sources.raw import read_txn_raw
    raw = read_txn_raw(spark, odd)
    base = sorted(map(tuple, clean_sales(raw).collect()))
    raw_text = raw.select("transaction_id", "store_id", "product_id", "quantity",
                          "transaction_date", "price")
    dedup_base = sorted(map(tuple, deduplicate(raw_text, ["transaction_id"]).collect()),
                        key=repr)
    for parts in (1, 5, 13):
        shuffled = raw.repartition(parts)
        assert sorted(map(tuple, clean_sales(shuffled).collect())) == base
        assert sorted(map(tuple, deduplicate(shuffled.select(*raw_text.columns),
                                             ["transaction_id"]).collect()), key=repr) == dedup_base


def test_hot_key_collapses_before_the_shuffle(spark):
    """A key holding a third of all lines: one row out, and the plan reduces
    it map-side before any exchange."""
    from tillroll.operators.dedup import clean_sales
    # Made-up lines for the test: one transaction sent 20,000 times.
    hot = [("hot", "s1", "p1", str(1 + i % 9), "2024-01-05", "2.50", "f", i, None)
           for i in range(20000)]
    cold = [(f"t{i}", "s2", "p2", "1", "2024-01-06", "1.00", "f", i, None) for i in range(40000)]
    schema = ("transaction_id string, store_id string, product_id string, quantity string, "
              "transaction_date string, price string, source_file string, line_no long, "
              "loaded_at timestamp")
    raw = spark.createDataFrame(hot + cold, schema).repartition(8)
    out = clean_sales(raw)
    rows = out.filter("transaction_id = 'hot'").collect()
    assert len(rows) == 1 and rows[0]["quantity"] == 1
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(transaction_id")
