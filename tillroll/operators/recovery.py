"""Sales lines brought back or put right after the fact.

``repair_spelling`` mends texts that fail typing only for how they are spelled,
``recovered_sales`` adds what that saves to the cleaned sales, and
``redate_ambiguous`` reads day and month in the order that a line's arrival
suggests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_first_date, is_ambiguous_day_month, month_first_date
from tillroll.functions.text import clean_text, utc_date
from tillroll.operators.dedup import pick_smallest_sale
from tillroll.operators.validation import coerce_column, split_invalid
from tillroll.schemas import LANDING_COLUMNS, SALES, SALES_COLUMNS

MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December")


def repaired_price(text: Column) -> Column:
    """``$4.99``, ``12,99`` and ``1,299.00`` as plain numbers."""
    text = F.regexp_replace(text, r"^\$", "")
    text = F.regexp_replace(text, r"^([0-9]+),([0-9]{2})\z", "$1.$2")
    return F.when(text.rlike(r"^[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"), F.replace(text, F.lit(","))).otherwise(text)


def repaired_quantity(text: Column) -> Column:
    """``1.0`` as a whole number."""
    return F.regexp_replace(text, r"^([+-]?[0-9]+)\.0+\z", "$1")


def repaired_date(text: Column) -> Column:
    """Without a time of day, with two-digit days and months and whole month names."""
    text = F.regexp_replace(text, r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "")
    text = F.regexp_replace(text, r"\b([0-9])\b", "0$1")
    names = F.create_map(*[F.lit(part) for name in MONTHS for part in (name[:3].lower(), name)])
    name = F.try_element_at(names, F.lower(F.regexp_extract(text, r"^([A-Za-z]{3}) ", 1)))
    return F.when(name.isNotNull(), F.concat(name, F.substring(text, F.lit(4), F.length(text)))).otherwise(text)


REPAIRS = {"price": repaired_price, "quantity": repaired_quantity, "transaction_date": repaired_date}


def repair_spelling(raw: DataFrame) -> DataFrame:
    """``raw`` with the texts that fail typing repaired where possible, the
    original ones in ``sent`` and whether any was tried in ``repaired``."""
    fails = {c: clean_text(c).isNotNull() & coerce_column(c, SALES[c].dataType).isNull() for c in REPAIRS}
    texts = [F.when(fails[c], REPAIRS[c](clean_text(c))).otherwise(F.col(c)).alias(c) if c in fails else c for c in SALES_COLUMNS]
    tried = fails["price"] | fails["quantity"] | fails["transaction_date"]
    return raw.select(*texts, *LANDING_COLUMNS, F.struct(*SALES_COLUMNS).alias("sent"), tried.alias("repaired"))


def recovered_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned sales with those that only a repair saves, lines beyond repair).

    The sales have a flag ``repaired``.  A transaction with a valid line as sent
    keeps the row that it has without repairs: such lines come first in the
    minimum that picks a transaction's row, so one aggregation does both.
    """
    valid, rejected = split_invalid(repair_spelling(raw), keep=(*LANDING_COLUMNS, "sent", "repaired"))
    row = F.min(F.struct("repaired", *SALES_COLUMNS[1:])).alias("_r")
    sales = valid.groupBy("transaction_id").agg(row).select("transaction_id", "_r.*").select(*SALES_COLUMNS, "repaired")
    return sales, rejected.select("sent.*", *LANDING_COLUMNS, "reasons")


def redate_ambiguous(raw: DataFrame) -> DataFrame:
    """Cleaned sales whose ambiguous dates are read by their arrival.

    A sale arrives with the first line of its transaction, valid or not.  Of
    the month-first and the day-first reading the later one that is not after
    that day counts, or the month-first one if both are.
    """
    key = clean_text("transaction_id").alias("transaction_id")
    arrivals = raw.select(key, "loaded_at").groupBy("transaction_id").agg(utc_date(F.min("loaded_at")).alias("_arrival"))
    text = F.col("_text")
    valid = split_invalid(raw.withColumn("_text", clean_text("transaction_date")), keep=("_text",))[0]
    known = lambda date: F.when(date <= F.col("_arrival"), date)
    month_first, day_first = month_first_date(text), day_first_date(text)
    date = F.when(is_ambiguous_day_month(text), F.coalesce(F.greatest(known(month_first), known(day_first)), month_first)) \
        .otherwise(F.col("transaction_date"))
    return pick_smallest_sale(valid.join(arrivals, "transaction_id").withColumn("transaction_date", date).select(*SALES_COLUMNS))
