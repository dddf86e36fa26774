"""Text cleaning and typing of raw CSV fields.

Raw feeds carry every field as text.  Typing is strict and never fails a job:
text that does not have the declared shape, or does not fit the type, becomes
NULL so that validation can report it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_sale_date
from tillroll.schemas import PRICE_TYPE

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim spaces at both ends; empty text becomes NULL.  Case is kept."""
    trimmed = F.trim(_as_col(c))
    return F.when(trimmed != "", trimmed)


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only spaces."""
    return clean_text(c).isNull()


def title_words(c: Column | str) -> Column:
    """Cleaned text with each space-separated word capitalised and the rest
    of the word lower case: ' MEAT & seafood ' gives 'Meat & Seafood'."""
    return F.initcap(clean_text(c))


def to_quantity(c: Column | str) -> Column:
    """Integer text (optional sign) that fits an int; else NULL."""
    t = clean_text(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def to_price(c: Column | str) -> Column:
    """Decimal text, rounded half up to decimal(12,2); else NULL.

    '$4.99', '1,299.00' and 'n/a' are NULL; '19.995' is 20.00.
    """
    t = clean_text(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(PRICE_TYPE))


def to_sale_date(c: Column | str, day_first=()) -> Column:
    """Trimmed sale-date text parsed by the seven date rules."""
    return parse_sale_date(clean_text(c), day_first)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(_as_col(ts)) / F.lit(86400)).cast("int"))
