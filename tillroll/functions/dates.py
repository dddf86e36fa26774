"""Sale dates delivered in mixed spellings.

Stores send ``transaction_date`` in seven shapes.  The first rule whose shape
matches the whole, untrimmed text decides the pattern; anything else, and any
impossible calendar date, gives NULL rather than an error.  Each value is
parsed at most once because the shape test guards the parse inside one CASE
expression, which stays inside whole-stage code generation.

Rules in order (N is one digit):

===  ===============  ==================  ==============
R1   NNNN-NN-NN                           yyyy-MM-dd
R2   NN-NN-NNNN       first field > 12    dd-MM-yyyy
R3   NN-NN-NNNN       first field <= 12   MM-dd-yyyy
R4   NN/NN/NNNN       first field > 12    dd/MM/yyyy
R5   NN/NN/NNNN       first field <= 12   MM/dd/yyyy
R6   NNNN/NN/NN                           yyyy/MM/dd
R7   word NN, NNNN                        MMMM dd, yyyy
===  ===============  ==================  ==============

Month names must be complete English names, in any case.  A value matching
R3 or R5 whose two leading fields differ and both lie in 1..12 is ambiguous.
``day_first`` lists separators ("-", "/") for which NN?NN?NNNN is always read
day-first instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shapes; \z anchors at the true end (a bare $ would also accept a
# trailing line break).
ISO_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_MONTH_DASH = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
DAY_MONTH_SLASH = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
MONTH_NAME = r"^[A-Za-z]+ [0-9]{2}, [0-9]{4}\z"
# Leading field above 12, so it can only be a day.
FIRST_ABOVE_12_DASH = r"^(1[3-9]|[2-9][0-9])-"
FIRST_ABOVE_12_SLASH = r"^(1[3-9]|[2-9][0-9])/"
# Both leading fields in 01..12 and different: month-first and day-first
# readings are both valid dates.
TWO_MONTH_FIELDS = r"^(0[1-9]|1[0-2])[-/](0[1-9]|1[0-2])[-/][0-9]{4}\z"

# Date patterns of the seven rules, in rule order.
PATTERNS = ["yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy", "dd/MM/yyyy",
            "MM/dd/yyyy", "yyyy/MM/dd", "MMMM dd, yyyy"]


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _rules(text: Column, day_first: Iterable[str] = ()) -> list[tuple[Column, str]]:
    """(condition, pattern) pairs in rule order for ``text``."""
    day_first = set(day_first)
    dash = text.rlike(DAY_MONTH_DASH)
    slash = text.rlike(DAY_MONTH_SLASH)
    dash_day = dash if "-" in day_first else dash & text.rlike(FIRST_ABOVE_12_DASH)
    slash_day = slash if "/" in day_first else slash & text.rlike(FIRST_ABOVE_12_SLASH)
    return [
        (text.rlike(ISO_DASH), "yyyy-MM-dd"),
        (dash_day, "dd-MM-yyyy"),
        (dash, "MM-dd-yyyy"),
        (slash_day, "dd/MM/yyyy"),
        (slash, "MM/dd/yyyy"),
        (text.rlike(ISO_SLASH), "yyyy/MM/dd"),
        (text.rlike(MONTH_NAME), "MMMM dd, yyyy"),
    ]


def parse_sale_date(text: Column | str, day_first: Iterable[str] = ()) -> Column:
    """Date of a sale-date text by the seven rules; NULL when none applies.

    ``try_to_date`` keeps impossible dates (2023-02-29, month 13) NULL under
    ANSI mode too.
    """
    text = _as_col(text)
    expr = None
    for cond, pattern in _rules(text, day_first):
        parsed = F.try_to_date(text, pattern)
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr.otherwise(F.lit(None).cast("date"))


def date_rule_label(text: Column | str, day_first: Iterable[str] = ()) -> Column:
    """Pattern of the rule that parses ``text``; 'missing' for NULL or empty,
    'invalid' when no rule gives a date."""
    text = _as_col(text)
    expr = F.when(text.isNull() | (text == ""), F.lit("missing"))
    for cond, pattern in _rules(text, day_first):
        ok = cond & F.try_to_date(text, pattern).isNotNull()
        expr = expr.when(cond, F.when(ok, F.lit(pattern)).otherwise(F.lit("invalid")))
    return expr.otherwise(F.lit("invalid"))


def is_ambiguous_day_month(text: Column | str) -> Column:
    """True when NN-NN-NNNN or NN/NN/NNNN text reads as two different valid
    dates, month-first and day-first."""
    text = _as_col(text)
    return (F.coalesce(text.rlike(TWO_MONTH_FIELDS), F.lit(False))
            & (F.substring(text, 1, 2) != F.substring(text, 4, 2))
            & (F.substring(text, 3, 1) == F.substring(text, 6, 1)))


def month_first_date(text: Column | str) -> Column:
    """Reading of NN?NN?NNNN text as month, day, year."""
    text = _as_col(text)
    return F.try_to_date(
        F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 1, 2),
                    F.substring(text, 4, 2)), "yyyy-MM-dd")


def day_first_date(text: Column | str) -> Column:
    """Reading of NN?NN?NNNN text as day, month, year."""
    text = _as_col(text)
    return F.try_to_date(
        F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2),
                    F.substring(text, 1, 2)), "yyyy-MM-dd")
