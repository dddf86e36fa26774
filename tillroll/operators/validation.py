"""Typing, validation and profiling of raw sales lines.

``split_invalid`` is the gate every cleaned table passes: a line is valid when
all its business fields type to non-NULL values, quantity > 0 and price >= 0.
Rejects keep their raw text and list every reason, one per column at most, in
column order: ``missing:<col>`` (NULL or blank), ``invalid:<col>`` (typing
failed) or ``range:<col>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import (ISO_DASH, date_rule_label, day_first_date,
                                      is_ambiguous_day_month, month_first_date,
                                      parse_sale_date)
from tillroll.functions.text import (DECIMAL_TEXT, INTEGER_TEXT, clean_text, to_price,
                                     to_quantity, to_sale_date, utc_date)
from tillroll.schemas import SALES


def coerce_column(name: str, data_type) -> Column:
    """Typing rule for one text column by its target type: text is trimmed
    (empty is NULL), integers and decimals must have plain numeric text, dates
    follow the seven sale-date rules.  Anything else gives NULL."""
    kind = data_type.typeName()
    if kind == "string":
        return clean_text(name)
    if kind in ("integer", "long", "short", "byte"):
        t = clean_text(name)
        return F.when(t.rlike(INTEGER_TEXT), t.try_cast(data_type))
    if kind == "decimal":
        t = clean_text(name)
        return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(data_type))
    if kind == "date":
        return to_sale_date(name)
    return clean_text(name).try_cast(data_type)


def enforce_types(raw: DataFrame, schema: StructType = SALES,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Coerce every column of ``schema``; blank or unconvertible text is NULL.

    Keeps every row.  Columns outside ``schema`` are dropped unless named in
    ``keep``; a missing schema column raises.
    """
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return raw.select(*[coerce_column(f.name, f.dataType).alias(f.name) for f in schema.fields],
                      *keep)


# Validity ranges; a caller with refunds can pass its own.
DEFAULT_RANGES = {
    "quantity": lambda q: q > 0,
    "price": lambda p: p >= 0,
}


def _reasons(columns: list[str], ranges=None) -> Column:
    """Array of reasons for one line, computed from raw and typed columns.

    Expects raw columns ``<c>`` and typed columns ``_t_<c>``.
    """
    ranges = DEFAULT_RANGES if ranges is None else ranges
    items = []
    for c in columns:
        raw_blank = clean_text(c).isNull()
        typed = F.col(f"_t_{c}")
        reason = F.when(raw_blank, F.lit(f"missing:{c}")).when(
            typed.isNull(), F.lit(f"invalid:{c}"))
        if c in ranges:
            reason = reason.when(~ranges[c](typed), F.lit(f"range:{c}"))
        items.append(reason)
    return F.array_compact(F.array(*items))


def with_validation(raw: DataFrame, ranges=None,
                    keep: tuple[str, ...] = ("source_file", "line_no", "loaded_at"),
                    schema: StructType = SALES) -> DataFrame:
    """Raw business columns, ``keep``, typed columns ``_t_<c>`` and ``reasons``.

    The typed values are produced by a one-element ``inline``: a Generate node
    that filters cannot be pushed below.  Without it Catalyst would substitute
    every typing expression (regexes, date parses) into the validity filter and
    evaluate it a second time in the projection above.
    """
    keep = tuple(k for k in keep if k in raw.columns)
    row = F.struct(*schema.names, *keep,
                   *[coerce_column(f.name, f.dataType).alias(f"_t_{f.name}") for f in schema.fields])
    return (raw.select(F.inline(F.array(row)))
            .withColumn("reasons", _reasons(schema.names, ranges)))


def split_invalid(raw: DataFrame, ranges=None,
                  keep: tuple[str, ...] = ("source_file", "line_no", "loaded_at"),
                  schema: StructType = SALES) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) lines of a raw sales DataFrame, or of another feed
    whose typed columns ``schema`` gives.

    ``valid`` has the typed columns plus ``keep``; ``rejected`` has their
    raw texts, ``keep`` and ``reasons``.  Both derive from one projection that
    types each field once, and neither shuffles.
    """
    keep = tuple(k for k in keep if k in raw.columns)
    checked = with_validation(raw, ranges, keep, schema)
    valid = (checked.filter(F.size("reasons") == 0)
             .select(*[F.col(f"_t_{c}").alias(c) for c in schema.names], *keep))
    rejected = (checked.filter(F.size("reasons") > 0)
                .select(*schema.names, *keep, "reasons"))
    return valid, rejected


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Lines per rejection reason; a line with two reasons counts twice."""
    return (rejected.select(F.explode("reasons").alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("line_count")))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and blank text per column, in one aggregation pass.

    Blank means empty or only spaces; NULL is never blank; non-text columns
    have blank_count 0.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if c in text_cols:
            aggs.append(F.count_if(F.trim(F.col(c)) == "").alias(f"_b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_b{i}"))
    totals = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                 F.col(f"_b{i}").alias("blank_count"))
        for i, c in enumerate(df.columns)])
    return (totals.select(F.col("_rows"), F.inline(entries))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("_rows").alias("row_count"), "null_count", "blank_count"))


def format_labels(raw: DataFrame) -> DataFrame:
    """One row per line and profiled column with its format label."""
    q = F.trim("quantity")
    d = F.trim("transaction_date")
    p = F.trim("price")

    def number_label(text: Column, typed: Column) -> Column:
        return (F.when(text.isNull() | (text == ""), F.lit("missing"))
                .when(typed.isNotNull(), F.lit("valid")).otherwise(F.lit("invalid")))

    entries = F.array(
        F.struct(F.lit("quantity").alias("column_name"),
                 number_label(q, to_quantity("quantity")).alias("format"),
                 F.lit(False).alias("ambiguous")),
        F.struct(F.lit("transaction_date").alias("column_name"),
                 date_rule_label(d).alias("format"),
                 is_ambiguous_day_month(d).alias("ambiguous")),
        F.struct(F.lit("price").alias("column_name"),
                 number_label(p, to_price("price")).alias("format"),
                 F.lit(False).alias("ambiguous")),
    )
    return raw.select(F.inline(entries))


def format_profile(raw: DataFrame) -> DataFrame:
    """Lines per column and detected format, with the ambiguous count.

    A date is ambiguous when the month-first rule (MM-dd-yyyy or MM/dd/yyyy)
    read it and both leading fields lie in 1..12 and differ.
    """
    labels = format_labels(raw)
    return (labels.groupBy("column_name", "format")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("ambiguous")
                            & F.col("format").isin("MM-dd-yyyy", "MM/dd/yyyy"))
                 .alias("ambiguous_count")))


def ambiguous_date_rows(raw: DataFrame) -> DataFrame:
    """Lines whose trimmed date text reads as two different valid dates."""
    d = F.trim("transaction_date")
    return (raw.filter(is_ambiguous_day_month(d))
            .select("transaction_id", "store_id", d.alias("date_text"),
                    month_first_date(d).alias("month_first"),
                    day_first_date(d).alias("day_first")))


def date_format_mix_by_store(raw: DataFrame) -> DataFrame:
    """Share of each date format among a store's lines.

    The per-store total comes from a window over the already aggregated
    (store, format) rows, so no second pass over the lines is needed.
    """
    store = clean_text("store_id")
    d = F.trim("transaction_date")
    counts = (raw.select(store.alias("store_id"), date_rule_label(d).alias("date_format"))
              .filter(F.col("store_id").isNotNull())
              .groupBy("store_id", "date_format")
              .agg(F.count(F.lit(1)).alias("line_count")))
    total = F.sum("line_count").over(Window.partitionBy("store_id"))
    return counts.withColumn("share", F.col("line_count") / total)


def normalize_dates(raw: DataFrame, input_col: str = "transaction_date",
                    output_col: str = "transaction_date", day_first=()) -> DataFrame:
    """Parse ``input_col`` by the seven rules into ``output_col``.

    Replaces ``output_col`` in place when it exists, else appends it; keeps
    every row.  A column already of date type is kept as is.
    """
    field = raw.schema[input_col] if input_col in raw.columns else None
    if field is not None and field.dataType.simpleString() == "date":
        parsed = F.col(input_col)
    else:
        parsed = parse_sale_date(F.col(input_col).cast("string"), day_first)
    return raw.withColumn(output_col, parsed)


def daily_feed_volume(raw: DataFrame) -> DataFrame:
    """Files, lines and rejected lines landed per store and UTC arrival day,
    to spot stores whose feeds stall or fill with bad lines.  store_id is
    trimmed; a blank store id forms the NULL group."""
    checked = with_validation(raw, keep=("source_file", "loaded_at"))
    return (checked.select(clean_text("store_id").alias("store_id"),
                           utc_date("loaded_at").alias("arrival_date"), "source_file",
                           (F.size("reasons") > 0).alias("_rejected"))
            .groupBy("store_id", "arrival_date")
            .agg(F.count_distinct("source_file").alias("files"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if("_rejected").alias("rejected_lines")))


def unrecovered_sales(checked: DataFrame) -> DataFrame:
    """Sales of which every line sent was rejected, so that stores can send
    them again.

    ``checked`` is ``with_validation`` with ``loaded_at``.  Lines are reduced
    per transaction on the map side; only the distinct reasons and store ids of
    a transaction are gathered.
    """
    return (checked.select(clean_text("transaction_id").alias("transaction_id"),
                           clean_text("store_id").alias("_store"), "reasons", "loaded_at")
            .filter(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"),
                 F.array_sort(F.collect_set("_store")).alias("store_ids"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.min(F.size("reasons")).alias("_fewest"))
            .filter(F.col("_fewest") > 0).drop("_fewest"))


def inferred_types(raw: DataFrame, columns: list[str], file: str = "source_file") -> DataFrame:
    """Per file and column the narrowest type that fits all its values, and
    how many values there are.

    Types are tried from int over bigint, double and date to string; blank text
    is no value, and a column without values has no type.  One aggregation
    covers all columns, so the lines are read once and never multiplied.
    """
    aggs, entries = [], []
    for i, c in enumerate(columns):
        text = clean_text(c)
        whole = text.rlike(INTEGER_TEXT)
        fits = {"int": whole & text.try_cast("int").isNotNull(),
                "bigint": whole & text.try_cast("bigint").isNotNull(),
                "double": text.rlike(DECIMAL_TEXT),
                "date": text.rlike(ISO_DASH) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()}
        aggs.append(F.count(text).alias(f"_n{i}"))
        label = F.when(F.col(f"_n{i}") == 0, F.lit(None).cast("string"))
        for kind, fit in fits.items():
            aggs.append(F.bool_and(fit).alias(f"_{kind}{i}"))
            label = label.when(F.col(f"_{kind}{i}"), F.lit(kind))
        entries.append(F.struct(F.lit(c).alias("column_name"),
                                label.otherwise(F.lit("string")).alias("inferred_type"),
                                F.col(f"_n{i}").alias("value_count")))
    return raw.groupBy(file).agg(*aggs).select(file, F.inline(F.array(*entries)))
