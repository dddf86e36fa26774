"""What has changed: sales from one arrival day to the next, and the revenue of a
category from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import utc_date
from tillroll.schemas import MONEY_TYPE, SALES_COLUMNS


def sales_changes(valid: DataFrame) -> DataFrame:
    """New and changed sales per arrival day, from typed lines with their landing columns.

    A sale shows its latest line.  Lines are dealt by transaction once; there a
    day's lines collapse to the latest, and each day is compared with the one before
    it on which the sale was sent.
    """
    values = SALES_COLUMNS[1:]
    days = (valid.withColumn("delivery_date", utc_date("loaded_at")).repartition("transaction_id").groupBy("transaction_id", "delivery_date")
            .agg(F.max(F.struct("loaded_at", "source_file", "line_no", F.struct(*values).alias("now"))).alias("_r"))
            .select("transaction_id", "delivery_date", "_r.now"))
    before = F.lag("now").over(Window.partitionBy("transaction_id").orderBy("delivery_date"))
    return (days.withColumn("_before", before).filter(~F.col("now").eqNullSafe(F.col("_before")))
            .select("delivery_date", F.when(F.col("_before").isNull(), "insert").otherwise("update").alias("change_type"),
                    "transaction_id", "now.*"))


def revenue_change_drivers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Why each category's revenue differs from that of the month before.

    For a product sold in both months, ``volume_effect`` is what the other
    quantity would have changed at the old average price, rounded to cents, and
    ``price_effect`` the rest; products sold in one of the months only make
    ``new_effect`` and ``lost_effect``.  The four add up to the change.

    A product's month is counted once as the current and once as the preceding
    one, so months meet in an aggregation without joining sales with themselves.
    Amounts are whole cents, which keeps the division exact.
    """
    month = (F.year("transaction_date") * 12 + F.month("transaction_date") - 1).alias("at")
    cents = (F.col("price") * 100).cast("decimal(14,0)") * F.col("quantity").cast("decimal(10,0)")
    sold = sales.groupBy(month, "product_id").agg(
        F.sum(cents).cast("decimal(26,0)").alias("r"), F.sum("quantity").alias("q"))
    period = sold.agg(F.min("at").alias("_first"), F.max("at").alias("_last"))
    none = F.lit(None)
    twice = F.explode(F.array(
        F.struct(F.col("at"), F.col("r").alias("r1"), F.col("q").alias("q1"),
                 none.cast("decimal(26,0)").alias("r0"), none.cast("bigint").alias("q0")),
        F.struct((F.col("at") + 1).alias("at"), none.cast("decimal(26,0)").alias("r1"), none.cast("bigint").alias("q1"),
                 F.col("r").alias("r0"), F.col("q").alias("q0"))))
    months = (sold.select("product_id", twice.alias("m")).select("product_id", "m.*").groupBy("at", "product_id")
              .agg(*[F.max(c).alias(c) for c in ("r1", "q1", "r0", "q0")])
              .crossJoin(F.broadcast(period)).filter("at > _first and at <= _last"))  # one row
    effects = months.withColumn("base", F.expr("(2 * r0 * cast(q1 as decimal(10,0)) + q0) div (2 * q0)")).select(
        "at", "product_id", F.col("r1").alias("revenue"), F.col("r0").alias("previous_revenue"),
        F.expr("base - r0").alias("volume_effect"), F.expr("r1 - base").alias("price_effect"),
        F.expr("if(r0 is null, r1, null)").alias("new_effect"), F.expr("if(r1 is null, -r0, null)").alias("lost_effect"))
    amounts = effects.columns[2:]
    return (effects.join(products.select("product_id", "category"), "product_id", "left").groupBy("at", "category")
            .agg(*[F.coalesce((F.sum(F.col(c).cast("decimal(28,0)")) / 100), F.lit(0)).cast(MONEY_TYPE).alias(c) for c in amounts])
            .select(F.expr("at div 12").cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"),
                    "category", *amounts))
