"""Revenue and volume reports over typed sales.

Revenue of a sale is quantity x unit price, summed as an exact decimal and
reported as decimal(38,2).  Reports that need a product attribute first
aggregate sales per product (plus the report's own grain), then join the
product dimension and aggregate again: the join then moves one row per
product and grain instead of one per sale, and best-selling products no longer
skew it.  Catalyst does not push aggregations below joins by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.bands import price_band
from tillroll.functions.text import utc_date
from tillroll.schemas import MONEY_TYPE, PRICE_TYPE
from tillroll.session import materialize


def revenue(quantity: str = "quantity", price: str = "price") -> Column:
    """Exact revenue of a line: quantity x price as a decimal."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(price)


def money(c: Column) -> Column:
    return c.cast(MONEY_TYPE)


def _with_category(per_product: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    cats = products.select("product_id", "category")
    return per_product.join(cats, "product_id", how)


def revenue_by_store_product(sales: DataFrame) -> DataFrame:
    """Sales and exact revenue (``_n``, ``_rev``) per store and product."""
    return (sales.groupBy("store_id", "product_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum(revenue()).alias("_rev")))


def revenue_by_store_category(sales: DataFrame, products: DataFrame | None = None,
                              how: str = "left") -> DataFrame:
    """Total revenue per store and category.  An unknown product or a NULL
    category falls in the NULL category group.  Sales that already have their
    category need no ``products``."""
    if products is None:
        return sales.groupBy("store_id", "category").agg(money(F.sum(revenue())).alias("total_revenue"))
    return group_by_store_category(revenue_by_store_product(sales), products, how)


def group_by_store_category(per_product: DataFrame, products: DataFrame,
                            how: str = "left") -> DataFrame:
    """``revenue_by_store_category`` from ``revenue_by_store_product``."""
    return (_with_category(per_product, products, how)
            .groupBy("store_id", "category")
            .agg(money(F.sum("_rev")).alias("total_revenue")))


def monthly_quantity_by_category(sales: DataFrame, products: DataFrame,
                                 how: str = "left") -> DataFrame:
    """Units sold per calendar month and category."""
    per_product = (sales.groupBy(F.year("transaction_date").alias("year"),
                                 F.month("transaction_date").alias("month"), "product_id")
                   .agg(F.sum("quantity").alias("_q")))
    return (_with_category(per_product, products, how)
            .groupBy("year", "month", "category")
            .agg(F.sum("_q").cast("bigint").alias("total_quantity_sold")))


def daily_sales_by_store_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units and revenue per store, category and day."""
    per_product = (sales.groupBy("store_id", "product_id", "transaction_date")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q"),
                        F.sum(revenue()).alias("_rev")))
    return (_with_category(per_product, products)
            .groupBy("store_id", "category", "transaction_date")
            .agg(F.sum("_n").cast("bigint").alias("sale_count"),
                 F.sum("_q").cast("bigint").alias("units"),
                 money(F.sum("_rev")).alias("total_revenue")))


def band_summary_by_category(banded: DataFrame) -> DataFrame:
    """Sales, units and revenue per category and price band."""
    return (banded.groupBy("category", "price_category")
            .agg(F.count(F.lit(1)).alias("sale_count"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 money(F.sum(revenue())).alias("total_revenue")))


def band_summary_from_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``band_summary_by_category`` computed without materialising the
    enriched rows: bands per product first, then the category join."""
    per_product = (sales.groupBy("product_id", price_band("price").alias("price_category"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q"),
                        F.sum(revenue()).alias("_rev")))
    return (_with_category(per_product, products)
            .groupBy("category", "price_category")
            .agg(F.sum("_n").cast("bigint").alias("sale_count"),
                 F.sum("_q").cast("bigint").alias("units"),
                 money(F.sum("_rev")).alias("total_revenue")))


def product_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_id").agg(money(F.sum(revenue())).alias("total_revenue"))


def top_products_by_revenue_per_category(sales: DataFrame, products: DataFrame,
                                         top_n: int = 10) -> DataFrame:
    """The ``top_n`` products by revenue in each category (ties by product_id).

    ``row_number() <= n`` over a window lets Spark insert a per-partition
    group limit before the shuffle, so a large category sends at most ``n``
    rows per task to the final ranking.
    """
    ranked_input = (product_revenue(sales)
                    .join(products.filter(F.col("category").isNotNull()), "product_id", "inner"))
    w = Window.partitionBy("category").orderBy(F.col("total_revenue").desc(), F.col("product_id"))
    return (ranked_input.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top_n)
            .select("category", "rank", "product_id", "product_name", "total_revenue"))


def store_revenue(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("sale_count"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 money(F.sum(revenue())).alias("total_revenue")))


def competition_rank(df: DataFrame, value: str, buckets: int = 256,
                     rank_col: str = "rank") -> DataFrame:
    """Add a descending competition rank of ``value`` (1 for the largest;
    equal values share a rank and the next rank skips) without a global
    single-partition window.

    ``df`` is read by four branches, so pass a materialised table.  Rows are
    split into value ranges by ``buckets`` approximate quantiles (a one-row
    aggregate); equal values always share a range.  Each range is
    ranked in its own window partition and offset by the row count of all
    higher ranges, a table of at most ``buckets + 1`` rows.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(value), probs, 10000).alias("_bounds"))
    v = F.col(value)
    bucketed = (df.crossJoin(F.broadcast(bounds))
                .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b > v)))
                .drop("_bounds"))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = (Window.orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    w = Window.partitionBy("_bucket").orderBy(v.desc())
    return (bucketed.join(F.broadcast(offsets), "_bucket")
            .withColumn(rank_col, (F.rank().over(w) + F.col("_offset")).cast("int"))
            .drop("_bucket", "_offset"))


def store_revenue_rank(sales: DataFrame, buckets: int = 256) -> DataFrame:
    """Stores by revenue with competition rank and share of the chain total.

    The chain total is a one-row aggregate joined to every store row; the
    rank is computed range by range (``competition_rank``), so no task ever
    holds all stores.
    """
    per_store = materialize(store_revenue(sales).select("store_id", "total_revenue"))
    total = per_store.agg(F.sum("total_revenue").alias("_all"))
    ranked = competition_rank(per_store, "total_revenue", buckets, "revenue_rank")
    return (ranked.crossJoin(F.broadcast(total))
            .select("store_id", "total_revenue", "revenue_rank",
                    F.when(F.col("_all") != 0, F.col("total_revenue").cast("double") / F.col("_all").cast("double"))
                    .alias("revenue_share")))


def revenue_rollup_store_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per store and category, per store, and in total, one table.

    Built from the store-and-category aggregate with ``rollup`` over it, so the
    sales are read and joined once.  ``grouping()`` tells a real NULL category
    from a subtotal row.
    """
    base = revenue_by_store_category(sales, products)
    rolled = (base.rollup("store_id", "category")
              .agg(money(F.sum("total_revenue")).alias("total_revenue"),
                   F.grouping("store_id").alias("_gs"), F.grouping("category").alias("_gc")))
    level = (F.when(F.col("_gs") == 1, F.lit("total"))
             .when(F.col("_gc") == 1, F.lit("store")).otherwise(F.lit("store_category")))
    return rolled.select(level.alias("level"), "store_id", "category", "total_revenue")


def monthly_quantity_change(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of units per category.

    The previous calendar month is found by a self-join on the month index,
    not by ``lag``, because a missing month must give NULL.
    """
    idx = F.col("year") * 12 + F.col("month") - 1
    cur = monthly.withColumn("_idx", idx)
    prev = monthly.select((idx + 1).alias("_idx"), F.col("category").alias("_pc"),
                          F.col("total_quantity_sold").alias("previous_quantity"))
    joined = cur.join(prev, (cur["_idx"] == prev["_idx"])
                      & cur["category"].eqNullSafe(prev["_pc"]), "left")
    return joined.select("year", "month", "category", "total_quantity_sold",
                         "previous_quantity",
                         (F.col("total_quantity_sold") - F.col("previous_quantity")).alias("change"))


def monthly_revenue_by_store(sales: DataFrame) -> DataFrame:
    """Units and revenue per store and calendar month."""
    return (sales.groupBy("store_id", F.year("transaction_date").alias("year"),
                          F.month("transaction_date").alias("month"))
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 money(F.sum(revenue())).alias("total_revenue")))


def cumulative_revenue_by_store(monthly_by_store: DataFrame) -> DataFrame:
    """Running revenue per store, month by month.  The window partitions by
    store over monthly rows, so a store holds at most one row per month."""
    w = (Window.partitionBy("store_id").orderBy("year", "month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly_by_store.select(
        "store_id", "year", "month", F.col("total_revenue").alias("month_revenue"),
        money(F.sum("total_revenue").over(w)).alias("running_revenue"))


def product_price_range(sales: DataFrame) -> DataFrame:
    """Spread of unit prices per product (unweighted by quantity)."""
    return (sales.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("sale_count"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.avg(F.col("price").cast("double")).alias("avg_price"),
                 F.count_distinct("price").alias("distinct_prices")))


def price_outliers(sales: DataFrame, min_sales: int = 5, factor: float = 3.0) -> DataFrame:
    """Sales priced above ``factor`` x or below 1/``factor`` x the product's
    median price, for products with at least ``min_sales`` sales.

    ``median`` is exact: it keeps a value-to-count map per product, whose size
    is the number of distinct prices, so a best seller does not grow it.
    """
    med = (sales.groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("_n"),
                F.median(F.col("price").cast("double")).alias("median_price"))
           .filter((F.col("_n") >= min_sales) & (F.col("median_price") > 0)))
    p = F.col("price").cast("double")
    return (sales.join(med, "product_id", "inner")
            .filter((p > F.lit(factor) * F.col("median_price"))
                    | (p < F.col("median_price") / F.lit(factor)))
            .select("transaction_id", "product_id", "price", "median_price",
                    (p / F.col("median_price")).alias("ratio")))


def late_arrivals_by_store(valid_lines: DataFrame) -> DataFrame:
    """Lines and greatest lag per store and lag bucket; lag is the UTC date of
    loaded_at minus the sale date."""
    lag = F.datediff(utc_date("loaded_at"), F.col("transaction_date"))
    bucket = (F.when(lag < 0, F.lit("early")).when(lag <= 1, F.lit("0-1"))
              .when(lag <= 7, F.lit("2-7")).when(lag <= 90, F.lit("8-90"))
              .otherwise(F.lit("over 90")))
    return (valid_lines.select("store_id", lag.alias("lag_days"), bucket.alias("bucket"))
            .groupBy("store_id", "bucket")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))


def revenue_by_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales, units and revenue per store with its current name."""
    return (store_revenue(sales).join(stores.select("store_id", "store_name"), "store_id", "left")
            .select("store_id", "store_name", "sale_count", "units", "total_revenue"))


def revenue_by_location_category(enriched: DataFrame) -> DataFrame:
    """Sales and revenue per store location and category."""
    return (enriched.groupBy("location", "category")
            .agg(F.count(F.lit(1)).alias("sale_count"),
                 money(F.sum(revenue())).alias("total_revenue")))


def revenue_by_location_category_from_sales(sales: DataFrame, products: DataFrame,
                                            stores: DataFrame) -> DataFrame:
    """The same report with sales first aggregated per store and product, so
    both joins see aggregated rows."""
    joined = (revenue_by_store_product(sales)
              .join(products.select("product_id", "category"), "product_id", "left")
              .join(stores.select("store_id", "location"), "store_id", "left"))
    return (joined.groupBy("location", "category")
            .agg(F.sum("_n").cast("bigint").alias("sale_count"),
                 money(F.sum("_rev")).alias("total_revenue")))


def weekly_revenue_by_location(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales, units and revenue per store location and ISO week (the Monday
    it starts on).  Sales are aggregated per store and week before the store
    join; an unknown store or missing location is the NULL location."""
    week = F.date_trunc("week", F.col("transaction_date")).cast("date")
    per_store = (sales.groupBy("store_id", week.alias("week_start"))
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q"),
                      F.sum(revenue()).alias("_rev")))
    joined = per_store.join(stores.select("store_id", "location"), "store_id", "left")
    return (joined.groupBy("location", "week_start")
            .agg(F.sum("_n").cast("bigint").alias("sale_count"),
                 F.sum("_q").cast("bigint").alias("units"),
                 money(F.sum("_rev")).alias("total_revenue")))


def monthly_category_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per calendar month and category and its share of the month's
    revenue.  Sales are aggregated per month and product before the product
    join; the share window runs over one month's category rows."""
    per_product = (sales.groupBy(F.year("transaction_date").alias("year"),
                                 F.month("transaction_date").alias("month"), "product_id")
                   .agg(F.sum(revenue()).alias("_rev")))
    monthly = (_with_category(per_product, products)
               .groupBy("year", "month", "category")
               .agg(money(F.sum("_rev")).alias("total_revenue")))
    month_total = F.sum("total_revenue").over(Window.partitionBy("year", "month"))
    return monthly.withColumn(
        "revenue_share",
        F.when(month_total != 0, F.col("total_revenue").cast("double") / month_total.cast("double")))


def price_changes(sales: DataFrame) -> DataFrame:
    """Each change of a product's unit price from one sales day to the next.

    The price of a day is the one at which most units sold, the lowest on a tie.
    The window holds one row per product and day, however many sales there are.
    """
    daily = (sales.groupBy("product_id", "transaction_date", "price")
             .agg(F.sum("quantity").alias("_q"))
             .groupBy("product_id", "transaction_date")
             .agg(F.min(F.struct(-F.col("_q"), "price")).getField("price").alias("new_price")))
    days = Window.partitionBy("product_id").orderBy("transaction_date")
    change = F.col("new_price") - F.col("previous_price")
    return (daily.withColumn("previous_price", F.lag("new_price").over(days))
            .filter("new_price != previous_price")
            .select("product_id", F.col("transaction_date").alias("change_date"),
                    "previous_price", "new_price", change.cast(PRICE_TYPE).alias("price_change"),
                    F.when(F.col("previous_price") != 0,
                           change.cast("double") / F.col("previous_price").cast("double"))
                    .alias("change_ratio")))


def product_abc_classes(sales: DataFrame) -> DataFrame:
    """Products in classes A, B and C by their part in total revenue.

    ``revenue_before`` is the revenue of all products that sold better (ties by
    id): below 80% of the total it makes an A, below 95% a B.  Products are
    sorted across partitions; each partition sums its own rows and adds the total
    of the partitions before it, so no task holds all products.
    """
    ordered = materialize(product_revenue(sales)
                          .repartitionByRange(F.desc("total_revenue"), "product_id")
                          .withColumn("_part", F.spark_partition_id()))
    parts = ordered.groupBy("_part").agg(F.sum("total_revenue").alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"),
                           money(F.sum("_sum").over(Window.partitionBy())).alias("_all"))
    within = (Window.partitionBy("_part").orderBy(F.desc("total_revenue"), "product_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = money(F.coalesce(F.sum("total_revenue").over(within), F.lit(0)) + F.col("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part").withColumn("revenue_before", before)
            .select("product_id", "total_revenue", "revenue_before",
                    F.when(F.col("revenue_before") * 100 < F.col("_all") * 80, "A")
                    .when(F.col("revenue_before") * 100 < F.col("_all") * 95, "B")
                    .otherwise("C").alias("abc_class")))


def basket_lines_by_store(valid_lines: DataFrame) -> DataFrame:
    """Lines and units per sale day of each store, to spot feeds that drop or
    repeat whole days.

    A day counts as repeated when every transaction of it came at least twice.
    Lines are counted per transaction first, so a busy store spreads over many
    tasks.
    """
    per_day = (valid_lines.groupBy("store_id", "transaction_date", "transaction_id")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q"))
               .groupBy("store_id", "transaction_date")
               .agg(F.sum("_n").alias("lines"), F.sum("_q").alias("units"),
                    F.min("_n").alias("_copies")))
    first, last, days = F.min("transaction_date"), F.max("transaction_date"), F.count(F.lit(1))
    spread = [f(c).alias(f"{name}_{c}") for c in ("lines", "units")
              for name, f in (("min", F.min), ("median", F.median), ("max", F.max))]
    return (per_day.groupBy("store_id")
            .agg(first.alias("first_day"), last.alias("last_day"), days.alias("sale_days"),
                 (F.datediff(last, first) + 1 - days).alias("missing_days"),
                 F.count_if(F.col("_copies") >= 2).alias("repeated_days"), *spread))


def monthly_revenue_restatement(valid_lines: DataFrame) -> DataFrame:
    """Revenue of each sales month as it was known at every following month-end.

    A sale counts with its latest line known at the time.  Each line that was
    the latest for a while adds its revenue at the first month-end that knows it
    and takes it off where a later one replaces it, so sales are not multiplied
    by the number of month-ends: only monthly changes are summed up over time.
    """
    known_from = F.add_months(F.trunc(utc_date("loaded_at"), "month"), 1)
    latest = (valid_lines.filter(F.col("loaded_at").isNotNull())
              .groupBy("transaction_id", known_from.alias("_from"))
              .agg(F.max(F.struct("loaded_at", "source_file", "line_no", "transaction_date",
                                  revenue().alias("_rev"))).alias("_r")))
    sale = Window.partitionBy("transaction_id").orderBy("_from")
    steps = F.array(F.struct(F.col("_from").alias("as_of"), F.lit(1).alias("_sign")),
                    F.struct(F.lead("_from").over(sale).alias("as_of"), F.lit(-1).alias("_sign")))
    changes = (latest.select("_r.transaction_date", "_r._rev", steps.alias("_steps"))
               .select("transaction_date", "_rev", F.inline("_steps"))
               .filter(F.col("as_of").isNotNull())
               .groupBy("as_of", F.year("transaction_date").alias("year"),
                        F.month("transaction_date").alias("month"))
               .agg(F.sum("_sign").alias("_n"), F.sum(F.col("_rev") * F.col("_sign")).alias("_rev")))
    month = Window.partitionBy("year", "month").orderBy("as_of")
    # One row per month-end and sales month that saw a change.
    until = F.coalesce(F.add_months(F.lead("as_of").over(month), -1),
                       F.max("as_of").over(Window.partitionBy()))
    held = (changes.select("year", "month", F.sum("_n").over(month).alias("sale_count"),
                           money(F.sum("_rev").over(month)).alias("total_revenue"),
                           F.sequence("as_of", until, F.expr("interval 1 month")).alias("_ends"))
            .withColumn("as_of", F.explode("_ends")))
    previous = F.lag(F.when(F.col("sale_count") > 0, F.col("total_revenue"))).over(month)
    return (held.withColumn("previous_revenue", previous).filter("sale_count > 0")
            .select("as_of", "year", "month", "sale_count", "total_revenue", "previous_revenue"))
