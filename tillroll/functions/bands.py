"""Price bands of a sale.

Low below 20, Medium from 20 to 100 inclusive, High above 100.  Bands apply to
the typed (rounded) unit price; NULL and NaN prices have no band.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band limits: below LOW_LIMIT is Low, above HIGH_LIMIT is High.
LOW_LIMIT = 20
HIGH_LIMIT = 100


def price_band(price: Column | str) -> Column:
    """Native band expression; stays inside generated code."""
    p = F.col(price) if isinstance(price, str) else price
    return (F.when(p.isNull() | F.isnan(p.cast("double")), F.lit(None).cast("string"))
            .when(p < LOW_LIMIT, F.lit("Low"))
            .when(p <= HIGH_LIMIT, F.lit("Medium"))
            .otherwise(F.lit("High")))


def band_of(value) -> str | None:
    """Band of one Python price (Decimal, float or None)."""
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    v = Decimal(str(value))
    if v < LOW_LIMIT:
        return "Low"
    if v <= HIGH_LIMIT:
        return "Medium"
    return "High"


def price_band_udf(price: Column | str) -> Column:
    """The same band as an Arrow-batched Python UDF.

    Kept for callers who need a Python hook; ``price_band`` is the default
    because it does not leave the JVM.
    """
    udf = F.udf(band_of, "string", useArrow=True)
    return udf(F.col(price) if isinstance(price, str) else price)


def add_price_category(df, price_col: str = "price", use_udf: bool = False):
    """``df`` with a ``price_category`` column banding ``price_col``."""
    band = price_band_udf(price_col) if use_udf else price_band(price_col)
    return df.withColumn("price_category", band)
