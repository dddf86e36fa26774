"""Running totals over the parts that a table was written in.

A part is what one task wrote, so there are as many as tasks, and their totals
can be summed up in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def part_starts(sizes: DataFrame) -> DataFrame:
    """(part, start) from rows (part, size): the total size of all earlier parts."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
