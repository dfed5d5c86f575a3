"""Gapless numbers in sorted order, without bringing all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Spark's own row ids hold the partition above this bit and the place within it below.
PLACE_BITS = 33


def number_in_order(df: DataFrame, order: Sequence[str], name: str) -> tuple[DataFrame, int]:
    """``df`` with a column ``name`` counting from 0 in the order of ``order``, and the number of rows.

    Rows are sorted by range over all tasks; a row's number is its place within its partition
    plus the size of the partitions before.  Rows equal in ``order`` are numbered in any order.
    """
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", PLACE_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    # One row per partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", "_rows", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")).checkpoint()
    total = starts.agg(F.sum("_rows")).first()[0] or 0
    place = F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)
    numbered = placed.withColumn("_part", part).join(starts, "_part").withColumn(name, F.col("_start") + place)
    return numbered.drop("_place", "_part", "_rows", "_start"), int(total)
