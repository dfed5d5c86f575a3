"""Exact nearest-rank quantiles without sorting the rows.

The values are first reduced to a histogram (distinct value, count), which
combines map-side; only the histogram is ordered to find the value at the
wanted rank.  The histogram of per-key counts is small: n distinct counts
need at least n(n+1)/2 underlying rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_quantile(df: DataFrame, value: str, q: float) -> DataFrame:
    """One row ``(q, n)``: the value at 0-based rank ``floor((n-1)*q + 0.5)`` of ``value``
    in ascending order, and ``n`` the number of non-NULL values (q NULL when n is 0)."""
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_c"))
    upto = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    ranked = hist.select(
        value,
        F.sum("_c").over(upto).alias("_cum"),
        F.sum("_c").over(everything).alias("_n"),
    )
    target = F.floor((F.col("_n") - 1) * F.lit(q) + F.lit(0.5))
    return ranked.agg(
        F.min(F.when(F.col("_cum") > target, F.col(value))).alias("q"),
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("n"),
    )


def approx_quantile(df: DataFrame, value: str, q: float, accuracy: int = 100_000) -> DataFrame:
    """One row ``(q, n)`` with ``q`` from a mergeable quantile sketch (rank error about n/accuracy).

    The wanted position is that of ``nearest_rank_quantile``.  The sketch takes a share of the
    rows, so their number is read first; the middle of the position's share avoids rounding
    to a neighbour.  ``df`` is read twice and should be a saved table if it is costly.
    """
    n = df.agg(F.count(value)).first()[0]
    share = (math.floor((n - 1) * q + 0.5) + 0.5) / n if n else q
    return df.agg(F.percentile_approx(value, share, accuracy).alias("q"), F.count(value).alias("n"))
