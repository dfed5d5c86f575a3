"""Distinct counts from HyperLogLog sketches.

Sketches combine map-side, so a hot key costs one small sketch per map task.  One
sketch serves every key: it counts the values of small keys almost always exactly and
those of large keys with a relative error of about one percent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_BITS = 14


def sketched_distinct_count(value: str) -> Column:
    """Estimated number of distinct non-NULL values of a group."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_BITS))), F.lit(0)).cast("bigint")
