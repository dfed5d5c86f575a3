"""Attaching child rows to parents as lists, counts and credit rows.

Children are aggregated per parent key before the join (one row per parent),
so the join never multiplies parent rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterflow.functions.lists import (
    collect_keeping_nulls,
    distinct_keeping_nulls,
    empty_if_null,
)


def child_lists(child: DataFrame, key: str, value: str, name: str, distinct: bool = False) -> DataFrame:
    """One row per key with the list of ``value`` (duplicates and NULLs kept unless ``distinct``)."""
    agg = distinct_keeping_nulls(value) if distinct else collect_keeping_nulls(value)
    return child.groupBy(key).agg(agg.alias(name))


def attach_list(
    parent: DataFrame,
    parent_key: str,
    lists: DataFrame,
    list_key: str,
    name: str,
    empty_when_missing: bool = True,
    element_type: str = "string",
) -> DataFrame:
    """Left-join a per-key list onto parents; a parent with no children gets ``[]`` or NULL."""
    joined = parent.join(lists.withColumnRenamed(list_key, "_k"), F.col(parent_key) == F.col("_k"), "left").drop("_k")
    if empty_when_missing:
        joined = joined.withColumn(name, empty_if_null(name, element_type))
    return joined


def label_lists(release_label: DataFrame) -> DataFrame:
    """Per release id: distinct ``label_name`` list (NULL kept once) and non-NULL ``label_count``."""
    return release_label.groupBy("release_id").agg(
        distinct_keeping_nulls("label_name").alias("label_name"),
        F.count_distinct("label_name").alias("label_count"),
    )


def capped_credits(release_artist: DataFrame, max_credits: int = 3) -> DataFrame:
    """Credit rows of releases with at most ``max_credits`` rows, with ``artists_in_album``.

    Every row counts: extra credits, NULL artists and repeats.  The count is a
    map-side combined aggregate, so even a release with a huge credit list
    ships one partial count per task; joining it back is a plain equi-join
    that adaptive execution can split if one release is very large.
    """
    credits = release_artist.select("release_id", "artist_id")
    counts = (
        credits.groupBy("release_id")
        .agg(F.count("*").alias("artists_in_album"))
        .where(F.col("artists_in_album") <= max_credits)
    )
    return credits.join(counts, "release_id")
