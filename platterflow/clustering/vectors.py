"""Sparse label vectors in long form: one row per (label_name, feature, value).

Vectors never become a dense matrix: the key travels with every entry, so a
label's row can never be attached to the wrong name.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platterflow.functions.text import join_key
from platterflow.session import ship_package

# Separator between style and genre in a feature name.
FEATURE_SEPARATOR = "|"
# Column of the NULL feature in the wide table.
NULL_FEATURE_COLUMN = "null"
# Cells of the wide table that a task makes at a time.
CELLS_AT_ONCE = 1 << 20


def label_feature_vectors(label_profiles: DataFrame, sep: str = FEATURE_SEPARATOR) -> DataFrame:
    """Per (label, ``style|genre`` feature): summed release count; NULL style or genre makes
    a NULL feature, which is a feature of its own."""
    return (
        label_profiles.withColumn("feature", join_key("style", "genre", sep))
        .groupBy("label_name", "feature")
        .agg(F.sum("count").alias("value"))
        .where(F.col("value") != 0)
    )


def l2_normalize(vectors: DataFrame, key: str = "label_name") -> DataFrame:
    """Each key's values divided by the vector's Euclidean length; a zero vector stays zero."""
    norm = F.sqrt(F.sum(F.col("value") * F.col("value")).over(Window.partitionBy(key)))
    return vectors.withColumn(
        "value", F.when(norm > 0, F.col("value") / norm).otherwise(F.lit(0.0)).cast("double")
    )


def feature_index(vectors: DataFrame) -> DataFrame:
    """Features numbered 0..d-1 in sorted order (NULL feature first)."""
    return (
        vectors.select("feature")
        .distinct()
        .withColumn("feature_idx", (F.row_number().over(Window.orderBy(F.asc_nulls_first("feature"))) - 1).cast("int"))
    )


def label_feature_pivot(vectors: DataFrame) -> DataFrame:
    """Wide label x feature table of summed values, 0 where absent.

    Entries are hash-partitioned and sorted by label, and pandas pivots
    some labels at a time, so no task holds more than ``CELLS_AT_ONCE`` cells.  Spark's own
    pivot would plan one aggregate per feature column.  The NULL feature
    becomes the column ``null`` (real feature names always hold the
    separator).  The feature list (one entry per distinct feature) is
    gathered to name the columns.
    """
    ship_package(vectors.sparkSession)
    named = F.coalesce(F.col("feature"), F.lit(NULL_FEATURE_COLUMN))
    features = [r[0] for r in vectors.select(named).distinct().orderBy(named).collect()]
    value_type = vectors.schema["value"].dataType
    schema = T.StructType(
        [T.StructField("label_name", T.StringType())] + [T.StructField(name, value_type) for name in column_names(features)]
    )
    long = vectors.select("label_name", named.alias("feature"), "value").where("label_name IS NOT NULL")
    long = long.repartition("label_name").sortWithinPartitions("label_name")
    return long.mapInPandas(_pivot_partition(features), schema)


def column_names(features: list[str]) -> list[str]:
    """The features as column names that differ even where case is ignored, as saved tables need it.

    The first spelling in order keeps its name; the others get `` (2)``, `` (3)`` and so on.
    """
    taken, names = {"label_name"}, []
    for feature in features:
        name, number = feature, 1
        while name.lower() in taken:
            number += 1
            name = f"{feature} ({number})"
        taken.add(name.lower())
        names.append(name)
    return names


def _pivot_partition(features: list[str]):
    names = ["label_name", *column_names(features)]
    labels_at_once = max(1, CELLS_AT_ONCE // max(1, len(features)))

    def wide(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot_table(index="label_name", columns="feature", values="value", aggfunc="sum", fill_value=0)
        table = table.reindex(columns=features, fill_value=0).reset_index()
        return table.set_axis(names, axis=1)

    def pivot(batches):
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if held.empty:
                continue
            number = (held["label_name"] != held["label_name"].shift()).cumsum() - 1
            # The last label may go on in the next batch.
            whole = number < number.iloc[-1]
            for _, rows in held[whole].groupby(number[whole] // labels_at_once):
                yield wide(rows)
            held = held[~whole]
        if held is not None and len(held):
            yield wide(held)

    return pivot
