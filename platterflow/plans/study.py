"""Label study: every label table derived from one saved fact table.

The fact table is the costly part, so it is saved once; the label tables can then be made
again from it, with other tools or at a later time, without the dump tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterflow.plans import facts
from platterflow.plans.labels import LabelSpace
from platterflow.sources.stages import read_stage, save_stage

FACTS = "release_facts"


def save_label_tables(saved_facts: DataFrame, folder: str) -> DataFrame:
    """Save the five label tables under ``folder``, each replacing its earlier output.

    Returns ``table`` and ``rows`` of each.  The last three tables start from the saved release
    profiles, so all of them describe a release by the same style, genre and label.
    """
    inputs = facts.inputs_from_facts(saved_facts)

    def save(name: str, table: DataFrame) -> DataFrame:
        return save_stage(table, f"{folder}/{name}")

    frequent = save("frequent_labels", facts.frequent_labels(inputs))
    profiles = save("release_profiles", facts.release_profiles(inputs))
    reach = save("artists_per_style_genre", facts.artists_per_style_genre(profiles))
    counts = save("label_profiles", facts.label_profiles(profiles))
    clusters = save("label_clusters", LabelSpace.from_profiles(counts).clusters())
    tables = {
        "frequent_labels": frequent, "release_profiles": profiles, "artists_per_style_genre": reach,
        "label_profiles": counts, "label_clusters": clusters,
    }
    return table_sizes(tables)


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rows) for each named table."""
    sizes = [table.agg(F.lit(name).alias("table"), F.count("*").alias("rows")) for name, table in tables.items()]
    whole = sizes[0]
    for size in sizes[1:]:
        whole = whole.unionByName(size)
    return whole


def label_study(inputs: facts.FactInputs, folder: str) -> DataFrame:
    """Save the fact table under ``folder``, then all label tables from it; returns the six sizes."""
    saved = save_stage(facts.fact_table(inputs), f"{folder}/{FACTS}")
    return table_sizes({FACTS: saved}).unionByName(save_label_tables(saved, folder))


def label_study_again(spark: SparkSession, folder: str) -> DataFrame:
    """Make the label tables again from the fact table saved under ``folder`` earlier."""
    return save_label_tables(read_stage(spark, f"{folder}/{FACTS}"), folder)
