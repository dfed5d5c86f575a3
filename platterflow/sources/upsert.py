"""Merging a batch of rows into a saved table by key.

A batch row replaces the saved row with the same key in every column and is
inserted when the key is new; saved rows whose key is absent from the batch
stay.  Merging the same batch again changes nothing.  Both sides shuffle on
the key once; the merged table is written beside the old one and swapped in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platterflow.sources.stages import finish_replacement, read_stage, replace_table, write_parquet
from platterflow.sources import files


def merge_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not in the batch, plus every batch row."""
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert(spark: SparkSession, path: str, batch: DataFrame, key: str) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` by ``key`` (creating it if absent)."""
    finish_replacement(spark, path)
    if not files.exists(spark, path):
        write_parquet(batch, path)
        return read_stage(spark, path)
    return replace_table(merge_rows(read_stage(spark, path), batch, key), path)
