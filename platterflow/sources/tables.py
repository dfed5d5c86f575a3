"""Scans of the catalogue dump tables, one Parquet table per name under a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from platterflow.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one dump table with its declared schema, projected to ``columns``.

    Projection happens before anything else, so the Parquet scan reads only the
    named columns.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the dump tables under one folder: ``Tables(spark, root).releases``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.root, name, columns or None)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
