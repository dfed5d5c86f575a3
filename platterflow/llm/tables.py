"""Scans and saved intermediate tables shared by the text operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platterflow.sources.stages import saved
from platterflow.sources.tables import table_path

__all__ = ["quoted", "read", "saved", "whole_record"]


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def quoted(name: str) -> str:
    """A column name that may hold dots or backticks, as Spark's column functions take it."""
    return "`" + name.replace("`", "``") + "`"


def whole_record(df: DataFrame, carry: Sequence[str] | None = None) -> Column:
    """All columns of ``df``, or those of ``carry``, as one struct.

    Working columns beside the struct cannot clash with the names in it.
    """
    return F.struct(*[quoted(name) for name in (df.columns if carry is None else carry)])
