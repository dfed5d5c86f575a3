"""Saving and re-reading pipeline stages as Parquet tables.

A stage is written with Spark's overwrite mode, which replaces any earlier
table at the path.  Spark's committer writes the ``_SUCCESS`` marker only
after every task's files are in place, so a stage without it is partial
(stopped during its write) and is never read as a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platterflow.session import work_dir
from platterflow.sources import files

# Parquet writer settings of saved tables: zstd pages in 70,000-row groups.
COMPRESSION = "zstd"
ROW_GROUP_ROWS = 70_000


def write_parquet(df: DataFrame, path: str, row_group_rows: int | None = None) -> None:
    """Write ``df`` as zstd Parquet at ``path``, replacing earlier output."""
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if row_group_rows:
        writer = writer.option("parquet.block.row.count.limit", str(row_group_rows))
    writer.parquet(path)


def save_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a stage and return it read back from storage, cutting the lineage."""
    write_parquet(df, path)
    return read_stage(df.sparkSession, path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a finished stage; a stage whose write did not commit is an error."""
    if not files.is_committed(spark, path):
        raise FileNotFoundError(f"no finished stage at {path}")
    return spark.read.parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks after the write, never
    the ones before it, and a table that is used twice is computed once.  Unlike a
    checkpoint, the result is planned by its true size, not by an estimate that multiplies
    with every join of a loop.
    """
    return save_stage(df, work_dir(df.sparkSession, name))


def stage_done(spark: SparkSession, path: str) -> bool:
    return files.is_committed(spark, path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Put the new version in place if an earlier ``replace_table`` stopped between its renames."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    if files.exists(spark, path):
        return
    names = files.list_names(spark, folder)
    for other in names:
        tag = other.removeprefix(f"{name}.previous-")
        if tag != other and f"{name}.next-{tag}" in names:
            files.rename(spark, f"{folder}/{name}.next-{tag}", path)
            return


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` even when ``df`` reads from it.

    The new rows are written beside it and swapped in by two renames, so
    readers see either the old or the new committed table.  The previous
    version stays beside it as ``<path>.previous-<n>``.
    """
    import uuid

    spark = df.sparkSession
    tag = uuid.uuid4().hex[:12]
    staged = f"{path.rstrip('/')}.next-{tag}"
    write_parquet(df, staged)
    if files.exists(spark, path):
        files.rename(spark, path, f"{path.rstrip('/')}.previous-{tag}")
    files.rename(spark, staged, path)
    return read_stage(spark, path)
