"""CSV dump files converted to Parquet as they land in a watched folder.

One file-stream query per table picks up ``<table>-*.csv`` files, reads them
with the table's declared schema and appends them to the table's zstd
Parquet sink.  The source remembers which files it has read and the sink
commits each batch once, both through the checkpoint, so each file's rows
are written exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from platterflow.schemas import SCHEMAS
from platterflow.sources.csv_ingest import csv_options
from platterflow.streaming.changelog import start_append

REPORT_SCHEMA = T.StructType([T.StructField("table", T.StringType()), T.StructField("rows", T.LongType())])


def start(spark: SparkSession, watch_dir: str, out_dir: str, checkpoint_dir: str, tables=None, available_now: bool = True):
    """Start one ingest query per table; returns the started queries."""
    queries = []
    for table in tables or sorted(SCHEMAS):
        source = (
            spark.readStream.schema(SCHEMAS[table])
            .options(**csv_options())
            .csv(f"{watch_dir.rstrip('/')}/{table}-*.csv")
        )
        queries.append(start_append(
            source, f"{out_dir.rstrip('/')}/{table}", f"{checkpoint_dir.rstrip('/')}/{table}", available_now
        ))
    return queries


def report(spark: SparkSession, out_dir: str, tables=None) -> DataFrame:
    """Rows written so far per table (read through each sink's commit log)."""
    from platterflow.sources import files

    rows = []
    for table in tables or sorted(SCHEMAS):
        path = f"{out_dir.rstrip('/')}/{table}"
        rows.append((table, spark.read.parquet(path).count() if files.exists(spark, path) else 0))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
