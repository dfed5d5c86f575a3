"""Distinct releases per label while label rows stream in.

Streaming de-duplication keeps every (label, release) pair seen so far in
state, so repeats within or across batches count once; a per-label count
over the new pairs logs each changed label.  Counts only grow, so the
largest logged count is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterflow.streaming import changelog
from platterflow.streaming.changelog import read_change_log, start_change_log


def start(labels: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    pairs = labels.select("label_name", "release_id").dropDuplicates(["label_name", "release_id"])
    counts = pairs.groupBy("label_name").agg(F.count("*").alias("releases"))
    return start_change_log(counts, f"{out_dir.rstrip('/')}/counts", checkpoint_dir, available_now=available_now)


def _fold(log: DataFrame) -> DataFrame:
    return log.groupBy("label_name").agg(F.max("releases").alias("releases"))


def compact(spark: SparkSession, out_dir: str) -> None:
    """Snapshot the per-label counts so later reads skip the batches folded so far."""
    changelog.compact(spark, f"{out_dir.rstrip('/')}/counts", _fold)


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current distinct-release count per label."""
    return _fold(read_change_log(spark, f"{out_dir.rstrip('/')}/counts", "label_name string, releases bigint"))
