"""Running total of valid track seconds per release while track rows stream in.

Invalid durations are quarantined with their reason in an append-only sink;
valid ones feed a per-release ``sum`` whose changes are logged per batch.
Seconds are never negative, so the largest logged total is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterflow.functions.durations import duration_reject_reason, duration_seconds, total_seconds
from platterflow.streaming import changelog
from platterflow.streaming.changelog import read_change_log, start_append, start_change_log


def start(tracks: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    out, cp = out_dir.rstrip("/"), checkpoint_dir.rstrip("/")
    rows = tracks.select("release_id", "sequence", "duration")
    rejected = rows.withColumn("reason", duration_reject_reason("duration")).where(F.col("reason").isNotNull())
    quarantine = start_append(rejected, f"{out}/rejected", f"{cp}/rejected", available_now)
    totals = (
        rows.withColumn("seconds", duration_seconds("duration"))
        .where(F.col("seconds").isNotNull())
        .groupBy("release_id")
        .agg(total_seconds("seconds").alias("total_duration_seconds"))
    )
    runtime = start_change_log(totals, f"{out}/totals", f"{cp}/totals", available_now=available_now)
    return [quarantine, runtime]


def _fold(log: DataFrame) -> DataFrame:
    return log.groupBy("release_id").agg(F.max("total_duration_seconds").alias("total_duration_seconds"))


def compact(spark: SparkSession, out_dir: str) -> None:
    """Snapshot the per-release totals so later reads skip the batches folded so far."""
    changelog.compact(spark, f"{out_dir.rstrip('/')}/totals", _fold)


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current total per release with at least one valid track."""
    return _fold(read_change_log(spark, f"{out_dir.rstrip('/')}/totals", "release_id bigint, total_duration_seconds double"))


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_change_log(
        spark, f"{out_dir.rstrip('/')}/rejected", "release_id bigint, sequence bigint, duration string, reason string"
    )
