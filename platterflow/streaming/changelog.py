"""Per-batch change logs written from update-mode streaming aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def start_change_log(
    updates: DataFrame, path: str, checkpoint: str, name: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Write each micro-batch's changed rows to ``path/batch_id=<n>``, replacing that folder."""
    base = path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/{BATCH_COLUMN}={batch_id}")

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_append(
    rows: DataFrame, path: str, checkpoint: str, available_now: bool = True, compression: str = "zstd"
) -> StreamingQuery:
    """Append rows to a Parquet file sink, exactly once per input file thanks to its commit log."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("compression", compression)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


SNAPSHOT_SUFFIX = ".snapshots"


def _latest_snapshot(spark, path: str) -> int | None:
    from platterflow.sources import files

    folder = f"{path.rstrip('/')}{SNAPSHOT_SUFFIX}"
    done = [
        int(n.split("=", 1)[1])
        for n in files.list_names(spark, folder)
        if n.startswith("upto=") and files.is_committed(spark, f"{folder}/{n}")
    ]
    return max(done) if done else None


def read_change_log(spark, path: str, schema: str) -> DataFrame:
    """Logged rows since the latest snapshot, plus the snapshot's folded rows.

    Batch folders at or below the snapshot's batch id are pruned by the
    partition filter and never read.  Empty when nothing was logged yet.
    """
    from platterflow.sources import files

    base = path.rstrip("/")
    if not files.exists(spark, base):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(base)
    columns = [c for c in log.columns if c != BATCH_COLUMN]
    upto = _latest_snapshot(spark, base)
    if upto is None:
        return log.select(*columns)
    snapshot = spark.read.parquet(f"{base}{SNAPSHOT_SUFFIX}/upto={upto}")
    return snapshot.select(*columns).unionByName(log.where(F.col(BATCH_COLUMN) > upto).select(*columns))


def compact(spark, path: str, fold) -> None:
    """Write the folded log up to its newest batch as a snapshot that later reads start from.

    ``fold`` must be idempotent (fold of a fold, plus newer rows, gives the
    same result), as the min/max/total folds of the streaming jobs are.
    Older batch folders are left in place and simply no longer read.
    """
    from platterflow.sources import files
    from platterflow.sources.stages import write_parquet

    base = path.rstrip("/")
    if not files.exists(spark, base):
        return
    # A batch that is still being written belongs to a later snapshot.
    batches = [
        int(n.split("=", 1)[1])
        for n in files.list_names(spark, base)
        if n.startswith(f"{BATCH_COLUMN}=") and files.is_committed(spark, f"{base}/{n}")
    ]
    if not batches:
        return
    upto = max(batches)
    known = _latest_snapshot(spark, base)
    log = spark.read.parquet(base).where(F.col(BATCH_COLUMN) <= upto)
    columns = [c for c in log.columns if c != BATCH_COLUMN]
    if known is not None:
        snap = spark.read.parquet(f"{base}{SNAPSHOT_SUFFIX}/upto={known}").select(*columns)
        rows = snap.unionByName(log.where(F.col(BATCH_COLUMN) > known).select(*columns))
    else:
        rows = log.select(*columns)
    write_parquet(fold(rows), f"{base}{SNAPSHOT_SUFFIX}/upto={upto}")


def publish(result: DataFrame, table_path: str) -> DataFrame:
    """Materialise a folded stream result as a plain Parquet table, swapped in whole.

    Readers that want a table rather than the change log read ``table_path``;
    running it again after more batches replaces the table with the newer state.
    """
    from platterflow.sources import files
    from platterflow.sources.stages import read_stage, replace_table, write_parquet

    if files.exists(result.sparkSession, table_path):
        return replace_table(result, table_path)
    write_parquet(result, table_path)
    return read_stage(result.sparkSession, table_path)
