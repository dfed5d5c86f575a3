"""Global random order and equal shards by a two-pass external shuffle.

The first pass scatters the records over buckets by a seeded hash, with so many
buckets that each fits into memory.  The second pass shuffles each bucket with a
Fisher-Yates shuffle and writes it.  Buckets follow one another, so a record's place
in the whole order is the number of records in earlier buckets plus its place in its
own; equal cuts of that order are the shards.

Records that agree in key and text are scattered to the same bucket; keys are expected
to be unique.  A NULL text has no bytes, extra columns are carried along, and an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterflow.llm.tables import whole_record
from platterflow.sources.stages import save_stage

ROW_OVERHEAD_BYTES = 8


def record_size(text: str | Column = "text") -> Column:
    """UTF-8 bytes of the text plus a fixed overhead."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = 24,
    seed: int = 17,
    key: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write ``docs`` at ``path`` in random order, partitioned into ``shards`` equal shards.

    The result has ``record`` (all columns of ``docs``), ``shard`` (from 0) and ``slot``
    (gapless from 0 in each shard).  Record counts of shards differ by one at most.
    ``bucket_bytes`` bounds what one task holds.
    """
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(record_size(text))).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).cast("int")

    # One row per bucket, that is, per bucket_bytes of input: small enough to broadcast.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        docs.groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )

    # Sorting first makes a bucket's shuffled order depend on the seed alone.
    scattered = (
        docs.select(bucket.alias("bucket"), F.col(key).alias("key"), whole_record(docs).alias("record"))
        .repartitionById(buckets, F.col("bucket"))
        .sortWithinPartitions("bucket", "key")
    )
    shuffled = (
        scattered.groupBy("bucket")
        .agg(F.shuffle(F.collect_list("record"), F.lit(seed)).alias("records"))
        .join(F.broadcast(offsets), "bucket")
        .select("offset", F.posexplode("records").alias("place", "record"))
    )
    position = F.col("offset") + F.col("place")
    # Shard s holds the places from ceil(s * rows / shards) up to the next shard's first.
    shard = F.expr(f"((offset + place) * {shards}L) DIV {max(rows, 1)}L")
    first = F.expr(f"(shard * {rows}L + {shards - 1}L) DIV {shards}L")
    placed = shuffled.select("record", position.alias("position"), shard.cast("int").alias("shard"))
    placed = placed.select("record", "shard", (F.col("position") - first).alias("slot"))
    return save_stage(placed, path)
