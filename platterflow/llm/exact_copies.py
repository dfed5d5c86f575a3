"""Exact duplicates: texts that are equal but for the kind and amount of white space.

Copies are combined in three steps, and each compares the whole text: within every input
task before the shuffle, then within a digest and a salt, then over the salts.  Only digests
with more than 1 / HOT_DIGESTS of all rows are salted.  There can be no more than HOT_DIGESTS
of them, so they fit a broadcast at any size, and all other texts are shuffled just once.

A row finds the group of its text by SHA-256 digest.  Should two different texts ever share
a digest, the job stops with an error instead of mixing them.

Odd rows: a NULL text counts as empty, and all empty texts are copies of each other.  NULL
keys come after all others.  Of rows with the same text and key, one stays.  Texts of any
length are compared whole.  An empty table gives an empty result.  Other columns are kept in
``record``, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterflow.llm.tables import quoted, saved, whole_record

BLANKS = r"[\x20\x09-\x0D]+"
HOT_DIGESTS = 10_000


def mark_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", carry: Sequence[str] | None = None, hot_digests: int = HOT_DIGESTS
) -> DataFrame:
    """Every row as ``record`` with ``keep_key``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_key`` is the smallest key of the rows with an equal text; the row that has it is
    ``kept``.  ``carry`` names the columns of ``record``, by default all.
    """
    body = F.regexp_replace(F.coalesce(F.col(quoted(text)), F.lit("")), BLANKS, " ")
    rows = docs.select(whole_record(docs, carry).alias("record"), F.col(quoted(key)).alias("key"), body.alias("body"))
    marks = saved(rows.select("record", "key", F.sha2("body", 256).alias("digest")), "text-digests")
    share = marks.count() // hot_digests
    hot = F.broadcast(marks.groupBy("digest").count().where(F.col("count") > share).select("digest"))

    groups = saved(_groups(rows, hot), "text-groups")
    joined = marks.join(F.broadcast(groups.where("hot")), "digest").unionByName(
        marks.join(hot, "digest", "left_anti").join(groups.where("not hot"), "digest")
    )
    same_row = Window.partitionBy("digest", "key").orderBy("digest")
    return joined.select(
        "record",
        "keep_key",
        "group_size",
        (F.col("key").eqNullSafe(F.col("keep_key")) & (F.row_number().over(same_row) == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps."""
    return mark_copies(docs, key, text).where("kept").select("record.*")


def _groups(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """One row per digest: ``keep_key`` and ``group_size``, and whether the digest is ``hot``."""
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = (
        rows.select("key", "body", F.sha2("body", 256).alias("digest"), F.spark_partition_id().alias("task"))
        .join(hot.withColumn("hot", F.lit(True)), "digest", "left")
        .select("key", "body", "digest", F.when(F.col("hot"), F.col("task") % salts).alias("salt"))
    )
    winners = saved(
        salted.groupBy("digest", "salt", "body")
        .agg(F.min("key").alias("key"), F.count("*").alias("size"))
        .select("digest", "key", "size", F.col("salt").isNotNull().alias("hot"), F.when(F.col("salt").isNotNull(), F.col("body")).alias("body")),
        "salt-winners",
    )
    texts = winners.where("hot").groupBy("digest", "hot", "body").agg(F.min("key").alias("key"), F.sum("size").alias("size"))
    different = F.raise_error(F.concat(F.lit("different texts have the digest "), F.col("digest")))
    return (
        texts.drop("body")
        .unionByName(winners.where("not hot").drop("body"))
        .groupBy("digest", "hot")
        .agg(F.min("key").alias("keep_key"), F.sum("size").alias("group_size"), F.count("*").alias("texts"))
        .select("digest", "hot", "keep_key", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(different).alias("group_size"))
    )
