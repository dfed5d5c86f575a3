"""First editions maintained while release rows arrive as a stream.

Masterless releases pass straight to an append-only file sink.  Mastered
releases feed a per-master ``min`` aggregation whose state holds the
current first edition; every batch logs the masters whose first edition
changed.  A later-arriving earlier edition simply lowers the minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterflow.operators.editions import NO_MASTER, edition_order
from platterflow.streaming import changelog
from platterflow.streaming.changelog import read_change_log, start_append, start_change_log

COLUMNS = ["id", "title", "released", "country", "master_id"]
_PAYLOAD = ["id", "title", "released", "country"]


def _best(prefix: str = "") -> F.Column:
    return F.min(F.struct(*edition_order(f"{prefix}released", f"{prefix}id"), *[F.col(f"{prefix}{c}").alias(c) for c in _PAYLOAD]))


def start(releases: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the two streaming queries over a streaming ``releases`` DataFrame."""
    out, cp = out_dir.rstrip("/"), checkpoint_dir.rstrip("/")
    rows = releases.select(*COLUMNS)
    masterless = start_append(rows.where(F.col("master_id") == NO_MASTER), f"{out}/masterless", f"{cp}/masterless", available_now)
    firsts = rows.where(F.col("master_id") != NO_MASTER).groupBy("master_id").agg(_best().alias("best"))
    mastered = start_change_log(firsts, f"{out}/mastered", f"{cp}/mastered", available_now=available_now)
    return [masterless, mastered]


_LOG_SCHEMA = (
    "master_id bigint, best struct<_null_rank:boolean,_released:string,_id:bigint,"
    "id:bigint,title:string,released:string,country:string>"
)


def _fold(log: DataFrame) -> DataFrame:
    return log.groupBy("master_id").agg(F.min("best").alias("best"))


def compact(spark: SparkSession, out_dir: str) -> None:
    """Snapshot the per-master log so later reads skip the batches folded so far."""
    changelog.compact(spark, f"{out_dir.rstrip('/')}/mastered", _fold)


def read(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current first-edition table: masterless rows plus the latest first edition per master."""
    out = out_dir.rstrip("/")
    masterless = read_change_log(spark, f"{out}/masterless", ", ".join(f"{c} {t}" for c, t in [
        ("id", "bigint"), ("title", "string"), ("released", "string"), ("country", "string"), ("master_id", "bigint")]))
    latest = _fold(read_change_log(spark, f"{out}/mastered", _LOG_SCHEMA))
    mastered = latest.select(*[F.col("master_id") if c == "master_id" else F.col("best")[c].alias(c) for c in COLUMNS])
    return masterless.select(*COLUMNS).unionByName(mastered)
