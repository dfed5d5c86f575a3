"""First editions: reduce reissues of a work to the edition released first.

A release with ``master_id = 0`` has no master and is always kept.  For every
other master exactly one edition is kept: the one with the smallest
``released`` text, where a NULL date sorts first, ties broken by the smallest
id.  Releases with a NULL ``master_id`` are dropped.

The pick is an aggregate, ``min`` over a struct whose leading fields encode
the order, not a window.  Aggregates combine map-side, so even a master with
editions in every file shuffles one row per map task, and the masterless rows
never shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_MASTER = 0


def edition_order(released: str = "released", id_col: str = "id", nulls_first: bool = True) -> list[Column]:
    """Leading struct fields that make ``min`` pick the first edition."""
    date = F.col(released)
    null_rank = date.isNotNull() if nulls_first else date.isNull()
    return [null_rank.alias("_null_rank"), date.alias("_released"), F.col(id_col).alias("_id")]


def split_by_master(releases: DataFrame, master: str = "master_id", no_master: int = NO_MASTER):
    """(masterless, mastered) releases; a NULL master lands in neither."""
    return (
        releases.where(F.col(master) == no_master),
        releases.where(F.col(master) != no_master),
    )


def first_editions(
    releases: DataFrame,
    master: str = "master_id",
    released: str = "released",
    id_col: str = "id",
    no_master: int = NO_MASTER,
    nulls_first: bool = True,
) -> DataFrame:
    """Every masterless release plus the first edition of each master, columns unchanged."""
    columns = releases.columns
    masterless, mastered = split_by_master(releases, master, no_master)
    payload = [c for c in columns if c != master]
    best = F.min(F.struct(*edition_order(released, id_col, nulls_first), *[F.col(c) for c in payload]))
    firsts = mastered.groupBy(master).agg(best.alias("_best"))
    firsts = firsts.select(*[
        F.col(master) if c == master else F.col("_best")[c].alias(c) for c in columns
    ])
    return masterless.unionByName(firsts)


def master_split(releases: DataFrame, master: str = "master_id", no_master: int = NO_MASTER) -> DataFrame:
    """Each release with a non-NULL master tagged ``masterless`` or ``mastered``."""
    return releases.where(F.col(master).isNotNull()).select(
        "id",
        master,
        F.when(F.col(master) == no_master, "masterless").otherwise("mastered").alias("side"),
    )


def master_edition_counts(
    releases: DataFrame, master: str = "master_id", released: str = "released", no_master: int = NO_MASTER
) -> DataFrame:
    """Per master: number of editions, earliest ``released`` (NULL if any is NULL), first id."""
    _, mastered = split_by_master(releases, master, no_master)
    date = F.col(released)
    return mastered.groupBy(master).agg(
        F.count("*").alias("editions"),
        F.when(F.count_if(date.isNull()) == 0, F.min(date)).alias("first_released"),
        F.min(F.struct(*edition_order(released)))["_id"].alias("first_id"),
    )
