"""Links between catalogue entries that share artists: unlinked editions and collaborations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterflow.functions.text import UNICODE_SPACE_RUN, trim_unicode
from platterflow.operators.editions import first_editions, split_by_master

COMPILATION_ARTIST = 194
#: Artists of one release that are paired with each other, or with as many others, in one task.
BLOCK_ARTISTS = 1000


def title_key(title: str = "title") -> Column:
    """The title in lower case with single spaces; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(trim_unicode(F.lower(title)), UNICODE_SPACE_RUN, " "), F.lit(""))


def unlinked_editions(releases: DataFrame, release_artist: DataFrame) -> DataFrame:
    """``release_id, master_id, editions``: masterless releases that look like editions of a master.

    They match editions with the same title and a common main artist.  A release with one main
    artist, as most have, is matched with counts of editions, so a frequent title costs no more
    than the rows that it returns.  Only releases with several main artists are compared edition
    by edition, because each edition may match by more than one of them.
    """
    credit = (F.col("extra") == 0) & (F.col("artist_id") != COMPILATION_ARTIST)
    mains = release_artist.where(credit).select("release_id", "artist_id").distinct()
    titled = releases.select(F.col("id").alias("release_id"), "master_id", title_key().alias("title")).where("title IS NOT NULL")
    masterless, mastered = split_by_master(titled)
    artists = mains.groupBy("release_id").agg(F.count("*").alias("artists"))
    unlinked = masterless.drop("master_id").join(mains, "release_id").join(artists, "release_id")
    editions = mastered.join(mains, "release_id").withColumnRenamed("release_id", "edition_id")

    counted = editions.groupBy("title", "artist_id", "master_id").agg(F.count("*").alias("editions"))
    by_one = unlinked.where("artists = 1").join(counted, ["title", "artist_id"]).select("release_id", "master_id", "editions")
    by_several = (
        unlinked.where("artists > 1")
        .join(editions, ["title", "artist_id"])
        .select("release_id", "master_id", "edition_id")
        .distinct()
        .groupBy("release_id", "master_id")
        .agg(F.count("*").alias("editions"))
    )
    return by_one.unionByName(by_several)


def artist_credit_pairs(releases: DataFrame, release_artist: DataFrame, block_artists: int = BLOCK_ARTISTS) -> DataFrame:
    """``artist_a, artist_b, releases``: how many first editions credit both artists.

    The artists of a release are dealt into blocks, and each pair of blocks is a key of its own,
    so the many pairs of a large release are made by many tasks.
    """
    firsts = first_editions(releases.select("id", "released", "master_id")).select(F.col("id").alias("release_id"))
    credits = release_artist.where(F.col("artist_id").isNotNull()).select("release_id", "artist_id").distinct().join(firsts, "release_id", "left_semi")
    sizes = credits.groupBy("release_id").agg(F.ceil(F.count("*") / block_artists).cast("int").alias("blocks"), F.count("*").alias("artists"))
    dealt = credits.join(sizes.where("artists > 1"), "release_id").withColumn("block", F.pmod(F.xxhash64("artist_id"), "blocks").cast("int"))
    ones = dealt.select("release_id", F.col("artist_id").alias("one"), F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"))
    others = dealt.select("release_id", F.col("artist_id").alias("other"), F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"))
    pairs = ones.join(others, ["release_id", "i", "j"]).where("i < j OR one < other")
    return pairs.groupBy(F.least("one", "other").alias("artist_a"), F.greatest("one", "other").alias("artist_b")).agg(F.count("*").alias("releases"))
