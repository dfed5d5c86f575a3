"""Reports over the catalogue: per-decade compilations, runtime statistics per genre
and label, style counts per artist, artist pages and an input audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterflow.schemas import PARENT_KEYS

COMPILATION_ARTIST = 194


def decade(released: str = "released"):
    """First four characters as a year rounded down to a decade, NULL unless ASCII digits."""
    year = F.substring(F.col(released), 1, 4)
    return F.when(year.rlike("^[0-9]{4}$"), (year.cast("int") / 10).cast("int") * 10)


def compilation_share_by_decade(
    first_editions: DataFrame, release_artist: DataFrame, artist: int = COMPILATION_ARTIST
) -> DataFrame:
    """Per decade of release: first editions, those credited to the compilation artist, share."""
    compilations = (
        release_artist.where(F.col("artist_id") == artist).select(F.col("release_id").alias("id")).distinct()
    )
    flagged = first_editions.select("id", "released").join(
        compilations.withColumn("_hit", F.lit(1)), "id", "left"
    )
    return (
        flagged.groupBy(decade().alias("decade"))
        .agg(F.count("*").alias("releases"), F.count("_hit").alias("compilations"))
        .withColumn("share", F.col("compilations") / F.col("releases"))
    )


def _release_rows(full: DataFrame, list_column: str) -> DataFrame:
    """One row per (release, distinct non-NULL element of its list) with its runtime."""
    per_release = full.select("id", list_column, "total_duration_seconds").dropDuplicates(["id"])
    return per_release.select(
        "id",
        F.explode(F.array_distinct(F.array_compact(list_column))).alias("_value"),
        "total_duration_seconds",
    )


def genre_runtime_stats(full: DataFrame) -> DataFrame:
    """Per genre: catalogue releases, those with a runtime, runtime mean and median."""
    rows = _release_rows(full, "genres")
    t = F.col("total_duration_seconds")
    return rows.groupBy(F.col("_value").alias("genre")).agg(
        F.count("*").alias("releases"),
        F.count(t).alias("runtime_releases"),
        F.avg(t).alias("runtime_mean"),
        F.median(t).alias("runtime_median"),
    )


def label_runtime_stats(full: DataFrame) -> DataFrame:
    """Per label: catalogue releases, those with a runtime, runtime sum (0.0 if none) and mean."""
    rows = _release_rows(full, "label_name")
    t = F.col("total_duration_seconds")
    return rows.groupBy(F.col("_value").alias("label_name")).agg(
        F.count("*").alias("releases"),
        F.count(t).alias("runtime_releases"),
        F.coalesce(F.sum(t), F.lit(0.0)).alias("runtime_sum"),
        F.avg(t).alias("runtime_mean"),
    )


def artist_style_counts(full: DataFrame) -> DataFrame:
    """Per (artist, style): occurrences of the style over the artist's catalogue rows, and its
    dense rank within the artist (1 = most frequent).

    Counted from the rows directly rather than from the rolled-up lists, so no
    artist's full list is ever built.
    """
    counts = (
        full.select("artist_id", F.explode("styles").alias("style"))
        .where(F.col("style").isNotNull())
        .groupBy("artist_id", "style")
        .agg(F.count("*").alias("occurrences"))
    )
    by_artist = Window.partitionBy("artist_id").orderBy(F.desc("occurrences"))
    return counts.withColumn("rank", F.dense_rank().over(by_artist))


def artist_profiles(artists_with_urls: DataFrame, rollup: DataFrame) -> DataFrame:
    """One row per artist: id, name, URLs and the artist's catalogue rollup (NULL if none)."""
    r = rollup.withColumnRenamed("artist_id", "_aid")
    return artists_with_urls.join(r, F.col("id") == F.col("_aid"), "left").select(
        "id", "name", "urls", "genres", "styles", "label_name",
        "duration_mean", "duration_median", "duration_sum", "album_master_count",
    )


def table_audit(name: str, df: DataFrame, key: str | None = None, parent_ids: DataFrame | None = None) -> DataFrame:
    """One audit row: rows, repeated rows (beyond the first of equal rows), orphan rows
    (non-NULL key matching no parent id) and rows with a NULL key.

    Equal rows are grouped first, so the parent check runs once per distinct row.
    """
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    n = F.col("_n")
    if key is None:
        orphan, null_key = F.lit(0), F.lit(0)
    else:
        parents = parent_ids.select(F.col(parent_ids.columns[0]).alias(key)).distinct().withColumn("_p", F.lit(1))
        groups = groups.join(parents, key, "left")
        orphan = F.when(F.col(key).isNotNull() & F.col("_p").isNull(), n).otherwise(0)
        null_key = F.when(F.col(key).isNull(), n).otherwise(0)
    return groups.agg(
        F.lit(name).alias("table"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(orphan), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.sum(null_key), F.lit(0)).cast("bigint").alias("null_parent_rows"),
    )


def catalogue_input_audit(tables) -> DataFrame:
    """Data-quality counts for ``releases`` and every child table of the dump.

    ``tables(name)`` returns a dump table by name.
    """
    audits = [table_audit("releases", tables("releases"))]
    for child, key, parent, parent_key in PARENT_KEYS:
        audits.append(table_audit(child, tables(child), key, tables(parent, parent_key)))
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


def release_format_mix(first_editions: DataFrame, release_format: DataFrame) -> DataFrame:
    """Per decade of release and format medium: first editions issued on that medium and
    their share of the decade's first editions.  A release counts once per distinct medium;
    a NULL medium is a group, and releases without format rows are not counted."""
    media = release_format.select(F.col("release_id").alias("id"), F.col("name").alias("medium")).distinct()
    releases = first_editions.select("id", decade().alias("decade"))
    per_decade = releases.groupBy("decade").agg(F.count("*").alias("_decade_releases"))
    counts = releases.join(media, "id").groupBy("decade", "medium").agg(F.count("*").alias("releases"))
    return counts.join(per_decade, counts["decade"].eqNullSafe(per_decade["decade"])).select(
        counts["decade"], "medium", "releases", (F.col("releases") / F.col("_decade_releases")).alias("share")
    )
