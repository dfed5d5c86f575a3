"""The tempo table: estimated BPM and natural-sound share per ``Genre | Style`` key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterflow.functions.text import split_pair, trim_unicode
from platterflow.operators.skew import salted_semi_join


def tempo_by_style(tempo: DataFrame, key: str = "style_genre") -> DataFrame:
    """Split the combined key at the pipe into ``genre`` (first) and ``style`` (second),
    both trimmed of Unicode white space; measures pass unchanged."""
    genre, style = split_pair(key)
    return tempo.select(
        trim_unicode(genre).alias("genre"),
        trim_unicode(style).alias("style"),
        "estimated_bpm",
        "estimated_natural_sound_pct",
    )


def encode_factor(df: DataFrame, column: str, code: str) -> DataFrame:
    """Add ``code``: the 1-based position of ``column`` among its sorted distinct non-NULL
    values (binary order), NULL for NULL.  The level table is one row per distinct value."""
    levels = (
        df.where(F.col(column).isNotNull())
        .select(column)
        .distinct()
        .withColumn(code, F.dense_rank().over(Window.orderBy(column)))
    )
    return df.join(levels, column, "left")


def genre_factor_levels(tempo: DataFrame) -> DataFrame:
    """Tempo rows with ``genre_code``, the genre's position among the sorted genres."""
    return encode_factor(tempo_by_style(tempo), "genre", "genre_code").select("genre", "style", "genre_code")


def tempo_style_release_counts(
    tempo: DataFrame, first_edition_ids: DataFrame, release_genre: DataFrame, release_style: DataFrame
) -> DataFrame:
    """Per (genre, style) of the tempo table: mean estimates, and the number of first
    editions having that genre and that style (0 when none)."""
    pairs = (
        tempo_by_style(tempo)
        .where(F.col("genre").isNotNull() & F.col("style").isNotNull())
        .groupBy("genre", "style")
        .agg(
            F.avg("estimated_bpm").alias("estimated_bpm"),
            F.avg("estimated_natural_sound_pct").alias("estimated_natural_sound_pct"),
        )
    )
    # A handful of genres cover most releases, so the tag-keyed semi joins are salted.
    genres = salted_semi_join(
        release_genre.join(first_edition_ids, "release_id", "left_semi"),
        pairs.select("genre").distinct(), "genre", salt_from="release_id",
    ).distinct()
    styles = salted_semi_join(
        release_style.join(first_edition_ids, "release_id", "left_semi"),
        pairs.select("style").distinct(), "style", salt_from="release_id",
    ).distinct()
    counts = genres.join(styles, "release_id").groupBy("genre", "style").agg(F.count("*").alias("releases"))
    return pairs.join(counts, ["genre", "style"], "left").select(
        "genre",
        "style",
        "estimated_bpm",
        "estimated_natural_sound_pct",
        F.coalesce(F.col("releases"), F.lit(0).cast("bigint")).alias("releases"),
    )
