"""The release fact table and what is derived from it.

A fact row is one combination, per first-edition release, of one style row,
one genre row, one credit row and one label row; a release lacking any of
the four has no fact rows, and repeated child rows multiply.  Three optional
restrictions exist: releases with an album-like format, only the first main
credit of a release, and dropping the most prolific artists.

The table itself is a per-release product, so it is only materialised when
asked for.  Everything derived from it (artist activity counts, the row
count, label frequencies, release profiles, style and genre reach) is
computed from per-release child counts and distinct child values instead,
which is linear in the input rather than in the product.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterflow.functions.lists import count_distinct_keeping_null, distinct_keeping_nulls
from platterflow.operators.distinct_counts import sketched_distinct_count
from platterflow.operators.editions import first_editions
from platterflow.operators.quantiles import approx_quantile, nearest_rank_quantile
from platterflow.operators.skew import salted_semi_join
from platterflow.sources.stages import saved

# Artist id of the "Various" placeholder credited on compilations.
COMPILATION_ARTIST = 194
# Lower-cased substrings of a format description that mark an album-like release.
ALBUM_FORMAT_WORDS = ("album", '12"', "lp")
# Label-name prefix of self-released records, which have no real label.
NO_LABEL_PREFIX = "Not On Label"
# A label is frequent when it has more than this many distinct releases.
MIN_LABEL_RELEASES = 10
# Artists at or above this quantile of activity are trimmed as outliers.
OUTLIER_QUANTILE = 0.99

FACT_COLUMNS = ["release_id", "style", "genre", "artist_id", "label_name"]


def album_format_ids(release_format: DataFrame, words=ALBUM_FORMAT_WORDS) -> DataFrame:
    """Distinct release ids with a format description containing an album-like word."""
    text = F.lower(F.col("descriptions"))
    hit: Column | None = None
    for w in words:
        hit = text.contains(w) if hit is None else hit | text.contains(w)
    return release_format.where(hit).select("release_id").distinct()


def main_credit_filter(artist: int = COMPILATION_ARTIST) -> Column:
    """First main credit (extra 0, position 1), not the compilation artist; NULLs fail."""
    return (F.col("extra") == 0) & (F.col("position") == 1) & (F.col("artist_id") != artist)


@dataclass(frozen=True)
class FactInputs:
    """The fact table's inputs: the chosen release ids and the child tables.

    Children are not pre-filtered; every consumer joins the ids once, in a
    chain of joins on ``release_id`` that shuffles each input one time.
    """

    ids: DataFrame  # release_id
    styles: DataFrame  # release_id, style
    genres: DataFrame  # release_id, genre
    credits: DataFrame  # release_id, artist_id
    labels: DataFrame  # release_id, label_name


def fact_inputs(
    releases: DataFrame,
    release_style: DataFrame,
    release_genre: DataFrame,
    release_artist: DataFrame,
    release_label: DataFrame,
    release_format: DataFrame | None = None,
    album_formats: bool = False,
    main_credits: bool = False,
    trim_outliers: bool = False,
    quantile: float = OUTLIER_QUANTILE,
) -> FactInputs:
    """Inputs of the fact product, with the optional restrictions applied in order."""
    ids = first_editions(releases.select("id", "released", "master_id")).select(F.col("id").alias("release_id"))
    if album_formats:
        if release_format is None:
            raise ValueError("album_formats needs the release_format table")
        ids = ids.join(album_format_ids(release_format), "release_id", "left_semi")
    credits = release_artist
    if main_credits:
        credits = credits.where(main_credit_filter())
    inputs = FactInputs(
        ids=ids,
        styles=release_style.select("release_id", "style"),
        genres=release_genre.select("release_id", "genre"),
        credits=credits.select("release_id", "artist_id"),
        labels=release_label.select("release_id", "label_name"),
    )
    if trim_outliers:
        inputs = trim_outlier_artists(inputs, quantile)
    return inputs


def _rows_per_release(df: DataFrame, name: str, non_null: str | None = None) -> DataFrame:
    if non_null is not None:
        df = df.where(F.col(non_null).isNotNull())
    return df.groupBy("release_id").agg(F.count("*").alias(name))


def activity_counts(inputs: FactInputs) -> DataFrame:
    """Per artist: style x genre x credit rows with style, genre and artist all non-NULL.

    Computed as the sum over releases of (styles x genres x the artist's credit rows).
    """
    s = _rows_per_release(inputs.styles, "_s", "style")
    g = _rows_per_release(inputs.genres, "_g", "genre")
    c = (
        inputs.credits.where(F.col("artist_id").isNotNull())
        .groupBy("release_id", "artist_id")
        .agg(F.count("*").alias("_c"))
    )
    return (
        inputs.ids.join(s, "release_id")
        .join(g, "release_id")
        .join(c, "release_id")
        .groupBy("artist_id")
        .agg(F.sum(F.col("_c") * F.col("_s") * F.col("_g")).alias("style_genre_count"))
    )


def activity_quantile(inputs: FactInputs, quantile: float = OUTLIER_QUANTILE) -> DataFrame:
    """The nearest-rank quantile of per-artist activity counts: one row (q, n)."""
    return nearest_rank_quantile(activity_counts(inputs), "style_genre_count", quantile)


def activity_quantile_approx(inputs: FactInputs, quantile: float = OUTLIER_QUANTILE) -> DataFrame:
    """Sketch-based quantile of per-artist activity counts for very large catalogues."""
    counts = activity_counts(inputs)
    return approx_quantile(saved(counts, "activity-counts"), "style_genre_count", quantile)


def trim_outlier_artists(inputs: FactInputs, quantile: float = OUTLIER_QUANTILE) -> FactInputs:
    """Keep credits of artists whose activity is strictly below the quantile.

    The threshold is a scalar subquery; credits of artists with no counted
    row (and NULL artists) go.
    """
    counts = activity_counts(inputs)
    threshold = nearest_rank_quantile(counts, "style_genre_count", quantile).select("q").scalar()
    kept = counts.where(F.col("style_genre_count") < threshold).select("artist_id")
    # The placeholder artist is credited on a large share of releases: salt its rows.
    credits = salted_semi_join(inputs.credits, kept, "artist_id", salt_from="release_id")
    return replace(inputs, credits=credits.select("release_id", "artist_id"))


def fact_table(inputs: FactInputs) -> DataFrame:
    """The per-release product of style, genre, credit and label rows.

    All joins are on ``release_id``, so each input is shuffled once and the
    joins chain on the same partitioning.
    """
    return (
        inputs.ids.join(inputs.styles, "release_id")
        .join(inputs.genres, "release_id")
        .join(inputs.credits, "release_id")
        .join(inputs.labels, "release_id")
        .select(*FACT_COLUMNS)
    )


def inputs_from_facts(fact_rows: DataFrame) -> FactInputs:
    """Inputs with the distinct values per release of a saved fact table.

    Label tables and distinct counts come out as from the dump tables; numbers of fact rows do not.
    """
    names = ["style", "genre", "artist_id", "label_name"]
    # The fact table repeats every value many times, so it is read only once.
    values = saved(fact_rows.groupBy("release_id").agg(*[distinct_keeping_nulls(name).alias(name) for name in names]), "release-values")
    return FactInputs(values.select("release_id"), *[values.select("release_id", F.explode(name).alias(name)) for name in names])


def fact_row_count(inputs: FactInputs) -> DataFrame:
    """One row ``rows``: the size of the fact table, from per-release child counts."""
    counts = (
        inputs.ids.join(_rows_per_release(inputs.styles, "_s"), "release_id")
        .join(_rows_per_release(inputs.genres, "_g"), "release_id")
        .join(_rows_per_release(inputs.credits, "_c"), "release_id")
        .join(_rows_per_release(inputs.labels, "_l"), "release_id")
    )
    return counts.agg(
        F.coalesce(F.sum(F.col("_s") * F.col("_g") * F.col("_c") * F.col("_l")), F.lit(0)).alias("rows")
    )


def release_summaries(inputs: FactInputs) -> DataFrame:
    """One row per release that has fact rows: its smallest style and genre, its distinct
    artists (NULL listed once) and real labels.  Releases lacking any child table drop out."""
    style = inputs.styles.groupBy("release_id").agg(F.min("style").alias("style"))
    genre = inputs.genres.groupBy("release_id").agg(F.min("genre").alias("genre"))
    artists = inputs.credits.groupBy("release_id").agg(distinct_keeping_nulls("artist_id").alias("artists"))
    labels = inputs.labels.groupBy("release_id").agg(F.collect_set(F.when(is_real_label(), F.col("label_name"))).alias("labels"))
    return (
        inputs.ids.join(style, "release_id")
        .join(genre, "release_id")
        .join(artists, "release_id")
        .join(labels, "release_id")
    )


def fact_release_ids(inputs: FactInputs) -> DataFrame:
    """Releases that have fact rows: at least one row in each of the four child tables."""
    ids = inputs.ids
    for child in (inputs.styles, inputs.genres, inputs.credits, inputs.labels):
        ids = ids.join(child.select("release_id"), "release_id", "left_semi")
    return ids


def is_real_label(prefix: str = NO_LABEL_PREFIX) -> Column:
    return F.col("label_name").isNotNull() & ~F.col("label_name").startswith(prefix)


def real_label_pairs(inputs: FactInputs) -> DataFrame:
    """Distinct (release_id, label_name) of fact rows with a real label (not NULL, no prefix)."""
    return inputs.labels.where(is_real_label()).join(fact_release_ids(inputs), "release_id", "left_semi").distinct()


def _frequent(pairs: DataFrame, min_releases: int) -> DataFrame:
    return pairs.groupBy("label_name").agg(F.count("*").alias("releases")).where(F.col("releases") > min_releases)


def frequent_labels(inputs: FactInputs, min_releases: int = MIN_LABEL_RELEASES) -> DataFrame:
    """Real labels with more than ``min_releases`` distinct releases in the fact table."""
    return _frequent(real_label_pairs(inputs), min_releases)


def release_profiles(inputs: FactInputs, min_releases: int = MIN_LABEL_RELEASES) -> DataFrame:
    """One row per release of a frequent real label: a representative style, genre and
    label taken from one of its fact rows, and its distinct artists (NULL listed once).

    Every combination of a release's child rows is a fact row, so the smallest
    style, genre and frequent label are together one of its rows.
    """
    # Used three times below.
    summaries = saved(release_summaries(inputs), "release-summaries")
    pairs = summaries.select("release_id", F.explode("labels").alias("label_name")).distinct()
    frequent = _frequent(pairs, min_releases).select("label_name")
    # Large labels hold many releases: salt their rows for the label-keyed semi join.
    label = salted_semi_join(pairs, frequent, "label_name", salt_from="release_id").groupBy("release_id").agg(
        F.min("label_name").alias("label_name")
    )
    return summaries.join(label, "release_id").select("release_id", "style", "genre", "label_name", "artists")


def label_profile_counts(profiles: DataFrame) -> DataFrame:
    """Releases per (label, style, genre) of the release profiles, unordered."""
    return profiles.groupBy("label_name", "style", "genre").agg(F.count("*").alias("count"))


def label_profiles(profiles: DataFrame) -> DataFrame:
    """Releases per (label, style, genre), ranked by count descending."""
    return label_profile_counts(profiles).orderBy(F.desc("count"), "label_name", "style", "genre")


def artists_per_style_genre(profiles: DataFrame) -> DataFrame:
    """Distinct artists (NULL counts as one) per representative (style, genre), ranked."""
    return (
        profiles.select("style", "genre", F.explode_outer("artists").alias("artist_id"))
        .groupBy("style", "genre")
        .agg(count_distinct_keeping_null("artist_id").alias("artist_count"))
        .orderBy(F.desc("artist_count"), "style", "genre")
    )


def _style_genre_artist_rows(inputs: FactInputs) -> DataFrame:
    ids = fact_release_ids(inputs)
    styles = inputs.styles.where(F.col("style").isNotNull()).distinct()
    genres = inputs.genres.where(F.col("genre").isNotNull()).distinct()
    artists = inputs.credits.where(F.col("artist_id").isNotNull()).distinct()
    return ids.join(styles, "release_id").join(genres, "release_id").join(artists, "release_id", "left")


def style_genre_reach(inputs: FactInputs) -> DataFrame:
    """Exact distinct artists and releases per (style, genre) over the fact rows."""
    return _style_genre_artist_rows(inputs).groupBy("style", "genre").agg(
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct("release_id").alias("releases"),
    )


def style_genre_reach_approx(inputs: FactInputs) -> DataFrame:
    """Estimated distinct artists and releases per (style, genre), from one sketch aggregate."""
    return _style_genre_artist_rows(inputs).groupBy("style", "genre").agg(
        sketched_distinct_count("artist_id").alias("artists"),
        sketched_distinct_count("release_id").alias("releases"),
    )


def label_release_counts_approx(release_label: DataFrame) -> DataFrame:
    """Estimated distinct releases per label name (NULL is a label)."""
    return release_label.groupBy("label_name").agg(sketched_distinct_count("release_id").alias("releases"))
