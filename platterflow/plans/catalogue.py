"""The catalogue build: first editions enriched with tags, credits, runtimes and labels.

Stages, each a DataFrame function:

1. ``releases_enriched``: first editions with genre and style lists and one
   row per credit, for releases with one to three credit rows.
2. ``artists_with_urls``: every artist with its URL list.
3. ``release_videos``: nested video list per catalogue release.
4. ``release_runtimes``: total valid track seconds per catalogue release.
5. ``releases_full``: stage 1 with runtime and distinct labels.
6. ``artist_rollup``: tags, labels and runtime statistics per artist.

``compat=True`` reproduces the legacy layout of the saved tables, for readers
that still depend on it: child rows joined to a per-credit id list (runtimes
and videos multiplied by the number of credits) and the ``uri`` and ``title``
fields of videos swapped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterflow.functions.durations import duration_seconds, total_seconds
from platterflow.functions.lists import empty_if_null
from platterflow.operators.attach import attach_list, capped_credits, child_lists, label_lists
from platterflow.operators.editions import first_editions

RELEASE_COLUMNS = ["id", "title", "released", "country", "master_id"]
VIDEO_FIELDS = ["duration", "uri", "title"]


def releases_enriched(
    releases: DataFrame,
    release_genre: DataFrame,
    release_style: DataFrame,
    release_artist: DataFrame,
    max_credits: int = 3,
) -> DataFrame:
    """First editions with ``genres``, ``styles``, and one row per credit (1 to 3 credits)."""
    firsts = first_editions(releases.select(*RELEASE_COLUMNS))
    genres = child_lists(release_genre, "release_id", "genre", "genres")
    styles = child_lists(release_style, "release_id", "style", "styles")
    credits = capped_credits(release_artist, max_credits)
    # The credit join is inner and drops most releases, so it goes first.
    out = firsts.join(credits, firsts["id"] == credits["release_id"], "inner").drop("release_id")
    out = attach_list(out, "id", genres, "release_id", "genres")
    out = attach_list(out, "id", styles, "release_id", "styles")
    return out.select(*RELEASE_COLUMNS, "genres", "styles", "artist_id", "artists_in_album")


def catalogue_ids(enriched: DataFrame) -> DataFrame:
    """Distinct release ids of the enriched catalogue, with their credit-row count."""
    return enriched.groupBy(F.col("id").alias("release_id")).agg(F.count("*").alias("credit_rows"))


def artists_with_urls(artist: DataFrame, artist_url: DataFrame) -> DataFrame:
    """Every artist row with ``urls`` (repeats and NULLs kept); NULL when it has none."""
    urls = child_lists(artist_url, "artist_id", "url", "urls")
    return attach_list(artist, "id", urls, "artist_id", "urls", empty_when_missing=False)


def video_lists(release_video: DataFrame, swap_uri_title: bool = False) -> DataFrame:
    """Per release id: ``release_video_info``, one ``{duration, uri, title}`` per video row."""
    uri, title = ("title", "uri") if swap_uri_title else ("uri", "title")
    info = F.struct(F.col("duration"), F.col(uri).alias("uri"), F.col(title).alias("title"))
    return release_video.groupBy("release_id").agg(
        F.array_sort(F.collect_list(info)).alias("release_video_info")
    )


def release_videos(enriched: DataFrame, release_video: DataFrame, compat: bool = False) -> DataFrame:
    """Video lists of catalogue releases that have videos.

    Videos are restricted to catalogue ids by a semi join, so each video row
    appears once.  With ``compat`` each appears once per credit row and
    ``uri``/``title`` are swapped.
    """
    ids = catalogue_ids(enriched)
    videos = release_video.select("release_id", *VIDEO_FIELDS)
    if not compat:
        return video_lists(videos.join(ids, "release_id", "left_semi"))
    lists = video_lists(videos.join(ids.select("release_id"), "release_id", "left_semi"), swap_uri_title=True)
    return lists.join(ids, "release_id").select(
        "release_id",
        F.array_sort(F.flatten(F.array_repeat("release_video_info", F.col("credit_rows").cast("int")))).alias(
            "release_video_info"
        ),
    )


def track_seconds(release_track: DataFrame) -> DataFrame:
    """Valid track rows with their parsed ``seconds``."""
    return release_track.withColumn("seconds", duration_seconds("duration")).where(F.col("seconds").isNotNull())


def runtime_totals(release_track: DataFrame) -> DataFrame:
    """Per release id: sum of valid track seconds as a double."""
    return (
        track_seconds(release_track.select("release_id", "duration"))
        .groupBy("release_id")
        .agg(total_seconds("seconds").alias("total_duration_seconds"))
    )


def release_runtimes(enriched: DataFrame, release_track: DataFrame, compat: bool = False) -> DataFrame:
    """Total valid track seconds per catalogue release with at least one valid track.

    With ``compat`` the total is multiplied by the release's credit rows, as in
    the legacy layout.
    """
    ids = catalogue_ids(enriched)
    tracks = release_track.select("release_id", "duration").join(ids.select("release_id"), "release_id", "left_semi")
    totals = runtime_totals(tracks)
    if not compat:
        return totals
    return totals.join(ids, "release_id").select(
        "release_id", (F.col("total_duration_seconds") * F.col("credit_rows")).alias("total_duration_seconds")
    )


def releases_full(enriched: DataFrame, runtimes: DataFrame, release_label: DataFrame) -> DataFrame:
    """Enriched rows with ``total_duration_seconds``, distinct ``label_name`` list and ``label_count``."""
    labels = label_lists(release_label.select("release_id", "label_name"))
    out = enriched.join(
        runtimes.withColumnRenamed("release_id", "_rid"), F.col("id") == F.col("_rid"), "left"
    ).drop("_rid")
    out = out.join(labels.withColumnRenamed("release_id", "_lid"), F.col("id") == F.col("_lid"), "left").drop("_lid")
    return out.select(
        *enriched.columns,
        "total_duration_seconds",
        empty_if_null("label_name").alias("label_name"),
        F.coalesce(F.col("label_count"), F.lit(0).cast("bigint")).alias("label_count"),
    )


def releases_full_from_tracks(
    enriched: DataFrame, release_track: DataFrame, release_label: DataFrame, compat: bool = False
) -> DataFrame:
    """``releases_full`` straight from the track table.

    The left join onto the enriched rows already keeps only catalogue
    releases, so runtimes need no separate restriction; with ``compat`` the
    runtime is multiplied by the row's credit count, as the saved runtimes are.
    """
    out = releases_full(enriched, runtime_totals(release_track), release_label)
    if compat:
        out = out.withColumn(
            "total_duration_seconds", F.col("total_duration_seconds") * F.col("artists_in_album")
        )
    return out


def runtime_stats(value: str = "total_duration_seconds") -> list:
    """Mean, exact median and sum (0.0 when all NULL) of a runtime column.

    ``median`` keeps a value-to-count map per group and merges it map-side,
    so memory follows distinct runtimes, not rows.
    """
    v = F.col(value)
    return [
        F.avg(v).alias("duration_mean"),
        F.median(v).alias("duration_median"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("duration_sum"),
    ]


def artist_rollup(full: DataFrame, exclude_artists: list[int] | None = None, only: DataFrame | None = None) -> DataFrame:
    """Per artist (NULL is a group): all genres, styles and labels, runtime stats, row count.

    Lists keep duplicates and drop NULL elements; list order is not defined.
    How often an artist has each tag, label and runtime is counted first, so a
    placeholder artist credited on a large share of the catalogue sends only
    its distinct values to one task; the counts become lists at the very end.
    ``exclude_artists`` leaves ids out when their long rows are not wanted;
    ``only`` keeps the artists of its one column ``artist_id``, NULL included.
    """
    if exclude_artists:
        full = full.where(~F.col("artist_id").isin(exclude_artists) | F.col("artist_id").isNull())
    lists = ["genres", "styles", "label_name"]

    def entry(kind: str, value: Column | None, runtime: Column | None) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), F.lit(value).cast("string").alias("value"), F.lit(runtime).cast("double").alias("seconds")
        )

    def listed(name: str) -> Column:
        return F.transform(F.array_compact(name), lambda value: entry(name, value, None))

    entries = [*map(listed, lists), F.array(entry("row", None, F.col("total_duration_seconds")))]
    counts = full.select("artist_id", F.inline(F.concat(*entries))).groupBy("artist_id", "kind", "value", "seconds").agg(F.count("*").alias("n"))

    # The counts are brought together by artist before lists are made of them, as partial lists take more room.
    # As a struct, the NULL artist equals itself, so that one exchange serves both the join and the grouping.
    artist = F.struct("artist_id").alias("artist")
    counts = counts.select(artist, "kind", "value", "seconds", "n")
    counts = counts.repartition("artist") if only is None else counts.join(only.select(artist), "artist", "left_semi")
    timed = F.when(F.col("seconds").isNotNull(), F.col("n"))
    total = F.sum(F.col("seconds") * F.col("n"))
    lists_and_stats = counts.groupBy("artist").agg(
        *[
            F.flatten(F.collect_list(F.when(F.col("kind") == name, F.array_repeat("value", F.col("n").cast("int"))))).alias(name)
            for name in lists
        ],
        (total / F.sum(timed)).alias("duration_mean"),
        F.percentile("seconds", 0.5, F.col("n")).alias("duration_median"),
        F.coalesce(total, F.lit(0.0)).alias("duration_sum"),
        F.sum(F.when(F.col("kind") == "row", F.col("n"))).alias("album_master_count"),
    )
    return lists_and_stats.select("artist.artist_id", *lists_and_stats.columns[1:])


def artist_duration_stats(full: DataFrame) -> DataFrame:
    """Runtime mean, median, sum and row count per artist, without the lists."""
    return full.groupBy("artist_id").agg(*runtime_stats(), F.count("*").alias("rows"))


def release_tag_lists(release_genre: DataFrame, release_style: DataFrame) -> DataFrame:
    """Per release id in either table: ``genres`` and ``styles`` lists."""
    genres = child_lists(release_genre, "release_id", "genre", "genres")
    styles = child_lists(release_style, "release_id", "style", "styles")
    return genres.join(styles, "release_id", "full").select(
        "release_id", empty_if_null("genres").alias("genres"), empty_if_null("styles").alias("styles")
    )



def artist_runtime_median_approx(full: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per artist with runtimes: their number and a sketch median (rank error about n/accuracy)."""
    t = F.col("total_duration_seconds")
    return (
        full.where(t.isNotNull())
        .groupBy("artist_id")
        .agg(F.count(t).alias("runtimes"), F.percentile_approx(t, 0.5, accuracy).alias("duration_median_approx"))
    )
