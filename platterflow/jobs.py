"""Catalogue jobs over a folder of dump tables.

Each function takes a SparkSession and the folder holding one Parquet table
per dump table (``releases.parquet``, ``release_artist.parquet``, ...) and
returns the job's result as a DataFrame.  They are thin: the work lives in
``platterflow.operators`` and ``platterflow.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterflow.clustering import vectors as label_vectors
from platterflow.functions.durations import duration_reject_reason, duration_seconds
from platterflow.functions.lists import zip_shortest
from platterflow.operators import editions
from platterflow.operators.attach import capped_credits, label_lists
from platterflow.plans import build, catalogue, facts, labels, links, reports, study, tempo
from platterflow.session import work_dir
from platterflow.sources.stages import save_stage
from platterflow.sources.tables import Tables

# ---------------------------------------------------------------- first editions


def dedup_releases(spark: SparkSession, root: str) -> DataFrame:
    """First editions: masterless releases plus the earliest edition of each master."""
    t = Tables(spark, root)
    return editions.first_editions(t("releases", *catalogue.RELEASE_COLUMNS))


def release_master_split(spark: SparkSession, root: str) -> DataFrame:
    """Releases tagged masterless or mastered by the no-master sentinel."""
    return editions.master_split(Tables(spark, root)("releases", "id", "master_id"))


def master_edition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per master: edition count, earliest release date and the kept edition's id."""
    return editions.master_edition_counts(Tables(spark, root)("releases", "id", "released", "master_id"))


def unlinked_editions(spark: SparkSession, root: str) -> DataFrame:
    """Masterless releases that look like editions of a master, with the number of matching editions."""
    t = Tables(spark, root)
    return links.unlinked_editions(t("releases", "id", "title", "master_id"), t("release_artist", "release_id", "artist_id", "extra"))


def artist_credit_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Artists credited together on first editions, with the number of releases they share."""
    t = Tables(spark, root)
    return links.artist_credit_pairs(t("releases", "id", "released", "master_id"), t("release_artist", "release_id", "artist_id"))


# ---------------------------------------------------------------- catalogue stages


def _enriched(t: Tables) -> DataFrame:
    return catalogue.releases_enriched(
        t("releases", *catalogue.RELEASE_COLUMNS),
        t("release_genre", "release_id", "genre"),
        t("release_style", "release_id", "style"),
        t("release_artist", "release_id", "artist_id"),
    )


def _full(t: Tables, compat: bool = False) -> DataFrame:
    return catalogue.releases_full_from_tracks(
        _enriched(t),
        t("release_track", "release_id", "duration"),
        t("release_label", "release_id", "label_name"),
        compat=compat,
    )


def _saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Save a catalogue stage under a fresh work folder and return it read back."""
    return save_stage(df, f"{work_dir(spark, name)}/{name}")


def releases_enriched(spark: SparkSession, root: str) -> DataFrame:
    """First editions with genre/style lists, one row per credit (1 to 3 credits), saved."""
    return _saved(spark, _enriched(Tables(spark, root)), "releases_enriched")


def capped_release_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credit rows of releases with at most three credit rows, with the count."""
    return capped_credits(Tables(spark, root)("release_artist", "release_id", "artist_id"))


def release_tag_lists(spark: SparkSession, root: str) -> DataFrame:
    """Genre and style lists per release id."""
    t = Tables(spark, root)
    return catalogue.release_tag_lists(t("release_genre", "release_id", "genre"), t("release_style", "release_id", "style"))


def release_label_lists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct label list and non-NULL label count per release id."""
    return label_lists(Tables(spark, root)("release_label", "release_id", "label_name"))


def artists_with_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every artist with its URL list (NULL when it has none)."""
    t = Tables(spark, root)
    return _saved(spark, catalogue.artists_with_urls(t.artist, t("artist_url", "artist_id", "url")), "artists_with_urls")


def track_duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Every track row with a valid ``m:ss`` duration and its seconds."""
    tracks = Tables(spark, root)("release_track", "release_id", "sequence", "duration")
    return tracks.withColumn("seconds", duration_seconds("duration")).where(F.col("seconds").isNotNull())


def rejected_track_durations(spark: SparkSession, root: str) -> DataFrame:
    """Track rows whose duration is not a valid ``m:ss``, with the reason."""
    tracks = Tables(spark, root)("release_track", "release_id", "sequence", "duration")
    return tracks.withColumn("reason", duration_reject_reason("duration")).where(F.col("reason").isNotNull())


def release_runtimes(spark: SparkSession, root: str) -> DataFrame:
    """Total valid track seconds per catalogue release."""
    t = Tables(spark, root)
    return _saved(spark, catalogue.release_runtimes(_enriched(t), t("release_track", "release_id", "duration")), "release_runtimes")


def release_runtimes_compat(spark: SparkSession, root: str) -> DataFrame:
    """Runtimes in the legacy layout: multiplied by the release's credit rows."""
    t = Tables(spark, root)
    runtimes = catalogue.release_runtimes(_enriched(t), t("release_track", "release_id", "duration"), compat=True)
    return _saved(spark, runtimes, "release_runtimes")


def release_videos(spark: SparkSession, root: str) -> DataFrame:
    """Nested video list per catalogue release."""
    t = Tables(spark, root)
    videos = catalogue.release_videos(_enriched(t), t("release_video", "release_id", "duration", "uri", "title"))
    return _saved(spark, videos, "release_videos")


def release_videos_compat(spark: SparkSession, root: str) -> DataFrame:
    """Video lists in the legacy layout: repeated per credit, uri and title swapped."""
    t = Tables(spark, root)
    videos = t("release_video", "release_id", "duration", "uri", "title")
    return _saved(spark, catalogue.release_videos(_enriched(t), videos, compat=True), "release_videos")


def video_lists_zipped(spark: SparkSession, root: str) -> DataFrame:
    """Per release in the video table: parallel field lists zipped into structs."""
    videos = Tables(spark, root)("release_video", "release_id", "duration", "uri", "title")
    # The three lists are filled row by row in one aggregate, so they stay aligned.
    boxed = videos.groupBy("release_id").agg(
        *[F.collect_list(F.struct(F.col(c).alias("v"))).alias(c) for c in catalogue.VIDEO_FIELDS]
    )
    unboxed = [F.transform(F.col(c), lambda s: s["v"]) for c in catalogue.VIDEO_FIELDS]
    return boxed.select(
        "release_id",
        F.array_sort(zip_shortest(*unboxed, names=catalogue.VIDEO_FIELDS)).alias("release_video_info"),
    )


def releases_full(spark: SparkSession, root: str) -> DataFrame:
    """Enriched catalogue rows with runtime, distinct labels and label count."""
    return _saved(spark, _full(Tables(spark, root)), "releases_full")


def releases_full_compat(spark: SparkSession, root: str) -> DataFrame:
    """Enriched catalogue rows with labels and credit-multiplied runtimes."""
    return _saved(spark, _full(Tables(spark, root), compat=True), "releases_full")


def artist_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: all tags and labels of its catalogue rows and runtime statistics."""
    return _saved(spark, catalogue.artist_rollup(_full(Tables(spark, root))), "artist_rollup")


def artist_rollup_compat(spark: SparkSession, root: str) -> DataFrame:
    """Per-artist rollup over the credit-multiplied runtimes."""
    return _saved(spark, catalogue.artist_rollup(_full(Tables(spark, root), compat=True)), "artist_rollup")


def artist_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Runtime mean, median, sum and row count per artist."""
    return catalogue.artist_duration_stats(_full(Tables(spark, root)))


# ---------------------------------------------------------------- fact table


def _fact_inputs(t: Tables, **options) -> facts.FactInputs:
    return facts.fact_inputs(
        t("releases", "id", "released", "master_id"),
        t("release_style", "release_id", "style"),
        t("release_genre", "release_id", "genre"),
        t("release_artist", "release_id", "artist_id", "extra", "position"),
        t("release_label", "release_id", "label_name"),
        release_format=t("release_format", "release_id", "descriptions"),
        **options,
    )


def _saved_facts(spark: SparkSession, root: str, name: str, **options) -> DataFrame:
    table = facts.fact_table(_fact_inputs(Tables(spark, root), **options))
    return save_stage(table, f"{work_dir(spark, name)}/release_facts")


def release_facts(spark: SparkSession, root: str) -> DataFrame:
    """Flat fact table of first editions: style x genre x credit x label per release, saved."""
    return _saved_facts(spark, root, "release_facts")


def release_facts_album_formats(spark: SparkSession, root: str) -> DataFrame:
    """Fact table of releases with an album-like format."""
    return facts.fact_table(_fact_inputs(Tables(spark, root), album_formats=True))


def release_facts_main_credits(spark: SparkSession, root: str) -> DataFrame:
    """Fact table using only first main credits, the compilation artist excluded."""
    return facts.fact_table(_fact_inputs(Tables(spark, root), main_credits=True))


def release_facts_outlier_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """Fact table without artists at or above the 0.99 activity quantile."""
    return facts.fact_table(_fact_inputs(Tables(spark, root), trim_outliers=True))


def release_facts_all_filters(spark: SparkSession, root: str) -> DataFrame:
    """Fact table with the album-format, main-credit and outlier filters, in that order."""
    return facts.fact_table(
        _fact_inputs(Tables(spark, root), album_formats=True, main_credits=True, trim_outliers=True)
    )


def album_format_releases(spark: SparkSession, root: str) -> DataFrame:
    """Ids of releases with an album-like format description."""
    return facts.album_format_ids(Tables(spark, root)("release_format", "release_id", "descriptions"))


def main_artist_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credit rows naming a release's first main artist, the compilation artist excluded."""
    return Tables(spark, root).release_artist.where(facts.main_credit_filter())


def artist_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: style x genre x credit fact rows, as used by the outlier cut."""
    return facts.activity_counts(_fact_inputs(Tables(spark, root)))


def artist_activity_quantile(spark: SparkSession, root: str) -> DataFrame:
    """The 0.99 nearest-rank quantile of per-artist activity counts."""
    return facts.activity_quantile(_fact_inputs(Tables(spark, root)))


def artist_activity_quantile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based 0.99 quantile of per-artist activity counts."""
    return facts.activity_quantile_approx(_fact_inputs(Tables(spark, root)))


def fact_rows_millions(spark: SparkSession, root: str) -> DataFrame:
    """Size of the fact table in millions of rows."""
    rows = facts.fact_row_count(_fact_inputs(Tables(spark, root)))
    return rows.select((F.col("rows") / F.lit(1e6)).cast("double").alias("rows_millions"))


def frequent_labels(spark: SparkSession, root: str) -> DataFrame:
    """Real labels with more than ten distinct first-edition releases in the fact table."""
    return facts.frequent_labels(_fact_inputs(Tables(spark, root)))


def _profiles(t: Tables) -> DataFrame:
    return facts.release_profiles(_fact_inputs(t))


def release_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One representative style, genre and label per release of a frequent real label."""
    return _profiles(Tables(spark, root))


def release_profile_preview(spark: SparkSession, root: str) -> DataFrame:
    """The five release profiles with the smallest release ids."""
    return _profiles(Tables(spark, root)).orderBy("release_id").limit(5)


def label_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Releases per (label, style, genre) for frequent real labels, ranked by count."""
    return facts.label_profiles(_profiles(Tables(spark, root)))


def artists_per_style_genre(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artists per representative (style, genre), ranked."""
    return facts.artists_per_style_genre(_profiles(Tables(spark, root)))


def style_genre_artist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct artists and releases per (style, genre) of the fact table."""
    return facts.style_genre_reach(_fact_inputs(Tables(spark, root)))


def style_genre_artist_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct artists and releases per (style, genre) of the fact table."""
    return facts.style_genre_reach_approx(_fact_inputs(Tables(spark, root)))


def label_release_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct releases per label over the raw label table."""
    return facts.label_release_counts_approx(Tables(spark, root)("release_label", "release_id", "label_name"))


# ---------------------------------------------------------------- tempo table


def tempo_by_style(spark: SparkSession, root: str) -> DataFrame:
    """The tempo table with its key split into genre and style."""
    return tempo.tempo_by_style(Tables(spark, root).bpm_and_sound_neutrality)


def genre_factor_levels(spark: SparkSession, root: str) -> DataFrame:
    """Tempo genres coded as a sorted categorical variable."""
    return tempo.genre_factor_levels(Tables(spark, root).bpm_and_sound_neutrality)


def tempo_style_release_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tempo estimates per (genre, style) beside the number of first editions carrying both."""
    t = Tables(spark, root)
    ids = dedup_releases(spark, root).select(F.col("id").alias("release_id"))
    return tempo.tempo_style_release_counts(
        t.bpm_and_sound_neutrality, ids, t("release_genre", "release_id", "genre"), t("release_style", "release_id", "style")
    )


# ---------------------------------------------------------------- reports


def compilation_share_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Share of first editions credited to the compilation artist, per decade."""
    t = Tables(spark, root)
    return reports.compilation_share_by_decade(dedup_releases(spark, root), t("release_artist", "release_id", "artist_id"))


def genre_runtime_stats(spark: SparkSession, root: str) -> DataFrame:
    """Release count and runtime statistics per genre over catalogue releases."""
    return reports.genre_runtime_stats(_full(Tables(spark, root)))


def label_runtime_stats(spark: SparkSession, root: str) -> DataFrame:
    """Release count and runtime statistics per label over catalogue releases."""
    return reports.label_runtime_stats(_full(Tables(spark, root)))


def artist_style_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each style occurs in each artist's catalogue rows, ranked."""
    return reports.artist_style_counts(_full(Tables(spark, root)))


def artist_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Artist page data: name, URLs and catalogue rollup."""
    t = Tables(spark, root)
    urls = catalogue.artists_with_urls(t("artist", "id", "name"), t("artist_url", "artist_id", "url"))
    return reports.artist_profiles(urls, catalogue.artist_rollup(_full(t)))


def catalogue_input_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, repeated rows, orphan rows and NULL-key rows per input table."""
    return reports.catalogue_input_audit(Tables(spark, root))


# ---------------------------------------------------------------- label similarity


def _label_space(spark: SparkSession, root: str) -> labels.LabelSpace:
    return labels.LabelSpace.from_profiles(facts.label_profile_counts(_profiles(Tables(spark, root))))


def label_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Sparse count vector per label over style|genre features."""
    return label_vectors.label_feature_vectors(facts.label_profile_counts(_profiles(Tables(spark, root))))


def label_feature_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Wide label x feature table of summed counts, zero where absent."""
    return label_vectors.label_feature_pivot(label_feature_vectors(spark, root))


def label_vectors_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Label feature vectors scaled to unit length."""
    return label_vectors.l2_normalize(label_feature_vectors(spark, root))


def label_svd_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Normalised label vectors projected on their top 50 uncentred singular directions."""
    return _label_space(spark, root).embedding()


def label_singular_values(spark: SparkSession, root: str) -> DataFrame:
    """Leading singular values of the normalised label-feature matrix."""
    return _label_space(spark, root).svd.singular_value_table()


def label_nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar labels of each label in the SVD embedding."""
    return _label_space(spark, root).nearest()


def label_clusters(spark: SparkSession, root: str) -> DataFrame:
    """HDBSCAN clusters of labels in the SVD embedding; noise kept as -1."""
    return _label_space(spark, root).clusters()


def label_cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of label clusters and noise labels."""
    return labels.cluster_summary(label_clusters(spark, root))


def clustered_labels_only(spark: SparkSession, root: str) -> DataFrame:
    """Labels that belong to a cluster, ordered by cluster."""
    return labels.drop_noise(label_clusters(spark, root))


def label_cluster_style_profile(spark: SparkSession, root: str) -> DataFrame:
    """The style|genre features each label cluster releases most."""
    space = _label_space(spark, root)
    return labels.cluster_style_profile(space.clusters(), space.vectors)


def label_study(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Save the fact table in ``folder`` and all label tables from it; report their row counts."""
    return study.label_study(_fact_inputs(Tables(spark, root)), folder or work_dir(spark, "label_study"))


def artist_runtime_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median runtime per artist with at least one runtime."""
    return catalogue.artist_runtime_median_approx(_full(Tables(spark, root)))


# ---------------------------------------------------------------- saved stages


def parquet_stage_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the enriched catalogue twice at one path (the second replaces the first) and read it back."""
    path = f"{work_dir(spark, 'stage_roundtrip')}/releases_enriched"
    enriched = _enriched(Tables(spark, root))
    save_stage(enriched, path)
    return save_stage(enriched, path)


def catalogue_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and save the six catalogue tables in order; report their row counts."""
    return build.build_catalogue(Tables(spark, root), work_dir(spark, "catalogue"))


def release_format_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each format medium among first editions, per decade of release."""
    t = Tables(spark, root)
    return reports.release_format_mix(dedup_releases(spark, root), t("release_format", "release_id", "name"))
