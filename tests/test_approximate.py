"""Sketch-based jobs stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from platterflow import jobs
from platterflow.operators.quantiles import approx_quantile, nearest_rank_quantile
from platterflow.plans import catalogue, facts
from platterflow.sources.tables import Tables


def _within(est: int, exact: int, rel: float) -> bool:
    return abs(est - exact) <= rel * exact


def _check_counts(pairs, small_cap=100):
    close = sum(_within(e, x, 0.05) for e, x in pairs)
    assert close >= 0.95 * len(pairs)
    assert all(_within(e, x, 0.15) for e, x in pairs)
    assert all(_within(e, x, 0.05) for e, x in pairs if x <= small_cap)


def test_label_release_counts_approx(spark, sf01):
    approx = jobs.label_release_counts_approx(spark, sf01)
    exact = Tables(spark, sf01)("release_label", "release_id", "label_name").groupBy("label_name").agg(
        F.count_distinct("release_id").alias("exact")
    )
    joined = approx.join(exact, approx["label_name"].eqNullSafe(exact["label_name"]), "full").collect()
    assert all(r.releases is not None and r.exact is not None for r in joined)
    _check_counts([(r.releases, r.exact) for r in joined])


def test_style_genre_reach_approx(spark, sf01):
    approx = {(r.style, r.genre): r for r in jobs.style_genre_artist_reach_approx(spark, sf01).collect()}
    exact = {(r.style, r.genre): r for r in jobs.style_genre_artist_reach(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    _check_counts([(approx[k].artists, exact[k].artists) for k in exact])
    _check_counts([(approx[k].releases, exact[k].releases) for k in exact])


def test_activity_quantile_approx_rank(spark, sf01):
    counts = sorted(r.style_genre_count for r in jobs.artist_activity_counts(spark, sf01).collect())
    row = jobs.artist_activity_quantile_approx(spark, sf01).first()
    n = len(counts)
    assert row.n == n
    target = math.floor((n - 1) * 0.99 + 0.5)
    ranks = [i for i, c in enumerate(counts) if c == row.q]
    assert ranks and min(abs(i - target) for i in ranks) <= 0.001 * n + 1e-9 or counts[target] == row.q


def test_runtime_median_approx_rank(spark, sf01):
    full = jobs._full(Tables(spark, sf01))
    got = {r.artist_id: r for r in catalogue.artist_runtime_median_approx(full).collect()}
    values = {}
    for r in full.where(F.col("total_duration_seconds").isNotNull()).select("artist_id", "total_duration_seconds").collect():
        values.setdefault(r.artist_id, []).append(r.total_duration_seconds)
    assert got.keys() == values.keys()
    for artist, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[artist].runtimes == n
        middle = (n - 1) / 2
        allowed = max(1.0, 0.01 * n)
        ranks = [i for i, v in enumerate(vals) if v == got[artist].duration_median_approx]
        assert ranks and min(abs(i - middle) for i in ranks) <= allowed


def test_compat_runtime_is_runtime_times_credits(spark, sf01):
    t = Tables(spark, sf01)
    plain = {r.id: (r.total_duration_seconds, r.artists_in_album) for r in jobs._full(t).collect()}
    compat = {r.id: r.total_duration_seconds for r in jobs._full(t, compat=True).collect()}
    for rid, (runtime, credits) in plain.items():
        assert (compat[rid] is None) == (runtime is None)
        if runtime is not None:
            assert compat[rid] == runtime * credits


def test_fact_row_count_matches_table(spark, sf01):
    t = Tables(spark, sf01)
    inputs = jobs._fact_inputs(t)
    assert facts.fact_row_count(inputs).first().rows == facts.fact_table(inputs).count()


def test_approx_quantile_takes_the_nearest_rank(spark):
    df = spark.range(1, 61).toDF("v")
    assert approx_quantile(df, "v", 0.99).first().q == nearest_rank_quantile(df, "v", 0.99).first().q


def test_very_long_tracks_do_not_overflow(spark):
    tracks = spark.createDataFrame([(1, "150000000000000000:00")] * 2, "release_id long, duration string")
    assert catalogue.runtime_totals(tracks).first().total_duration_seconds == 1.8e19
