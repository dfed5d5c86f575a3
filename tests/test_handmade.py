"""Hand-made cases for the rules that are easy to get wrong, each worked out by hand."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platterflow.functions.durations import duration_reject_reason, duration_seconds
from platterflow.functions.lists import zip_shortest
from platterflow.functions.text import join_key
from platterflow.operators.attach import capped_credits, label_lists
from platterflow.operators.editions import first_editions
from platterflow.operators.quantiles import nearest_rank_quantile
from platterflow.plans import catalogue, facts, tempo

REL = "id bigint, title string, released string, country string, master_id bigint"


def releases(spark, rows):
    return spark.createDataFrame([(i, f"t{i}", r, "X", m) for i, m, r in rows], REL)


def test_first_editions_null_date_wins_and_null_master_dropped(spark):
    rows = [(1, 0, "2001"), (2, 0, "2001"), (3, 7, "1999-05-01"), (4, 7, "1999"), (5, 8, "1980"),
            (6, 8, None), (7, None, "1970"), (8, 9, "1990"), (9, 9, "1990")]
    got = sorted(r.id for r in first_editions(releases(spark, rows)).collect())
    assert got == [1, 2, 4, 6, 8]


def _brute_force_firsts(rows):
    keep = [i for i, m, _ in rows if m == 0]
    by_master = {}
    for i, m, r in rows:
        if m is None or m == 0:
            continue
        key = (r is not None, r or "", i)
        if m not in by_master or key < by_master[m][0]:
            by_master[m] = (key, i)
    return sorted(keep + [i for _, i in by_master.values()])


release_rows = st.lists(
    st.tuples(st.sampled_from([0, 1, 2, 3, None]), st.sampled_from([None, "", "1999", "1999-01-01", "2000", "198?"])),
    min_size=0, max_size=25,
)


@settings(max_examples=15, deadline=None)
@given(release_rows, st.integers(1, 4))
def test_first_editions_match_brute_force_and_are_idempotent(spark, rows, parts):
    data = [(i + 1, m, r) for i, (m, r) in enumerate(rows)]
    df = releases(spark, data).repartition(parts) if data else spark.createDataFrame([], REL)
    once = first_editions(df)
    assert sorted(r.id for r in once.collect()) == _brute_force_firsts(data)
    assert sorted(r.id for r in first_editions(once).collect()) == _brute_force_firsts(data)


def test_capped_credits_keeps_one_to_three(spark):
    credits = [(1, 10)] + [(3, a) for a in (1, 2, 2)] + [(4, a) for a in (1, 2, 3, 4)]
    df = spark.createDataFrame(credits, "release_id bigint, artist_id bigint")
    got = Counter(r.release_id for r in capped_credits(df).collect())
    assert got == {1: 1, 3: 3}


def test_missing_children_give_empty_genres_but_null_urls(spark):
    rel = releases(spark, [(1, 0, "2000")])
    empty_tags = spark.createDataFrame([], "release_id bigint, genre string")
    empty_styles = spark.createDataFrame([], "release_id bigint, style string")
    credits = spark.createDataFrame([(1, 5)], "release_id bigint, artist_id bigint")
    row = catalogue.releases_enriched(rel, empty_tags, empty_styles, credits).first()
    assert row.genres == [] and row.styles == []
    artist = spark.createDataFrame([(5, "A")], "id bigint, name string")
    urls = spark.createDataFrame([], "artist_id bigint, url string")
    assert catalogue.artists_with_urls(artist, urls).first().urls is None


def test_label_lists_keep_null_once_and_count_names(spark):
    df = spark.createDataFrame([(1, "B"), (1, "A"), (1, "A"), (1, None)], "release_id bigint, label_name string")
    row = label_lists(df).first()
    assert row.label_name == ["A", "B", None] and row.label_count == 2


def _durations(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "duration string")
    return [tuple(r) for r in df.select(duration_seconds("duration"), duration_reject_reason("duration")).collect()]




def test_valid_durations(spark):
    got = _durations(spark, ["3:45", " 3 : 45 ", "3: 45", "3:45\n", "\t3:45", "3:99", "0:00"])
    assert got == [(225, None)] * 5 + [(279, None), (0, None)]


def test_invalid_durations_are_dropped_with_a_reason(spark):
    twenty_digits = "9" * 20 + ":00"
    values = [None, "", "  ", "245", "1:02:03", "-3:45", "۳:۴۵", "３:４５",
              "٣:٤٥", twenty_digits, "4'05\"", "?:??"]
    got = _durations(spark, values)
    assert [s for s, _ in got] == [None] * len(values)
    assert [r for _, r in got] == ["null", "empty", "empty", "malformed", "malformed", "malformed", "malformed",
                                   "malformed", "malformed", "overflow", "malformed", "malformed"]


def _catalogue(spark, credits, tracks, videos):
    rel = releases(spark, [(1, 0, "2000")])
    g = spark.createDataFrame([(1, "Rock")], "release_id bigint, genre string")
    s = spark.createDataFrame([(1, "Punk")], "release_id bigint, style string")
    ra = spark.createDataFrame([(1, a) for a in credits], "release_id bigint, artist_id bigint")
    enriched = catalogue.releases_enriched(rel, g, s, ra)
    t = spark.createDataFrame([(1, d) for d in tracks], "release_id bigint, duration string")
    v = spark.createDataFrame(videos, "release_id bigint, duration bigint, uri string, title string")
    return enriched, t, v


def test_runtime_counts_each_track_once_unless_compat(spark):
    enriched, tracks, videos = _catalogue(spark, [5, 6], ["3:00", "2:00"], [])
    assert catalogue.release_runtimes(enriched, tracks).first().total_duration_seconds == 300.0
    assert catalogue.release_runtimes(enriched, tracks, compat=True).first().total_duration_seconds == 600.0


def test_video_fields_are_correct_unless_compat(spark):
    enriched, tracks, videos = _catalogue(spark, [5], [], [(1, 30, "U", "T")])
    info = catalogue.release_videos(enriched, videos).first().release_video_info
    assert [(i.duration, i.uri, i.title) for i in info] == [(30, "U", "T")]
    compat = catalogue.release_videos(enriched, videos, compat=True).first().release_video_info
    assert [(i.duration, i.uri, i.title) for i in compat] == [(30, "T", "U")]


@pytest.mark.parametrize("runtimes,want", [
    ([100.0, 200.0, None], (150.0, 150.0, 300.0, 3)),
    ([None], (None, None, 0.0, 1)),
])
def test_artist_runtime_statistics(spark, runtimes, want):
    rows = [(1, ["Rock"], [], [], t) for t in runtimes]
    full = spark.createDataFrame(
        rows, "artist_id bigint, genres array<string>, styles array<string>, label_name array<string>, total_duration_seconds double"
    )
    r = catalogue.artist_rollup(full).first()
    assert (r.duration_mean, r.duration_median, r.duration_sum, r.album_master_count) == want


def test_artist_lists_drop_nulls_and_keep_duplicates(spark):
    rows = [(1, ["Rock"]), (1, []), (1, ["Rock", None])]
    full = spark.createDataFrame(
        [(a, g, [], [], None) for a, g in rows],
        "artist_id bigint, genres array<string>, styles array<string>, label_name array<string>, total_duration_seconds double",
    )
    assert sorted(catalogue.artist_rollup(full).first().genres) == ["Rock", "Rock"]


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_rollup_of_some_artists(spark, broadcast):
    full = spark.createDataFrame(
        [(a, ["Rock", "Pop"], ["Dub"], ["L"], t) for a, t in [(None, 10.0), (None, 20.0), (1, 30.0), (2, None), (2, 40.0), (3, 50.0)]],
        "artist_id bigint, genres array<string>, styles array<string>, label_name array<string>, total_duration_seconds double",
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        some = catalogue.artist_rollup(full, only=spark.createDataFrame([(None,), (2,), (9,)], "artist_id bigint")).collect()
        every = catalogue.artist_rollup(full).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plain = lambda rows: {r.artist_id: [sorted(v) if isinstance(v, list) else v for v in r] for r in rows}
    assert plain(some) == {a: row for a, row in plain(every).items() if a in (None, 2)}
    assert plain(some)[None] == [None, ["Pop", "Pop", "Rock", "Rock"], ["Dub", "Dub"], ["L", "L"], 15.0, 15.0, 30.0, 2]


def test_album_formats_are_plain_substrings(spark):
    fmt = spark.createDataFrame(
        [(1, "LP"), (2, "Mini-ALBUM"), (3, '12"'), (4, "Helpline"), (5, '7"'), (6, None), (1, "LP, Album")],
        "release_id bigint, descriptions string",
    )
    assert sorted(r.release_id for r in facts.album_format_ids(fmt).collect()) == [1, 2, 3, 4]


def test_main_credit_filter(spark):
    df = spark.createDataFrame([(5, 0, 1), (5, 1, 1), (5, 0, 2), (194, 0, 1), (None, 0, 1), (7, None, 1)],
                               "artist_id bigint, extra bigint, position bigint")
    assert [tuple(r) for r in df.where(facts.main_credit_filter()).collect()] == [(5, 0, 1)]


def _inputs(spark, styles, genres, credits, labels):
    ids = spark.createDataFrame([(1,)], "release_id bigint")
    return facts.FactInputs(
        ids=ids,
        styles=spark.createDataFrame([(1, s) for s in styles], "release_id bigint, style string"),
        genres=spark.createDataFrame([(1, g) for g in genres], "release_id bigint, genre string"),
        credits=spark.createDataFrame([(1, a) for a in credits], "release_id bigint, artist_id bigint"),
        labels=spark.createDataFrame([(1, lb) for lb in labels], "release_id bigint, label_name string"),
    )


def test_fact_product_per_release(spark):
    full = _inputs(spark, ["a", "b"], ["g", "h"], [1, 2, 3], ["L"])
    assert facts.fact_table(full).count() == 12
    assert facts.fact_row_count(full).first().rows == 12
    assert facts.fact_table(_inputs(spark, ["a", "b"], ["g", "h"], [1, 2, 3], [])).count() == 0


def test_nearest_rank_quantile(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 61)], "c bigint")
    row = nearest_rank_quantile(df, "c", 0.99).first()
    assert (row.q, row.n) == (59, 60)
    assert df.where(F.col("c") < row.q).count() == 58
    empty = nearest_rank_quantile(spark.createDataFrame([], "c bigint"), "c", 0.99).first()
    assert (empty.q, empty.n) == (None, 0)


def test_placeholder_labels_and_frequency(spark):
    ids = spark.createDataFrame([(i,) for i in range(1, 12)], "release_id bigint")
    def one(name, col):
        return spark.createDataFrame([(i, name) for i in range(1, 12)], f"release_id bigint, {col} string")

    labels = [(i, "Big") for i in range(1, 12)] + [(i, "Big") for i in range(1, 12)] + [(i, "Ten") for i in range(1, 11)]
    labels += [(1, "Not On Label (X)"), (2, "not on label"), (3, None)]
    inputs = facts.FactInputs(
        ids=ids, styles=one("s", "style"), genres=one("g", "genre"),
        credits=spark.createDataFrame([(i, 9) for i in range(1, 12)], "release_id bigint, artist_id bigint"),
        labels=spark.createDataFrame(labels, "release_id bigint, label_name string"),
    )
    pairs = {r.label_name for r in facts.real_label_pairs(inputs).collect()}
    assert pairs == {"Big", "Ten", "not on label"}
    assert {(r.label_name, r.releases) for r in facts.frequent_labels(inputs).collect()} == {("Big", 11)}


def test_tempo_key_split_and_trim(spark):
    df = spark.createDataFrame(
        [("Rock | Punk",), ("Jazz",), ("a|b|c",), ("\tHouse |  Deep ",), (None,)],
        "style_genre string",
    ).withColumn("estimated_bpm", F.lit(1.0)).withColumn("estimated_natural_sound_pct", F.lit(2.0))
    got = [(r.genre, r.style) for r in tempo.tempo_by_style(df).collect()]
    assert got == [("Rock", "Punk"), ("Jazz", None), ("a", "b"), ("House", "Deep"), (None, None)]


def test_genre_codes_are_dense_and_sorted(spark):
    df = spark.createDataFrame([("b|x",), ("a|y",), ("b|z",), (None,)], "style_genre string")
    df = df.withColumn("estimated_bpm", F.lit(1.0)).withColumn("estimated_natural_sound_pct", F.lit(2.0))
    got = sorted((r.genre or "", r.genre_code or 0) for r in tempo.genre_factor_levels(df).collect())
    assert got == [("", 0), ("a", 1), ("b", 2), ("b", 2)]


def test_style_genre_key_propagates_null(spark):
    df = spark.createDataFrame([("s", "g"), (None, "g")], "style string, genre string")
    assert [r[0] for r in df.select(join_key("style", "genre")).collect()] == ["s|g", None]


def test_zip_stops_at_shortest(spark):
    df = spark.createDataFrame([([1, 2, 3], ["a", "b"], [True, False, True])], "a array<int>, b array<string>, c array<boolean>")
    out = df.select(zip_shortest(F.col("a"), F.col("b"), F.col("c"), names=["a", "b", "c"]).alias("z")).first().z
    assert [(x.a, x.b, x.c) for x in out] == [(1, "a", True), (2, "b", False)]


def test_saved_children_are_read_once(spark):
    children = [["a", None], ["g"], [1, 2, None], ["L", "Not On Label"]]
    inputs = _inputs(spark, *children)
    profiles = facts.release_profiles(inputs, min_releases=0)
    assert [tuple(r) for r in profiles.collect()] == [(1, "a", "g", "L", [1, 2, None])]
    assert profiles.inputFiles() and all("release-summaries" in file for file in profiles.inputFiles())
