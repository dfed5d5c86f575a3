"""Streaming jobs over hand-made arrivals, with a restart between arrivals."""

from platterflow.schemas import SCHEMAS
from platterflow.streaming import first_editions, label_counts, track_runtimes
from platterflow.streaming.changelog import publish


def _arrive(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def _run(spark, table, source, out, cp, start):
    stream = spark.readStream.schema(SCHEMAS[table]).parquet(f"{source}/*")
    queries = start(stream, out, cp)
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def test_late_earlier_edition_replaces_first_edition(spark, tmp_path):
    schema = SCHEMAS["releases"]
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    _arrive(spark, src, "a", [(1, "t1", "2001", "X", None, 7), (2, "t2", "1999", "X", None, 0),
                              (3, "t3", "2005", "X", None, 8)], schema)
    _run(spark, "releases", src, out, cp, first_editions.start)
    assert sorted(r.id for r in first_editions.read(spark, out).collect()) == [1, 2, 3]
    first_editions.compact(spark, out)
    assert sorted(r.id for r in first_editions.read(spark, out).collect()) == [1, 2, 3]
    _arrive(spark, src, "b", [(4, "t4", None, "X", None, 7), (5, "t5", "2010", "X", None, 8),
                              (6, "t6", "1990", "X", None, None)], schema)
    _run(spark, "releases", src, out, cp, first_editions.start)
    assert sorted(r.id for r in first_editions.read(spark, out).collect()) == [2, 3, 4]
    table = str(tmp_path / "first_editions")
    publish(first_editions.read(spark, out), table)
    assert sorted(r.id for r in publish(first_editions.read(spark, out), table).collect()) == [2, 3, 4]


def test_label_counts_count_repeats_once_across_batches(spark, tmp_path):
    schema = SCHEMAS["release_label"]
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    _arrive(spark, src, "a", [(1, "A", "c1"), (1, "A", "c2"), (2, None, None)], schema)
    _run(spark, "release_label", src, out, cp, label_counts.start)
    label_counts.compact(spark, out)
    _arrive(spark, src, "b", [(1, "A", "c1"), (3, "A", None), (4, None, None)], schema)
    _run(spark, "release_label", src, out, cp, label_counts.start)
    got = {r.label_name: r.releases for r in label_counts.read(spark, out).collect()}
    assert got == {"A": 2, None: 2}


def test_track_totals_and_quarantine(spark, tmp_path):
    schema = SCHEMAS["release_track"]
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    _arrive(spark, src, "a", [(1, 1, "A1", "t", "3:00"), (1, 2, "A2", "t", "bad")], schema)
    _run(spark, "release_track", src, out, cp, track_runtimes.start)
    track_runtimes.compact(spark, out)
    _arrive(spark, src, "b", [(1, 1, "A1", "t", "3:00"), (2, 1, "1", "t", None)], schema)
    _run(spark, "release_track", src, out, cp, track_runtimes.start)
    assert {r.release_id: r.total_duration_seconds for r in track_runtimes.read(spark, out).collect()} == {1: 360.0}
    track_runtimes.compact(spark, out)
    assert {r.release_id: r.total_duration_seconds for r in track_runtimes.read(spark, out).collect()} == {1: 360.0}
    assert sorted(r.reason for r in track_runtimes.read_rejected(spark, out).collect()) == ["malformed", "null"]
