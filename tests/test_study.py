"""The label tables saved from one fact table."""

from pyspark.sql import functions as F

from platterflow import jobs
from platterflow.plans.facts import inputs_from_facts
from platterflow.plans.study import label_study_again


def test_label_tables_agree_and_are_replaced(spark, sf01, tmp_path):
    folder = str(tmp_path)
    sizes = {r.table: r.rows for r in jobs.label_study(spark, sf01, folder).collect()}
    assert len(sizes) == 6
    saved = {name: spark.read.parquet(f"{folder}/{name}") for name in sizes}
    profiles = saved["label_profiles"]
    assert profiles.agg(F.sum("count")).first()[0] == sizes["release_profiles"]
    assert profiles.select("label_name").distinct().count() == sizes["label_clusters"]
    assert profiles.select("style", "genre").distinct().count() == sizes["artists_per_style_genre"]
    assert sorted(saved["frequent_labels"].collect()) == sorted(jobs.frequent_labels(spark, sf01).collect())
    want = {r.release_id: set(r.artists) for r in jobs.release_profiles(spark, sf01).collect()}
    assert {r.release_id: set(r.artists) for r in saved["release_profiles"].collect()} == want
    again = {r.table: r.rows for r in label_study_again(spark, folder).collect()}
    assert again == {name: rows for name, rows in sizes.items() if name != "release_facts"}


def test_facts_are_read_once_for_all_children(spark, tmp_path):
    columns = "release_id long, style string, genre string, artist_id long, label_name string"
    rows = [(1, style, "g", artist, None) for style in ("a", None) for artist in (1, 2)] + [(2, "b", "h", 1, "L")]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/facts")
    inputs = inputs_from_facts(spark.read.parquet(f"{tmp_path}/facts"))
    assert sorted(tuple(r) for r in inputs.credits.collect()) == [(1, 1), (1, 2), (2, 1)]
    assert {tuple(r) for r in inputs.styles.collect()} == {(1, "a"), (1, None), (2, "b")}
    assert {tuple(r) for r in inputs.labels.collect()} == {(1, None), (2, "L")}
    for child in (inputs.ids, inputs.styles, inputs.genres, inputs.credits, inputs.labels):
        assert not any(str(tmp_path) in file for file in child.inputFiles())
