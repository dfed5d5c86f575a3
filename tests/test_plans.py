"""Physical plans: relational jobs stay in the JVM and scans read only the columns they use."""

import re

import pytest

from platterflow import jobs
from platterflow.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

RELATIONAL = [
    "dedup_releases", "master_edition_counts", "release_tag_lists", "release_label_lists",
    "track_duration_seconds", "rejected_track_durations", "video_lists_zipped", "release_facts_all_filters",
    "artist_activity_quantile", "fact_rows_millions", "release_profiles", "label_profiles",
    "artists_per_style_genre", "style_genre_artist_reach", "tempo_style_release_counts",
    "compilation_share_by_decade", "genre_runtime_stats", "label_runtime_stats", "artist_style_counts",
    "catalogue_input_audit", "label_feature_vectors", "label_vectors_normalized", "release_format_mix",
]


@pytest.fixture(autouse=True)
def full_plan_strings(spark):
    """Scan metadata (filters, read schema) is cut at 100 characters by default."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL)
def test_no_python_in_relational_plans(spark, sf001, job):
    plan = _plan(getattr(jobs, job)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def _read_columns(plan: str) -> list[set[str]]:
    return [set(re.findall(r"(\w+):", schema)) for schema in re.findall(r"ReadSchema: struct<(.*?)>(?:,|$|\n)", plan)]


@pytest.mark.parametrize("job", ["dedup_releases", "releases_enriched_plan", "release_profiles", "style_genre_artist_reach"])
def test_scans_skip_unused_text_columns(spark, sf001, job):
    if job == "releases_enriched_plan":
        df = jobs._enriched(Tables(spark, sf001))
    else:
        df = getattr(jobs, job)(spark, sf001)
    for cols in _read_columns(_plan(df)):
        assert not cols & {"notes", "artist_name", "anv", "role", "join_string", "catno", "profile"}


def test_fact_table_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.release_facts_main_credits(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(extra,0\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(position,1\)", plan)
