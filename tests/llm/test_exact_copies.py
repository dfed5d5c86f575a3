"""Exact copies against plain Python."""

import pytest

from platterflow.llm import exact_copies, queries
from tests.llm import plain


def documents(df):
    return [(row.doc_id, row.text) for row in df.select("doc_id", "text").collect()]


def test_copies_of_documents(spark, sf01):
    got = queries.exact_copy_groups(spark, sf01).collect()
    want = plain.exact_copies(documents(spark.read.parquet(f"{sf01}/documents.parquet")))
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == sorted(want)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


@pytest.mark.parametrize("hot_digests", [10_000, 1])
def test_odd_rows(spark, hot_digests):
    """Made-up rows: NULLs, white space, repeated rows, a long text, clashing column names."""
    made = [(3, "a  b"), (2, "a\nb"), (2, "a\nb"), (5, "a b "), (None, "a b"), (7, None), (8, ""), (9, " "), (None, "x"), (1, "y " * 200_000)]
    docs = spark.createDataFrame([(i, t, "r", "k") for i, t in made], "doc_id long, text string, record string, key string")
    got = exact_copies.mark_copies(docs, hot_digests=hot_digests).collect()
    found = [(r.record.doc_id, r.keep_key, r.group_size, r.text_sha256) for r in got]
    assert sorted(found, key=repr) == sorted(plain.exact_copies(made), key=repr)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == [1, 2, 5, 7, 9, None]


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies.mark_copies(empty).count() == 0
