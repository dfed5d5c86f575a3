"""Spelling variants against a search by words with one letter left out."""

import random

from platterflow.llm import spelling_variants
from tests.llm import plain


def grouped(docs):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.group_spellings(docs).collect()}


def test_words_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    want = plain.spellings([r.text for r in docs.select("text").collect()])
    assert any(row[0] for row in want.values())
    assert grouped(docs) == want


def test_chains_of_forms_and_odd_rows(spark):
    """Made-up words: a chain of ever more frequent forms, letters with accents, very long words, NULLs."""
    words = ["kitten"] * 5 + ["mitten"] * 50 + ["Mittens"] * 250 + ["mittené"] * 24 + ["ÉCLAIR"] * 6 + ["y" * 30_000] * 5 + ["y" * 30_001] * 25
    texts = [" ".join(words), None, "", "kitten-kitten"]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    got = grouped(docs)
    assert got == plain.spellings(texts)
    assert got["kitten"][:2] == ("mitten", "mittens") and got["mitten"][:2] == ("mittens", "mittens")


def test_no_words(spark):
    assert grouped(spark.createDataFrame([], "text string")) == {}


def test_boxes_split_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "WORDS_A_TASK", 20)
    dice = random.Random(5)
    words = ["".join(dice.choices("abcde", k=dice.choice([6, 7]))) for _ in range(2000)]
    texts = [" ".join(words * 5)]
    assert grouped(spark.createDataFrame([(t,) for t in texts], "text string")) == plain.spellings(texts)
