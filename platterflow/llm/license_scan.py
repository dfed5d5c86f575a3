"""Licence detection with a positional index of rare licence words.

Every licence has a key phrase.  The index files each phrase under its rarest word,
the one with the highest inverse document frequency in the corpus, with that word's
place in the phrase.  A text is searched by looking up only these rare words: each hit
gives one possible start of the phrase, and the phrase holds if its other words stand
at their places from that start.  Longer licence wording around the phrase does not
decide, but raises the score.

Words are runs of letters and digits after lower-casing A-Z; every character outside
ASCII belongs to a word.  A NULL text is empty; texts without licence words get no
labels and score 0.  Repeated rows give repeated results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterflow.llm.tables import saved, whole_record

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Wording of a licence notice with the phrase that must be there; ``base`` ones give places."""

    label: str
    phrase: str
    wording: str
    base: bool = False


TEMPLATES = (
    Template("cc-by", "cc by", "licensed under cc by", base=True),
    Template("gpl", "general public license", "licensed under the gnu general public license version", base=True),
    Template("reserved", "all rights reserved", "copyright all rights reserved", base=True),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    Template("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    Template("cc-by-nd", "cc by nd", "licensed under cc by nd"),
    Template("apache", "apache license", "licensed under the apache license version"),
    Template("mit", "mit license", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    Template("lgpl", "lesser general public license", "gnu lesser general public license"),
    Template("agpl", "affero general public license", "gnu affero general public license"),
    Template("public-domain", "released into the public domain", "software released into the public domain"),
)

VOCABULARY = tuple(sorted({word for t in TEMPLATES for word in f"{t.phrase} {t.wording}".split()}))


def licence_words(docs: DataFrame, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """Each row as ``record`` with its number of words and its licence words and their places."""
    # The Kelvin sign is the only character outside ASCII that lower() would turn into an ASCII letter.
    body = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("ĸ")))
    words = docs.select(
        whole_record(docs, carry).alias("record"), F.array_remove(F.split(body, WORD_BREAK), "").alias("words")
    )
    hits = F.filter(
        F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at"))),
        lambda hit: hit["word"].isin(*VOCABULARY),
    )
    return words.select("record", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))


def word_weights(hits: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every licence word over all documents."""
    counts = (
        hits.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count().collect()
    )
    found, total = {row["word"]: row["count"] for row in counts}, hits.count()
    return {word: math.log(1 + (total + 1) / (found.get(word, 0) + 1)) for word in VOCABULARY}


def _phrase_starts(template: Template, weights: dict[str, float]) -> Column:
    """Places where the phrase stands, found from its rarest word.

    Every word of a phrase is a licence word, so a phrase's words are neighbours in
    ``hits`` and the check needs no search.
    """
    phrase = template.phrase.split()
    anchor = max(range(len(phrase)), key=lambda i: weights[phrase[i]])
    tests = [f"h.word = '{phrase[anchor]}'"]
    for i, word in enumerate(phrase):
        if i != anchor:
            near = f"get(hits, k + {i - anchor})"
            tests.append(f"{near}.word <=> '{word}' AND {near}.at = h.at + {i - anchor}")
    return F.expr(f"transform(filter(hits, (h, k) -> {' AND '.join(tests)}), h -> h.at - {anchor})")


def _coverage(template: Template, start: str, weights: dict[str, float]) -> Column:
    """Weight of the wording's words that stand at their places around the phrase's first start."""
    wording, phrase = template.wording.split(), template.phrase.split()
    lead = next(i for i in range(len(wording)) if wording[i : i + len(phrase)] == phrase)
    expected = ", ".join(f"'{word}'" for word in wording)
    value = ", ".join(f"{weights[word]}D" for word in wording)
    total = sum(weights[word] for word in wording)
    return F.expr(
        f"aggregate(filter(hits, h -> get(array({expected}), h.at - {start} + {lead}) <=> h.word), 0D, "
        f"(sum, h) -> sum + get(array({value}), h.at - {start} + {lead})) / {total}D"
    )


def scan_licences(docs: DataFrame, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """Licence labels of every row.

    Adds to ``record``: ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, else NULL), ``base_labels`` and ``labels``
    (sorted arrays) and ``score`` (0 to 1, the best-covered licence wording).
    """
    hits = saved(licence_words(docs, text, carry), "licence-words")
    weights = word_weights(hits)
    found = hits.select("*", *[_phrase_starts(t, weights).alias(f"starts_{i}") for i, t in enumerate(TEMPLATES)])

    def labels(chosen: list[int]) -> Column:
        given = [F.when(F.size(f"starts_{i}") > 0, F.lit(TEMPLATES[i].label)) for i in chosen]
        return F.array_sort(F.array_distinct(F.array_compact(F.array(*given))))

    base = [i for i, t in enumerate(TEMPLATES) if t.base]
    places = F.concat(*[F.col(f"starts_{i}") for i in base])
    covered = [
        F.when(F.size(f"starts_{i}") > 0, _coverage(t, f"starts_{i}[0]", weights)).otherwise(0.0)
        for i, t in enumerate(TEMPLATES)
    ]
    return found.select(
        "record",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(list(range(len(TEMPLATES)))).alias("labels"),
        F.least(F.lit(1.0), F.greatest(*covered)).alias("score"),
    )
