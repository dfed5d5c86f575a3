"""The search for personal data in one reading, against plain patterns; all texts are made up."""

import random
import re
import time

from platterflow.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_same_matches_as_plain_patterns(sf001, spark):
    dice = random.Random(11)
    made = ["".join(dice.choices("a1.@_-+ (é", weights=[3, 4, 3, 2, 1, 1, 1, 1, 1, 1], k=dice.randint(1, 30))) for _ in range(20_000)]
    texts = [row.text or "" for row in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    for text in made + texts:
        for kind, pattern in PLAIN.items():
            assert list(personal_data.matches(kind, text)) == [m.span() for m in re.finditer(pattern, text)]


def test_long_runs_take_seconds():
    began = time.monotonic()
    for text in ("7" * 1_000_000 + ".", "x" * 1_000_000 + " @", "a@" * 200_000, "1." * 300_000):
        personal_data.base_spans(text)
    assert time.monotonic() - began < 20


def test_training_texts_are_few_and_short(spark):
    long = "word " * 50_000 + "me@example.org and +1 (555) 123-4567 " + "word " * 50_000
    docs = spark.createDataFrame([(f"{i} {long}",) for i in range(20)] + [(None,), ("",)], "text string").repartition(8)
    found = personal_data.training_texts(docs)
    assert found and max(map(len, found)) <= 4 * personal_data.WINDOW
    assert any("me@example.org" in text for text in found)
    assert personal_data.training_texts(docs.limit(0)) == []
