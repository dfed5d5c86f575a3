"""The text operators against plain Python on the test tables and on small made-up rows."""

import hashlib
import json
import os
import zlib

import numpy as np
import pandas as pd
import pytest

from platterflow.llm import (
    bpe_automaton, decontamination, personal_data, queries, repeated_passages,
    sharding, tool_calls,
)
from tests.llm import plain

SCHEMA = "doc_id long, text string, record string, `n_words` string"


def rows_of(df):
    return [tuple(None if v is None or v != v else v for v in row) for row in df.toPandas().astype(object).itertuples(index=False, name=None)]


@pytest.fixture(scope="module")
def texts(sf01):
    table = pd.read_parquet(f"{sf01}/documents.parquet")
    return dict(zip(table.doc_id, table.text))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: NULLs, empty and blank texts, repeats, one very long text, clashing column names."""
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    made = [(1, None), (2, ""), (3, " \n\t "), (4, passage), (5, passage), (5, passage), (6, "word " * 60_000), (None, "a b"), (7, "é" * 80)]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in made], SCHEMA)


def test_quality_measures(spark, sf01, texts):
    got = queries.quality_verdicts(spark, sf01)
    for doc_id, *found in rows_of(got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")):
        assert tuple(found) == plain.quality(texts[doc_id])


def test_quality_verdicts_follow_labels(spark, sf01):
    got = queries.quality_verdicts(spark, sf01).toPandas().merge(pd.read_parquet(f"{sf01}/labels.parquet"), on="doc_id")
    got = got[~got.base_failed]
    assert (got.kept == (got.quality == 1)).mean() > 0.99


def test_licences(spark, sf01, texts):
    got = queries.licence_labels(spark, sf01).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    for doc_id, *found in rows_of(got):
        assert tuple(found) == plain.licences(texts[doc_id])


def test_contamination(spark, sf01, texts):
    items = pd.read_parquet(f"{sf01}/benchmark.parquet")
    got = rows_of(queries.benchmark_contamination(spark, sf01))
    want = plain.contamination([texts[row[0]] for row in got], list(zip(items.item_id, items.text)))
    assert [row[1:] for row in got] == want


def test_short_and_repeated_benchmark_items(spark):
    words = [f"w{i}" for i in range(40)]
    docs = [(1, " ".join(words)), (2, "w3 W4 w5"), (3, "w4 w3"), (4, " ".join(words[5:15] + words[5:15])), (5, None)]
    items = [(1, "w3 w4"), (2, " ".join(words[5:20])), (3, " ".join(words[5:20])), (4, None), (5, "w39"), (6, " ".join(words[8:18]))]
    got = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).orderBy("record.doc_id")
    want = plain.contamination([t for _, t in docs], items)
    assert [(r.n_words, r.n_hit, len(r["items"])) for r in got.collect()] == [w[:3] for w in want]


def test_repeated_passages(spark, sf01, texts):
    want = plain.repeated_bytes(list(texts.items()))
    got = rows_of(queries.repeated_passages_removed(spark, sf01))
    assert {row[0]: row[1:] for row in got} == want


def test_shards(spark, sf01, texts):
    got = queries.shuffled_shards(spark, sf01).toPandas()
    assert sorted(got.doc_id) == sorted(texts)
    slots = got.groupby("shard").slot
    assert slots.count().max() - slots.count().min() <= 1 and len(slots) == 24
    assert (slots.max() + 1 == slots.count()).all() and (slots.nunique() == slots.count()).all()
    assert all(zlib.crc32(texts[i].encode()) == c for i, c in zip(got.doc_id, got.text_crc32))


def test_token_ids_equal_the_tokenizers_library(spark, sf01, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{queries.BPE_VOCABULARY}")
    for doc_id, n, ids, decoded in rows_of(queries.bpe_token_digests(spark, sf01)):
        want = library.encode(texts[doc_id], add_special_tokens=False).ids
        assert n == len(want) and ids == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert decoded == plain.sha(library.decode(want, skip_special_tokens=False))


def test_tokens_of_odd_texts():
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/{queries.BPE_VOCABULARY}"
    library, own = Tokenizer.from_file(path), bpe_automaton.TokenAutomaton(json.load(open(path, encoding="utf-8")))
    for text in ("", "aaaaaaaaaaa", "I'LL <|endoftext|>x", "İΣς ǅ", "日本語 テスト", "a\x1cb\x85c", "x²³½", "!!!???", "é"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == (np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False))


def test_toxicity_on_held_out_documents(spark, sf01):
    got = queries.toxicity_scores(spark, sf01).toPandas().merge(pd.read_parquet(f"{sf01}/labels.parquet"), on="doc_id")
    held_out = got[got.held_out]
    assert len(held_out) and (held_out.predicted == held_out.toxic).mean() > 0.95
    assert got.score.between(0, 1).all()


def test_added_spans_of_personal_data(texts):
    # Made-up numbers and addresses in spellings that the patterns do not know, and numbers that are not personal.
    private = {
        "phone": ["555-123-4567", "030 1234567", "(017) 555-7713"], "card": ["4111/1111/1111/1111", "6304.0000.0000.0000.000"],
        "email": ["ann.lee(at)mail.example.com", "ann.lee[at]mail.example.com"],
    }
    for kind, found in private.items():
        for spelling in found:
            text = f"so {spelling} it is"
            assert personal_data.added_spans(text, [(kind, 4, 2 + len(spelling))], []) == [(kind, 3, 3 + len(spelling))]
            assert personal_data.window_starts(text)
    assert not personal_data.added_spans("so 4111/1111/1111/1112 it is", [("card", 3, 22)], [])
    tagger = personal_data.train([text for text in texts.values() if personal_data.base_spans(text)])
    right = []
    for kind, found in [*private.items(), (None, ["2021-03-04", "1,234,567"])]:
        for text in (f"{before} {spelling} {after}" for spelling in found for before, after in [("please write to", "or come by"), ("it says", "on the door")]):
            spans = personal_data.added_spans(text, personal_data.tagged_spans(tagger, [text])[0], [])
            right.append([k for k, _, _ in spans] == ([kind] if kind else []))
    assert np.mean(right) >= 0.8


def test_base_spans_of_personal_data():
    # Made-up addresses and numbers.
    text = "a.b@mail.example.com 10.0.0.256 10.0.0.25, 4111 1111 1111 1111, +1 (555) 010-9999 +12"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.base_spans(text)]
    assert found == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def test_odd_rows_of_keyed_operators(spark, odd_docs, tmp_path):
    assert sharding.write_shards(odd_docs, str(tmp_path / "some")).count() == odd_docs.count()
    assert sharding.write_shards(odd_docs.limit(0), str(tmp_path / "none")).count() == 0
    unique = odd_docs.dropDuplicates(["doc_id"])
    assert repeated_passages.remove_repeated(unique).count() == unique.count()
    assert repeated_passages.remove_repeated(odd_docs.limit(0)).count() == 0


def test_repeated_tool_results_are_kept(spark):
    # Made-up messages: a call with three equal results and a later one, and two equal results without a call.
    results = [(2, "a")] * 3 + [(3, "a")] + [(4, "z")] * 2
    messages = [(1, 1, "tool_call", '{"id":"a","name":"add","arguments":{}}')]
    messages += [(1, turn, "tool", f'{{"id":"{k}","content":"{k}!"}}') for turn, k in results]
    got = tool_calls.format_chats(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string"), {"add": {}})
    assert sorted((r.turn, r.call_id, r.status) for r in got.collect()) == [
        (1, "a", "linked"), (2, "a", "no call"), (2, "a", "no call"), (3, "a", "no call"), (4, "z", "no call"), (4, "z", "no call"),
    ]


def test_argument_types_are_not_cast(spark):
    # Made-up calls: the first is right, each other one has values of a wrong type.
    tried = [
        ('{"n":5,"s":"7","x":2,"b":true}', "no result"),
        ('{"n":"5","s":7,"x":"2","b":"true"}', "bad arguments: n, s, x, b"),
        ('{"n":1.7,"s":true,"x":1.5,"b":0}', "bad arguments: n, s, b"),
        ('{"n":null,"s":["a"],"x":1e3}', "bad arguments: n, s, b"),
        ('"text"', "bad arguments: n, s, x, b"),
    ]
    rows = [(1, i, "tool_call", f'{{"id":"{i}","name":"t","arguments":{a}}}', "more") for i, (a, _) in enumerate(tried)]
    schema = "conv_id long, turn long, role string, text string, status string"
    kinds = {"t": {"n": "bigint", "s": "string", "x": "double", "b": "boolean"}}
    got = tool_calls.format_chats(spark.createDataFrame(rows, schema), kinds).orderBy("turn").collect()
    assert [row.status for row in got] == [status for _, status in tried]
    assert tool_calls.format_chats(spark.createDataFrame([], schema), kinds).count() == 0


def test_tool_calls(spark):
    # Made-up calls: a chain, a bad argument, an unknown tool, a cycle, text that is not JSON, an orphaned result.
    def call(turn, key, after=None, name="add", arguments='{"y":2,"x":1}'):
        return (1, turn, "tool_call", f'{{"id":"{key}","name":"{name}","after":{json.dumps(after)},"arguments":{arguments}}}')

    messages = [
        (1, 0, "user", "hello"), call(2, "b", "a"), call(1, "a"), call(3, "c", "b", arguments='{"x":"one"}'), call(4, "d", name="other"),
        call(5, "e", "f"), call(6, "f", "e"), (1, 7, "tool_call", "not json"),
        *[(1, 8, "tool", f'{{"id":"{k}","content":"{k}!"}}') for k in "abz"], (1, 9, None, None),
    ]
    got = tool_calls.format_chats(
        spark.createDataFrame(messages, "conv_id long, turn long, role string, text string"), {"add": {"x": "bigint", "y": "bigint"}}
    ).collect()
    assert len(got) == len(messages) - 2
    status = {row.call_id: (row.step, row.status) for row in got if row.role == "tool_call" and row.call_id}
    assert status == {
        "a": (0, "linked"), "b": (1, "linked"), "c": (2, "bad arguments: x, y"), "d": (0, "unknown tool"), "e": (None, "cycle"), "f": (None, "cycle"),
    }
    linked = next(row.message for row in got if row.call_id == "a")
    assert linked == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"a!","role":"tool_call"}'
    assert [row.call_id for row in got if row.status == "no call"] == ["z"]
