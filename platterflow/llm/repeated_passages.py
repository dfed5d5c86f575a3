"""Removal of passages that an earlier document already has.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with
a smaller key.  Every such string has an anchor: of its ``GRAM``-byte grams the one with the
smallest hash.  Equal strings have equal anchors, so strings are only compared where anchors
agree, and one anchor in about sixteen bytes is all that is shuffled.

An anchor comes with a hash of everything that strings around it can reach.  Where a smaller
document has the same, all of it goes without a look at the bytes.  What remains are the
edges of passages.  Where few documents share an anchor, their bytes are laid over each other
there.  Where many do, suffixes are ranked by their first 8, 16, 32 and 50 bytes in turn, each
rank from two shorter ones, as in the construction of a suffix array, and equal ranks are
equal strings.

Keys are expected to be unique; a NULL key counts as the smallest.  A NULL text is empty.
Texts under ``LENGTH`` bytes keep everything.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platterflow.llm.tables import saved
from platterflow.llm.text_batches import lists, map_texts, pieces, string_bytes
from platterflow.llm.word_hashes import BASE, INVERSE, mix, powers
from platterflow.session import ship_package

LENGTH, GRAM = 50, 16
REACH = LENGTH - GRAM
# Contexts of one gram that are compared pair by pair, and pairs compared at a time.
FEW, PAIRS_AT_ONCE = 12, 1 << 14


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, size), powers(INVERSE, size)


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over REACH + 1 neighbours from each place, by doubling the stretch."""
    width = 1
    while 2 * width <= REACH + 1:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = REACH + 1 - width
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of anchors in the joined texts, hashes of their grams and of their surroundings."""
    none = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    if len(data) < LENGTH:
        return none
    size = 1 << int(len(data)).bit_length()
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1])
    least = _sliding(grams, np.minimum)  # of the string that starts at each place
    ends = np.repeat(edges[1:], np.diff(edges))
    least[np.arange(len(least)) + LENGTH > ends[: len(least)]] = 0
    padded = np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)])
    places = np.flatnonzero((_sliding(padded, np.maximum)[: len(grams)] == grams) & (grams > 0))
    text = np.searchsorted(edges, places, side="right") - 1
    low, high = np.maximum(places - REACH, edges[text]), np.minimum(places + LENGTH, edges[text + 1])
    around = (sums[high] - sums[low]) * down[low] + ((places - low) * 128 + high - places).astype(np.uint64)
    return places, grams[places], mix(around)


def _anchor_lists(texts: pa.Array) -> list[pa.Array]:
    data, edges = string_bytes(texts)
    places, grams, around = anchors(data, edges)
    text = np.searchsorted(edges, places, side="right") - 1
    found = pa.StructArray.from_arrays(
        [pa.array(grams.view(np.int64)), pa.array(around.view(np.int64)), pa.array(places - edges[text])], names=["gram", "around", "at"]
    )
    return [lists(np.bincount(text, minlength=len(texts)), found)]


ANCHORS = T.ArrayType(
    T.StructType([T.StructField("gram", T.LongType()), T.StructField("around", T.LongType()), T.StructField("at", T.LongType())])
)


def repeated_windows(contexts: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which LENGTH-byte strings of each context also stand in one with a smaller key.

    ``contexts`` holds REACH + LENGTH bytes a row, of which ``lengths`` count.
    """
    n, width = contexts.shape
    padded = np.concatenate([contexts, np.zeros((n, 8), np.uint8)], axis=1)
    rank = np.zeros((n, width), np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | padded[:, i : i + width]
    reach = 8
    while reach < LENGTH:
        step = min(reach, LENGTH - reach)
        _, dense = np.unique(rank, return_inverse=True)
        dense = dense.reshape(rank.shape).astype(np.uint64)
        rank = dense[:, :-step] << np.uint64(32) | dense[:, step:]
        reach += step
    rank = rank[:, : REACH + 1]
    inside = np.arange(rank.shape[1]) + LENGTH <= lengths[:, None]
    row, start = np.nonzero(inside)
    _, group = np.unique(rank[row, start], return_inverse=True)
    first = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, group, keys[row])
    repeated = np.zeros(rank.shape, bool)
    repeated[row, start] = first[group] < keys[row]
    return repeated


def paired_spans(contexts: np.ndarray, starts: np.ndarray, stops: np.ndarray, first: np.ndarray, second: np.ndarray):
    """Which pairs of contexts share LENGTH bytes or more around their grams, and from where to where.

    ``contexts`` have their grams at REACH; ``starts`` and ``stops`` say where their bytes begin and end.
    """
    unlike = contexts[first] != contexts[second]
    before, after = unlike[:, REACH - 1 :: -1], unlike[:, LENGTH:]
    left = np.where(before.any(axis=1), REACH - before.argmax(axis=1), 0)
    right = np.where(after.any(axis=1), LENGTH + after.argmax(axis=1), contexts.shape[1])
    left = np.maximum(left, np.maximum(starts[first], starts[second]))
    right = np.minimum(right, np.minimum(stops[first], stops[second]))
    shared = (right - left >= LENGTH) & ~unlike[:, REACH:LENGTH].any(axis=1)
    return shared, left, right


def context_spans(grams: np.ndarray, keys: np.ndarray, at: np.ndarray, data: np.ndarray, sizes: np.ndarray):
    """Spans (key, start, stop) of repeated strings among the contexts of whole grams, sorted by gram.

    Equal strings have their anchor at the same place, so two contexts are laid over each other
    at the gram and compared once.  Where a gram has more than ``FEW`` contexts, ranks of all
    their strings take less time than all pairs.
    """
    starts = np.maximum(REACH - at, 0)
    stops = starts + sizes
    columns = np.arange(REACH + LENGTH)
    contexts = np.zeros((len(grams), REACH + LENGTH), np.uint8)
    contexts[(columns >= starts[:, None]) & (columns < stops[:, None])] = data
    _, group, members = np.unique(grams, return_inverse=True, return_counts=True)
    few = members[group] <= FEW
    found = []
    for step in range(1, FEW):
        rows = np.flatnonzero((group[step:] == group[:-step]) & few[step:])
        for some in np.array_split(rows, len(rows) // PAIRS_AT_ONCE + 1):
            shared, left, right = paired_spans(contexts, starts, stops, some, some + step)
            later = np.where(keys[some] > keys[some + step], some, some + step)
            shared &= keys[some] != keys[some + step]
            found.append((later[shared], left[shared], right[shared]))
    many = np.flatnonzero(~few)
    if len(many):
        # Ranks take contexts from their first byte on.
        moved = np.minimum(columns + starts[many, None], REACH + LENGTH - 1)
        repeated = repeated_windows(np.take_along_axis(contexts[many], moved, axis=1), sizes[many], keys[many])
        edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, start), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        row = many[row]
        found.append((row, starts[row] + start, starts[row] + stop - 1 + LENGTH))
    row, left, right = (np.concatenate(c) for c in zip(*found))
    return keys[row], at[row] - REACH + left, at[row] - REACH + right


def _edge_spans(batches):
    """Spans of repeated strings among contexts that come sorted by gram."""
    held = None

    def spans(table: pa.Table) -> pa.RecordBatch:
        data, edges = string_bytes(table.column("context").combine_chunks())
        found = context_spans(*(table.column(c).to_numpy() for c in ("gram", "key", "at")), data, np.diff(edges))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["key", "start", "stop"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        grams = held.column("gram").to_numpy()
        done = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
        if done:
            yield spans(held.slice(0, done).combine_chunks())
            held = held.slice(done)
    if held is not None and held.num_rows:
        yield spans(held.combine_chunks())


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (key, start, stop) in bytes that repeat a document with a smaller key; ``docs`` has key and text."""
    same_gram, same_around = Window.partitionBy("gram"), Window.partitionBy("gram", "around")
    found = saved(
        map_texts(docs, _anchor_lists, [T.StructField("anchors", ANCHORS)], "text", ["key"])
        .select("record.key", F.inline("anchors"))
        .withColumns({"first": F.min("key").over(same_gram), "last": F.max("key").over(same_gram)})
        .where("first < last")
        .withColumn("first_around", F.min("key").over(same_around)),
        "repeated-anchors",
    )
    whole = found.where("first_around < key").select(
        "key", F.greatest(F.col("at") - REACH, F.lit(0)).alias("start"), (F.col("at") + LENGTH).alias("stop")
    )

    # One document for each different surrounding is enough to compare the edges.
    edges = found.where("first_around = key").groupBy("key").agg(F.collect_list(F.struct("gram", "at")).alias("anchors"))

    def cut(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows = []
                for key, text, marks in zip(*(piece.column(c).to_pylist() for c in ("key", "text", "anchors"))):
                    data = text.encode("utf-8")
                    for mark in marks:
                        low = max(0, mark["at"] - REACH)
                        rows.append((mark["gram"], key, mark["at"], data[low : mark["at"] + LENGTH]))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["gram", "key", "at", "context"])

    contexts = (
        docs.join(edges, "key").select("key", "text", "anchors").mapInArrow(cut, "gram long, key long, at long, context binary")
    )
    partial = contexts.repartition("gram").sortWithinPartitions("gram").mapInArrow(_edge_spans, "key long, start long, stop long")
    return whole.unionByName(partial)


def _keep(text: str, spans: list[dict]) -> tuple[int, int, int, str]:
    """Bytes, removed bytes, removed runs and the digest of the remaining bytes."""
    data, kept, removed, runs, upto = text.encode("utf-8"), hashlib.sha256(), 0, 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        stop = min(stop, len(data))
        if start > upto or not runs:
            kept.update(data[upto:start])
            runs += 1
            upto = start
        removed += max(0, stop - upto)
        upto = max(upto, stop)
    kept.update(data[upto:])
    return len(data), removed, runs, kept.hexdigest()


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the remaining bytes."""
    ship_package(docs.sparkSession)
    lowest = F.lit(-(1 << 63)).cast("long")
    source = docs.select(F.coalesce(F.col(key), lowest).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = repeated_spans(source).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def keep(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows = [_keep(t, s) for t, s in zip(piece.column("text").to_pylist(), piece.column("spans").to_pylist())]
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([piece.column("key"), *columns], names=["key", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kept = source.join(spans, "key", "left").mapInArrow(
        keep, "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
    return kept.select(F.nullif("key", lowest).alias(key), "n_bytes", "n_removed", "n_spans", "kept_sha256")
