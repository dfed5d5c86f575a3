"""Benchmark decontamination by winnowing.

Every run of ``WINDOW`` words of a text contributes one fingerprint: the smallest hash of
its ``GRAM``-word grams, the rightmost of equal ones.  The choice depends on the run
alone, so two texts that share ``WINDOW`` words in a row share a fingerprint at the same
place of that run.  Fingerprints of documents and benchmark items are joined, and each
match is extended word by word in both directions; it counts if at least ``WINDOW`` words
agree.  Benchmark items with fewer words must occur as a whole; they are looked up under
the hash of all their words.

Documents ship only fingerprints that pass a bitmap of the benchmark's hashes.  The bitmap
has a fixed size: with a very large benchmark more fingerprints pass, and the join still
decides.  A NULL text has no words.  Repeated rows and repeated items are each judged by
themselves; an empty benchmark hits nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platterflow.llm.tables import saved
from platterflow.llm.text_batches import lists, map_texts
from platterflow.llm.word_hashes import Words, hash_words

WINDOW, GRAM = 10, 5
GRAMS_IN_WINDOW = WINDOW - GRAM + 1
BITMAP_BITS = 1 << 24
BITS_IN_BUCKET = 1 << 15  # of bitmap_construct_agg

MARK = T.StructType(
    [
        T.StructField("print", T.LongType()),
        T.StructField("at", T.LongType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("around", T.ArrayType(T.LongType())),
    ]
)
FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("marks", T.ArrayType(MARK))]


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places of the chosen grams and their hashes."""
    grams, _ = words.grams(GRAM)
    n = len(words.hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = None
    for i in range(GRAMS_IN_WINDOW):
        # The low bits prefer the rightmost of equal grams and tell which one was chosen.
        coded = (grams[i : i + n] & ~np.uint64(7)) | np.uint64(GRAMS_IN_WINDOW - 1 - i)
        least = coded if least is None else np.minimum(least, coded)
    starts = np.flatnonzero(words.room()[:n] >= WINDOW)
    places = np.unique(starts + (GRAMS_IN_WINDOW - 1 - (least[starts] & np.uint64(7)).astype(np.int64)))
    return places, grams[places]


def _marks(words: Words, lengths: list[int], wanted: np.ndarray | None, outside: int, whole: bool) -> list[pa.Array]:
    """Fingerprints of each text with the words around them.

    ``lengths`` are the sizes of short benchmark items: runs of so many words are marked
    as well, or with ``whole`` only those that are a whole text.
    """
    places, prints = winnow(words)
    found = [(places, prints, np.zeros(len(places), np.int32))]
    for length in lengths:
        hashes, starts = words.grams(length)
        if whole:
            starts = words.edges[:-1][words.counts == length]
        found.append((starts, hashes[starts] + np.uint64(length), np.full(len(starts), length, np.int32)))
    places, prints, sizes = (np.concatenate(x) for x in zip(*found))
    if wanted is not None:
        bit = (prints % np.uint64(BITMAP_BITS)).astype(np.int64)
        keep = (wanted[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
        places, prints, sizes = places[keep], prints[keep], sizes[keep]
    text = np.searchsorted(words.edges, places, side="right") - 1
    order = np.argsort(text, kind="stable")
    places, prints, sizes, text = places[order], prints[order], sizes[order], text[order]
    near = places[:, None] + np.arange(GRAM - WINDOW, WINDOW)
    inside = (near >= words.edges[text][:, None]) & (near < words.edges[text + 1][:, None])
    padded = np.append(words.hashes, np.uint64(0))
    around = np.where(inside, padded[np.clip(near, 0, len(words.hashes))], np.uint64(outside))
    marks = pa.StructArray.from_arrays(
        [
            pa.array(prints.view(np.int64)),
            pa.array(places - words.edges[text]),
            pa.array(sizes),
            lists(np.full(len(places), near.shape[1]), pa.array(around.ravel().view(np.int64))),
        ],
        fields=[pa.field(f.name, t) for f, t in zip(MARK, (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())))],
    )
    counts = np.bincount(text, minlength=len(words.edges) - 1)
    return [pa.array(words.counts.astype(np.int64)), lists(counts, marks)]


def _bitmap(prints: DataFrame) -> np.ndarray:
    """The benchmark's hashes as a bitmap: at most BITMAP_BITS / BITS_IN_BUCKET rows come back."""
    bit = F.col("print").bitwiseAND(BITMAP_BITS - 1)
    rows = (
        prints.select(bit.alias("bit"))
        .groupBy((F.col("bit") / BITS_IN_BUCKET).cast("int").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.col("bit") % BITS_IN_BUCKET).alias("bits"))
        .collect()
    )
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in rows:
        start = row["bucket"] * BITS_IN_BUCKET // 8
        bitmap[start : start + len(row["bits"])] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return bitmap


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", item_id: str = "item_id",
    carry: list[str] | None = None,
) -> DataFrame:
    """Words of each document that lie in a window of some benchmark item.

    Adds to ``record``: ``n_words``, ``n_hit`` (words hit) and ``items`` (ids of the items
    with such windows, as strings in order).
    """
    sizes = map_texts(benchmark, lambda t: [pa.array(hash_words(t).counts.astype(np.int64))], [FIELDS[0]], item_text, [])
    short = sizes.where(f"n_words BETWEEN 1 AND {WINDOW - 1}").distinct().orderBy("n_words")
    lengths = [row["n_words"] for row in short.select("n_words").collect()]

    items = saved(
        map_texts(benchmark, lambda t: _marks(hash_words(t), lengths, None, 1, True), FIELDS, item_text, [item_id])
        .select(F.col("record")[item_id].cast("string").alias("item"), F.explode("marks").alias("mark"))
        .select("item", "mark.print", "mark.length", F.col("mark.at").alias("item_at"), F.col("mark.around").alias("item_around")),
        "benchmark-fingerprints",
    )
    wanted = docs.sparkSession.sparkContext.broadcast(_bitmap(items))
    marked = saved(
        map_texts(docs, lambda t: _marks(hash_words(t), lengths, wanted.value, 0, False), FIELDS, text, carry)
        .withColumn("row", F.monotonically_increasing_id()),
        "document-fingerprints",
    )

    matches = (
        marked.select("row", F.explode("marks").alias("mark"))
        .select("row", "mark.*")
        .join(items.drop("item_at").distinct(), ["print", "length"])
        .withColumn("same", F.zip_with("around", "item_around", lambda a, b: a == b))
    )
    lead = WINDOW - GRAM
    before = F.expr(f"coalesce(nullif(array_position(reverse(slice(same, 1, {lead})), false), 0) - 1, {lead})")
    after = F.expr(f"coalesce(nullif(array_position(slice(same, {WINDOW + 1}, {lead}), false), 0) - 1, {lead})")
    spans = (
        matches.withColumns({"before": before, "after": after})
        .where(f"length > 0 OR before + after >= {lead}")
        .select(
            "row",
            "item",
            F.expr("CASE WHEN length > 0 THEN at ELSE at - before END").alias("start"),
            F.expr(f"CASE WHEN length > 0 THEN at + length ELSE at + {GRAM} + after END").alias("stop"),
        )
    )
    covered = F.expr(
        "aggregate(sort_array(spans), struct(0L AS total, 0L AS upto), (acc, s) -> struct("
        "acc.total + greatest(0L, s.stop - greatest(acc.upto, s.start)) AS total, greatest(acc.upto, s.stop) AS upto), "
        "acc -> acc.total)"
    )
    hits = (
        spans.groupBy("row")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
        .select("row", covered.alias("n_hit"), "items")
    )
    return marked.join(hits, "row", "left").select(
        "record",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.expr("array()::array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with their own columns only."""
    return find_contamination(docs, benchmark, text).where("n_hit = 0").select("record.*")
