"""Groups of words that differ by one letter, each led by its most frequent spelling.

Words are points in the space of their letter counts.  For each pair of lengths, a k-d tree
over these points finds the boxes that one edit can reach; letter order is then compared.
The upper part of each tree, learned from a bounded sample of the words, deals all words to
tasks, and each task grows the lower part over its own words.  The sample only places the
boxes: every word is indexed, and no near pair is missed.

Odd rows: a NULL text has no words.  Repeated rows count as often as they occur.  Texts and
words may have any length.  Other columns are not read.  An empty table, or one without a
word that is frequent enough, gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterflow.llm.letter_tree import LETTERS, LetterTree, letter_counts
from platterflow.llm.tables import quoted, saved
from platterflow.llm.text_batches import pieces
from platterflow.session import ship_package

WORD = re.compile("[a-zÀ-ÿ]+")
SAMPLED_WORDS = 50_000
WORDS_A_TASK = 8_000
WORDS_A_BOX = 24
LEAD = 5


def group_spellings(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that is long and frequent enough.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of them, if it
    is at least LEAD times as frequent as the word; ``root`` is the end of the chain of forms.
    """
    words = saved(count_words(docs, text, min_length).where(F.col("n") >= min_count), "words")
    lead = F.min(F.when(F.col("near_n") >= LEAD * F.col("n"), F.struct(-F.col("near_n"), F.col("near"))))
    forms = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), lead.alias("lead"))
    linked = saved(
        words.join(forms, "word", "left").select(
            "word", F.col("lead.near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            (-F.col("lead.col1")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(linked.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def count_words(docs: DataFrame, text: str = "text", min_length: int = 1) -> DataFrame:
    """``word, n`` over all texts.  Only A to Z are put in lower case."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "body"):
                together = "\n".join(piece.column("body").to_pylist()).encode().lower().decode()
                times = Counter(WORD.findall(together))
                found = [word for word in times if len(word) >= min_length]
                yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array([times[w] for w in found], pa.int64())})

    body = docs.select(F.coalesce(F.col(quoted(text)), F.lit("")).alias("body"))
    return body.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for all pairs of words one edit apart, in both directions."""
    trees = _shared_trees(words)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = LetterTree(np.zeros((0, LETTERS), np.int8), 1)
        for batch in batches:
            lengths = batch.word.str.len()
            for length, own in batch.groupby(lengths):
                counts = letter_counts(list(own.word))
                for target, added, removed, asks in ((length, 0, 0, False), (length, 1, 1, True), (length + 1, 1, 0, True)):
                    for box, rows in trees.get(target, whole).boxes_within(counts, added, removed):
                        yield own.iloc[rows].assign(length=target, box=box, asks=asks)

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        held, asking = cell[~cell.asks], cell[cell.asks]
        i, j = _one_edit_pairs(list(asking.word), list(held.word))
        ours, theirs = asking.iloc[i], held.iloc[j]
        found = pd.DataFrame({"word": ours.word.values, "n": ours.n.values, "near": theirs.word.values, "near_n": theirs.n.values})
        longer = found[found.word.str.len() < found.near.str.len()] if len(found) else found
        back = longer.rename(columns={"word": "near", "n": "near_n", "near": "word", "near_n": "n"})
        return pd.concat([found, back[list(found.columns)]])

    dealt = words.mapInPandas(deal, "word string, n long, length long, box long, asks boolean")
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = dealt.repartition(tasks, "length", "box")  # so that few bytes with much work are not put in one task
    return spread.groupBy("length", "box").applyInPandas(search, "word string, n long, near string, near_n long")


def last_forms(links: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until no root has a root of its own; every round doubles the steps.

    A form is LEAD times as frequent as its word, so chains are short and have no circles.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = saved(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        links = followed.drop("next")
        if followed.where("next IS NOT NULL").isEmpty():
            return links


def _shared_trees(words: DataFrame) -> dict[int, LetterTree]:
    """For each word length, the boxes that deal words to tasks, learned from SAMPLED_WORDS words at most."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = letter_counts(list(batch.word))
            yield pd.DataFrame({"length": batch.word.str.len(), "counts": [row.tobytes() for row in counts]})

    sample = words.orderBy(F.xxhash64("word"), "word").limit(SAMPLED_WORDS).select("word")
    rows = sample.mapInPandas(measure, "length long, counts binary").toPandas()
    box_size = max(8, WORDS_A_TASK * len(rows) // max(1, words.count()))
    trees = {}
    for length, own in rows.groupby("length"):
        trees[length] = LetterTree(np.frombuffer(b"".join(own.counts), np.int8).reshape(-1, LETTERS), box_size)
        trees[length].members.clear()
    return trees


def _one_edit_pairs(asking: list[str], held: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of words of ``asking`` and ``held`` that are one edit apart.

    All of ``held`` have one length; those of ``asking`` have the same or are one letter shorter.
    """
    pairs = [np.zeros((2, 0), np.int64)]
    tree = LetterTree(letter_counts(held), WORDS_A_BOX)
    for length, removed in {len(held[0]) - 1: 0, len(held[0]): 1}.items() if held else ():
        part = np.array([i for i, word in enumerate(asking) if len(word) == length], np.int64)
        own, others = _letters([asking[i] for i in part], length), _letters(held, len(held[0]))
        for box, rows in tree.boxes_within(letter_counts([asking[i] for i in part]), 1, removed):
            members = tree.members[box]
            for start in range(0, len(rows), 4096):
                some = rows[start : start + 4096]
                i, j = np.nonzero(_one_edit(own[some][:, None], others[members][None]))
                pairs.append(np.stack([part[some[i]], members[j]]))
    i, j = np.concatenate(pairs, axis=1)
    return i, j


def _letters(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def _one_edit(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether words as arrays of letters differ by one replaced letter, or one more in ``others``."""
    length = words.shape[-1]
    if length == others.shape[-1]:
        return (words != others).sum(-1) == 1
    before = np.logical_and.accumulate(words == others[..., :length], axis=-1).sum(-1)
    after = np.logical_and.accumulate((words == others[..., 1:])[..., ::-1], axis=-1).sum(-1)
    return before + after >= length
