"""Byte-pair encoding by a deterministic tokenization automaton.

The automaton reads tokens and accepts exactly the token sequences that the merge rules
produce.  Its arcs are not compiled in advance: the merges are stored by rank, and an arc
is worked out from them when it is first needed.  The gadget of a merge (a, b) -> ab adds an arc
for ab beside the path a, b and takes away the arc b after a, from that merge on.  A
token that a later merge has swallowed no longer stands at the boundary, so a gadget acts
on the tokens that end with ``a`` or start with ``b`` only while those parts still stand.
Whether token y may follow token x is therefore read off the lifetimes of x's last parts
and y's first parts; each answer is kept in the transition table.

A word has exactly one accepted path.  It is found from left to right, longest arc first,
with a step back where no arc leads on.  Decoding writes the labels of the arcs.

Texts are prepared as the vocabulary file says: Unicode NFC, lower case, and words, digits
and runs of punctuation each encoded on their own, without white space.  Strings of
special tokens in a text stand for these tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from platterflow.llm.text_batches import map_texts

WORD_END = "</w>"
KEPT_WORDS = 400_000

#: Words, single digits and runs of punctuation of lower-case Latin text, as the vocabulary file parts them.
LATIN_WORDS = re.compile(r"[^\W\d_\xb2\xb3\xb9\xbc-\xbe]+|'(?:s|t|re|ve|m|ll|d)|[\d\xb2\xb3\xb9\xbc-\xbe]|(?:[^\s\w]|[_\x1c-\x1f])+")
BEYOND_LATIN = re.compile(r"[^\x00-\u024F]")


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Known(dict):
    """Answers of a function, forgotten all at once when there are too many."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= KEPT_WORDS:
            self.clear()
        answer = self[key] = self.function(key)
        return answer


class TokenAutomaton:
    """Tokenization automaton of a vocabulary file with word-end tokens."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        ids = model["vocab"]
        self.labels = {i: label for label, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        self.labels |= {i: content for content, i in self.special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.preparation = Tokenizer.from_str(json.dumps(vocabulary))

        self.byte_of = byte_of = {c: b for b, c in byte_characters().items()}
        self.first: dict[int, int] = {}
        self.last: dict[int, int] = {}
        self.made_at: dict[int, int] = {}
        self.gadgets: dict[tuple[int, int], int] = {}
        self.table: dict[tuple[int, int], bool] = {}
        self.steps: dict[int, int] = {}
        self.inner: dict[int, int] = {}
        self.final: dict[int, int] = {}
        for symbol in byte_of:
            self._add_label(symbol, ids[symbol], byte_of)
            self._add_label(symbol + WORD_END, ids[symbol + WORD_END], byte_of)
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self._add_gadget(rank, ids[a], ids[b], ids[a + b])
            # Without its own two parts standing side by side when its turn comes, the token never arises.
            if not self._separated(ids[a], ids[b], rank):
                continue
            self._add_label(a + b, ids[a + b], byte_of)
        self.ids, self.texts = Known(self._ids), Known(self._text)

    def _add_label(self, label: str, token: int, byte_of: dict[str, int]) -> None:
        """Spell the label in the tree of bytes that finds all arcs from a place."""
        ends, node = label.endswith(WORD_END), 0
        for character in label[: -len(WORD_END)] if ends else label:
            node = self.steps.setdefault(node << 8 | byte_of[character], len(self.steps) + 1)
        (self.final if ends else self.inner)[node] = token

    def _add_gadget(self, rank: int, a: int, b: int, joined: int) -> None:
        self.gadgets[a, b] = rank
        self.first[joined], self.last[joined], self.made_at[joined] = a, b, rank

    def _separated(self, x: int, y: int, before: int) -> bool:
        """Whether no gadget up to rank ``before`` joins the end of ``x`` with the start of ``y``."""
        a, a_until = x, before
        while a is not None:
            b, b_until = y, before
            while b is not None:
                rank = self.gadgets.get((a, b), before)
                # Of equal pairs in a row the leftmost is joined first.
                if max(self.made_at.get(a, -1), self.made_at.get(b, -1)) < rank < a_until and (
                    rank < b_until or rank == b_until < before
                ):
                    return False
                b_until, b = self.made_at.get(b, -1), self.first.get(b)
            a_until, a = self.made_at.get(a, -1), self.last.get(a)
        return True

    def follows(self, x: int, y: int) -> bool:
        """Transition table: whether the automaton has an arc ``y`` after ``x``."""
        known = self.table.get((x, y))
        if known is None:
            if len(self.table) > 4 * KEPT_WORDS:
                self.table.clear()
            known = self.table[x, y] = self._separated(x, y, 1 << 60)
        return known

    def _arcs(self, word: bytes, start: int) -> list[tuple[int, int]]:
        """All arcs from ``start``, shortest first: their tokens and where they end."""
        steps, inner, arcs, node, end = self.steps, self.inner, [], 0, start
        for byte in word[start:]:
            node = steps.get(node << 8 | byte)
            if node is None:
                return arcs
            end += 1
            if node in inner:
                arcs.append((inner[node], end))
        if arcs and arcs[-1][1] == end:
            arcs.pop()
        if node in self.final:
            arcs.append((self.final[node], end))
        return arcs

    def encode_word(self, word: bytes) -> list[int]:
        """The labels on the accepted path of one word.

        Follows the longest arc that the transition table allows.  Each place can be reached
        by one path only, so a place without a way on is never tried again.
        """
        size, follows = len(word), self.follows
        path, places, open_arcs, dead = [-1], [0], [self._arcs(word, 0)], set()
        while places[-1] < size:
            arcs, last = open_arcs[-1], path[-1]
            while arcs:
                token, end = arcs.pop()
                if end not in dead and (last < 0 or follows(last, token)):
                    path.append(token)
                    places.append(end)
                    open_arcs.append(self._arcs(word, end) if end < size else [])
                    break
            else:
                dead.add(places.pop())
                path.pop()
                open_arcs.pop()
        return path[1:]

    def _words(self, text: str) -> list[str]:
        if BEYOND_LATIN.search(text) is None:
            return LATIN_WORDS.findall(unicodedata.normalize("NFC", text).lower())
        # What is a letter or has a lower case depends on the Unicode version for other scripts,
        # so these texts are split by the library that the vocabulary was made with.
        prepared = self.preparation.normalizer.normalize_str(text)
        pieces = self.preparation.pre_tokenizer.pre_tokenize_str(prepared)
        return [bytes(map(self.byte_of.__getitem__, piece)).decode("utf-8") for piece, _ in pieces]

    def encode(self, text: str) -> tuple[bytes, str]:
        """Token ids as little-endian 32-bit integers, and the decoded text."""
        if "<|" not in text:
            found = self._words(text)
        else:
            found = []
            for part in self.special_pattern.split(text):
                found += [part] if part in self.special else self._words(part)
        return b"".join(map(self.ids.__getitem__, found)), " ".join(map(self.texts.__getitem__, found))

    def _ids(self, word: str) -> bytes:
        path = [self.special[word]] if word in self.special else self.encode_word(word.encode("utf-8"))
        return np.array(path, "<u4").tobytes()

    def _text(self, word: str) -> str:
        return self.decode(np.frombuffer(self.ids[word], "<u4").tolist())

    def decode(self, ids: Iterable[int]) -> str:
        """Labels of the arcs, parted by spaces, as the vocabulary without a decoder has it."""
        return " ".join([self.labels[i] for i in ids])


_loaded: dict[int, TokenAutomaton] = {}


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file of a few megabytes, from any file system or this machine."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Encode and decode the whole text of every row.

    ``vocabulary`` is the text of the vocabulary file.  Adds to ``record``: ``n_tokens``,
    ``ids`` (packed little-endian 32-bit integers, as training loaders map them) and
    ``decoded``.  NULL and empty texts have no tokens.  Each Python worker compiles the
    automaton once and keeps the words it met last.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> list[pa.Array]:
        automaton = _automaton(shared.value)
        coded = [automaton.encode(t) for t in texts.to_pylist()]
        return [
            pa.array([len(ids) // 4 for ids, _ in coded], pa.int64()),
            pa.array([ids for ids, _ in coded], pa.binary()),
            pa.array([decoded for _, decoded in coded], pa.string()),
        ]

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return map_texts(docs, encode, fields, text, carry)


def _automaton(vocabulary: str) -> TokenAutomaton:
    key = hash(vocabulary)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = TokenAutomaton(json.loads(vocabulary))
    return _loaded[key]
