"""Words of many texts at once as 64-bit hashes, in NumPy.

A word's hash is a polynomial over its bytes modulo 2**64, read off running sums, and
then mixed; no Python object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from platterflow.llm.text_batches import string_bytes

BASE = 0x9E3779B97F4A7C15  # odd, and so invertible modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)

_letters = np.zeros(256, bool)
_letters[ord("0") : ord("9") + 1] = _letters[ord("a") : ord("z") + 1] = _letters[ord("A") : ord("Z") + 1] = True
_letters[128:] = True
LETTERS_AND_DIGITS = _letters

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the whole result."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    """Hashes of all words; text ``i`` has those from ``edges[i]`` to ``edges[i + 1]``."""

    hashes: np.ndarray
    edges: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.edges)

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.edges[1:], self.counts) - np.arange(len(self.hashes))

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the ``k`` words from each place, and the places where the text has that many."""
        n = max(0, len(self.hashes) - k + 1)
        total = np.zeros(n, np.uint64)
        for i in range(k):
            total = total * np.uint64(BASE) + self.hashes[i : i + n]
        return mix(total), np.flatnonzero(self.room()[:n] >= k)


def hash_words(texts: pa.Array) -> Words:
    """Words (runs of letters, digits and characters outside ASCII) with A-Z in lower case."""
    data, edges = string_bytes(texts)
    inside = np.concatenate([[False], LETTERS_AND_DIGITS[data], [False]])
    cut = np.zeros(len(data) + 1, bool)  # a text's end also ends its word
    cut[edges] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, edges))
