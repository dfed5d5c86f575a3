"""A k-d tree over how often each letter occurs in a word.

One inserted, deleted or replaced letter moves a word by at most one up in one letter count
and one down in another, so all words one edit away lie in boxes that close to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

LETTERS = 26 + 64
_MOST = 120


def letter_counts(words: Sequence[str]) -> np.ndarray:
    """One row per word with the counts of a to z and of 64 classes of all other letters.

    Counts end at 120.  That and the classes can only bring words closer, never part near ones.
    """
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    rows = np.repeat(np.arange(len(words)), [len(word) for word in words])
    latin = (points >= ord("a")) & (points <= ord("z"))
    places = rows * LETTERS + np.where(latin, points - ord("a"), 26 + points % 64)
    counts = np.bincount(places, minlength=len(words) * LETTERS)
    return np.minimum(counts, _MOST).astype(np.int8).reshape(len(words), LETTERS)


class LetterTree:
    """Boxes with at most ``box_size`` of the given words each, unless their letters are the same."""

    def __init__(self, counts: np.ndarray, box_size: int) -> None:
        self.splits: dict[int, tuple[int, int]] = {}
        self.members: dict[int, np.ndarray] = {}
        waiting = [(1, np.arange(len(counts)))]
        while waiting:
            node, rows = waiting.pop()
            own = counts[rows]
            split = _widest_split(own) if len(rows) > box_size else None
            if split is None:
                self.members[node] = rows
                continue
            letter, most = self.splits[node] = split
            low = own[:, letter] <= most
            waiting += [(2 * node, rows[low]), (2 * node + 1, rows[~low])]

    def boxes_within(self, counts: np.ndarray, added: int, removed: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each box with the rows of ``counts`` that reach it by so many added and removed letters."""
        columns = np.ascontiguousarray(counts.T)
        every = np.arange(len(counts))
        waiting = [(1, every, np.full(len(every), added), np.full(len(every), removed), {})]
        while waiting:
            node, rows, added_left, removed_left, sides = waiting.pop()
            if not len(rows):
                continue
            if node not in self.splits:
                yield node, rows
                continue
            letter, most = self.splits[node]
            own = columns[letter][rows]
            least_before, most_before = sides.get(letter, (0, _MOST))
            fewer = removed_left - np.maximum(own - most, 0) + np.maximum(own - most_before, 0)
            more = added_left - np.maximum(most + 1 - own, 0) + np.maximum(least_before - own, 0)
            low, high = fewer >= 0, more >= 0
            waiting.append((2 * node, rows[low], added_left[low], fewer[low], sides | {letter: (least_before, most)}))
            waiting.append((2 * node + 1, rows[high], more[high], removed_left[high], sides | {letter: (most + 1, most_before)}))


def _widest_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter whose count varies most, and the count up to which words go to the first half."""
    letter = int(np.argmax(counts.var(axis=0)))
    least, most = int(counts[:, letter].min()), int(counts[:, letter].max())
    return (letter, min(int(np.median(counts[:, letter])), most - 1)) if least < most else None
