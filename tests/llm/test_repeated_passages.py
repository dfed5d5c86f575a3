"""Repeated strings around a common gram, against a search of every string."""

import numpy as np
import pytest

from platterflow.llm import repeated_passages
from platterflow.llm.repeated_passages import LENGTH, REACH, context_spans


def repeated_bytes(grams, keys, at, contexts):
    found = set()
    for i, text in enumerate(contexts):
        for j, other in enumerate(contexts):
            if grams[i] == grams[j] and keys[j] < keys[i]:
                for start in range(len(text) - LENGTH + 1):
                    if text[start : start + LENGTH] in other:
                        first = max(0, at[i] - REACH) + start
                        found |= {(keys[i], place) for place in range(first, first + LENGTH)}
    return found


@pytest.mark.parametrize("few", [2, 12])
def test_context_spans_match_a_search_of_every_string(monkeypatch, few):
    monkeypatch.setattr(repeated_passages, "FEW", few)
    rng = np.random.default_rng(few)
    grams, keys, at, contexts = [], [], [], []
    for gram in range(60):
        text = rng.integers(97, 123, REACH + LENGTH).astype(np.uint8)
        for _ in range(rng.integers(2, 7)):
            changed = text.copy()
            changed[rng.choice([*range(REACH), *range(LENGTH, REACH + LENGTH)], rng.integers(0, 3))] = 65
            at.append(int(rng.choice([0, 5, 20, REACH, 100])))
            contexts.append(changed[max(0, REACH - at[-1]) : rng.choice([60, 70, 84])].tobytes())
            grams.append(gram)
            keys.append(int(rng.integers(0, 5)) + 10 * gram)
    data = np.frombuffer(b"".join(contexts), np.uint8)
    sizes = np.array([len(c) for c in contexts])
    spans = context_spans(np.array(grams), np.array(keys), np.array(at), data, sizes)
    got = {(int(key), place) for key, start, stop in zip(*spans) for place in range(start, stop)}
    assert got == repeated_bytes(grams, keys, at, contexts)
