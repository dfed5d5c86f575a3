"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers each follow one thing through a clause: an insult, a threat, a target,
a negation, reported speech.  Their composition reads a clause word by word and ends in one
state that says which of them occurred.  Each such pattern has a weight, the probability
that a text with such a clause is toxic, and a text scores as its worst clause.  So an
insult counts by its clause and not as a word on its own.

The beginnings of insulting words (which also cover inflected forms) and the weights of the
patterns are learned from labelled texts.  NULL and empty texts have no clauses and score
like any text without a matching clause.  Without labels the built-in insults apply.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platterflow.llm.text_batches import map_texts

TRAINING_ROWS = 20_000
STEM_LENGTHS = (4, 12)

#: Word classes of the grammar in English, German, French and Spanish.
INSULTS = ("idiot", "imbecil", "moron", "scum", "stupid", "worthless")
THREATS = ("kill", "hurt", "destroy", "töte", "umbring", "tuer", "frapper", "matar", "golpear")
TARGETS = ("you", "your", "they", "du", "ihr", "dich", "tu", "vous", "toi", "tú", "usted", "ustedes")
NEGATIONS = ("not", "never", "no", "nicht", "kein", "keine", "pas", "jamais", "nunca")
REPORTS = ("said", "says", "called", "wrote", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;\n]")


@dataclass(frozen=True)
class Transducer:
    """Two states: it moves from the first to the second on its symbol and then stays."""

    symbol: str

    def next(self, state: bool, symbol: str | None) -> bool:
        return state or symbol == self.symbol


PARTS = tuple(map(Transducer, ("insult", "threat", "target", "negation", "report")))


def compose(parts: tuple[Transducer, ...]) -> dict[tuple[int, str], int]:
    """Transition table of the parts running side by side; bit ``i`` of a state is part ``i``'s state."""
    return {
        (state, symbol): sum(part.next(bool(state >> i & 1), symbol) << i for i, part in enumerate(parts))
        for state in range(1 << len(parts))
        for symbol in (part.symbol for part in parts)
    }


TABLE = compose(PARTS)
INSULT, THREAT, TARGET = 1, 2, 4


@dataclass(frozen=True)
class Grammar:
    stems: tuple[str, ...]
    weights: dict[int, float]
    background: float = 0.01

    def __post_init__(self):
        words = dict.fromkeys(TARGETS, "target") | dict.fromkeys(NEGATIONS, "negation") | dict.fromkeys(REPORTS, "report")
        trigger = "|".join(map(re.escape, (*self.stems, *THREATS)))
        object.__setattr__(self, "words", words)
        object.__setattr__(self, "trigger", re.compile(rf"\b(?:{trigger})"))

    def _symbol(self, word: str) -> str | None:
        if word in self.words:
            return self.words[word]
        return "insult" if word.startswith(self.stems) else "threat" if word.startswith(THREATS) else None

    def patterns(self, text: str) -> set[int]:
        """Final states of all clauses with an insult, or with a threat to someone."""
        text, found, upto = text.lower(), set(), 0
        for match in self.trigger.finditer(text):
            if match.start() < upto:
                continue
            ends = [text.rfind(mark, upto, match.start()) for mark in ".!?;\n"]
            stop = CLAUSE_END.search(text, match.end())
            start, upto = max(upto, *(e + 1 for e in ends)), stop.start() if stop else len(text)
            state = 0
            for word in WORD.findall(text, start, upto):
                state = TABLE.get((state, self._symbol(word)), state)
            if state & INSULT or state & THREAT and state & TARGET:
                found.add(state)
        return found

    def score(self, text: str) -> float:
        return max((self.weights.get(p, 0.5) for p in self.patterns(text)), default=self.background)


def word_beginnings(text: str) -> set[str]:
    shortest, longest = STEM_LENGTHS
    return {w[:n] for w in set(WORD.findall(text.lower())) for n in range(shortest, min(len(w), longest) + 1)}


def choose_stems(counts: Iterable[tuple[str, int, int]], toxic: int, clean: int) -> tuple[str, ...]:
    """Beginnings that mark toxic texts: (beginning, toxic texts, clean texts) each, one per family of words.

    Takes the shortest that hardly occur in clean texts, then lengthens each while it
    loses hardly any toxic texts.
    """
    good = {b: t for b, t, c in counts if t / toxic >= 0.02 and (c + 1) / (clean + 1) * 40 < t / toxic and c * 12 <= t}
    chosen: list[str] = []
    for stem in sorted(good, key=lambda b: (len(b), b)):
        if any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            continue
        while longer := [b for b in good if len(b) == len(stem) + 1 and b.startswith(stem) and good[b] >= 0.95 * good[stem]]:
            stem = longer[0]
        chosen.append(stem)
    return tuple(chosen)


def learn(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> Grammar:
    """Learn word beginnings and pattern weights from all rows of ``labelled``."""
    is_toxic = F.col("record")[toxic] == 1
    beginnings = map_texts(
        labelled, lambda texts: [pa.array([list(word_beginnings(t)) for t in texts.to_pylist()], pa.list_(pa.string()))],
        [T.StructField("beginnings", T.ArrayType(T.StringType()))], text, [toxic],
    )
    sizes = labelled.agg(F.count_if(F.col(toxic) == 1), F.count_if(F.col(toxic) == 0)).first()
    n_toxic, n_clean = sizes[0], sizes[1]
    if not n_toxic or not n_clean:
        return Grammar(INSULTS, {state: 0.9 for state in range(1 << len(PARTS))})
    least = max(4, n_toxic // 100)
    counts = (
        beginnings.select(is_toxic.alias("toxic"), F.explode("beginnings").alias("beginning"))
        .groupBy("beginning")
        .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
        .where((F.col("toxic") >= least) & (F.col("clean") * 30 <= n_clean))
    )
    stems = choose_stems([tuple(row) for row in counts.collect()], n_toxic, n_clean)
    grammar = Grammar(stems or INSULTS, {})

    matched = map_texts(
        labelled, lambda texts: [pa.array([sorted(grammar.patterns(t)) for t in texts.to_pylist()], pa.list_(pa.int32()))],
        [T.StructField("patterns", T.ArrayType(T.IntegerType()))], text, [toxic],
    )
    rates = (
        matched.select(is_toxic.alias("toxic"), F.explode_outer("patterns").alias("pattern"))
        .groupBy("pattern")
        .agg(F.count_if("toxic"), F.count(F.lit(1)))
        .collect()
    )
    seen = {row[0]: (row[1], row[2]) for row in rates}
    hits, total = seen.pop(None, (0, 0))
    insults = [seen[p] for p in seen if p & INSULT]
    usual = (sum(t for t, _ in insults) + 1) / (sum(n for _, n in insults) + 2)
    # Rare patterns lean on the rate of all clauses with an insult; a bare threat on an even chance.
    weights = {
        state: (seen.get(state, (0, 0))[0] + 4 * (usual if state & INSULT else 0.5)) / (seen.get(state, (0, 0))[1] + 4)
        for state in range(1 << len(PARTS))
    }
    return Grammar(grammar.stems, weights, (hits + 0.5) / (total + 1))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
    carry: list[str] | None = None,
) -> DataFrame:
    """Adds ``score`` (0 to 1) to ``record``.

    The grammar is learned from at most TRAINING_ROWS rows of ``labels`` (``key``, ``toxic``),
    chosen by a hash of the key.
    """
    usable = labels.where(F.col(toxic).isin(0, 1) & F.col(key).isNotNull()).select(key, toxic)
    chosen = usable.orderBy(F.xxhash64(key), key, toxic).limit(TRAINING_ROWS)
    texts = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(chosen), key)
    grammar = learn(texts, "text", toxic)
    return map_texts(
        docs, lambda texts: [pa.array([grammar.score(t) for t in texts.to_pylist()], pa.float64())],
        [T.StructField("score", T.DoubleType())], text, carry,
    )
