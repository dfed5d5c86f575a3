"""Quality filtering by weak supervision.

Several rules look at each text.  A rule votes *good*, votes *bad*, or abstains
where its measure says little.  No rule is trusted by itself: expectation
maximisation over all documents estimates how often each rule votes each way on
good and on several kinds of bad documents, and those rates turn a document's votes into the
probability that it is good.

The measures, votes and probabilities are built-in column expressions.  The
estimation only sees how many documents cast each combination of votes, at most
``3 ** len(RULES)`` counts whatever the size of the corpus.

A NULL text counts as empty.  Texts without words have every count at zero and fail
the base rules.  Repeated rows are judged alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterflow.llm.tables import saved, whole_record

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

BAD, ABSTAIN, GOOD = 0, 1, 2


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``measure`` is at least ``bad_from`` and good where it is at most ``good_to``."""

    name: str
    measure: str
    good_to: float
    bad_from: float


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.02, 0.1),
    Rule("exclamations", "n_exclamations / n_words", 0.05, 0.3),
    Rule("capitals", "n_capitals / word_chars", 0.12, 0.35),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.1, 0.5),
    Rule("repeated_words", "n_repeat_words / n_words", 0.1, 0.5),
    Rule("word_length", "abs(word_chars / n_words - 5.5)", 2.5, 5.5),
)


def measure(docs: DataFrame, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """Each row as ``record`` with the counts that the rules use.

    ``n_repeat_words`` counts the words inside three-word windows that occur twice or
    more in the text.  Windows are compared by 64-bit hashes; only texts in which a
    window does repeat are sorted to find where.
    """
    raw = docs.select(whole_record(docs, carry).alias("record"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    split = raw.select(
        "record",
        F.array_remove(F.split("body", WHITE_SPACE), "").alias("words"),
        F.regexp_replace("body", r"[^#*$%&|<>!]+", "").alias("marks"),
        F.length(F.regexp_replace("body", r"\P{Lu}+", "")).alias("n_capitals"),
        F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "").alias("lines"),
    )
    hashed = split.select(
        "record",
        "n_capitals",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.length(F.replace(F.col("marks"), F.lit("!"))).alias("n_symbols"),
        F.length("marks").alias("n_marks"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr(
            "CASE WHEN size(words) > 3 THEN transform(sequence(0, size(words) - 3), "
            "i -> xxhash64(words[i], words[i + 1], words[i + 2])) ELSE array() END"
        ).alias("windows"),
    )
    ordered = hashed.withColumn(
        "ordered",
        F.expr(
            "CASE WHEN size(array_distinct(windows)) < size(windows) "
            "THEN sort_array(transform(windows, (h, i) -> struct(h, i))) END"
        ),
    ).drop("windows")
    repeated = ordered.withColumn(
        "starts",
        F.expr(
            "sort_array(transform(filter(ordered, (x, k) -> x.h <=> get(ordered, k - 1).h "
            "OR x.h <=> get(ordered, k + 1).h), x -> x.i))"
        ),
    ).drop("ordered")
    covered = F.expr(
        "aggregate(starts, struct(0L AS total, 0 AS upto), (acc, s) -> struct("
        "acc.total + s + 3 - greatest(acc.upto, s) AS total, s + 3 AS upto), acc -> acc.total)"
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_capitals")
    return repeated.select(
        "record",
        *[F.col(c).cast("long").alias(c) for c in counts],
        (F.col("n_marks") - F.col("n_symbols")).cast("long").alias("n_exclamations"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def _vote(rule: Rule) -> Column:
    value = F.expr(rule.measure.replace("/ n_words", "/ nullif(n_words, 0)")
                   .replace("/ n_lines", "/ nullif(n_lines, 0)").replace("/ word_chars", "/ nullif(word_chars, 0)"))
    return F.when(value >= rule.bad_from, BAD).when(value <= rule.good_to, GOOD).otherwise(ABSTAIN)


@dataclass(frozen=True)
class VoteModel:
    """For each kind of bad document, how much likelier it is than a good one.

    ``priors`` has the log odds of the kinds, ``ratios`` per kind and rule the log-likelihood
    ratio of each vote.
    """

    priors: tuple[float, ...]
    ratios: tuple[tuple[tuple[float, float, float], ...], ...]

    def probability(self) -> Column:
        """The probability that a measured row is good."""
        odds = F.lit(0.0)
        for prior, kind in zip(self.priors, self.ratios):
            logit = F.lit(prior)
            for rule, ratio in zip(RULES, kind):
                logit = logit + F.element_at(F.array(*map(F.lit, ratio)), _vote(rule) + 1)
            odds = odds + F.exp(logit)
        return 1 / (1 + odds)


def fit(measured: DataFrame, max_steps: int = 200) -> VoteModel:
    """Estimate the vote rates of every rule from all measured documents.

    Bad documents differ: shouting has little in common with tables of symbols.  So there is
    a kind of bad document for every rule, beside the good ones.  The first guess is that a
    document without bad votes is good and any other of a kind that a bad vote names.
    """
    names = [rule.name for rule in RULES]
    votes = measured.select(*[_vote(rule).alias(rule.name) for rule in RULES])
    patterns = [(row[:-1], row[-1]) for row in votes.groupBy(*names).count().orderBy(*names).collect()]
    kinds = range(len(RULES) + 1)  # 0 is good, k is the kind of rule k - 1

    def first_guess(pattern: tuple[int, ...]) -> list[float]:
        named = [1.0 if vote == BAD else 0.0 for vote in pattern]
        doubt = 0.005 if any(named) else 0.995
        rest = [n / sum(named) for n in named] if any(named) else [1 / len(RULES)] * len(RULES)
        return [doubt, *((1 - doubt) * r for r in rest)]

    def usual_votes(kind: int, rule: int) -> list[float]:
        """Imagined votes: a few that keep every rate above zero, and many for good documents.

        One rule's bad votes alone fit a kind of their own as well as they fit an error of
        the rule; the many good votes decide for the kind.
        """
        return [0.02, 0.0, 10.0 * total + 5] if kind == 0 else [2.0, 0.0, 0.02] if kind == rule + 1 else [0.5, 0.0, 1.0]

    shares = [first_guess(pattern) for pattern, _ in patterns]
    total = sum(n for _, n in patterns)
    for _ in range(max_steps):
        sizes = [(sum(s[k] * n for s, (_, n) in zip(shares, patterns)) + (5 if k == 0 else 0.1)) / (total + 10) for k in kinds]
        rates = []
        for k in kinds:
            rates.append([])
            for rule in range(len(RULES)):
                cast = usual_votes(k, rule)
                for s, (pattern, n) in zip(shares, patterns):
                    cast[pattern[rule]] += s[k] * n
                # Abstaining says nothing about a document, whatever its kind.
                cast[ABSTAIN] = cast[BAD] + cast[GOOD]
                rates[k].append([c / cast[ABSTAIN] for c in cast])
        before, shares = shares, []
        for pattern, _ in patterns:
            likely = [sizes[k] * math.prod(rates[k][r][v] for r, v in enumerate(pattern)) for k in kinds]
            shares.append([x / sum(likely) for x in likely])
        if max((abs(a[0] - b[0]) for a, b in zip(before, shares)), default=0) < 1e-9:
            break
    return VoteModel(
        tuple(math.log(sizes[k] / sizes[0]) for k in kinds[1:]),
        tuple(
            tuple(tuple(math.log(x / y) for x, y in zip(rates[k][r], rates[0][r])) for r in range(len(RULES))) for k in kinds[1:]
        ),
    )


def judge(measured: DataFrame, model: VoteModel, keep_from: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability of being good) and ``kept``."""
    return (
        measured.withColumn("base_failed", base_failed())
        .withColumn("quality", model.probability())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from))
    )


def quality_report(docs: DataFrame, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """Measures and verdict of every row; the measures are saved and so computed once."""
    measured = saved(measure(docs, text, carry), "quality-measures")
    return judge(measured, fit(measured))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only."""
    measured = measure(docs, text)
    judged = judge(measured, fit(measured))
    # A filter would be pushed below the measures and repeat them for every use; a generator is not.
    return judged.select(F.inline(F.when(F.col("kept"), F.array("record"))))
