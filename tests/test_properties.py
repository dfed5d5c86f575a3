"""Property tests: column expressions and quantiles against plain-Python statements of the rules."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from platterflow.functions.durations import duration_reject_reason, duration_seconds
from platterflow.operators.quantiles import nearest_rank_quantile

# White-space characters drawn in the generated durations (all Unicode White_Space).
SPACES = [" ", "\t", "\n", "\u00a0", "\u2007", "\u3000"]
ALPHABET = ["0", "1", "5", "9", ":", "-", "a", "\u06f3", "\uff15", "\u0663", *SPACES]


def expected(text):
    if text is None:
        return None, "null"
    clean = "".join(ch for ch in text if ch not in SPACES)
    if clean == "":
        return None, "empty"
    if not re.fullmatch(r"[0-9]+:[0-9]+", clean, flags=re.ASCII):
        return None, "malformed"
    minutes, seconds = clean.split(":")
    value = int(minutes) * 60 + int(seconds)
    if value >= 2**63 or int(minutes) >= 2**63 or int(seconds) >= 2**63:
        return None, "overflow"
    return value, None


durations = st.one_of(
    st.none(),
    st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join),
    st.tuples(st.integers(0, 10**21), st.integers(0, 10**3)).map(lambda t: f"{t[0]}:{t[1]:02d}"),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(durations, min_size=1, max_size=40))
def test_duration_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [tuple(r) for r in df.select(duration_seconds("d"), duration_reject_reason("d")).collect()]
    assert got == [expected(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 50), max_size=60), st.sampled_from([0.0, 0.5, 0.9, 0.99, 1.0]))
def test_nearest_rank_quantile(spark, values, q):
    df = spark.createDataFrame([(v,) for v in values], "c bigint")
    row = nearest_rank_quantile(df, "c", q).first()
    assert row.n == len(values)
    if values:
        assert row.q == sorted(values)[math.floor((len(values) - 1) * q + 0.5)]
    else:
        assert row.q is None
