"""Parsing typed track durations (``m:ss``) into seconds.

A duration is valid when, after deleting every Unicode white-space character
anywhere in it, it is ASCII digits, a colon and ASCII digits, and
``minutes * 60 + seconds`` fits a 64-bit integer.  There is no range check on
the seconds, so ``3:99`` is 279.  Other digit scripts (Persian, Arabic-Indic,
full-width) are rejected because only ``[0-9]`` is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platterflow.functions.text import strip_all_whitespace

# Shape of a valid duration once white space is gone: ASCII minutes, colon, ASCII seconds.
DURATION_SHAPE = r"^[0-9]+:[0-9]+$"

# Reasons a duration is rejected.
REASON_NULL = "null"
REASON_EMPTY = "empty"
REASON_OVERFLOW = "overflow"
REASON_MALFORMED = "malformed"


def _parts(cleaned: Column) -> tuple[Column, Column]:
    parts = F.split(cleaned, ":")
    return F.get(parts, 0), F.get(parts, 1)


def duration_seconds(c: Column | str) -> Column:
    """Seconds of a typed duration, NULL when it is not a valid ``m:ss``."""
    cleaned = strip_all_whitespace(c)
    minutes, seconds = _parts(cleaned)
    value = F.try_add(
        F.try_multiply(minutes.try_cast("bigint"), F.lit(60).cast("bigint")),
        seconds.try_cast("bigint"),
    )
    return F.when(cleaned.rlike(DURATION_SHAPE), value)


def duration_reject_reason(c: Column | str) -> Column:
    """Why a duration is invalid (null, empty, overflow, malformed); NULL when valid."""
    col = F.col(c) if isinstance(c, str) else c
    cleaned = strip_all_whitespace(col)
    return (
        F.when(col.isNull(), F.lit(REASON_NULL))
        .when(cleaned == "", F.lit(REASON_EMPTY))
        .when(~cleaned.rlike(DURATION_SHAPE), F.lit(REASON_MALFORMED))
        .when(duration_seconds(col).isNull(), F.lit(REASON_OVERFLOW))
    )


def total_seconds(seconds: str) -> Column:
    """Sum of track seconds as a double; the sum of very long tracks may exceed 64 bits on the way."""
    return F.sum(F.col(seconds).cast("decimal(20, 0)")).cast("double")
