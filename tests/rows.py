"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

DUMP_TABLES = [
    "releases", "release_artist", "release_genre", "release_style", "release_label",
    "release_format", "release_track", "release_video", "artist", "artist_url",
    "bpm_and_sound_neutrality",
]


def canon(v, digits: int = 6):
    """A hashable, order-free form of a value: lists become sorted tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple((k, canon(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, canon(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        items = [canon(x, digits) for x in v]
        return tuple(sorted(items, key=lambda x: (x is None, repr(x))))
    if hasattr(v, "item"):
        return canon(v.item(), digits)
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(canon(v, digits) for v in row) for row in df.collect())


def duckdb_rows(sql: str, root: str, digits: int = 6) -> Counter:
    con = duckdb.connect()
    for t in DUMP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(canon(v, digits) for v in row) for row in rows)


def assert_same_rows(df, sql: str, root: str, digits: int = 6) -> None:
    got, want = spark_rows(df, digits), duckdb_rows(sql, root, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
