"""Declared schemas of the catalogue dump tables.

The dump is read with these schemas instead of inferring types, so a dirty
cell can never widen a column and every stage sees the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "releases": _schema(
        ("id", _L), ("title", _S), ("released", _S), ("country", _S), ("notes", _S),
        ("master_id", _L),
    ),
    "release_artist": _schema(
        ("release_id", _L), ("artist_id", _L), ("artist_name", _S), ("extra", _L),
        ("anv", _S), ("position", _L), ("join_string", _S), ("role", _S),
    ),
    "release_genre": _schema(("release_id", _L), ("genre", _S)),
    "release_style": _schema(("release_id", _L), ("style", _S)),
    "release_label": _schema(("release_id", _L), ("label_name", _S), ("catno", _S)),
    "release_format": _schema(
        ("release_id", _L), ("name", _S), ("qty", _L), ("text_string", _S),
        ("descriptions", _S),
    ),
    "release_track": _schema(
        ("release_id", _L), ("sequence", _L), ("position", _S), ("title", _S),
        ("duration", _S),
    ),
    "release_video": _schema(
        ("release_id", _L), ("duration", _L), ("title", _S), ("description", _S),
        ("uri", _S), ("embed", T.BooleanType()),
    ),
    "artist": _schema(
        ("id", _L), ("name", _S), ("realname", _S), ("profile", _S), ("data_quality", _S),
    ),
    "artist_url": _schema(("artist_id", _L), ("url", _S)),
    "bpm_and_sound_neutrality": _schema(
        ("style_genre", _S), ("estimated_bpm", _D), ("estimated_natural_sound_pct", _D),
    ),
}

# Child tables and the parent each one points at: (table, key, parent, parent key).
PARENT_KEYS: list[tuple[str, str, str, str]] = [
    ("release_artist", "release_id", "releases", "id"),
    ("release_genre", "release_id", "releases", "id"),
    ("release_style", "release_id", "releases", "id"),
    ("release_label", "release_id", "releases", "id"),
    ("release_format", "release_id", "releases", "id"),
    ("release_track", "release_id", "releases", "id"),
    ("release_video", "release_id", "releases", "id"),
    ("artist_url", "artist_id", "artist", "id"),
]
