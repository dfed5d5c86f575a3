"""Running NumPy and plain Python code over the texts of a table in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platterflow.llm.tables import whole_record
from platterflow.session import ship_package

PIECE_BYTES = 4 << 20
PIECE_ROWS = 2000


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array], Sequence[pa.Array]],
    fields: Sequence[T.StructField],
    text: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``function`` to the texts, a few megabytes at a time.

    ``function`` takes a string array without NULLs (a NULL text counts as empty) and
    returns one array per field.  The result has the input row as ``record``, with only
    the columns ``carry`` if given, and the fields.
    """
    ship_package(docs.sparkSession)
    source = docs.select(whole_record(docs, carry).alias("record"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    schema = T.StructType([source.schema["record"], *fields])
    names = schema.names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "body"):
                columns = function(piece.column("body"))
                yield pa.RecordBatch.from_arrays([piece.column("record"), *columns], names=names)

    return source.mapInArrow(apply, schema)


def pieces(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about PIECE_BYTES in ``column``; one long text is one slice."""
    ends = np.cumsum([0, *byte_lengths(batch.column(column))])
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + PIECE_BYTES, side="right")) - 1
        stop = min(max(stop, start + 1), start + PIECE_ROWS, batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def byte_lengths(strings: pa.Array) -> np.ndarray:
    _, edges = string_bytes(strings)
    return np.diff(edges)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings in a row and the offsets that part them."""
    wide = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(strings.type)
    _, offsets, data = strings.buffers()
    kind = np.int64 if wide else np.int32
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    edges = np.frombuffer(offsets, kind)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data is not None else np.zeros(0, np.uint8)
    return values, edges - edges[0]


def lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """A list array whose rows take ``counts`` values each, in order."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)
