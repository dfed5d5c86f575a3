"""Conversations with lost, repeated, cut-off or mislabelled turns, put right by the cheapest edits.

A whole conversation is an optional system turn and then user and assistant turns by turns.
Spark finds the faults and numbers the turns; only these marks, a few bytes a turn, go through
the search, in parts of PART_TURNS turns.  Texts are joined to the edits by conversation and
place, so a conversation with very many turns is spread over all tasks for that.

Odd rows: a NULL role or text counts as one space, and turns with a NULL number come first.
Turns of one number are ordered by role and text.  Rows without a conversation id form one
conversation.  Texts may have any length.  An empty table gives an empty result.  Other
columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from platterflow.llm.tables import saved
from platterflow.llm.turn_repair import NAMES, repair
from platterflow.session import ship_package

BLANKS = " \t\n\v\f\r"
PART_TURNS = 1000
ROWS_A_BATCH = 5000


def mark_faults(messages: DataFrame) -> DataFrame:
    """``conv, place, turn, role, text, fault, illegal`` for ``conv_id, turn, role, text``.

    ``conv`` is a struct of the conversation's id, ``place`` numbers its turns from 0.  ``fault``
    is ``blank``, ``duplicate`` (of an earlier turn), ``truncated`` (no full stop, exclamation or
    question mark at the end) or NULL.  ``illegal`` tells whether the role may not follow the
    one before.
    """
    whole = messages.select(
        F.struct("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(Window.partitionBy("conv").orderBy(*order)), initial)
    placed = whole.select(
        "*",
        (F.row_number().over(Window.partitionBy("conv").orderBy(*order)) - 1).cast("long").alias("place"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    )
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("place"))
    fault = F.when(last == "", "blank").when(copy > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return placed.select("conv", "place", "turn", "role", "text", fault.alias("fault"), "illegal")


def repair_conversations(marked: DataFrame) -> DataFrame:
    """The edits of all conversations with their results: ``conv, slot, edit, cost, role, text``.

    ``edit`` is K (kept), R (role rewritten), D (deleted; no role and text) or I (inserted with
    an empty text), and ``slot`` its place among the edits.  ``cost`` is that of the whole
    conversation.
    """
    ship_package(marked.sparkSession)
    marks = marked.select("conv", "place", F.substring("role", 1, 1).alias("initial"), "fault")
    schema = _schema(marks, slot=T.LongType(), edit=T.StringType(), cost=T.LongType(), place=T.LongType(), new_role=T.StringType())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row["conv"], (row["initial"], row["fault"])) for batch in batches for row in batch.to_pylist())
        found = (edit for conv, turns in groupby(rows, key=lambda row: row[0]) for edit in _edits(conv, (turn for _, turn in turns)))
        for some in batched(found, ROWS_A_BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), kinds)], names=schema.names)

    kinds = [to_arrow_type(field.dataType) for field in schema]
    edits = marks.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(search, schema)
    gone = F.col("edit") == "D"
    return edits.join(marked.select("conv", "place", "role", "text"), ["conv", "place"], "left").select(
        "conv", "slot", "edit", "cost",
        F.when(~gone, F.coalesce("new_role", "role")).alias("role"), F.when(~gone, F.coalesce("text", F.lit(""))).alias("text"),
    )


def repair_report(messages: DataFrame) -> DataFrame:
    """One row per conversation: faults found, cost and letters of the edits, digest of the repaired turns."""
    marked = saved(mark_faults(messages), "marked-turns")
    faults = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = marked.groupBy("conv").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), *faults, F.count_if("illegal").alias("illegal")
    )
    return counts.join(_digests(repair_conversations(marked)), "conv").select(
        "conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"
    )


def _edits(conv: dict, turns: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of one conversation, one after another."""
    cost, parts = repair(batched(turns, PART_TURNS))
    place, left = 0, sum(len(part) - part.count("D") for part in parts)
    for slot, edit in enumerate(letter for part in parts for letter in part):
        # Roles take turns and the assistant has the last, so the turns left tell the role.
        new_role = (NAMES["a"] if left % 2 else NAMES["u"]) if edit in "RI" else None
        yield conv, slot, edit, cost, None if edit == "I" else place, new_role
        left -= edit != "D"
        place += edit != "I"


def _digests(repaired: DataFrame) -> DataFrame:
    """``conv, cost, audit, repaired_sha256``; each text is read once and not held."""
    line = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text"))
    lines = repaired.select("conv", "slot", "edit", "cost", line.alias("line")).repartition("conv").sortWithinPartitions("conv", "slot")
    schema = _schema(lines, cost=T.LongType(), audit=T.StringType(), repaired_sha256=T.StringType())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for some in _slices(batch) for row in some.to_pylist())
        done = (_digest(conv, turns) for conv, turns in groupby(rows, key=lambda row: row["conv"]))
        for some in batched(done, ROWS_A_BATCH):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*some), kinds)], names=schema.names)

    kinds = [to_arrow_type(field.dataType) for field in schema]
    return lines.mapInArrow(digest, schema)


def _schema(source: DataFrame, **kinds: T.DataType) -> T.StructType:
    """The conversation as in ``source``, and the named columns."""
    return T.StructType([source.schema["conv"], *[T.StructField(name, kind) for name, kind in kinds.items()]])


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def _digest(conv: dict, turns: Iterator[dict]) -> tuple:
    audit, text, cost, between = [], hashlib.sha256(), 0, b""
    for turn in turns:
        cost = turn["cost"]
        audit.append(turn["edit"])
        if turn["line"] is not None:
            text.update(between + turn["line"].encode())
            between = b"\n"
    return conv, cost, "".join(audit), text.hexdigest()

