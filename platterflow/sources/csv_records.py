"""Large CSV files with line breaks inside values, read by many tasks.

Spark's reader gives such a file to one task, because a split may begin inside a value.
Here the file is read as lines.  A line with an odd number of quotes opens or closes a value
with line breaks, so a line with an odd number of such lines before it lies inside a value.
These lines alone are shuffled, to be joined to records; all others are records as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platterflow.sources.stages import saved

# Characters of a header line that are looked at.
HEADER_CHARS = 1 << 20


def odd_quotes(line: Column) -> Column:
    return (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines in ``value``, with ``before``: the lines with an odd number of quotes before it in its file.

    They are saved, because another scan may split the files at other places.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
        odd_quotes(F.col("value")).alias("odd"),
        "value",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            odd = np.asarray(batch.column("odd").to_numpy(zero_copy_only=False), dtype=np.int64)
            before = total + np.cumsum(odd) - odd
            total += int(odd.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before)], names=[*batch.schema.names, "before"])

    counted = saved(lines.mapInArrow(count, T.StructType([*lines.schema, T.StructField("before", T.LongType())])), "csv-lines")
    # One row per split of a file: what its task had counted when it began, and the count of the splits before it.
    splits = counted.groupBy("file", "start").agg(F.min("before").alias("own"), F.count_if("odd").alias("n"), F.min("line").alias("first"))
    earlier = F.sum("n").over(Window.partitionBy("file").orderBy("start")) - F.col("n")
    splits = splits.select("file", "start", (earlier - F.col("own")).alias("shift"), "first")
    return counted.join(F.broadcast(splits), ["file", "start"]).select(
        "file", "start", "line", "odd", "value",
        (F.col("before") + F.col("shift")).alias("before"),
        ((F.col("start") == 0) & (F.col("line") == F.col("first"))).alias("is_header"),
    )


def well_quoted(record: Column) -> Column:
    """Whether quotes stand only around whole cells and, doubled, inside quoted ones."""
    pieces = F.split(record, '"', -1)
    last = F.size(pieces) - 1

    def outside(piece: Column, at: Column) -> Column:
        begins = (at == 0) | (piece == "") | piece.startswith(",")
        ends = (at == last) | (piece == "") | piece.endswith(",")
        return (at % 2 == 1) | (begins & ends)

    return (last % 2 == 0) & F.forall(F.transform(pieces, outside), lambda good: good)


def csv_records(spark: SparkSession, path: str) -> DataFrame | None:
    """The records of CSV files in ``value``, without headers and empty lines.

    None if only a parser that reads from the start can tell where records end: with quotes inside
    unquoted cells, or headers that differ or are not one line.
    """
    lines = numbered_lines(spark, path)
    headers = lines.where("is_header").select(F.substring("value", 1, HEADER_CHARS).alias("value"), "odd").distinct().take(2)
    if len(headers) != 1 or headers[0].odd or not headers[0].value.strip() or "\r" in headers[0].value[:-1]:
        return None
    body = lines.where(~F.col("is_header"))
    inside = F.col("odd") | (F.col("before") % 2 == 1)
    broken = body.where(inside).groupBy("file", (F.col("before") - F.col("before") % 2).alias("opened")).agg(
        F.array_sort(F.collect_list(F.struct("start", "line", "value"))).alias("lines")
    )
    records = body.where(~inside).select("value").unionByName(broken.select(F.array_join("lines.value", "\n").alias("value")))
    if headers[0].value.endswith("\r"):  # then Spark's reader also takes such a line break inside a value for a plain one
        records = records.select(F.regexp_replace("value", "\\r(\n|\\z)", "$1").alias("value"))
    records = records.where(F.col("value") != "")
    quoted = records.where(F.col("value").contains('"'))
    return records if quoted.where(~well_quoted(F.col("value"))).isEmpty() else None
