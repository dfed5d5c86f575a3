"""Converting a folder of CSV dump files into Parquet tables.

Each top-level ``<table>.csv`` becomes the Parquet table ``<table>``, read
with the table's declared schema (inferred only for tables without one).
The reader follows standard CSV quoting: doubled quotes inside quoted cells,
quoted line breaks, an empty cell for NULL and a quoted empty value for an
empty string.  A cell that does not parse as its column's type becomes NULL
and the row stays.  ``<table>.csv`` may also be a folder of such files, as Spark
writes a large table.  Every table is its own Spark job; one failure is reported
and the rest carry on.  The outcome of each file is known only after its
write, and is returned as a table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platterflow.schemas import SCHEMAS
from platterflow.sources import files
from platterflow.sources.csv_records import csv_records, odd_quotes
from platterflow.sources.stages import ROW_GROUP_ROWS, write_parquet

# Stands for "no value" while parsing so that only unquoted empty cells are NULL;
# quoted empty cells then stay empty strings.  It never occurs in dump text.
NULL_SENTINEL = "\u0001"

# Files converted at the same time, so that small ones do not leave executors idle.
FILES_AT_ONCE = 4

# A file with line breaks inside values is read by one task up to this size, and by many beyond it.
ONE_TASK_BYTES = 256 << 20

STATUS_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("error", T.StringType()),
])


def csv_options(multiline: bool = True) -> dict[str, str]:
    """Reader options for dump CSVs.  ``multiline`` allows quoted line breaks but makes a
    file one split."""
    return {
        "header": "true",
        "multiLine": "true" if multiline else "false",
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "nullValue": NULL_SENTINEL,
        "emptyValue": "",
        "enforceSchema": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some value of a CSV file may hold a line break.

    Such a value is quoted, so the line on which it begins has an odd number of quotes.  Finding
    none takes one pass over the lines by many tasks, and then as many can parse the file.
    """
    line = F.col("value")
    broken = odd_quotes(line) | line.rlike("\\r[\\s\\S]")
    return not spark.read.option("lineSep", "\n").text(path).where(broken).isEmpty()


def read_dump_csv(
    spark: SparkSession,
    path: str,
    table: str | None = None,
    schema: T.StructType | None = None,
    multiline: bool | None = None,
    one_task_bytes: int = ONE_TASK_BYTES,
) -> DataFrame:
    """Read one dump CSV with its declared schema; the header must name the declared columns.

    Files without line breaks inside values are split over tasks; ``multiline`` skips that check.
    With line breaks, files of more than ``one_task_bytes`` are split too, if their schema is declared.
    """
    if multiline is None:
        multiline = has_line_breaks(spark, path)
    schema = schema or (SCHEMAS.get(table) if table else None)
    reader = spark.read.options(**csv_options(multiline))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    if not df.columns:
        raise ValueError(f"{path} has no header row")
    if multiline and schema is not None and files.largest_file(spark, path) > one_task_bytes:
        df.first()  # the reader compares the header with the schema
        records = csv_records(spark, path)
        if records is not None:
            return parse_records(records, schema)
    return df


def parse_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of CSV records given as text, each record whole."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    options = {name: value for name, value in csv_options().items() if name not in ("header", "enforceSchema")}
    return records.select(F.from_csv("value", columns, options | {"lineSep": "\n"}).alias("row")).select("row.*")


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Top-level ``*.csv`` entries of a folder, sorted by name."""
    return [n for n in files.list_names(spark, folder.rstrip("/")) if n.endswith(".csv")]


def convert_csv_folder(
    spark: SparkSession, csv_dir: str, parquet_dir: str, multiline: bool | None = None, at_once: int = FILES_AT_ONCE
) -> DataFrame:
    """Convert every top-level CSV table to zstd Parquet in 70,000-row groups, ``at_once`` files side by side.

    Returns one row per table: ``table``, ``status`` (ok or failed), ``rows``
    written (read back from the written table) and ``error``.
    """

    def convert(name: str) -> tuple:
        table = name[: -len(".csv")]
        source, target = f"{csv_dir.rstrip('/')}/{name}", f"{parquet_dir.rstrip('/')}/{table}"
        try:
            if not files.is_file(spark, source) and not files.is_committed(spark, source):
                raise ValueError(f"{source} was not written to its end")
            df = read_dump_csv(spark, source, table, multiline=multiline)
            write_parquet(df, target, row_group_rows=ROW_GROUP_ROWS)
            return (table, "ok", spark.read.parquet(target).count(), None)
        except Exception as exc:  # one bad file must not stop the others
            return (table, "failed", None, str(exc).strip() or type(exc).__name__)

    with ThreadPoolExecutor(at_once) as pool:
        report = list(pool.map(convert, csv_files(spark, csv_dir)))
    return spark.createDataFrame(report, STATUS_SCHEMA)
