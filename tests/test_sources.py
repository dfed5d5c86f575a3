"""CSV ingest, Parquet writer settings and saved stages."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from platterflow.sources import files
from platterflow.sources.csv_ingest import convert_csv_folder, has_line_breaks, read_dump_csv
from platterflow.sources.csv_records import csv_records
from platterflow.sources.stages import read_stage, replace_table, save_stage, write_parquet
from platterflow.sources.upsert import upsert

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()), T.StructField("qty", T.LongType()),
])


def test_csv_quoting_nulls_and_bad_cells(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('id,title,qty\n1,"12"", LP",5\n2,"line1\nline2",x\n3,"",7\n4,,8\n', encoding="utf-8")
    got = [tuple(r) for r in read_dump_csv(spark, str(path), schema=SCHEMA).orderBy("id").collect()]
    assert got == [(1, '12", LP', 5), (2, "line1\nline2", None), (3, "", 7), (4, None, 8)]


def test_csv_keeps_surrounding_spaces(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('id,title,qty\n1,  padded ,2\n', encoding="utf-8")
    assert read_dump_csv(spark, str(path), schema=SCHEMA).first().title == "  padded "


@pytest.mark.parametrize(
    ("body", "broken"),
    [
        ('1,"a ""b"" c"\n2,\n3,""\n', False), ('1,"a"\r\n2,b\r\n', False), ("", False),
        ('1,"a\nb"\n2,c\n', True), ('1,"a ""\n"" b"\n2,c\n', True), ('1,"a\rb"\n2,c\n', True),
    ],
)
def test_files_without_line_breaks_in_values_are_split(spark, tmp_path, body, broken):
    path = tmp_path / "t.csv"
    path.write_bytes(("k,v\r\n" if "\r\n" in body else "k,v\n").encode() + body.encode())
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    assert has_line_breaks(spark, str(path)) == broken
    whole = read_dump_csv(spark, str(path), schema=schema, multiline=True).collect()
    assert read_dump_csv(spark, str(path), schema=schema).collect() == whole


@pytest.fixture
def tiny_splits(spark):
    """Files are split every few bytes, also inside values."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_files_with_line_breaks_are_read_by_many_tasks(spark, tmp_path, tiny_splits, end):
    cells = ['"a\nb"', "plain", '""', "", '"say ""hi"", x"', '"' + "long\n" * 30 + '"', '"""\n"""', '"x\r\ny"', "  padded ", '",\n,"', '"\n"']
    rows = [f"{n},{cells[n % len(cells)]},{'bad' if n % 7 == 0 else n}" for n in range(60)]
    path = tmp_path / "t.csv"
    path.write_bytes(end.join(["id,title,qty", *rows, "", ""]).encode())
    whole = read_dump_csv(spark, str(path), schema=SCHEMA)
    split = read_dump_csv(spark, str(path), schema=SCHEMA, one_task_bytes=100)
    assert csv_records(spark, str(path)) is not None
    assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert split.count() == 60


def test_large_files_with_stray_quotes_keep_their_rows(spark, tmp_path, tiny_splits):
    path = tmp_path / "t.csv"
    path.write_text('id,title,qty\n1,12" LP,5\n2,"a\nb",6\n3,7" single,8\n', encoding="utf-8")
    assert csv_records(spark, str(path)) is None
    got = read_dump_csv(spark, str(path), schema=SCHEMA, one_task_bytes=10).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, '12" LP', 5), (2, "a\nb", 6), (3, '7" single', 8)]


def test_csv_tables_in_parts(spark, tmp_path):
    tracks = spark.createDataFrame([(n, f"style\n{n}") for n in range(40)], "release_id long, style string").repartition(4)
    tracks.write.csv(f"{tmp_path}/csv/release_style.csv", header=True, escape='"')
    tracks.write.csv(f"{tmp_path}/csv/release_genre.csv", header=True, escape='"')
    (tmp_path / "csv" / "release_genre.csv" / "_SUCCESS").unlink()
    report = {r.table: r for r in convert_csv_folder(spark, f"{tmp_path}/csv", f"{tmp_path}/out").collect()}
    assert (report["release_style"].status, report["release_style"].rows) == ("ok", 40)
    assert report["release_genre"].status == "failed" and "written to its end" in report["release_genre"].error
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out/release_style").collect())) == sorted(map(tuple, tracks.collect()))


def test_csv_folder_reports_each_file(spark, tmp_path):
    src = tmp_path / "csv"
    src.mkdir()
    (src / "release_genre.csv").write_text("release_id,genre\n1,Rock\n2,\n", encoding="utf-8")
    (src / "extra_table.csv").write_text("a,b\n1,x\n", encoding="utf-8")
    (src / "broken.csv").write_text("", encoding="utf-8")
    (src / "notes.txt").write_text("not a table", encoding="utf-8")
    (src / "nested").mkdir()
    (src / "nested" / "inner.csv").write_text("a\n1\n", encoding="utf-8")
    out = tmp_path / "parquet"
    report = {r.table: r for r in convert_csv_folder(spark, str(src), str(out)).collect()}
    assert set(report) == {"release_genre", "extra_table", "broken"}
    assert (report["release_genre"].status, report["release_genre"].rows, report["release_genre"].error) == ("ok", 2, None)
    assert report["extra_table"].status == "ok" and report["extra_table"].rows == 1
    assert report["broken"].status == "failed" and report["broken"].rows is None and report["broken"].error
    assert spark.read.parquet(str(out / "release_genre")).schema["release_id"].dataType == T.LongType()


def test_csv_header_must_match_declared_columns(spark, tmp_path):
    src = tmp_path / "csv"
    src.mkdir()
    (src / "release_style.csv").write_text("release_id,genre\n1,Rock\n", encoding="utf-8")
    report = convert_csv_folder(spark, str(src), str(tmp_path / "out")).first()
    assert report.status == "failed"


def test_empty_folder_gives_empty_report(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    assert convert_csv_folder(spark, str(tmp_path / "csv"), str(tmp_path / "out")).count() == 0


def test_row_groups_hold_at_most_70000_rows(spark, tmp_path):
    target = str(tmp_path / "big")
    write_parquet(spark.range(150_000).coalesce(1), target, row_group_rows=70_000)
    part = [p for p in (tmp_path / "big").iterdir() if p.name.endswith(".parquet")][0]
    meta = pq.ParquetFile(part).metadata
    assert meta.num_row_groups >= 3
    assert all(meta.row_group(i).num_rows <= 70_000 for i in range(meta.num_row_groups))
    assert meta.row_group(0).column(0).compression == "ZSTD"


def test_stage_overwrite_and_commit_marker(spark, tmp_path):
    path = str(tmp_path / "stage")
    save_stage(spark.createDataFrame([(1, [None, "a"])], "id bigint, tags array<string>"), path)
    second = save_stage(spark.createDataFrame([(2, [])], "id bigint, tags array<string>"), path)
    assert [tuple(r) for r in second.collect()] == [(2, [])]
    (tmp_path / "stage" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        read_stage(spark, path)


def test_replace_table_can_read_from_itself(spark, tmp_path):
    path = str(tmp_path / "t")
    write_parquet(spark.createDataFrame([(1,), (2,)], "id bigint"), path)
    current = read_stage(spark, path)
    out = replace_table(current.where("id > 1"), path)
    assert [r.id for r in out.collect()] == [2]
    assert files.is_committed(spark, path)


def test_upsert_replaces_inserts_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "rel")
    upsert(spark, path, spark.createDataFrame([(1, "old"), (2, "keep")], "id bigint, title string"), "id")
    batch = spark.createDataFrame([(1, "new"), (3, "added")], "id bigint, title string")
    once = sorted(tuple(r) for r in upsert(spark, path, batch, "id").collect())
    twice = sorted(tuple(r) for r in upsert(spark, path, batch, "id").collect())
    assert once == twice == [(1, "new"), (2, "keep"), (3, "added")]


def test_upsert_after_a_stop_between_the_renames(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert(spark, path, spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), "id")
    os.rename(path, f"{path}.previous-x")
    spark.createDataFrame([(1, "a"), (2, "c")], "id long, v string").write.parquet(f"{path}.next-x")
    upsert(spark, path, spark.createDataFrame([(3, "d")], "id long, v string"), "id")
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (2, "c"), (3, "d")]
