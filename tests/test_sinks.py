"""Writers and registration on small frames built in the tests."""

from __future__ import annotations

import tempfile

import os

import pytest
from pyspark.sql.types import StructType

from emberstar.plans.refine import refine
from emberstar.sinks.files import partition_write_scope, reads_path, write_partitioned
from emberstar.sinks.tables import append_table, replace_table
from emberstar.sources.tables import discover_partitions, register_dataset


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(spark, rows):
    return spark.createDataFrame(rows, "v string, year int, month int, day int")


def test_registered_partitioned_table_reads_every_partition(spark):
    path = _folder() + "/ds"
    write_partitioned(_rows(spark, [("a", 2020, 1, 1), ("n", None, None, None)]), path)
    t = register_dataset(spark, "registered_rows", path, partition_cols=("year", "month", "day"))
    assert t.count() == 2
    write_partitioned(_rows(spark, [("b", 2021, 2, 2)]), path, mode="append")
    discover_partitions(spark, "registered_rows")
    assert spark.table("registered_rows").count() == 3


def test_append_and_replace_named_tables(spark):
    path = _folder() + "/t"
    spark.createDataFrame([(1, "x")], "k bigint, v string").write.parquet(path)
    spark.sql("DROP TABLE IF EXISTS kv")
    spark.sql(f"CREATE TABLE kv USING parquet LOCATION '{path}'")
    append_table(spark.createDataFrame([("x", 1)], "v string, k bigint"), "kv")
    assert sorted(map(tuple, spark.table("kv").collect())) == [(1, "x"), (1, "x")]
    replace_table(spark.createDataFrame([("7", "y")], "k string, v string"), "kv")
    assert [tuple(r) for r in spark.table("kv").collect()] == [(7, "y")]
    assert spark.table("kv").schema.simpleString() == "struct<k:bigint,v:string>"


def test_refine_replaces_an_input_year_column(spark):
    raw = spark.createDataFrame([("2020-02-29T00:00:00", 1999)], "`Incident Date` string, `Year` int")
    out = refine(raw, "Incident Date")
    assert out.columns == ["incident_date", "date_load", "year", "month", "day"]
    assert out.first().year == 2020


def test_overwrite_guard_sees_through_spellings(spark, tmp_path, monkeypatch):
    folder = tmp_path / "with space"
    spark.range(3).write.parquet(str(folder))
    df = spark.read.parquet(str(folder))
    for path in (f"{tmp_path}/x/../with space", f"file://{folder}/", str(folder / "below"), os.path.relpath(folder)):
        assert reads_path(df, path), path
        with pytest.raises(ValueError):
            write_partitioned(df, path, partition_cols=())
    assert not reads_path(df, f"{folder}2")
    assert spark.read.parquet(str(folder)).count() == 3


def test_registered_csv_files_keep_header_names_and_codes(spark, tmp_path):
    folder = tmp_path / "it's raw"
    folder.mkdir()
    (folder / "a.csv").write_text('ID,Station Area,Address\n1,01,"5 ""Old"" Rd, rear"\n')
    (folder / "b.csv").write_text("ID,Station Area,Address\n2,1,\n")
    t = register_dataset(spark, "raw_csv_rows", str(folder), fmt="csv")
    assert t.columns == ["ID", "Station Area", "Address"]
    assert sorted(map(tuple, t.collect())) == [("1", "01", '5 "Old" Rd, rear'), ("2", "1", None)]
    typed = register_dataset(
        spark, "raw_csv_rows", str(folder), fmt="csv",
        schema=StructType.fromDDL("id int, station string, address string"),
    )
    assert spark.table("raw_csv_rows").where("id = 2").select("station").first().station == "1"
    assert typed.schema["id"].dataType.simpleString() == "int"


def test_wide_rows_are_written_by_code_that_the_jvm_compiles(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    with partition_write_scope(spark):
        assert int(spark.conf.get(key)) <= 8000
    assert spark.conf.get(key) == before
