"""Landed CSV files under one name: line breaks, further columns, other orders, vanished ones."""

from __future__ import annotations

import logging
import uuid

import pytest
from pyspark.sql.types import IntegerType, StructField, StructType

from emberstar.sources.raw_files import register_raw_files
from emberstar.sources.tables import register_dataset


@pytest.fixture
def name():
    return f"raw_{uuid.uuid4().hex}"


TYPES = StructType([StructField("id", IntegerType())])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_columns_grow_and_text_comes_back_as_written(spark, tmp_path, name):
    (tmp_path / "a.csv").write_text('id,Station Area,note\n1,01,"two\nlines, ""quoted"""\n1,01,"two\nlines, ""quoted"""\n2,, é\\ \n')
    found = register_raw_files(spark, name, str(tmp_path), TYPES)
    text = 'two\nlines, "quoted"'
    assert rows(found) == [(1, "01", text), (1, "01", text), (2, None, " é\\ ")]
    (tmp_path / "b.csv").write_text("id,Station Area,note,point\n3,02,x,here\n")
    register_raw_files(spark, name, str(tmp_path), TYPES)
    found = spark.sql(f"SELECT * FROM {name}")
    assert found.columns == ["id", "Station Area", "note", "point"]
    assert rows(found) == [(1, "01", text, None), (1, "01", text, None), (2, None, " é\\ ", None), (3, "02", "x", "here")]


def test_columns_are_matched_by_name_and_never_dropped(spark, tmp_path, name, caplog):
    (tmp_path / "a.csv").write_text("id,note\n1,a\n")
    (tmp_path / "b.csv").write_text("point,id\np,2\n")
    assert rows(register_raw_files(spark, name, str(tmp_path), TYPES).select("id", "note", "point")) == [(1, "a", None), (2, None, "p")]
    (tmp_path / "a.csv").rename(tmp_path / "a.taken")
    with caplog.at_level(logging.WARNING):
        found = register_raw_files(spark, name, str(tmp_path), TYPES)
    assert rows(found.select("id", "note", "point")) == [(2, None, "p")]
    assert "1 registered files have vanished" in caplog.text and "['note']" in caplog.text


def test_registered_csv_keeps_line_breaks(spark, tmp_path, name):
    (tmp_path / "a.csv").write_text('id,note\n1,"two\nlines"\n')
    assert rows(register_dataset(spark, name, str(tmp_path), "csv")) == [("1", "two\nlines")]
