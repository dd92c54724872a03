"""Withdrawn files, merged surrogate keys and the audit of delivered rows, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberstar import jobs
from emberstar.operators.columns import conform_schema
from emberstar.plans.quality import load_audit
from emberstar.plans.stage import current_staging
from emberstar.plans.tables import Warehouse
from emberstar.schema import STAGED_SCHEMA

DAYS = [dt.date(2021, 10, day) for day in (1, 2, 3)]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path))


def deliveries(spark, rows):
    """Staged rows from (file, day, id, address); all other columns are NULL."""
    short = spark.createDataFrame(rows, "source_file string, extract_day date, id long, address string")
    return conform_schema(short, StructType([*STAGED_SCHEMA, *short.schema[:2]]))


ROWS = [
    ("a", DAYS[0], 1, "old"),
    ("a", DAYS[0], 2, "only here"),
    ("a", DAYS[0], None, "first without id"),
    ("b", DAYS[1], 1, "wrong"),
    ("b", DAYS[1], 3, "same in both"),
    ("b", DAYS[1], 3, "same in both"),
    ("b", DAYS[1], 4, "gone"),
    ("b", DAYS[1], None, "second without id"),
    ("c", DAYS[1], 3, "same in both"),
    ("d", DAYS[2], 5, "kept"),
    ("d", DAYS[2], 5, "and its twin"),
]


def staged(df):
    return Counter((r["id"], r["address"]) for r in df.collect())


def test_audit_adds_up(spark, odd_dir):
    found = {r["source_file"]: tuple(r)[2:] for r in load_audit(deliveries(spark, ROWS)).collect()}
    # delivered, current, repeated, replaced
    assert found == {"a": (3, 1, 0, 2), "b": (5, 4, 1, 0), "c": (1, 0, 1, 0), "d": (2, 2, 0, 0)}
    audit = jobs.load_audit(spark, odd_dir)
    totals = audit.agg(*[F.sum(c) for c in audit.columns[2:]]).first()
    assert totals[0] == sum(totals[1:]) == jobs.table(spark, odd_dir, "incident_extract").count()
    assert totals[1] == current_staging(jobs.staged_deliveries(spark, odd_dir)).count()


def test_tables_switch_only_when_all_are_complete(spark, warehouse):
    warehouse.write("one", "first", spark.range(3))
    with pytest.raises(ValueError, match="two"):
        warehouse.publish("first", ["one", "two"])
    assert warehouse.read("one") is None and not warehouse.is_published("first")


def test_repaired_fact_equals_a_clean_one(spark, odd_dir):
    report = jobs.repair_rerun_damage(spark, odd_dir)
    database = report.inputFiles()[0].split("/removed_keys/")[0].rsplit("/", 1)[-1].replace("-", "_")
    repaired = spark.table(f"{database}.fact")
    clean = jobs.build_fact(spark, odd_dir)
    columns = [c for c in clean.columns if c != "date_load"]
    assert repaired.count() == clean.count()
    assert repaired.select(*columns).exceptAll(clean.select(*columns)).isEmpty()
