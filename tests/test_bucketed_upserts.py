"""Upserts that rewrite only the buckets whose keys a batch holds."""

from __future__ import annotations

import random
import uuid
from collections import Counter

import pytest

from emberstar.operators.merge import upsert
from emberstar.plans.tables import Warehouse

COLUMNS = "id long, note string"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path))


def load(warehouse, run, batch, **options):
    found = warehouse.upsert("incidents", run, batch, "id", **options)
    warehouse.publish(run, ["incidents"])
    return found


def test_a_batch_with_one_id_rewrites_one_bucket(spark, warehouse):
    load(warehouse, "a", spark.createDataFrame([(i, "old") for i in range(200)], COLUMNS), buckets=8)
    before = dict(warehouse.read("incidents_buckets").collect())
    found = load(warehouse, "b", spark.createDataFrame([(7, "new"), (7, "twin")], COLUMNS))
    after = dict(warehouse.read("incidents_buckets").collect())
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert Counter(r["note"] for r in found.collect()) == {"old": 199, "new": 1, "twin": 1}
    assert warehouse.read("incidents", "a").count() == 200


@pytest.mark.parametrize("match_nulls", [True, False])
def test_rows_equal_a_plain_upsert(spark, warehouse, match_nulls):
    rng, wanted = random.Random(1), None
    for run in ("a", "b", "c", "d"):
        rows = [(rng.choice([None, *range(40)]), rng.choice("xyz") + run) for _ in range(0 if run == "c" else 15)]
        batch = spark.createDataFrame(rows, COLUMNS)
        wanted = batch if wanted is None else upsert(wanted, batch, "id", match_nulls)
        found = load(warehouse, run, batch, match_nulls=match_nulls, buckets=4)
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, wanted.collect()))


def test_an_empty_first_batch(spark, warehouse):
    assert load(warehouse, "a", spark.createDataFrame([], COLUMNS)).count() == 0
    assert load(warehouse, "b", spark.createDataFrame([(1, "x")], COLUMNS)).count() == 1


def test_a_table_written_as_a_whole_in_between(spark, warehouse):
    load(warehouse, "a", spark.createDataFrame([(1, "x"), (2, "x")], COLUMNS))
    warehouse.write("incidents", "b", spark.createDataFrame([(2, "y"), (3, "y")], COLUMNS))
    warehouse.publish("b", ["incidents"])
    found = load(warehouse, "c", spark.createDataFrame([(3, "z")], COLUMNS))
    assert sorted(map(tuple, found.collect())) == [(2, "y"), (3, "z")]


def test_an_upsert_writes_only_its_batch(spark, warehouse, tmp_path):
    load(warehouse, "a", spark.createDataFrame([(i, "old") for i in range(200)], COLUMNS))
    found = load(warehouse, "b", spark.createDataFrame([(i, "new") for i in range(50)], COLUMNS))
    assert Counter(r["note"] for r in found.collect()) == {"old": 150, "new": 50}
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/incidents").count() == 250


def test_a_table_of_many_folders_is_written_as_a_whole(spark, warehouse, monkeypatch):
    monkeypatch.setattr("emberstar.plans.tables.MOST_FOLDERS", 2)
    for i, run in enumerate("abcd"):
        rows = spark.createDataFrame([(i, run), (100, run)], COLUMNS)
        found = load(warehouse, run, rows)
        assert sorted(map(tuple, found.collect())) == [*enumerate("abcd"[: i + 1]), (100, run)]
        warehouse.append("log", run, rows)
        warehouse.publish(run, ["log"])
        assert warehouse.read("log").count() == 2 * (i + 1)
