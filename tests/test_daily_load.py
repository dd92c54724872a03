"""The whole daily load on a small CSV extract with leap days, repeats, late and missing dates."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emberstar.operators.columns import normalize_columns
from emberstar.plans.refine import read_refined, refine_extract
from emberstar.plans.stage import HashSpec, TableSpec
from emberstar.plans.tables import Warehouse
from emberstar.plans.warehouse import DimensionSpec, LoadSpec, load_warehouse

EXTRACT_CSV = """ID,Incident Date,Battalion,Station Area,Neighborhood District,City,Zipcode,Estimated Property Loss
1,2020-02-29T00:00:00,B01,01,North,Alpha,94101,100
2,2020-02-29T00:00:00,B01,01,North,Alpha,94102,
2,2020-02-29T00:00:00,B01,01,North,Alpha,94102,
3,2021-12-31T00:00:00,B02,07,South,Beta,94103,250
4,2022-01-01T00:00:00,B02,07,South,Beta,94103,0
5,2020-03-01T13:45:00,B02,,,Beta,,75
6,,B03,12,North,ALPHA,94101,10
,2020-03-01T00:00:00,B03,12,,,,5
"""

SCHEMA = StructType(
    [
        StructField("ID", StringType()),
        StructField("Incident Date", StringType()),
        StructField("Battalion", StringType()),
        StructField("Station Area", StringType()),
        StructField("Neighborhood District", StringType()),
        StructField("City", StringType()),
        StructField("Zipcode", StringType()),
        StructField("Estimated Property Loss", StringType()),
    ]
)

LOAD_TIME = dt.datetime(2021, 10, 28, 6, 0, 0)
LOAD_TABLES = ["refined", "fact", "dim_date", *(f"{k}_{t}" for k in ("landing", "staged", "dim") for t in ("incidents", "battalion", "district"))]


def _store(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return Warehouse(spark, "test_" + os.path.basename(path).lower().replace("-", "_"), path)


def test_a_spec_loads_an_extract_of_another_shape(spark):
    """Inspections with their own split, dimension and fact query, over two loads."""
    inspections = TableSpec(
        "inspections", "permit", exclude=("inspector", "office", "year", "month", "day", "date_load"),
        hash_keys=(HashSpec("id_inspector", ("inspector", "office")),),
    )
    inspectors = TableSpec(
        "inspector", "id_inspector", include=("id_inspector", "inspector", "office"),
        hash_keys=(HashSpec("id_inspector", ("inspector", "office")),),
    )
    spec = LoadSpec(
        date_col="visited",
        tables=(inspections, inspectors),
        dimensions=(DimensionSpec("inspector", "sk_inspector"),),
        fact_query="""
            SELECT i.permit, i.passed, d.sk_inspector, c.sk_date
            FROM staged_inspections i
            LEFT JOIN dim_inspector d ON i.id_inspector = d.id_inspector
            LEFT JOIN dim_date c ON to_date(i.visited) = to_date(c.date)
        """,
    )
    columns = "permit int, visited string, inspector string, office string, passed boolean"
    first = spark.createDataFrame(
        [(1, "2002-01-01", "Ann", "N", True), (1, "2002-01-01", "Ann", "N", True), (2, "2002-01-03", "Bo", None, False)],
        columns,
    )
    second = spark.createDataFrame([(2, "2002-01-04", "Ann", "N", True), (3, None, "Cy", "S", None)], columns)
    store = _store(spark)
    fact = load_warehouse(spark, first, store, LOAD_TIME, spec=spec)
    keys = {r.inspector: r.sk_inspector for r in store.read("dim_inspector").collect()}
    day = store.read("dim_date").agg(F.min("sk_date")).first()[0]
    assert sorted(keys.values()) == [1, 2]
    assert sorted(map(tuple, fact.collect())) == [(1, True, keys["Ann"], day), (2, False, keys["Bo"], day + 2)]

    fact = load_warehouse(spark, second, store, LOAD_TIME + dt.timedelta(days=1), spec=spec)
    after = {r.inspector: r.sk_inspector for r in store.read("dim_inspector").collect()}
    assert after == keys | {"Cy": 3}
    assert sorted(map(tuple, fact.collect()), key=lambda r: r[0]) == [
        (1, True, keys["Ann"], day), (2, True, keys["Ann"], day + 3), (3, None, 3, None),
    ]
