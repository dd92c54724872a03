"""Streaming jobs over small extract files built in the test, with a restart in the middle."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from emberstar.operators.merge import latest_per_key
from emberstar.plans.refine import refine
from emberstar.plans.stage import staged_incidents
from emberstar.plans.tables import Warehouse
from emberstar.schema import EXTRACT_SCHEMA
from emberstar.streaming import extract_stream as es

DAY1, DAY2, DAY3 = dt.date(2021, 10, 1), dt.date(2021, 10, 2), dt.date(2021, 10, 3)


def _warehouse(spark, path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", path)


def _row(day, id_, date_text, alarm, district, battalion="B01"):
    values = {f.name: None for f in EXTRACT_SCHEMA.fields}
    values.update(
        source_file=f"incident_extract_{day:%Y%m%d}_p000_00.csv",
        extract_day=day,
        id=id_,
        incident_date=date_text,
        alarm_dttm=alarm,
        battalion=battalion,
        station_area="01",
        neighborhood_district=district,
        city="Harbor City",
        zipcode="95010",
    )
    return tuple(values[f.name] for f in EXTRACT_SCHEMA.fields)


ROWS = {
    DAY1: [
        _row(DAY1, 1, "2021-09-30T00:00:00", dt.datetime(2021, 9, 30, 10), "North"),
        _row(DAY1, 1, "2021-09-30T00:00:00", dt.datetime(2021, 9, 30, 10), "North"),
        _row(DAY1, 2, "N/A", dt.datetime(2020, 1, 1, 9), "South"),
        _row(DAY1, None, "2021-10-01T00:00:00", None, None),
    ],
    DAY2: [
        _row(DAY2, 1, "2021-09-30T00:00:00", dt.datetime(2021, 9, 30, 10), " north "),
        _row(DAY2, 3, "10/02/2021", dt.datetime(2021, 10, 2, 1), "South"),
    ],
    DAY3: [
        _row(DAY3, None, "2021-10-03T00:00:00", dt.datetime(2021, 10, 3, 4), "South"),
        _row(DAY3, 3, "2021-10-02T00:00:00", dt.datetime(2021, 10, 2, 1), "South", battalion="b01"),
    ],
}


@pytest.fixture(scope="module")
def landed(spark):
    """Land day 1 and 2 now; the returned callable lands day 3 later."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)

    def land(day, stamp):
        out = os.path.join(folder, "staging", f"{day:%Y%m%d}")
        spark.createDataFrame(ROWS[day], EXTRACT_SCHEMA).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        target = os.path.join(landing, f"extract_{day:%Y%m%d}.parquet")
        os.rename(os.path.join(out, part), target)
        os.utime(target, (stamp, stamp))

    land(DAY1, 1_600_000_000)
    land(DAY2, 1_600_000_060)
    return folder, landing, lambda: land(DAY3, 1_600_000_120)


def _all_rows(spark):
    return spark.createDataFrame([r for day in (DAY1, DAY2, DAY3) for r in ROWS[day]], EXTRACT_SCHEMA)


def _bag(df, drop=("date_load",)):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_streams_survive_a_restart(spark, landed):
    folder, landing, land_day3 = landed
    refined_out = os.path.join(folder, "refined")
    counts_out = os.path.join(folder, "counts")
    late_out = os.path.join(folder, "late")
    staged_out = _warehouse(spark, os.path.join(folder, "staged"))

    def run_all():
        es.stream_refine(spark, landing, refined_out, refined_out + "-cp", files_per_batch=1)
        es.stream_counts_by_district(spark, landing, counts_out, counts_out + "-cp", files_per_batch=2)
        es.stream_late_rows(spark, landing, late_out + "/counts", late_out + "/rows", late_out + "-cp")
        es.stream_upsert_staging(landing, staged_out, os.path.join(folder, "staged-cp"), files_per_batch=2)

    run_all()
    land_day3()
    run_all()
    run_all()  # a restart with nothing new changes nothing

    raw = _all_rows(spark)
    assert _bag(spark.read.parquet(refined_out)) == _bag(refine(raw, "incident_date"))

    counts = {(r.alarm_day, r.district): r.incidents for r in es.latest_counts(spark, counts_out).collect()}
    assert counts == {
        (dt.date(2021, 9, 30), "NORTH"): 1,
        (dt.date(2020, 1, 1), "SOUTH"): 1,
        (dt.date(2021, 10, 2), "SOUTH"): 1,
    }

    on_time = {r.alarm_day: r.rows for r in es.on_time_counts(spark, late_out + "/counts").collect()}
    # Late: alarm before the file day minus two days, or no alarm at all.
    assert on_time == {dt.date(2021, 9, 30): 3, dt.date(2021, 10, 2): 2, dt.date(2021, 10, 3): 1}
    assert spark.read.parquet(late_out + "/rows").count() == 2

    staged = staged_out.read("staged_incidents").drop("extract_day")
    expected = staged_incidents(
        refine(latest_per_key(raw, "id", "extract_day", match_nulls=True), "incident_date")
    )
    assert _bag(staged) == _bag(expected)
    assert staged.where(F.col("id").isNull()).count() == 1


def test_staging_is_the_same_however_files_are_cut_into_batches(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    north, late = dt.datetime(2021, 9, 30, 10), dt.datetime(2021, 10, 2, 1)
    files = [
        [_row(DAY2, 1, "2021-09-30T00:00:00", north, "North"), _row(DAY2, None, "N/A", None, "East")],
        # A second file of the same day: another version, a repeated row and a row without id.
        [
            _row(DAY2, 1, "2021-09-30T00:00:00", north, "South"),
            _row(DAY2, 1, "2021-09-30T00:00:00", north, "North"),
            _row(DAY2, None, "N/A", None, "West"),
        ],
        # An older file that arrives last replaces nothing.
        [_row(DAY1, 1, "2021-09-30T00:00:00", late, "Old"), _row(DAY1, 4, "2021-09-30T00:00:00", late, "Old")],
    ]
    for i, rows in enumerate(files):
        out = str(tmp_path / f"file{i}")
        spark.createDataFrame(rows, EXTRACT_SCHEMA).coalesce(1).write.parquet(out)
        part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        os.rename(os.path.join(out, part), landing / f"{i}.parquet")
        os.utime(landing / f"{i}.parquet", (1_600_000_000 + i, 1_600_000_000 + i))
    found = []
    for n in (1, 2, None):
        warehouse = _warehouse(spark, str(tmp_path / f"staged-{n}"))
        es.stream_upsert_staging(str(landing), warehouse, warehouse.location + "-cp", files_per_batch=n)
        staged = warehouse.read("staged_incidents").drop("extract_day")
        found.append(_bag(staged))
        # Every micro-batch left a complete table behind.
        for batch, rows in enumerate([2, 4, 5] if n == 1 else []):
            assert warehouse.read("staged_incidents", f"batch_{batch}").count() == rows
    assert found[0] == found[1] == found[2]
    ids = [r.id for r in staged.collect()]
    assert sorted(ids, key=str) == [1, 1, 4, None, None]


def test_a_micro_batch_writes_only_its_own_rows(spark, tmp_path):
    for i, day in enumerate((DAY1, DAY2, DAY3)):
        rows = spark.createDataFrame([_row(day, i, "2021-09-30T00:00:00", None, "North")], EXTRACT_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
    warehouse = _warehouse(spark, f"{tmp_path}/staged")
    es.stream_upsert_staging(f"{tmp_path}/landing", warehouse, f"{tmp_path}/checkpoint", files_per_batch=1)
    assert warehouse.read("staged_incidents").count() == 3
    assert spark.read.schema("id long").option("recursiveFileLookup", "true").parquet(f"{tmp_path}/staged").count() == 3


def test_a_batch_adds_one_file_to_each_day(spark, tmp_path):
    columns = [F.lit("2020-01-01" if f.name == "incident_date" else None).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA]
    spark.range(4).repartition(2).select(*columns).write.parquet(f"{tmp_path}/landing")
    es.stream_refine(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint", files_per_batch=2)
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4
    assert len(list((tmp_path / "out").rglob("*.parquet"))) == 1
