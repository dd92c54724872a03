"""Loads that build on each other, and a load of another source by specification alone."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from hashlib import md5

from pyspark.sql import functions as F

from emberstar import jobs
from emberstar.plans.tables import Warehouse
from emberstar.plans.warehouse import DailyLoad
from emberstar.schema import EXTRACT_SCHEMA


def extract(spark, rows):
    short = spark.createDataFrame(rows, "id long, battalion string, station_area string, incident_date string")
    return short.select(*[F.col(f.name) if f.name in short.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA])


def test_keys_follow_the_day_that_first_delivered_a_member(spark, tmp_path):
    warehouse = Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path))
    prior = {"battalion": spark.createDataFrame([(5, "x", "B09", "09")], "sk_battalion long, id_battalion string, battalion string, station_area string")}
    days = [
        [(1, "B02", "02", "2021-10-01"), (2, "B01", "01", "2021-10-01"), (None, "B01", "01", "N/A")],
        [(1, "B03", "03", "2021-10-02")],  # B02 is no longer used, but keeps its key
        [(3, "B02", "02", "2021-10-02"), (4, "B00", "00", "2021-10-02"), (None, "B00", "00", None)],
    ]
    order = lambda *members: sorted(members, key=lambda m: md5(f"{m}|{m[1:]}".encode()).hexdigest())
    wanted = dict(zip(["B09", *order("B01", "B02"), "B03", "B00"], range(5, 10)))
    for i, rows in enumerate(days):
        fact = DailyLoad(spark, extract(spark, rows), warehouse, dt.datetime(2021, 10, 1 + i), prior, keep_refined=False).run()
        known = {r["battalion"]: r["sk_battalion"] for r in warehouse.read("dim_battalion").collect()}
        assert known == {name: sk for name, sk in wanted.items() if name in known} and len(known) == (3, 4, 5)[i]
        assert warehouse.read("staged_incidents").count() == fact.count()
    found = {(r["id"], r["sk_battalion"]) for r in fact.collect()}
    assert found == {(1, wanted["B03"]), (2, wanted["B01"]), (3, wanted["B02"]), (4, wanted["B00"]), (None, wanted["B00"])}


def shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return {block.name() for block in map(blocks.apply, range(blocks.size())) if block.isShuffle()}


def test_a_load_leaves_no_shuffled_rows_on_disk(spark, tmp_path):
    warehouse = Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path))
    rows, before = extract(spark, [(i, "B01", "01", "2021-10-01") for i in range(50)]), shuffle_files(spark)
    fact = DailyLoad(spark, rows, warehouse, dt.datetime(2021, 10, 1), keep_refined=False).run()
    # Spark removes the files in the background.
    end = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.1)
    assert not left
    assert fact.count() == 50


def test_feed_star_schema_matches_plain_keys(spark, odd_dir):
    """Every fact row worked out from the feed's records, keys numbered by their hashes."""
    records = [r.asDict() for r in jobs.ingest_api_feed(spark, odd_dir).collect()]
    digest = lambda r, columns: md5("|".join(r[c] for c in columns if r[c] is not None).encode()).hexdigest()
    numbers = {name: {h: i for i, h in enumerate(sorted({digest(r, c) for r in records}), 1)} for name, c in jobs.FEED_MEMBERS.items()}
    first, last = dt.datetime(2002, 1, 1), dt.datetime(2021, 12, 31)
    wanted = set()
    for r in records:
        day = r["incident_date"]
        known = day is not None and day.time() == dt.time() and first <= day <= last
        plain = [r[c] for c in ("id", "incident_number", "incident_date", "alarm_dttm", "suppression_units", "estimated_property_loss", "lon", "lat", "data_as_of")]
        parts = [None] * 3 if day is None else [day.year, day.month, day.day]
        keys = [numbers[name][digest(r, columns)] for name, columns in jobs.FEED_MEMBERS.items()]
        wanted.add((*plain, *parts, *keys, (day - first).days + 1 if known else None))
    found = jobs.load_from_spec(spark, odd_dir).drop("date_load").collect()
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted) > 10
