"""Matching of made-up records: changed stations, shifted seconds, missing ids and near misses."""

from __future__ import annotations

import datetime as dt

from emberstar import jobs
from emberstar.plans.matching import match_records

START = dt.datetime(2021, 10, 1, 8, 0, 59, 900_000)
EXTRACT = "source_file string, id bigint, alarm_dttm timestamp_ntz, station_area string, neighborhood_district string, address string, first_unit_on_scene string"
FEED = "page_id bigint, record_no int, id bigint, alarm_dttm timestamp_ntz, station_area string, neighborhood_district string"


def later(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def matched(spark, extract, feed=()):
    rows = match_records(spark.createDataFrame(extract, EXTRACT), spark.createDataFrame(list(feed), FEED)).collect()
    return {(r["source"], r["id"]): (r["matched_id"], r["confidence"]) for r in rows}


def test_changed_stations_and_shifted_seconds_match(spark):
    found = matched(
        spark,
        [
            ("a", 7, START, "01", "North", "12 Main St", "E01"),
            ("b", None, START, "2", " north", " 12  main st", "e01"),  # corrected station
            ("c", 9, later(1), "1", "North", "12 Main St", "E01"),  # a second later, in the next minute
            ("d", None, later(3), "1", "North", "12 Main St", "E01"),  # too late for 7, near 9
        ],
        [(500, 0, None, START, "01", "NORTH"), (501, 0, 7, START, "01", "North")],
    )
    assert found == {("b", None): (7, "high"), ("c", 9): (7, "high"), ("d", None): (9, "high"), ("500", None): (7, "high")}


def test_near_misses_stay_apart(spark):
    found = matched(
        spark,
        [
            ("a", 7, START, "01", "North", "12 Main St", "E01"),
            ("b", 8, START, "01", "North", "5 Oak Ave", "T02"),  # the same station at the same time
            ("c", None, START, "03", "South", "9 Elm St", "E03"),
            ("d", 10, later(5), "01", "North", "12 Main St", "E01"),
            ("e", None, None, "01", "North", "12 Main St", "E01"),
        ],
    )
    assert found == {("c", None): (None, "no match"), ("e", None): (None, "no match")}


def test_records_without_any_id_name_their_incident(spark):
    rows = match_records(
        spark.createDataFrame([("a", None, START, "01", "N", "12 Main St", "E01"), ("b", None, later(1), "1", "N", "12 Main St", "E01")], EXTRACT),
        spark.createDataFrame([(500, 0, None, START, "01", "N")], FEED),
    ).collect()
    assert len(rows) == 3 and {(r["matched_id"], r["matched_station"]) for r in rows} == {(None, "1")}
    assert {r["matched_alarm"] for r in rows} == {START}


def test_whole_tables(spark, odd_dir):
    found = jobs.incident_dedup_fuzzy(spark, odd_dir)
    extract, feed = jobs.table(spark, odd_dir, "incident_extract"), jobs.ingest_api_feed(spark, odd_dir)
    missing = extract.where("id is null").count() + feed.where("id is null").count()
    assert found.where("id is null").count() == missing > 0
    assert found.where("id = matched_id or (id is not null and matched_id is null)").isEmpty()
