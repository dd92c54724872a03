"""Peak load, freshness and quarantine on hand-worked rows, and against plain counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from emberstar import jobs
from emberstar.plans.analytics import battalion_peak_load, fact_freshness
from emberstar.plans.quality import quarantine_summary, reconcile_layers
from emberstar.plans.refine import refine

DAY = dt.date(2021, 10, 1)


def at(minute: int) -> dt.datetime:
    return dt.datetime(2021, 10, 1, 9) + dt.timedelta(minutes=minute)


SPANS = "extract_day date, id long, battalion string, alarm_dttm timestamp_ntz, close_dttm timestamp_ntz"


def test_peak_counts_each_incident_once_and_not_at_its_close(spark):
    next_day = DAY + dt.timedelta(days=1)
    rows = [
        (DAY, 1, "b01 ", at(0), at(10)),
        (DAY, 1, "B01", at(5), at(20)),  # the same incident, in another row
        (DAY, 2, "B01 ", at(20), at(30)),  # begins as the first one closes
        (DAY, 3, "B01", at(25), at(90)),
        (DAY, 4, None, at(0), at(1)),
        (DAY, 5, "B02", at(0), at(60)),
        (next_day, 5, "B02", at(0), None),  # its latest file no longer has a close time
        (DAY, 6, "B03", at(9), at(9)),
        (DAY, None, "B01", at(0), at(99)),
    ]
    found = battalion_peak_load(spark.createDataFrame(rows, SPANS)).collect()
    assert {tuple(r) for r in found} == {("B01", 2, at(25)), (None, 1, at(0))}


def test_peak_matches_a_plain_count(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        start = rng.randint(0, 900)
        rows.append((DAY, i % 500, "B01" if rng.random() < 0.8 else "B02", at(start), at(start + rng.randint(1, 200))))
    found = {r["battalion"]: (r["peak_incidents"], r["peak_start"]) for r in battalion_peak_load(spark.createDataFrame(rows, SPANS)).collect()}
    for name in ("B01", "B02"):
        own = [r for r in rows if r[2] == name]
        open_at = {t: len({r[1] for r in own if r[3] <= t < r[4]}) for t in {r[3] for r in own}}
        peak = max(open_at.values())
        assert found[name] == (peak, min(t for t, n in open_at.items() if n == peak))


def test_freshness_follows_moved_incidents_and_ignores_unchanged_rows(spark):
    day = lambda n: dt.date(2021, 10, n)
    rows = [
        ("a", day(1), 1, "2021-09-30T00:00:00", 0),
        ("b", day(5), 1, "2021-09-29", 0),  # moved to another day
        ("c", day(9), 1, "2021-09-29", 0),  # sent again unchanged
        ("c", day(6), 2, "N/A", 7),
        ("a", day(2), 3, "2021-10-03", 0),
        ("a", day(2), None, "2021-09-01", 1),
        ("b", day(4), None, "2021-09-01", 1),
        ("b", day(3), None, "2021-09-01", 2),
    ]
    extract = spark.createDataFrame(rows, "source_file string, extract_day date, id long, incident_date string, loss int")
    assert {tuple(r) for r in fact_freshness(extract).collect()} == {
        (dt.date(2021, 9, 30), day(9), day(5), 5),
        (dt.date(2021, 9, 29), day(9), day(5), 6),
        (day(3), day(2), day(2), -1),
        (dt.date(2021, 9, 1), day(4), day(3), 32),
    }


def test_quarantine_lists_values_as_delivered(spark):
    """Made-up pages, some with text that is no usable JSON."""
    extract = spark.createDataFrame(
        [("f", 1, "2021-10-01"), ("f", None, "N/A"), ("f", None, "10/01/2021"), ("f", 2, "N/A"), ("f", 3, None), ("f", 4, "  "), ("g", 5, "")],
        "source_file string, id long, incident_date string",
    )
    odd = '[ {"id": "1"}, 1.50 , "a, ]b",[1, {"x":2 }], null,1.50, {"id": "]"}]'
    pages = spark.createDataFrame(
        [(1, 200, '[{"id": "1"}]'), (2, 429, None), (3, 500, '{"e": 1}'), (4, 200, None), (5, 200, '[{"id": '), (6, 200, odd), (7, 200, "[]")],
        "page_id long, http_status int, body string",
    )
    found = {(r["source"], r["file"], r["reason"]): (r["rows"], r["offending_values"]) for r in quarantine_summary(extract, pages).collect()}
    assert found == {
        ("extract", "f", "missing_id"): (2, []),
        ("extract", "f", "bad_date"): (3, ["10/01/2021", "N/A"]),
        ("extract", "f", "null_date"): (2, ["  "]),
        ("extract", "g", "null_date"): (1, [""]),
        ("feed", "2", "http_status"): (1, ["429"]),
        ("feed", "3", "http_status"): (1, ["500"]),
        ("feed", "4", "not_array"): (1, []),
        ("feed", "5", "not_array"): (1, ['[{"id": ']),
        ("feed", "6", "not_object"): (5, ['"a, ]b"', "1.50", '[1, {"x":2 }]', "null"]),
    }


def test_layers_differ_where_a_row_is_missing_doubled_or_changed(spark):
    rows = [(1, "2021-10-01", "x", None), (1, "2021-10-01", "x", None), (2, "2021-10-02", "y", None), (3, "2021-10-03", None, "z"), (4, "N/A", "w", None)]
    columns = "id long, incident_date string, city string, zipcode string"
    refined = lambda kept: refine(spark.createDataFrame(kept, columns), "incident_date")
    compare = lambda kept: {tuple(r)[2]: tuple(r)[3:] for r in reconcile_layers(spark.createDataFrame(rows, columns), refined(kept)).collect()}
    # source rows, refined rows, missing, extra
    same = {1: (2, 2, 0, 0), 2: (1, 1, 0, 0), 3: (1, 1, 0, 0), None: (1, 1, 0, 0)}
    assert compare(rows[::-1]) == same
    assert compare(rows[1:]) == same | {1: (2, 1, 1, 0)}
    assert compare([*rows, rows[2]]) == same | {2: (1, 2, 0, 1)}
    # The same values in other columns, and a row that moved to another day.
    assert compare([*rows[:3], (3, "2021-10-03", "z", None), rows[4]]) == same | {3: (1, 1, 1, 1)}
    assert compare([*rows[:4], (4, "2021-10-05", "w", None)]) == same | {None: (1, 0, 1, 0), 5: (0, 1, 0, 1)}


def test_plain_count_of_freshness(spark, odd_dir):
    """Every incident day of the extract, worked out row by row."""
    rows = jobs.table(spark, odd_dir, "incident_extract").collect()
    versions, found = defaultdict(list), {}
    for r in rows:
        versions[tuple(v for k, v in r.asDict().items() if k not in ("source_file", "extract_day"))].append(r)
    incidents = defaultdict(list)
    for number, same in enumerate(versions.values()):
        key = ("none", number) if same[0]["id"] is None else same[0]["id"]
        incidents[key].append((min(r["extract_day"] for r in same), max(r["extract_day"] for r in same), same[0]["incident_date"]))
    for own in incidents.values():
        for text in {t for _, _, t in own}:
            clean = (text or "").strip()
            if len(clean) < 10 or clean[4] != "-":
                continue
            try:
                day = dt.date.fromisoformat(clean[:10])
            except ValueError:
                continue
            before = found.get(day, (dt.date.min, dt.date.min))
            found[day] = max(before[0], max(o[1] for o in own)), max(before[1], max(o[0] for o in own))
    result = {r["incident_day"]: (r["latest_file_day"], r["latest_version_day"]) for r in jobs.fact_freshness(spark, odd_dir).collect()}
    assert result == found
