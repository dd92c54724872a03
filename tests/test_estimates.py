"""Jobs whose results are estimates or fits, checked against brute-force answers."""

from __future__ import annotations

import numpy as np

from emberstar import jobs
from emberstar.plans.model import response_training_rows
from tests.compare import duckdb_rows

RESPONSES_SQL = """
SELECT battalion, date_diff('microsecond', alarm_dttm, arrival_dttm) / 1e6 AS seconds
FROM (SELECT DISTINCT id, upper(regexp_replace(battalion, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS battalion,
             alarm_dttm, arrival_dttm
      FROM incident_extract
      WHERE id IS NOT NULL AND alarm_dttm IS NOT NULL AND arrival_dttm IS NOT NULL AND arrival_dttm >= alarm_dttm)
"""


def test_distinct_incidents_within_five_percent(spark, odd_dir):
    got = {r.extract_day: (r.rows, r.approx_incidents) for r in jobs.distinct_incidents_approx(spark, odd_dir).collect()}
    _, exact = duckdb_rows(
        odd_dir,
        "SELECT extract_day, COUNT(*), COUNT(DISTINCT id) FROM incident_extract GROUP BY 1",
    )
    assert len(got) == len(exact)
    for day, rows, distinct in exact:
        assert got[day][0] == rows
        assert abs(got[day][1] - distinct) <= 0.05 * distinct


def test_percentiles_within_rank_error(spark, odd_dir):
    _, rows = duckdb_rows(odd_dir, RESPONSES_SQL)
    groups: dict = {}
    for battalion, seconds in rows:
        groups.setdefault(battalion, []).append(seconds)
    got = {r.battalion: r for r in jobs.response_time_percentiles_approx(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for battalion, values in groups.items():
        values = sorted(values)
        n = len(values)
        r = got[battalion]
        assert r.responses == n
        for target, value in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-6]
            assert ranks and min(abs(k - target * n) for k in ranks) <= max(0.01 * n, 1)


def test_response_model_equals_least_squares(spark, smoke_dir):
    extract = jobs.table(spark, smoke_dir, "incident_extract")
    rows = response_training_rows(extract).collect()
    levels = sorted({r.battalion for r in rows})
    x = np.array([[1.0, r.hour] + [1.0 if r.battalion == v else 0.0 for v in levels[1:]] for r in rows])
    y = np.array([r.seconds for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.term: r.coefficient for r in jobs.response_time_model(spark, smoke_dir).collect()}
    terms = ["intercept", "hour"] + [f"battalion={v}" for v in levels[1:]]
    assert list(got) == terms
    assert np.allclose([got[t] for t in terms], beta, rtol=1e-6, atol=1e-4)
