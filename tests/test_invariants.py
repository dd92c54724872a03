"""Invariants of the star schema over the small test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emberstar import jobs
from emberstar.plans import reports
from emberstar.plans.warehouse import star_frames

LOAD_TIME = dt.datetime(2021, 10, 28, 6, 0, 0)


def _star(spark, folder, extract):
    return star_frames(
        spark,
        extract,
        LOAD_TIME,
        jobs.table(spark, folder, "dim_battalion_prior"),
        jobs.table(spark, folder, "dim_district_prior"),
    )


def test_reports_sum_to_the_fact_and_fact_equals_staging(spark, odd_dir):
    star = _star(spark, odd_dir, jobs.table(spark, odd_dir, "incident_extract"))
    n_fact = star.fact.count()
    assert n_fact == star.staged_incidents.count()
    for report in (reports.count_by_district(star.fact, star.dim_district),
                   reports.count_by_city(star.fact, star.dim_district),
                   reports.count_by_quarter(star.fact, star.dim_date)):
        assert report.agg(F.sum("amount_incidents")).first()[0] == n_fact
    by_battalion = reports.count_by_battalion(star.fact, star.dim_battalion)
    null_ids = star.fact.where(F.col("id").isNull()).count()
    assert by_battalion.agg(F.sum("amount_incidents")).first()[0] + null_ids == n_fact


def test_results_do_not_depend_on_input_partitioning(spark, smoke_dir):
    extract = jobs.table(spark, smoke_dir, "incident_extract")
    one = _star(spark, smoke_dir, extract.coalesce(1))
    many = _star(spark, smoke_dir, extract.repartition(13, "address"))
    for a, b in ((one.dim_district, many.dim_district), (one.fact, many.fact)):
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
