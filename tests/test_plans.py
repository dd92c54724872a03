"""Physical plans: pruned partitions, broadcast lookups, no Python evaluation."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from emberstar import jobs
from emberstar.operators.calendar import build_calendar
from emberstar.operators.star import lookup_date_key
from emberstar.plans.refine import read_refined, refine_extract


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_filter_prunes_folders(spark, smoke_dir):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/refined"
    refine_extract(jobs.table(spark, smoke_dir, "incident_extract"), path, load_time=dt.datetime(2021, 10, 28))
    df = read_refined(spark, path, "year = 2021 AND month = 10")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text
    assert df.where((F.col("year") != 2021) | (F.col("month") != 10)).count() == 0
    assert df.count() == read_refined(spark, path).where("year = 2021 AND month = 10").count()


def test_calendar_lookup_is_broadcast(spark):
    df = spark.createDataFrame([(1, dt.datetime(2020, 2, 29))], "id int, t timestamp_ntz")
    text = plan(lookup_date_key(df, build_calendar(spark), "t"))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_projection_reaches_the_scan(spark, smoke_dir):
    df = jobs.late_arrivals(spark, smoke_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<extract_day:date,incident_date:string>" in text


def test_no_python_evaluation_in_job_plans(spark, smoke_dir):
    for name in ("report_by_district", "correction_history", "incidents_per_day", "feed_vs_extract_diff",
                 "attribute_variants", "lookup_keys", "union_rows"):
        text = plan(getattr(jobs, name)(spark, smoke_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_loss_report_shuffles_only_its_columns(spark, smoke_dir):
    lines = plan(jobs.loss_by_property_use(spark, smoke_dir)).splitlines()
    assert not [line for line in lines if "HashAggregate(" in line and "address#" in line]
