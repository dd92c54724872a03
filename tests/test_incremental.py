"""Incremental refinement that is cut off between its data write and its record of the day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberstar.plans import refine as plan


@pytest.mark.parametrize("written", ["all", "some", "none"])
def test_a_run_that_was_cut_off_adds_each_row_once(spark, tmp_path, monkeypatch, written):
    days = [dt.date(2021, 10, 1), dt.date(2021, 10, 2)]
    rows = [(day, i, "2021-09-30T00:00:00") for day in days for i in (1, 1, 2)]
    extract = spark.createDataFrame(rows, "extract_day date, id long, incident_date string")
    refined, state = str(tmp_path / "refined"), str(tmp_path / "state")
    write = plan.write_partitioned

    def cut_off(rows, *args, **kwargs):
        if written != "none":
            # A crash while files are moved into place leaves a part of them, here one of two equal rows.
            write(rows if written == "all" else rows.dropDuplicates(["extract_day"]), *args, **kwargs)
        raise KeyboardInterrupt

    for last in days:
        landed = extract.where(extract.extract_day <= last)
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(plan, "write_partitioned", cut_off)
            plan.incremental_refine(spark, landed, refined, state)
        for _ in range(2):
            assert plan.incremental_refine(spark, landed, refined, state) == last
        found = plan.read_refined(spark, refined).select("extract_day", "id").collect()
        assert sorted(map(tuple, found)) == [row[:2] for row in rows if row[0] <= last]


def test_quarantine_holds_missing_and_unusable_dates(spark, tmp_path):
    rows = [("a", 1, "2021-10-01"), ("a", None, "2021-10-01"), ("a", 2, None), ("a", 3, " "), ("a", None, "N/A")]
    extract = spark.createDataFrame(rows, "source_file string, id long, incident_date string")
    plan.validate_extract(extract.withColumn("extract_day", F.lit(dt.date(2021, 10, 2))), str(tmp_path / "q")).collect()
    found = [tuple(r) for r in spark.read.parquet(str(tmp_path / "q")).select("id", "reason").collect()]
    assert sorted(found, key=str) == [
        (2, "missing incident date"), (3, "missing incident date"), (None, "missing id"), (None, "missing id; unusable incident date"),
    ]
