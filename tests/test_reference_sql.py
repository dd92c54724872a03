"""Each job with a reference SQL file returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from emberstar import jobs
from emberstar.plans import reference
from tests.compare import assert_same_bag, duckdb_rows


@pytest.mark.parametrize("name", reference.names())
@pytest.mark.parametrize("folder", ["smoke_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, path)
    rows = df.collect()
    cols, expected = duckdb_rows(path, reference.reference_sql(name))
    assert_same_bag(df.columns, rows, cols, expected)


@pytest.mark.parametrize("name", reference.names_without_load_time())
@pytest.mark.parametrize("folder", ["smoke_dir", "odd_dir"])
def test_job_matches_reference_sql_apart_from_load_time(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, path)
    rows = df.collect()
    cols, expected = duckdb_rows(path, reference.reference_sql_without_load_time(name))
    assert_same_bag(df.columns, rows, cols, expected, ignore=("date_load",))
