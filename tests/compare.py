"""Bag comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "incident_extract",
    "feed_pages",
    "extract_manifest",
    "dim_battalion_prior",
    "dim_district_prior",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_cols, spark_rows, sql_cols, sql_rows, ignore=()):
    keep = [c for c in sql_cols if c not in ignore]
    assert [c for c in spark_cols if c not in ignore] == keep, (spark_cols, sql_cols)
    si = [spark_cols.index(c) for c in keep]
    qi = [sql_cols.index(c) for c in keep]
    left = bag(tuple(r[i] for i in si) for r in spark_rows)
    right = bag(tuple(r[i] for i in qi) for r in sql_rows)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_sql = list((right - left).items())[:5]
        raise AssertionError(f"rows differ: only in Spark {only_spark}; only in SQL {only_sql}")
