"""Operators on small frames built in the tests, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberstar.functions.dates import incident_timestamp
from emberstar.functions.hashing import hash_expr
from emberstar.functions.text import fold_text
from emberstar.operators.calendar import build_calendar
from emberstar.operators.columns import (
    choose_columns,
    conform_schema,
    normalize_columns,
    select_columns,
    stamp_load_time,
)
from emberstar.operators.keys import KeyConflictError, number_by_hex_key, surrogate_keys
from emberstar.operators.merge import delete_matching, latest_per_key, upsert
from emberstar.operators.star import load_dimension, lookup_date_key
from emberstar.schema import STAGED_SCHEMA


def test_hash_key_vectors(spark):
    rows = [
        ("B01", "01", "7abb738be04d8c26914542c6104199b0"),
        ("B01", "1", "5358b4e1c3e63612062ccf4fc94723a8"),
        ("B01", None, "23a6b509f8c9523a8ae3772ee4f4302b"),
        ("B01", "", "5c9cba80ec7bdb73f72292df333866ad"),
        (None, None, "d41d8cd98f00b204e9800998ecf8427e"),
        ("a|b", "c", "2e077b3ec5932ac3cf914ebdf242b4ee"),
    ]
    df = spark.createDataFrame(rows, "a string, b string, expected string")
    out = df.select(hash_expr(["a", "b"]).alias("k"), "expected").collect()
    assert all(r.k == r.expected for r in out)


def test_null_safe_hash_separates_collisions(spark):
    df = spark.createDataFrame([("x", None), (None, "x"), ("x", ""), ("a|b", "c"), ("a", "b|c")], "a string, b string")
    keys = [r.k for r in df.select(hash_expr(["a", "b"], null_safe=True).alias("k")).collect()]
    assert len(set(keys)) == 5
    one = spark.createDataFrame([("B01", None)], "a string, b string")
    import hashlib

    expected = hashlib.md5(b'["B01",null]').hexdigest()
    assert one.select(hash_expr(["a", "b"], null_safe=True)).first()[0] == expected


def test_incident_date_rule(spark):
    rows = [
        (" 2020-02-29T00:00:00 ", dt.datetime(2020, 2, 29)),
        ("2020-03-01T13:45:00.000", dt.datetime(2020, 3, 1, 13, 45)),
        ("2201-05-03", dt.datetime(2201, 5, 3)),
        ("2019-02-29T00:00:00", None),
        ("10/17/2021", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("2020-02-29 00:00:00", None),
    ]
    df = spark.createDataFrame(rows, "s string, expected timestamp_ntz")
    got = df.select(incident_timestamp("s").alias("t"), "expected").collect()
    assert [r.t for r in got] == [r.expected for r in got]


def test_fold_text(spark):
    # No-break space and tab count as white space.
    df = spark.createDataFrame([("  harbor \t city ",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(fold_text("s")).collect()] == ["HARBOR CITY", "", None]


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Incident Date` int, `Loss ($)` int, `A  B` int")
    assert normalize_columns(df).columns == ["incident_date", "loss_($)", "a__b"]
    clash = spark.createDataFrame([(1, 2)], "`A B` int, a_b int")
    with pytest.raises(ValueError):
        normalize_columns(clash)


def test_choose_columns_precedence():
    cols = ["a", "b", "c"]
    assert choose_columns(cols, include=["c", "a"], exclude=["a"]) == ["c", "a"]
    assert choose_columns(cols, include=[], exclude=["b", "zz"]) == ["a", "c"]
    assert choose_columns(cols) == cols


def test_select_columns_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    assert select_columns(df, exclude=["b"]).count() == 2


def test_stamp_load_time_is_whole_seconds(spark):
    df = spark.createDataFrame([(1,), (2,)], "a int")
    out = stamp_load_time(df, dt.datetime(2021, 10, 1, 8, 30, 15, 999)).collect()
    assert {r.date_load for r in out} == {dt.datetime(2021, 10, 1, 8, 30, 15)}


def test_conform_schema_orders_casts_and_fills(spark):
    df = spark.createDataFrame([("2020-02-29T00:00:00", "7", "extra")], "incident_date string, id string, junk string")
    out = conform_schema(df, STAGED_SCHEMA, date_cols=("incident_date",))
    assert out.columns == STAGED_SCHEMA.fieldNames()
    row = out.first()
    assert row.id == 7 and row.incident_date == dt.datetime(2020, 2, 29) and row.point is None


def test_upsert_vector(spark):
    target = spark.createDataFrame([(1, "keep"), (2, "old"), (2, "older"), (None, "n0")], "k int, v string")
    batch = spark.createDataFrame([(2, "new"), (3, "x"), (3, "y"), (None, "n1")], "k int, v string")
    plain = sorted(upsert(target, batch, "k").collect(), key=str)
    assert sorted(map(tuple, plain), key=str) == sorted(
        [(1, "keep"), (2, "new"), (3, "x"), (3, "y"), (None, "n0"), (None, "n1")], key=str
    )
    nulls = upsert(target, batch, "k", match_nulls=True).collect()
    assert sorted(map(tuple, nulls), key=str) == sorted(
        [(1, "keep"), (2, "new"), (3, "x"), (3, "y"), (None, "n1")], key=str
    )


def test_delete_matching_keeps_repeats(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k int, v string")
    other = spark.createDataFrame([(2,), (None,)], "k int")
    assert sorted(map(tuple, delete_matching(target, other, "k").collect()), key=str) == sorted(
        [(1, "a"), (1, "a"), (None, "c")], key=str
    )


def test_latest_per_key_equals_replayed_upserts(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (1, 2, "c"), (2, 1, "d"), (None, 1, "e"), (None, 3, "f")]
    df = spark.createDataFrame(rows, "k int, day int, v string")
    got = sorted(r.v for r in latest_per_key(df, "k", "day").collect())
    replay = None
    for day in (1, 2, 3):
        batch = df.where(F.col("day") == day)
        replay = batch if replay is None else upsert(replay, batch, "k", match_nulls=True)
    assert got == sorted(r.v for r in replay.collect()) == ["b", "c", "d", "f"]


def test_number_by_hex_key_matches_global_order(spark):
    import hashlib

    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    out = number_by_hex_key(df, "k", "sk", offset=10).collect()
    expected = {k: i + 11 for i, k in enumerate(sorted(keys))}
    assert {r.k: r.sk for r in out} == expected


def test_surrogate_keys_refuse_two_tuples_per_key(spark):
    df = spark.createDataFrame([("aa", "x"), ("aa", "y")], "k string, v string")
    with pytest.raises(KeyConflictError):
        surrogate_keys(df, "k", "sk")


def test_load_dimension_keeps_prior_and_adds_after_max(spark):
    prior = spark.createDataFrame([(5, "bb", "x"), (9, "bb", "x"), (2, "zz", "old")], "sk bigint, k string, v string")
    staged = spark.createDataFrame([("bb", "x"), ("cc", "y"), ("aa", "w")], "k string, v string")
    out = {(r.sk, r.k) for r in load_dimension(prior, staged, "k", "sk").collect()}
    assert out == {(5, "bb"), (9, "bb"), (2, "zz"), (10, "aa"), (11, "cc")}
    again = load_dimension(load_dimension(prior, staged, "k", "sk"), staged, "k", "sk")
    assert again.count() == 5


def test_calendar_vectors(spark):
    cal = build_calendar(spark)
    assert cal.count() == 7305
    got = {r.sk_date: tuple(r)[1:] for r in cal.where(F.col("sk_date").isin(1, 6634, 7305)).collect()}
    assert got[1] == (dt.datetime(2002, 1, 1), 2002, 1, 1, "Tue", "1", "1")
    assert got[6634] == (dt.datetime(2020, 2, 29), 2020, 2, 1, "Sat", "29", "60")
    assert got[7305] == (dt.datetime(2021, 12, 31), 2021, 12, 4, "Fri", "31", "365")


def test_lookup_date_key_exact_and_by_day(spark):
    rows = [(1, dt.datetime(2020, 2, 29)), (2, dt.datetime(2020, 3, 1, 13, 45)), (3, dt.datetime(2022, 1, 1)), (4, None)]
    df = spark.createDataFrame(rows, "id int, t timestamp_ntz")
    cal = build_calendar(spark)
    exact = {r.id: r.sk_date for r in lookup_date_key(df, cal, "t").collect()}
    by_day = {r.id: r.sk_date for r in lookup_date_key(df, cal, "t", by_day=True).collect()}
    assert exact == {1: 6634, 2: None, 3: None, 4: None}
    assert by_day == {1: 6634, 2: 6635, 3: None, 4: None}


def test_split_tables_hashes_before_projecting(spark):
    from emberstar.plans.stage import INCIDENT_TABLES, HashSpec, TableSpec, split_tables

    rows = [(1, "B01", "01", "N", "A", "1"), (1, "B01", "01", "N", "A", "1"), (2, "B01", None, None, "A", "1")]
    df = spark.createDataFrame(rows, "id int, battalion string, station_area string, "
                               "neighborhood_district string, city string, zipcode string")
    out = split_tables(df, INCIDENT_TABLES)
    assert out["incidents"].columns == ["id", "id_district", "id_battalion"]
    assert out["incidents"].count() == 2
    assert {r.id_battalion for r in out["battalion"].collect()} == {
        "7abb738be04d8c26914542c6104199b0",
        "23a6b509f8c9523a8ae3772ee4f4302b",
    }
    with pytest.raises(ValueError):
        split_tables(df, [TableSpec(name="bad", key="", include=("id",))])
    with pytest.raises(ValueError):
        split_tables(df, [TableSpec(name="bad", key="id", include=("nope",), hash_keys=(HashSpec("k", ("id",)),))])


def test_dates_before_a_unicode_line_break_are_read(spark):
    texts = ["2021-10-01\u2028", "\u00a02021-10-01", "2021-10-01\n", "2021-10-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(incident_timestamp("s")).collect()
    assert [r[0] for r in rows] == [dt.datetime(2021, 10, 1)] * 4
