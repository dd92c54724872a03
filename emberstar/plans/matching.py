"""Matching records of one incident across extract files and the feed, without relying on ids."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberstar.functions.text import fold_text, trim_space

# What a record says about an incident, besides its time: points where both agree or differ.
POINTS = {"station": (1, -1), "district": (1, -1), "address": (2, -2), "unit": (1, -1)}
SAME_TIME, NEAR_TIME, LEAST_POINTS, SURE_POINTS = 2, 1, 3, 4
# Records are compared if they share a place and are this close in time. Candidates are looked up
# by place and minute, so a busy station is spread over its minutes.
TOLERANCE_S, BAND_S = 2, 60


def _described(df: DataFrame, origin: str, source: str) -> DataFrame:
    """The matching columns of a source, codes and spellings folded; a column it lacks is NULL."""
    given = lambda name, value: (value if name in df.columns else F.lit(None).cast("string")).alias(
        {"station_area": "station", "neighborhood_district": "district", "first_unit_on_scene": "unit"}.get(name, name)
    )
    return df.select(
        F.lit(origin).alias("origin"),
        F.col(source).cast("string").alias("source"),
        (F.col("record_no") if "record_no" in df.columns else F.lit(None).cast("int")).alias("record_no"),
        "id",
        "alarm_dttm",
        # Station codes arrive as '01' or '1'; compare them without leading zeros.
        given("station_area", F.regexp_replace(trim_space("station_area"), "^0+(?=.)", "")),
        given("neighborhood_district", fold_text("neighborhood_district")),
        *[given(c, F.nullif(fold_text(c), F.lit(""))) if c in df.columns else given(c, F.lit(None)) for c in ("address", "first_unit_on_scene")],
    )


def _score(a: str, b: str) -> Column:
    """Points for agreement; what one of the records does not say counts for nothing."""
    same = lambda name: F.col(f"{a}.{name}") == F.col(f"{b}.{name}")
    points = [F.when(same(name), yes).when(~same(name), no).otherwise(0) for name, (yes, no) in POINTS.items()]
    return reduce(add, points, F.when(same("alarm_dttm"), SAME_TIME).otherwise(NEAR_TIME))


def match_records(extract: DataFrame, feed: DataFrame) -> DataFrame:
    """Records without an id, or with another one than a record of the same incident.

    Records match if their alarms are at most two seconds apart and they agree well enough on
    station, district, address and first unit, as far as both carry them (``_score``). So a
    corrected station or a shifted second does not keep them apart, and two incidents that
    began together elsewhere stay apart. Each record is led to its best match, the one with the
    smallest id where several are equally good, or to an earlier record where none has an id.

    Every record without an id is returned. ``matched_id`` is NULL where no match has one; such
    records of one incident share ``matched_alarm`` and ``matched_station``. ``confidence`` is ``high`` from
    four points on, else ``review``, or ``no match`` for a record that was led nowhere, as all without
    an alarm time are. Equal records are compared once.
    """
    records = _described(extract, "extract", "source_file").unionByName(_described(feed, "feed", "page_id"))
    facts = ["id", "alarm_dttm", *POINTS]
    records = records.withColumn("key", F.md5(F.to_json(F.struct(*facts))))
    distinct = records.where(F.col("alarm_dttm").isNotNull()).select("key", *facts).distinct()

    seconds = F.unix_micros(F.col("alarm_dttm").cast("timestamp")) / 1_000_000
    band = lambda shift: F.floor((seconds + shift) / BAND_S)
    places = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}:"), F.col(c))) for c in ("station", "district", "address")]))
    placed = distinct.withColumn("seconds", seconds).withColumn("place", F.explode(places))
    a = placed.withColumn("band", band(0)).alias("a")
    b = placed.withColumn("band", F.explode(F.array_distinct(F.array(band(-TOLERANCE_S), band(TOLERANCE_S))))).alias("b")
    # A record is led to one with a smaller id, or with an id at all, or else to an earlier one.
    order = lambda side: F.struct(F.col(f"{side}.id").isNull(), F.coalesce(f"{side}.id", F.lit(0)), f"{side}.alarm_dttm", f"{side}.key")
    other = ~F.col("a.id").eqNullSafe(F.col("b.id")) | F.col("a.id").isNull()
    close = F.abs(F.col("a.seconds") - F.col("b.seconds")) <= TOLERANCE_S
    pairs = a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.band") == F.col("b.band")) & close & other & (order("b") < order("a")))
    scored = pairs.select(
        F.col("a.key").alias("key"),
        F.struct(
            (-_score("a", "b")).alias("minus_score"),
            F.col("b.id").isNull().alias("unknown"),
            F.col("b.id").alias("id"),
            F.col("b.alarm_dttm").alias("alarm"),
            F.col("b.station").alias("station"),
        ).alias("match"),
    ).where(F.col("match.minus_score") <= -LEAST_POINTS)
    best = scored.groupBy("key").agg(F.min("match").alias("match"))

    score = -F.col("match.minus_score")
    doubtful = records.join(best, "key", "left").where(F.col("id").isNull() | F.col("match").isNotNull())
    led = doubtful.select(
        *[c for c in records.columns if c != "key"],
        F.col("match.id").alias("matched_id"),
        F.coalesce("match.alarm", "alarm_dttm").alias("matched_alarm"),
        F.when(F.col("match").isNull(), F.col("station")).otherwise(F.col("match.station")).alias("matched_station"),
        score.alias("score"),
        F.when(F.col("id").isNull(), "missing id").otherwise("different id").alias("reason"),
        F.when(score >= SURE_POINTS, "high").when(score.isNotNull(), "review").otherwise("no match").alias("confidence"),
    )
    return led
