"""Analyses of the landed extract: volumes, lateness, response times, corrections and losses.

All of them are aggregations that Spark computes partially per partition
before shuffling, so hot members (one station or district holding a large
share of rows) cost one row per partition, not one task. Distinct counts are
two-level aggregations keyed by (group, id), which spreads a hot group over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberstar.functions.dates import incident_timestamp
from emberstar.functions.text import fold_text, trim_space
from emberstar.operators.calendar import DEFAULT_END, DEFAULT_START, date_series
from emberstar.operators.merge import latest_per_key
from emberstar.schema import DIMENSION_ATTRS, FILE_COLS


def with_incident_ts(df: DataFrame, date_col: str = "incident_date", name: str = "_ts") -> DataFrame:
    return df.withColumn(name, incident_timestamp(date_col))


def incidents_per_day(
    spark: SparkSession,
    extract: DataFrame,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
) -> DataFrame:
    """Distinct incident ids per calendar day, every day from ``start`` to ``end``, zeros included."""
    days = date_series(spark, start, end).select("day")
    rows = with_incident_ts(extract.where(F.col("id").isNotNull()))
    rows = rows.select(F.to_date("_ts").alias("day"), "id").where(
        F.col("day").between(F.lit(start), F.lit(end))
    )
    counts = rows.groupBy("day").agg(F.count_distinct("id").alias("incidents"))
    return days.join(counts, "day", "left").select(
        "day", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents")
    )


def monthly_incidents_by_district(extract: DataFrame) -> DataFrame:
    """Distinct ids per incident year, month and folded neighborhood district."""
    rows = with_incident_ts(extract.where(F.col("id").isNotNull())).where(F.col("_ts").isNotNull())
    return rows.groupBy(
        F.year("_ts").cast("int").alias("year"),
        F.month("_ts").cast("int").alias("month"),
        fold_text("neighborhood_district").alias("district"),
    ).agg(F.count_distinct("id").alias("incidents"))


def responses(extract: DataFrame) -> DataFrame:
    """Distinct (id, folded battalion, alarm, arrival) with arrival not before alarm, plus seconds."""
    rows = extract.where(
        F.col("id").isNotNull()
        & F.col("alarm_dttm").isNotNull()
        & F.col("arrival_dttm").isNotNull()
        & (F.col("arrival_dttm") >= F.col("alarm_dttm"))
    ).select(
        "id",
        F.upper(trim_space("battalion")).alias("battalion"),
        "alarm_dttm",
        "arrival_dttm",
    ).distinct()
    seconds = F.timestamp_diff("MICROSECOND", F.col("alarm_dttm"), F.col("arrival_dttm")) / F.lit(1e6)
    return rows.withColumn("seconds", seconds.cast("double"))


def response_time_by_battalion(extract: DataFrame) -> DataFrame:
    """Responses, mean and maximum seconds from alarm to arrival per folded battalion."""
    return responses(extract).groupBy("battalion").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def response_time_percentiles(extract: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact response counts and approximate median and 90th percentile per battalion.

    ``percentile_approx`` keeps a bounded sketch per group and partition, so
    the rank error is at most n / ``accuracy`` whatever the group size.
    """
    return responses(extract).groupBy("battalion").agg(
        F.count(F.lit(1)).alias("responses"),
        F.percentile_approx("seconds", [0.5, 0.9], accuracy).alias("_p"),
    ).select(
        "battalion",
        "responses",
        F.col("_p")[0].alias("p50_seconds"),
        F.col("_p")[1].alias("p90_seconds"),
    )


def distinct_incidents_approx(extract: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct ids per extract day."""
    return extract.groupBy("extract_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).cast("bigint").alias("approx_incidents"),
    )


def top_addresses(extract: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` folded addresses with the most distinct ids, ranked; ties by address."""
    rows = extract.where(F.col("id").isNotNull() & F.col("address").isNotNull())
    counts = rows.groupBy(fold_text("address").alias("address")).agg(
        F.count_distinct("id").alias("incidents")
    )
    # A distributed top-k: each partition keeps its best n, then they merge.
    top = counts.orderBy(F.col("incidents").desc(), F.col("address").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("incidents").desc(), F.col("address").asc()))
    return top.select(rank.cast("int").alias("rank"), "address", "incidents")


def late_arrivals(extract: DataFrame) -> DataFrame:
    """Rows per extract day and lag in days from the incident date to the file day."""
    rows = with_incident_ts(extract).where(F.col("_ts").isNotNull())
    return rows.groupBy(
        "extract_day",
        F.datediff("extract_day", F.to_date("_ts")).cast("int").alias("lag_days"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def correction_history(extract: DataFrame) -> DataFrame:
    """Ids delivered in two or more versions, with the columns that changed.

    A version is a distinct row of the payload (every column but the file
    columns). Versions are formed by one aggregation over whole rows, then
    per id a column changed when its versions hold two values or both NULL and
    a value (min/max and non-NULL counts, no collected lists).
    """
    payload = [c for c in extract.columns if c not in FILE_COLS]
    versions = (
        extract.where(F.col("id").isNotNull())
        .groupBy(*payload)
        .agg(F.min("extract_day").alias("_first"), F.max("extract_day").alias("_last"))
    )
    others = [c for c in payload if c != "id"]
    aggs = [
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_day"),
        F.max("_last").alias("last_day"),
    ]
    for c in others:
        aggs.append(
            (
                (F.min(c) != F.max(c))
                | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
            ).alias(f"_chg_{c}")
        )
    per_id = versions.groupBy("id").agg(*aggs).where(F.col("versions") >= 2)
    changed = F.array_compact(
        F.array(*[F.when(F.col(f"_chg_{c}"), F.lit(c)) for c in others])
    )
    return per_id.select(
        "id", "versions", "first_day", "last_day", F.array_sort(changed).alias("changed_columns")
    )


def loss_by_property_use(current: DataFrame) -> DataFrame:
    """Losses per property use and incident year over the current version of each incident."""
    return current.groupBy("property_use", "year").agg(
        F.count_distinct("id").alias("incidents"),
        F.sum("estimated_property_loss").cast("bigint").alias("property_loss"),
        F.sum("estimated_contents_loss").cast("double").alias("contents_loss"),
        F.count_if(
            F.col("estimated_property_loss").isNotNull() | F.col("estimated_contents_loss").isNotNull()
        ).alias("rows_with_loss"),
    )


def yearly_trend_by_city(extract: DataFrame) -> DataFrame:
    """Distinct ids per folded city and incident year, against the year before."""
    rows = with_incident_ts(extract.where(F.col("id").isNotNull())).where(F.col("_ts").isNotNull())
    counts = rows.groupBy(
        fold_text("city").alias("city"), F.year("_ts").cast("int").alias("year")
    ).agg(F.count_distinct("id").alias("incidents"))
    before = counts.select(
        F.col("city").alias("_city"),
        (F.col("year") + 1).alias("_year"),
        F.col("incidents").alias("prev_incidents"),
    )
    joined = counts.join(
        before,
        counts["city"].eqNullSafe(before["_city"]) & (counts["year"] == before["_year"]),
        "left",
    )
    return joined.select(
        "city",
        "year",
        "incidents",
        "prev_incidents",
        (F.col("incidents") - F.col("prev_incidents")).alias("change"),
    )


def daily_volume_anomalies(extract: DataFrame, window_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Rows per extract day against the mean and sample deviation of the preceding days.

    The window runs over the per-day counts (one row per day), never over rows.
    """
    per_day = extract.groupBy("extract_day").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy("extract_day").rowsBetween(-window_days, -1)
    stats = per_day.select(
        "extract_day",
        "rows",
        F.avg("rows").over(w).alias("trailing_mean"),
        F.stddev_samp("rows").over(w).alias("trailing_std"),
    )
    anomaly = F.coalesce(
        F.abs(F.col("rows") - F.col("trailing_mean")) > F.lit(sigmas) * F.col("trailing_std"),
        F.lit(False),
    )
    return stats.withColumn("anomaly", anomaly)


def _attribute_values(df: DataFrame, attrs: Sequence[str]) -> DataFrame:
    return df.select("id", *attrs).unpivot(
        ids=["id"], values=list(attrs), variableColumnName="attribute", valueColumnName="value"
    )


def feed_vs_extract_diff(
    extract: DataFrame, feed: DataFrame, attrs: Sequence[str] = tuple(DIMENSION_ATTRS)
) -> DataFrame:
    """Per id in both sources and attribute: differing sets of delivered values.

    Values are made distinct per (id, attribute, side) before they are
    collected, so a set holds only the distinct spellings of one incident.
    """
    ext = extract.where(F.col("id").isNotNull())
    fd = feed.where(F.col("id").isNotNull())
    common = ext.select("id").distinct().join(fd.select("id").distinct(), "id")
    empty = F.array().cast("array<string>")

    def sets(df: DataFrame, name: str) -> DataFrame:
        vals = _attribute_values(df.join(common, "id", "left_semi"), attrs)
        vals = vals.where(F.col("value").isNotNull()).distinct()
        return vals.groupBy("id", "attribute").agg(F.array_sort(F.collect_list("value")).alias(name))

    base = common.select("id", F.explode(F.array(*[F.lit(a) for a in attrs])).alias("attribute"))
    joined = base.join(sets(ext, "extract_values"), ["id", "attribute"], "left").join(
        sets(fd, "feed_values"), ["id", "attribute"], "left"
    )
    out = joined.select(
        "id",
        "attribute",
        F.coalesce("extract_values", empty).alias("extract_values"),
        F.coalesce("feed_values", empty).alias("feed_values"),
    )
    return out.where(F.col("extract_values") != F.col("feed_values"))


def attribute_variants(extract: DataFrame, attrs: Sequence[str] = tuple(DIMENSION_ATTRS)) -> DataFrame:
    """Folded attribute values delivered in two or more spellings, with row counts."""
    vals = extract.select(*attrs).unpivot(
        ids=[], values=list(attrs), variableColumnName="column", valueColumnName="value"
    ).where(F.col("value").isNotNull())
    per_value = vals.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_rows"))
    folded = per_value.withColumn("folded", fold_text("value"))
    return (
        folded.groupBy("column", "folded")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.array_sort(F.collect_list("value")).alias("variants"),
            F.sum("_rows").alias("rows"),
        )
        .where(F.col("_n") >= 2)
        .select("column", "folded", "variants", F.col("rows").cast("bigint").alias("rows"))
    )


def fact_freshness(extract: DataFrame) -> DataFrame:
    """How late corrections of each day's incidents still arrive.

    A version is a distinct payload (all but the file columns), new on the first file day that
    brought it. An incident counts for every day that one of its rows has as incident date, so a
    correction that moves it counts for the old day too; rows without an id are incidents of
    their own. Per incident day: ``latest_file_day`` with unchanged re-sends, ``latest_version_day``
    without them, and ``lag_days`` from the incident day to the latter.
    """
    payload = [c for c in extract.columns if c not in FILE_COLS]
    versions = extract.groupBy(*payload).agg(F.min("extract_day").alias("first"), F.max("extract_day").alias("last"))
    versions = versions.select("id", F.to_date(incident_timestamp("incident_date")).alias("incident_day"), "first", "last")
    known = versions.where(F.col("id").isNotNull())
    incidents = known.groupBy("id").agg(F.max("first").alias("first"), F.max("last").alias("last"))
    dated = known.select("id", "incident_day").distinct().join(incidents, "id")
    per_day = dated.unionByName(versions.where(F.col("id").isNull())).where(F.col("incident_day").isNotNull())
    return per_day.groupBy("incident_day").agg(
        F.max("last").alias("latest_file_day"), F.max("first").alias("latest_version_day")
    ).withColumn("lag_days", F.datediff("latest_version_day", "incident_day"))


def battalion_peak_load(extract: DataFrame) -> DataFrame:
    """The most incidents that each battalion had open at one time, and when that first was so.

    The rows of an id's latest file day keep it open from alarm (included) to close (excluded),
    where both are known and in order. An id counts once at any instant, and at each battalion
    that its rows name; battalions are compared without case and outer white space.

    A sweep over the instants at which the number changes: changes are added up per hour first,
    the hours' running totals give each hour its starting number, and only the changes within
    an hour are run through together. So a busy battalion is spread over many tasks.
    """
    current = latest_per_key(extract.where(F.col("id").isNotNull()), "id", "extract_day", match_nulls=False)
    spans = current.where(F.col("close_dttm") > F.col("alarm_dttm")).select(
        F.upper(trim_space("battalion")).alias("battalion"), "id", F.col("alarm_dttm").alias("start"), F.col("close_dttm").alias("end")
    ).distinct()
    # Overlapping spans of one id become one: a span opens where all earlier ones have closed.
    by_start = Window.partitionBy("battalion", "id").orderBy("start", "end")
    closed = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("opens", F.coalesce(F.col("start") > closed, F.lit(True)).cast("int"))
    spans = spans.withColumn("part", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy("battalion", "id", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))

    change = lambda at, by: merged.select("battalion", F.col(at).alias("at"), F.lit(by).alias("change"))
    changes = change("start", 1).unionByName(change("end", -1)).groupBy("battalion", "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("hour", F.date_trunc("hour", "at"))
    by_hour = Window.partitionBy("battalion").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("battalion", "hour").agg(F.sum("change").alias("change"))
    hours = hours.select(
        F.col("battalion").alias("_battalion"), F.col("hour").alias("_hour"), F.coalesce(F.sum("change").over(by_hour), F.lit(0)).alias("before")
    )
    changes = changes.join(hours, F.col("battalion").eqNullSafe(F.col("_battalion")) & (F.col("hour") == F.col("_hour")))
    within = Window.partitionBy("battalion", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = changes.select("battalion", "at", (F.col("before") + F.sum("change").over(within)).alias("open"))
    peaks = counted.groupBy("battalion", "open").agg(F.min("at").alias("at")).groupBy("battalion")
    return peaks.agg(F.max("open").alias("peak_incidents"), F.max_by("at", "open").alias("peak_start"))
