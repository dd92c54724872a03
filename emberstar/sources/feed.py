"""Feed pages: fetched HTTP responses whose body is a JSON array of incident records."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys the feed sends per record. Every scalar arrives as JSON text; reading
# them all as strings first means a number sent without quotes is kept too.
RECORD_SCHEMA = (
    "struct<"
    "id:string, incident_number:string, incident_date:string, alarm_dttm:string, "
    "battalion:string, station_area:string, neighborhood_district:string, city:string, "
    "zipcode:string, primary_situation:string, suppression_units:string, "
    "estimated_property_loss:string, data_as_of:string, "
    "point:struct<type:string, coordinates:array<double>>>"
)


def _timestamp(c: str):
    # ISO text with optional 'T' time and fraction; anything else gives NULL.
    return F.trim(F.col(c)).try_cast("timestamp_ntz")


def _is_object(element: Column) -> Column:
    return F.ltrim(element).startswith("{")


def split_feed_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fetched pages into usable pages with parsed arrays and quarantined ones.

    A page is usable when ``http_status`` is 200 and its body parses as a JSON
    array (a lone object, truncated text or NULL body does not). Returns
    ``(usable, quarantine)``; ``quarantine`` holds ``page_id``, ``fetched_at``,
    ``http_status`` and a ``reason``. A usable page with elements that are not objects is listed
    there too, with their number; its other elements are kept.
    """
    elements = F.from_json("body", "array<string>")
    checked = pages.withColumn("_len", F.json_array_length("body")).withColumn(
        "_odd", F.size(F.filter(elements, lambda e: ~F.coalesce(_is_object(e), F.lit(False))))
    )
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), F.lit("empty body"))
        .when(F.col("_len").isNull(), F.lit("body is not a JSON array"))
    )
    checked = checked.withColumn("reason", reason)
    usable = checked.where(F.col("reason").isNull()).drop("reason", "_len", "_odd")
    partly = F.when(F.col("_odd") > 0, F.concat(F.col("_odd").cast("string"), F.lit(" array elements are not objects")))
    quarantine = checked.select(
        "page_id", "fetched_at", "http_status", F.coalesce("reason", partly).alias("reason")
    ).where(F.col("reason").isNotNull())
    return usable, quarantine


_BETWEEN = re.compile(r"[\s,]*")


def _non_objects(body: str) -> list[str]:
    """The elements of a JSON array that are no objects, exactly as written in ``body``."""
    decoder, found = json.JSONDecoder(strict=False), []
    at = _BETWEEN.match(body, body.index("[") + 1).end()
    while at < len(body) and body[at] != "]":
        value, end = decoder.raw_decode(body, at)
        if not isinstance(value, dict):
            found.append(body[at:end])
        at = _BETWEEN.match(body, end).end()
    return found


def page_problems(pages: DataFrame) -> DataFrame:
    """Everything that ``split_feed_pages`` sets aside: ``page_id``, ``reason`` and the offending ``value``.

    A page fails with ``http_status`` or as ``not_array`` (its value is the body); each element of a
    usable page that is no object is a row with ``not_object``. Only pages with such elements are
    read in Python, since Spark's JSON functions do not give back an element as it was written.
    """
    bad_status = ~F.col("http_status").eqNullSafe(F.lit(200))
    no_array = F.json_array_length("body").isNull()
    failed = pages.where(bad_status | no_array).select(
        "page_id",
        F.when(bad_status, "http_status").otherwise("not_array").alias("reason"),
        F.when(bad_status, F.col("http_status").cast("string")).otherwise(F.col("body")).alias("value"),
    )
    odd = F.exists(F.from_json("body", "array<string>"), lambda e: ~F.coalesce(_is_object(e), F.lit(False)))
    elements = F.explode(F.udf(_non_objects, "array<string>")("body"))
    partly = pages.where(~bad_status & ~no_array & odd)
    return failed.unionByName(partly.select("page_id", F.lit("not_object").alias("reason"), elements.alias("value")))


def feed_records(usable_pages: DataFrame) -> DataFrame:
    """One typed row per record of usable pages, numbered from 0 in body order.

    ``id`` and ``incident_number`` become bigint, the two counts int, the
    three time keys timestamps; other keys stay text; ``lon`` and ``lat`` come
    from the point's coordinates. Absent keys, JSON null and text that does
    not convert give NULL. Each page is parsed inside its own task.
    """
    elements = usable_pages.select(
        "page_id", "fetched_at", F.posexplode(F.from_json("body", "array<string>")).alias("record_no", "element")
    )
    parsed = elements.where(_is_object(F.col("element"))).select(
        "page_id", "fetched_at", "record_no", F.from_json("element", RECORD_SCHEMA).alias("r")
    )
    r = "r."
    return parsed.select(
        "page_id",
        F.col("record_no").cast("int").alias("record_no"),
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        F.trim(F.col(r + "id")).try_cast("bigint").alias("id"),
        F.trim(F.col(r + "incident_number")).try_cast("bigint").alias("incident_number"),
        _timestamp(r + "incident_date").alias("incident_date"),
        _timestamp(r + "alarm_dttm").alias("alarm_dttm"),
        F.col(r + "battalion").alias("battalion"),
        F.col(r + "station_area").alias("station_area"),
        F.col(r + "neighborhood_district").alias("neighborhood_district"),
        F.col(r + "city").alias("city"),
        F.col(r + "zipcode").alias("zipcode"),
        F.col(r + "primary_situation").alias("primary_situation"),
        F.trim(F.col(r + "suppression_units")).try_cast("int").alias("suppression_units"),
        F.trim(F.col(r + "estimated_property_loss")).try_cast("int").alias("estimated_property_loss"),
        F.col(r + "point.coordinates").getItem(0).alias("lon"),
        F.col(r + "point.coordinates").getItem(1).alias("lat"),
        _timestamp(r + "data_as_of").alias("data_as_of"),
    )
