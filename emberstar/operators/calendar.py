"""The calendar dimension: one row per day between two bounds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.functions.dates import calendar_columns

# Bounds of the fixed incident calendar: 2002-01-01 to 2021-12-31, both included.
DEFAULT_START = date(2002, 1, 1)
DEFAULT_END = date(2021, 12, 31)


def date_series(spark: SparkSession, start: date, end: date, name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Generated from ``spark.range`` so the rows are spread over partitions
    rather than exploded from one array in one task.
    """
    if start > end:
        raise ValueError(f"calendar start {start} is after its end {end}")
    n = (end - start).days + 1
    return spark.range(n).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name),
        (F.col("id") + 1).alias("_offset"),
    )


def calendar_attributes(df: DataFrame, day_col: str) -> DataFrame:
    """Calendar attributes for each row's day (see ``calendar_columns``)."""
    day = F.col(day_col).cast("date")
    cols = calendar_columns(day)
    return df.select(*[c.alias(n) for n, c in cols.items()])



def build_calendar(
    spark: SparkSession, start: date = DEFAULT_START, end: date = DEFAULT_END
) -> DataFrame:
    """The keyed date dimension; ``sk_date`` counts days from ``start`` (1 = start).

    Keys depend only on the start, so it must stay fixed between loads.
    """
    days = date_series(spark, start, end)
    cols = calendar_columns(F.col("day"))
    return days.select(
        F.col("_offset").cast("bigint").alias("sk_date"),
        *[c.alias(n) for n, c in cols.items()],
    )
