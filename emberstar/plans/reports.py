"""Count reports over the star schema.

Each report starts from the fact, joins a dimension by surrogate key keeping
unmatched fact rows, and counts per attribute value as stored. Members
without incidents do not appear; unmatched facts and NULL attributes share
one NULL group. Dimensions are broadcast after a size check, and the
aggregation is partial per partition, so a hot member costs one row per
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberstar.operators.star import join_dimension


def count_by_district(fact: DataFrame, dim_district: DataFrame) -> DataFrame:
    """Incidents (fact rows) per neighborhood district."""
    joined = join_dimension(fact, dim_district, "sk_district", ["neighborhood_district"])
    return joined.groupBy(F.col("neighborhood_district").alias("district")).agg(
        F.count(F.lit(1)).alias("amount_incidents")
    )


def count_by_city(fact: DataFrame, dim_district: DataFrame) -> DataFrame:
    """Incidents (fact rows) per city."""
    joined = join_dimension(fact, dim_district, "sk_district", ["city"])
    return joined.groupBy("city").agg(F.count(F.lit(1)).alias("amount_incidents"))


def count_by_battalion(fact: DataFrame, dim_battalion: DataFrame) -> DataFrame:
    """Incidents per battalion and station area; rows with a NULL id are not counted."""
    joined = join_dimension(fact, dim_battalion, "sk_battalion", ["battalion", "station_area"])
    return joined.groupBy("battalion", "station_area").agg(F.count("id").alias("amount_incidents"))


def count_by_quarter(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Incidents per calendar year and quarter; unmatched dates form one NULL group."""
    cal = F.broadcast(calendar.select("sk_date", "year", "quarter"))
    joined = fact.select("sk_date").join(cal, "sk_date", "left")
    return joined.groupBy("year", "quarter").agg(F.count(F.lit(1)).alias("amount_incidents"))


def battalion_year_matrix(
    fact: DataFrame, dim_battalion: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Incidents with an id per battalion (as stored) and calendar year."""
    joined = join_dimension(fact.select("id", "sk_battalion", "sk_date"), dim_battalion,
                            "sk_battalion", ["battalion"])
    cal = F.broadcast(calendar.select("sk_date", "year"))
    joined = joined.join(cal, "sk_date", "left")
    return joined.groupBy("battalion", "year").agg(F.count("id").alias("amount_incidents"))
