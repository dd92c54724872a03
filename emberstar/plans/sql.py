"""Configurable SQL over named tables: bind frames to view names, run a query."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# The fact query of the load: every staged incident with its battalion,
# district and date keys, by plain left joins (a key stored twice yields
# two rows; no match gives NULL).
FACT_KEYS_SQL = """
SELECT s.*, b.sk_battalion, d.sk_district, c.sk_date
FROM staged_incidents s
LEFT JOIN dim_battalion b ON s.id_battalion = b.id_battalion
LEFT JOIN dim_district d ON s.id_district = d.id_district
LEFT JOIN dim_date c ON s.incident_date = c.date
"""


def sql_transform(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register each frame under its view name and run ``query`` over them.

    Views are session-scoped temporary views, so the query is planned by
    Catalyst like any DataFrame code (pushdown and join choice included).
    """
    if not query or not query.strip():
        raise ValueError("sql_transform needs a query")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
