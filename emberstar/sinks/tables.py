"""Loading named tables: appends and truncate-and-load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberstar.operators.columns import conform_schema


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by name; duplicates stay."""
    spark = df.sparkSession
    target = spark.table(name)
    df.select(*target.columns).write.mode("append").saveAsTable(name)


def replace_table(df: DataFrame, name: str, date_cols: tuple[str, ...] = ()) -> None:
    """Empty table ``name`` but keep its definition, then load ``df`` into it.

    Columns are matched by name and converted to the declared types first;
    names, order and types of the table stay as declared.
    """
    spark: SparkSession = df.sparkSession
    declared = spark.table(name).schema
    conform_schema(df, declared, date_cols).write.insertInto(name, overwrite=True)
