"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.session import scratch_path


def unused_name(taken: Iterable[str], base: str) -> str:
    """``base``, or ``base`` with as many ``_`` before it as keep it apart from ``taken``."""
    lower = {name.lower() for name in taken}
    while base.lower() in lower:
        base = "_" + base
    return base


def id_and_text(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> DataFrame:
    """Only the id (as ``doc_id``) and the text (as ``text``, null read as empty) of ``docs``."""
    return docs.select(
        docs[id_column].alias("doc_id"), F.coalesce(docs[text_column], F.lit("")).alias("text"), *more
    )


def stored(df: DataFrame, name: str, *partition_columns: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work that made the rows, and a
    lost executor takes nothing with it. ``partition_columns`` come last in ``df`` and let
    later steps read only some of the rows.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.partitionBy(*partition_columns).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
