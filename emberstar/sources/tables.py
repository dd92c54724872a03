"""Named tables: reading whole tables, from the catalog or a database, and registering datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_table(
    spark: SparkSession,
    name: str,
    url: str | None = None,
    column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a whole table by name: from the session catalog, or over JDBC when ``url`` is given.

    Over JDBC the read can be split into ``num_partitions`` parallel slices
    over a numeric ``column``; the bounds only shape the slices (the first
    and last slices are open-ended), so every row is returned exactly once.
    """
    if url is None:
        return spark.table(name)
    props = dict(properties or {})
    if column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a sliced read needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(
            url,
            name,
            column=column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, name, properties=props)


def _quote_part(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> str:
    return ".".join(map(_quote_part, name.split(".")))


def literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_dataset(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    partition_cols: Sequence[str] = (),
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Make the files at ``path`` queryable as table ``name``, partitions included.

    The table is external: dropping it leaves the files. Without a ``schema`` its columns come
    from the files and folder names. Reader ``options`` are kept with the table; CSV files are
    read with a header, doubled quotes and quoted line breaks unless they say otherwise. Partitions are then
    discovered, since a partitioned table with none registered reads as empty. Call
    ``discover_partitions`` again after later writes.
    """
    given = ({"header": "true", "escape": '"', "multiLine": "true"} if fmt == "csv" else {}) | dict(options or {})
    if schema is None:
        schema = spark.read.options(**given).format(fmt).load(path).schema
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
    columns = ", ".join(f"{_quote_part(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE {quoted(name)} ({columns}) USING {fmt}"
    if given:
        ddl += " OPTIONS (" + ", ".join(f"{literal(k)} = {literal(v)}" for k, v in given.items()) + ")"
    if partition_cols:
        ddl += f" PARTITIONED BY ({', '.join(map(_quote_part, partition_cols))})"
    spark.sql(f"{ddl} LOCATION {literal(path)}")
    if partition_cols:
        discover_partitions(spark, name)
    return spark.table(name)


def discover_partitions(spark: SparkSession, name: str) -> None:
    """Register every partition folder found under the table's location."""
    spark.catalog.recoverPartitions(name)
