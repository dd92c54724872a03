"""Projections: renaming, column choice, load stamps, date parts and typed conformance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

from emberstar.functions.dates import date_parts, incident_timestamp
from emberstar.session import whole_seconds


def normalized_name(name: str) -> str:
    """Lower-case a column name and replace each space with '_'; nothing else changes."""
    return name.replace(" ", "_").lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case with spaces as underscores, keeping order.

    Raises ``ValueError`` when two names become equal, instead of producing a
    frame with ambiguous columns.
    """
    names = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def choose_columns(
    columns: Sequence[str],
    include: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
) -> list[str]:
    """Pick columns by an include list, else by an exclude list, else all.

    Include wins when both are non-empty; an empty list counts as absent.
    Exclusion keeps input order, compares names exactly and ignores unknown names.
    """
    if include:
        return list(include)
    if exclude:
        dropped = set(exclude)
        return [c for c in columns if c not in dropped]
    return list(columns)


def select_columns(
    df: DataFrame,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the chosen columns of every row (duplicates kept)."""
    return df.select(*choose_columns(df.columns, include, exclude))


def column_ref(name: str) -> Column:
    """A reference to a column by its exact name, even with spaces, dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def load_time_column(load_time: datetime | None = None, name: str = "date_load") -> Column:
    """The run's load time as a literal: fixed once on the driver, whole seconds.

    A literal (not ``current_timestamp``) means a retried task writes the same value.
    """
    return F.lit(whole_seconds(load_time)).cast("timestamp_ntz").alias(name)


def stamp_load_time(
    df: DataFrame, load_time: datetime | None = None, name: str = "date_load"
) -> DataFrame:
    """Add one whole-second load time, equal in every row of the run."""
    return df.withColumn(name, load_time_column(load_time, name))


def date_part_columns(df: DataFrame, date_col: str) -> dict[str, Column]:
    """Integer ``year``, ``month``, ``day`` expressions of a delivered date column.

    Text goes through the incident date rule (NULL parts when unusable);
    date and timestamp columns are used directly.
    """
    field = df.schema[date_col].dataType
    if isinstance(field, (TimestampNTZType, TimestampType, DateType)):
        ts = column_ref(date_col)
    else:
        ts = incident_timestamp(column_ref(date_col))
    return date_parts(ts)


def add_date_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Add integer ``year``, ``month``, ``day`` of a delivered date column.

    Existing columns of those names are replaced.
    """
    return df.withColumns(date_part_columns(df, date_col))


def conform_schema(df: DataFrame, schema: StructType, date_cols: Sequence[str] = ()) -> DataFrame:
    """Order and convert columns to a declared schema, matching by name.

    A declared column missing from the input is NULL, extra columns are dropped.
    Columns in ``date_cols`` that arrive as text go through the incident date
    rule; other conversions are Spark casts that give NULL instead of failing.
    """
    present = set(df.columns)
    out = []
    for field in schema.fields:
        if field.name not in present:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        current = df.schema[field.name].dataType
        if current == field.dataType:
            out.append(F.col(field.name))
        elif field.name in date_cols and current.typeName() == "string":
            out.append(incident_timestamp(field.name).cast(field.dataType).alias(field.name))
        else:
            out.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*out)
