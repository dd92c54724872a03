"""Refined rows to staged tables: hash keys, split, deduplicate and upsert."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from emberstar.functions.hashing import hash_expr
from emberstar.operators.columns import choose_columns, conform_schema
from emberstar.operators.merge import upsert
from emberstar.schema import (
    BATTALION_ATTRS,
    BATTALION_KEY,
    DISTRICT_ATTRS,
    DISTRICT_KEY,
    STAGED_SCHEMA,
)


@dataclass(frozen=True)
class HashSpec:
    """A hash key column ``name`` over ``cols`` (in that order)."""

    name: str
    cols: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    """One table split out of a wide table.

    ``include`` wins over ``exclude`` when both are non-empty; with neither,
    every column is kept. ``hash_keys`` are added before any table is
    projected, so every table may select any of them. ``key`` is the column
    the table is upserted by. With a ``schema`` the rows are converted to it
    (text in ``date_cols`` by the incident date rule) before repeats go.
    """

    name: str
    key: str
    include: tuple[str, ...] = ()
    exclude: tuple[str, ...] = ()
    hash_keys: tuple[HashSpec, ...] = ()
    schema: StructType | None = None
    date_cols: tuple[str, ...] = ()


def split_tables(
    df: DataFrame, specs: Sequence[TableSpec], null_safe: bool = False
) -> dict[str, DataFrame]:
    """Split one wide table into distinct tables linked by hash keys.

    All hash keys of all specs are computed first, on the full rows; then
    each table keeps its columns (``choose_columns``) and drops exact repeats.
    A table that holds everything its hash keys are made of is made distinct
    before hashing, so the hash runs once per member and not once per row.
    Raises ``ValueError`` for a spec naming no key or an unknown column.
    """
    hashes = {h.name: h for spec in specs for h in spec.hash_keys}

    def hashed(rows: DataFrame, keys: Iterable[HashSpec]) -> DataFrame:
        for h in keys:
            rows = rows.withColumn(h.name, hash_expr(list(h.cols), null_safe=null_safe))
        return rows

    keyed = hashed(df, hashes.values())
    out = {}
    for spec in specs:
        if not spec.key:
            raise ValueError(f"table {spec.name!r} names no key")
        cols = choose_columns(keyed.columns, spec.include, spec.exclude)
        missing = [c for c in cols + [spec.key] if c not in keyed.columns]
        if missing:
            raise ValueError(f"table {spec.name!r} names unknown columns {missing}")
        own = [hashes[c] for c in cols if c in hashes]
        plain = [c for c in cols if c not in hashes]
        if spec.schema is not None:
            out[spec.name] = conform_schema(keyed.select(*cols), spec.schema, spec.date_cols).distinct()
        elif own and all(set(h.cols) <= set(plain) for h in own):
            out[spec.name] = hashed(df.select(*plain).distinct(), own).select(*cols)
        else:
            out[spec.name] = keyed.select(*cols).distinct()
    return out


# The incident model's split: the detail table keyed by id, and the two member
# tables keyed by their hash keys. Each names the hash keys it holds, so a load
# may take any of them alone.
BATTALION_HASH = HashSpec(BATTALION_KEY, tuple(BATTALION_ATTRS))
DISTRICT_HASH = HashSpec(DISTRICT_KEY, tuple(DISTRICT_ATTRS))
INCIDENT_TABLES = (
    TableSpec(
        name="incidents",
        key="id",
        exclude=tuple(BATTALION_ATTRS + DISTRICT_ATTRS + ["source_file", "extract_day"]),
        hash_keys=(DISTRICT_HASH, BATTALION_HASH),
    ),
    TableSpec("battalion", BATTALION_KEY, (BATTALION_KEY, *BATTALION_ATTRS), hash_keys=(BATTALION_HASH,)),
    TableSpec("district", DISTRICT_KEY, (DISTRICT_KEY, *DISTRICT_ATTRS), hash_keys=(DISTRICT_HASH,)),
)
# The same split with the detail table in its declared order and types.
STAGED_TABLES = (
    replace(INCIDENT_TABLES[0], schema=STAGED_SCHEMA, date_cols=("incident_date",)),
    *INCIDENT_TABLES[1:],
)


def with_hash_keys(df: DataFrame, null_safe: bool = False) -> DataFrame:
    """Add ``id_battalion`` and ``id_district`` to every row.

    Both keys are computed on the full row before any projection, so each
    split table can select either of them.
    """
    return df.withColumns(
        {
            BATTALION_KEY: hash_expr(BATTALION_ATTRS, null_safe=null_safe),
            DISTRICT_KEY: hash_expr(DISTRICT_ATTRS, null_safe=null_safe),
        }
    )


def staged_deliveries(refined: DataFrame) -> DataFrame:
    """Every refined row as staged, repeats included, with the day of its file."""
    schema = StructType([*STAGED_SCHEMA.fields, StructField("extract_day", DateType())])
    return conform_schema(with_hash_keys(refined), schema, date_cols=("incident_date",))


def staged_incidents(refined: DataFrame) -> DataFrame:
    """The staged incident batch: hash keys in place of the five attributes, distinct rows.

    Columns follow the staged table's declared order and types (the incident
    date becomes a timestamp by the date rule); corrections of one id stay
    separate rows while exact copies collapse.
    """
    return conform_schema(with_hash_keys(refined), STAGED_SCHEMA, date_cols=("incident_date",)).distinct()


def battalion_members(refined: DataFrame) -> DataFrame:
    """Distinct (battalion, station_area) pairs as delivered, with their hash key.

    The pairs are made distinct before hashing, so the hash runs once per member.
    """
    pairs = refined.select(*BATTALION_ATTRS).distinct()
    return pairs.select(hash_expr(BATTALION_ATTRS).alias(BATTALION_KEY), *BATTALION_ATTRS)


def district_members(refined: DataFrame) -> DataFrame:
    """Distinct (neighborhood_district, city, zipcode) triples as delivered, with their hash key."""
    triples = refined.select(*DISTRICT_ATTRS).distinct()
    return triples.select(hash_expr(DISTRICT_ATTRS).alias(DISTRICT_KEY), *DISTRICT_ATTRS)


def upsert_staged(
    staged: DataFrame | None, batch: DataFrame, key: str, match_nulls: bool = False
) -> DataFrame:
    """Upsert ``batch`` into ``staged`` by ``key``; into no table the result is the batch."""
    if staged is None:
        return batch
    return upsert(staged, batch, key, match_nulls=match_nulls)


def current_staging_sql(deliveries: str) -> str:
    """SQL for the staged table that day-by-day upserts of the table ``deliveries`` end in.

    ``deliveries`` are staged rows with the day of their file. Each id keeps the distinct rows of
    its latest day, rows without an id being one group. A row that several files of its day
    deliver is kept once, with its latest load time. ``extract_day`` stays.
    """
    values = [c for c in STAGED_SCHEMA.fieldNames() if c not in ("id", "date_load")]
    columns = ["_key.id AS id", *values, "max(date_load) AS date_load", "_key.extract_day AS extract_day"]
    order = [*STAGED_SCHEMA.fieldNames(), "extract_day"]
    # Id and day in one struct: nulls inside it are equal, and rows that were joined by it are grouped
    # where they are. There is a key for nearly every row, which Spark's estimate leaves out: without
    # the hint it may take the keys for few and collect them on the driver.
    return f"""
        SELECT {", ".join(order)} FROM (
            SELECT /*+ MERGE(latest) */ {", ".join(columns)}
            FROM (SELECT struct(id, extract_day) AS _key, * EXCEPT (id, extract_day) FROM {deliveries})
            LEFT SEMI JOIN (
                SELECT struct(id, max(extract_day) AS extract_day) AS _last FROM {deliveries} GROUP BY id
            ) latest ON _key = _last
            GROUP BY _key, {", ".join(values)}
        )
    """


def current_staging(deliveries: DataFrame) -> DataFrame:
    """The rows of ``current_staging_sql`` for a DataFrame of deliveries."""
    return deliveries.sparkSession.sql(current_staging_sql("{deliveries}"), deliveries=deliveries)
