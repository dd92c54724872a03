"""Hash keys, distinct members and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows distinct in all (or the given) columns; NULLs compare equal.

    Spark aggregates partially on each input partition before the shuffle, so
    repeated rows collapse early and a hot value costs one row per partition.
    """
    if cols:
        df = df.select(*cols)
    return df.distinct()


class KeyConflictError(ValueError):
    """One hash key stands for more than one attribute tuple."""


def assert_one_tuple_per_key(members: DataFrame, key: str) -> None:
    """Fail when a key of ``members`` carries two different attribute tuples.

    ``members`` must already be distinct; only one offending key comes back to
    the driver.
    """
    clash = members.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        raise KeyConflictError(
            f"{key} {clash[0][key]!r} carries {clash[0]['count']} different attribute tuples"
        )


def number_by_hex_key(
    df: DataFrame,
    key: str,
    sk_name: str,
    offset: int | Column = 0,
    prefix_digits: int = 3,
) -> DataFrame:
    """Add ``sk_name`` = offset + rank of ``key`` in ascending order (1, 2, 3, ...).

    ``key`` must be lower-case hex text, such as an MD5 hash key, and unique in
    ``df``. A global ``row_number`` would sort every row in one task, so the
    keys are cut into 16**prefix_digits buckets by their leading hex digits,
    which are in key order and evenly filled by a hash. Each bucket's start is
    the running total of the bucket counts (a table of at most 4,096 rows for
    the default, so it is broadcast), and rows are numbered within their
    bucket. The result does not depend on how the input is partitioned.
    """
    bucket = F.conv(F.substring(F.col(key), 1, prefix_digits), 16, 10).cast("int")
    keyed = df.withColumn("_bucket", bucket)
    starts = (
        keyed.groupBy("_bucket")
        .count()
        .withColumn(
            "_start",
            F.coalesce(
                F.sum("count").over(
                    Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("count")
    )
    within = Window.partitionBy("_bucket").orderBy(F.col(key))
    offset_col = offset if isinstance(offset, Column) else F.lit(offset)
    numbered = keyed.join(F.broadcast(starts), "_bucket").withColumn(
        sk_name,
        (offset_col + F.col("_start") + F.row_number().over(within)).cast("bigint"),
    )
    return numbered.select(sk_name, *df.columns)


def surrogate_keys(
    members: DataFrame, key: str, sk_name: str, offset: int | Column = 0
) -> DataFrame:
    """Number distinct members by ascending hash key after ``offset``.

    Fails with ``KeyConflictError`` when one key carries two attribute tuples.
    """
    members = members.distinct()
    assert_one_tuple_per_key(members, key)
    return number_by_hex_key(members, key, sk_name, offset)
