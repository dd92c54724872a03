"""Hash keys that link split tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_expr(cols: Sequence[str], sep: str = "|", null_safe: bool = False) -> Column:
    """Lower-case hex MD5 of the values of ``cols``.

    Default mode joins the non-NULL values as text with ``sep`` (NULLs skipped,
    empty strings kept, no trimming or case folding), so it is never NULL but
    (x, NULL) and (NULL, x) share a key, as do values holding ``sep``.

    ``null_safe`` hashes the compact JSON array of the values as strings
    instead (NULL as ``null``), which keeps NULL, empty text and embedded
    separators apart.
    """
    values = [F.col(c).cast("string") for c in cols]
    if null_safe:
        return F.md5(F.to_json(F.array(*values)))
    return F.md5(F.concat_ws(sep, *values))


def row_hash(cols: Sequence[str]) -> Column:
    """A 64-bit hash of a whole row, as a number whose sums over many rows don't overflow.

    Spark's hash passes over NULLs, so which values are NULL is hashed too.
    """
    values = [F.col("`" + c.replace("`", "``") + "`") for c in cols]
    return F.xxhash64(*values, *[v.isNull() for v in values]).cast("decimal(38,0)")
