"""Deletes by key, upserts and unions, expressed as joins and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def delete_matching(
    target: DataFrame,
    other: DataFrame,
    keys: Sequence[str] | str,
    match_nulls: bool = False,
) -> DataFrame:
    """Every ``target`` row whose key appears in no row of ``other``.

    A left anti join: repeated target rows and keys stay as they are. With
    ``match_nulls`` a NULL key matches a NULL key; otherwise NULL never matches.
    Only the distinct keys of ``other`` take part (aggregated partially
    first). Spark broadcasts them where their size in bytes allows it; otherwise
    both sides are shuffled by key and adaptive execution splits a hot key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    other_keys = other.select(*keys).distinct()
    if not match_nulls:
        other_keys = other_keys.dropna(subset=keys)
        return target.join(other_keys, keys, "left_anti").select(*target.columns)
    renamed = other_keys.toDF(*[f"_other_{k}" for k in keys])
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(renamed[f"_other_{k}"])
        cond = c if cond is None else cond & c
    return target.join(renamed, cond, "left_anti")


def union_rows(*frames: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Bag union aligned by column name; duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] | str,
    match_nulls: bool = False,
) -> DataFrame:
    """Delete every target row whose key is in the batch, then add the whole batch.

    The batch always wins, whatever its timestamps: all target rows sharing a
    batch key go and all batch rows sharing a key stay. Target rows whose key
    is absent from the batch stay. Columns are aligned by name to the target.
    """
    kept = delete_matching(target, batch, keys, match_nulls=match_nulls)
    return kept.unionByName(batch.select(*target.columns))


def latest_per_key(
    df: DataFrame, keys: Sequence[str] | str, order_col: str, match_nulls: bool = True
) -> DataFrame:
    """Rows of each key whose ``order_col`` equals the key's largest value.

    This is the closed form of replaying upserts in ``order_col`` order. It is
    computed as an aggregate (partial per partition, so a hot key is cheap)
    joined back on (key, order value), never as a window that would put a hot
    key's rows in one task. With ``match_nulls`` NULL keys form one group.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    latest = df.groupBy(*keys).agg(F.max(order_col).alias("_latest"))
    renamed = latest.toDF(*[f"_k_{k}" for k in keys], "_latest")
    cond = df[order_col] == renamed["_latest"]
    for k in keys:
        eq = df[k].eqNullSafe(renamed[f"_k_{k}"]) if match_nulls else df[k] == renamed[f"_k_{k}"]
        cond = cond & eq
    return df.join(renamed, cond, "left_semi")
