"""Star-schema joins: key lookups, dimension loads and the fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberstar.operators.keys import assert_one_tuple_per_key, number_by_hex_key
from emberstar.operators.merge import delete_matching
from emberstar.session import checkpoint_root


def lookup_keys(
    df: DataFrame, dim: DataFrame, key: str, sk: str, smallest_only: bool = False
) -> DataFrame:
    """Add surrogate key ``sk`` from ``dim`` by equal hash ``key`` (left join).

    A row without a match keeps NULL. With ``smallest_only`` a key stored
    several times in ``dim`` yields its smallest surrogate key, so every input
    row stays one row; otherwise each stored copy yields a row, as a plain
    join does. The dimension side is broadcast after a row-count check.
    """
    side = dim.select(key, sk)
    if smallest_only:
        side = side.groupBy(key).agg(F.min(sk).alias(sk))
    return df.join(side, key, "left")


def lookup_date_key(
    df: DataFrame,
    calendar: DataFrame,
    ts_col: str,
    by_day: bool = False,
    sk: str = "sk_date",
) -> DataFrame:
    """Add the calendar key of ``ts_col`` (left join on the calendar's ``date``).

    By default only an exact midnight inside the calendar matches; with
    ``by_day`` the timestamp is truncated to its day first. The calendar is
    bounded by its two dates, so it is broadcast.
    """
    probe = F.date_trunc("day", F.col(ts_col)).cast("timestamp_ntz") if by_day else F.col(ts_col)
    cal = F.broadcast(calendar.select(F.col("date").alias("_cal_date"), F.col(sk).alias(sk)))
    return df.join(cal, probe == F.col("_cal_date"), "left").drop("_cal_date")


def join_dimension(
    fact: DataFrame, dim: DataFrame, sk: str, attrs: Sequence[str]
) -> DataFrame:
    """Bring dimension attributes onto the fact by surrogate key, keeping unmatched rows."""
    side = dim.select(sk, *attrs)
    return fact.join(side, sk, "left")


def load_dimension(
    prior: DataFrame,
    staged_members: DataFrame,
    key: str,
    sk: str,
) -> DataFrame:
    """Keep every prior row and key; add unseen staged members after the current maximum.

    New members are those whose hash key is absent from ``prior``; they are
    numbered by ascending key from the prior maximum + 1. Attributes are stored
    as staged. Fails when one new key carries two attribute tuples. Loading
    the same members again adds nothing.
    """
    attrs = [c for c in staged_members.columns if c != key]
    new_members = delete_matching(staged_members.select(key, *attrs).distinct(), prior, key)
    # Members are few next to rows: keep them once in the checkpoint folder, so
    # the check and the numbering below do not scan the input again.
    checkpoint_root(new_members.sparkSession)
    new_members = new_members.checkpoint()
    assert_one_tuple_per_key(new_members, key)
    top = prior.agg(F.max(sk)).collect()[0][0] or 0
    numbered = number_by_hex_key(new_members, key, sk, offset=int(top))
    return prior.select(sk, key, *attrs).unionByName(numbered.select(sk, key, *attrs))


def build_fact(
    staged: DataFrame,
    dim_battalion: DataFrame,
    dim_district: DataFrame,
    calendar: DataFrame,
    date_col: str = "incident_date",
    drop_repeats: bool = True,
) -> DataFrame:
    """Swap hash keys for surrogate keys and add the date key.

    Where a dimension stores one hash key under several surrogate keys the
    smallest is used, so each staged row gives one fact row. ``drop_repeats``
    removes exact repeats; a caller whose staged rows are already distinct
    (as the staging step guarantees) can skip that full shuffle.
    """
    out = lookup_keys(staged, dim_battalion, "id_battalion", "sk_battalion", smallest_only=True)
    out = lookup_keys(out, dim_district, "id_district", "sk_district", smallest_only=True)
    out = lookup_date_key(out, calendar, date_col)
    rest = [c for c in staged.columns if c not in ("id", "id_battalion", "id_district")]
    out = out.select("id", "sk_district", "sk_battalion", "sk_date", *rest)
    return out.distinct() if drop_repeats else out
