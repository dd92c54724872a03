"""Data-quality checks between layers and on keys and dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberstar.functions.dates import date_parts, incident_timestamp
from emberstar.functions.hashing import hash_expr, row_hash
from emberstar.operators.calendar import DEFAULT_END, DEFAULT_START
from emberstar.operators.columns import column_ref, normalize_columns
from emberstar.plans.refine import date_problems
from emberstar.schema import BATTALION_ATTRS, BATTALION_KEY, DISTRICT_ATTRS, DISTRICT_KEY, FILE_COLS, PARTITION_COLS
from emberstar.sources.feed import page_problems


def reconcile_layers(
    raw: DataFrame, refined: DataFrame, date_col: str = "incident_date"
) -> DataFrame:
    """Rows missing from or extra in the refined layer, per day partition.

    Raw rows get their partition by the date rule; refined rows keep the one
    they were read from. Rows are compared on all raw columns, renamed, without
    ``date_load``. First each day's rows are counted and their hashes added up, raw
    ones against refined ones, which needs a few numbers per day from each task. Whole
    rows are only compared, and shuffled, for days on which these differ.
    """
    renamed = normalize_columns(raw)
    cols = renamed.columns
    ts = incident_timestamp(column_ref(date_col.replace(" ", "_").lower()))
    source = renamed.select(*cols, *[c.alias(n) for n, c in date_parts(ts).items()]).withColumn(
        "_side", F.lit(1)
    )
    target = refined.select(*cols, *PARTITION_COLS).withColumn("_side", F.lit(-1))
    rows = source.unionByName(target)
    days = rows.groupBy(*PARTITION_COLS).agg(
        F.count_if(F.col("_side") == 1).alias("source_rows"),
        F.count_if(F.col("_side") == -1).alias("target_rows"),
        F.sum(F.col("_side") * row_hash(cols)).alias("_difference"),
    )
    differ = days.where((F.col("_difference") != 0) | (F.col("source_rows") != F.col("target_rows")))

    def same_day(other: DataFrame) -> Column:
        return reduce(and_, [F.col(c).eqNullSafe(other[f"_{c}"]) for c in PARTITION_COLS])

    # At most one row per calendar day, so small enough for every task.
    differ = F.broadcast(differ.select(*[F.col(c).alias(f"_{c}") for c in PARTITION_COLS]))
    per_row = rows.join(differ, same_day(differ), "left_semi").groupBy(*cols, *PARTITION_COLS).agg(F.sum("_side").alias("_more"))
    found = per_row.groupBy(*[F.col(c).alias(f"_{c}") for c in PARTITION_COLS]).agg(
        F.sum(F.greatest(F.col("_more"), F.lit(0))).alias("_missing"),
        F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("_extra"),
    )
    return days.join(found, same_day(found), "left").select(
        *PARTITION_COLS,
        "source_rows",
        "target_rows",
        F.coalesce("_missing", F.lit(0)).alias("missing_rows"),
        F.coalesce("_extra", F.lit(0)).alias("extra_rows"),
    )


def check_manifest(manifest: DataFrame, extract: DataFrame) -> DataFrame:
    """Compare the sender's manifest with the rows that landed per file."""
    landed = extract.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.min("extract_day").alias("_landed_day")
    )
    m = manifest.select(
        "source_file",
        F.col("extract_day").alias("_listed_day"),
        "declared_rows",
        "delivered_at",
        F.lit(True).alias("_listed"),
    )
    j = m.join(landed, "source_file", "full")
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("bigint")
    declared = F.col("declared_rows").cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(declared.isNull(), "undeclared")
        .when((landed_rows == 0) & (declared > 0), "missing")
        .when(landed_rows != declared, "mismatch")
        .otherwise("ok")
    )
    late = F.when(F.col("_listed").isNotNull(), F.to_date("delivered_at") > F.col("_listed_day"))
    return j.select(
        "source_file",
        F.coalesce("_listed_day", "_landed_day").alias("extract_day"),
        declared.alias("declared_rows"),
        landed_rows.alias("landed_rows"),
        late.alias("late"),
        status.alias("status"),
    )


def hash_key_collisions(extract: DataFrame) -> DataFrame:
    """Hash keys that stand for two or more distinct attribute tuples, per dimension."""
    out = None
    for dim, attrs in (("battalion", BATTALION_ATTRS), ("district", DISTRICT_ATTRS)):
        tuples = extract.groupBy(*attrs).agg(F.count(F.lit(1)).alias("_rows"))
        keyed = tuples.withColumn("key", hash_expr(attrs))
        found = (
            keyed.groupBy("key")
            .agg(F.count(F.lit(1)).alias("tuples"), F.sum("_rows").cast("bigint").alias("rows"))
            .where(F.col("tuples") >= 2)
            .select(F.lit(dim).alias("dimension"), "key", "tuples", "rows")
        )
        out = found if out is None else out.unionByName(found)
    return out


def dimension_conflicts(dim_battalion: DataFrame, dim_district: DataFrame) -> DataFrame:
    """Dimension members stored under more than one surrogate key."""
    out = None
    for dim, df, key, sk in (
        ("battalion", dim_battalion, BATTALION_KEY, "sk_battalion"),
        ("district", dim_district, DISTRICT_KEY, "sk_district"),
    ):
        found = (
            df.groupBy(F.col(key).alias("id"))
            .agg(
                F.count(F.lit(1)).alias("sk_count"),
                F.min(sk).cast("bigint").alias("min_sk"),
                F.max(sk).cast("bigint").alias("max_sk"),
            )
            .where(F.col("sk_count") >= 2)
            .select(F.lit(dim).alias("dimension"), "id", "sk_count", "min_sk", "max_sk")
        )
        out = found if out is None else out.unionByName(found)
    return out


def unmatched_fact_keys(
    extract: DataFrame,
    dim_battalion: DataFrame,
    dim_district: DataFrame,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    date_col: str = "incident_date",
) -> DataFrame:
    """Extract rows whose battalion, district or date would get no surrogate key."""
    parts = []
    for dim, attrs, key, table in (
        ("battalion", BATTALION_ATTRS, BATTALION_KEY, dim_battalion),
        ("district", DISTRICT_ATTRS, DISTRICT_KEY, dim_district),
    ):
        # Count rows per member first, so the anti join sees one row per member.
        members = extract.groupBy(*attrs).agg(F.count(F.lit(1)).alias("_rows"))
        members = members.withColumn(key, hash_expr(attrs))
        missing = members.join(table.select(key).distinct(), key, "left_anti")
        parts.append(
            missing.agg(
                F.lit(dim).alias("dimension"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("unmatched_rows"),
                F.count_distinct(key).cast("bigint").alias("unmatched_values"),
            )
        )
    ts = incident_timestamp(date_col)
    in_calendar = (
        ts.isNotNull()
        & (ts == F.date_trunc("day", ts).cast("timestamp_ntz"))
        & F.to_date(ts).between(F.lit(start), F.lit(end))
    )
    dated = extract.select(ts.alias("_ts"), in_calendar.alias("_ok")).where(~F.col("_ok"))
    parts.append(
        dated.agg(
            F.lit("date").alias("dimension"),
            F.count(F.lit(1)).cast("bigint").alias("unmatched_rows"),
            (F.count_distinct("_ts") + F.max(F.col("_ts").isNull().cast("int"))).cast("bigint").alias(
                "unmatched_values"
            ),
        ).select(
            "dimension", "unmatched_rows", F.coalesce("unmatched_values", F.lit(0)).alias("unmatched_values")
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_skew(refined: DataFrame, partition_cols: Sequence[str] = tuple(PARTITION_COLS)) -> DataFrame:
    """How unevenly rows spread over day partitions, per year (NULL year its own row)."""
    year, *rest = partition_cols
    per_part = refined.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("_rows"))
    return per_part.groupBy(year).agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.max("_rows").cast("bigint").alias("max_partition_rows"),
    ).withColumn(
        "skew", F.col("max_partition_rows") / (F.col("rows") / F.col("partitions"))
    )


def member_churn(extract: DataFrame, dim_battalion: DataFrame, dim_district: DataFrame) -> DataFrame:
    """Per dimension, members the load would add, keep, or no longer sees.

    ``new``: hash keys in the extract that the dimension lacks; ``kept``: keys
    in both; ``gone``: dimension keys the extract does not deliver. Counts are
    of distinct hash keys (a key stored twice counts once). One full outer
    join of two distinct key sets per dimension, no row-level join.
    """
    out = None
    for dim, attrs, key, table in (
        ("battalion", BATTALION_ATTRS, BATTALION_KEY, dim_battalion),
        ("district", DISTRICT_ATTRS, DISTRICT_KEY, dim_district),
    ):
        delivered = extract.select(*attrs).distinct().select(hash_expr(attrs).alias(key)).distinct()
        stored = table.select(key).distinct()
        both = delivered.withColumn("_in_extract", F.lit(True)).join(
            stored.withColumn("_in_dim", F.lit(True)), key, "full"
        )
        status = (
            F.when(F.col("_in_dim").isNull(), "new")
            .when(F.col("_in_extract").isNull(), "gone")
            .otherwise("kept")
        )
        counts = both.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("members"))
        counts = counts.select(F.lit(dim).alias("dimension"), "status", "members")
        out = counts if out is None else out.unionByName(counts)
    return out


def load_audit(deliveries: DataFrame) -> DataFrame:
    """What became of every delivered row, per file: current, repeated or replaced.

    ``deliveries`` has the staged rows as delivered, repeats included, with ``source_file`` and
    ``extract_day``. A row is replaced if a later day delivered its id again; rows without an id
    are one group. Of the others, equal rows stand for one staged row: it counts as current in
    the file whose name comes first, and as repeated everywhere else. So the three counts of a
    file add up to its rows, and all current rows to the staged table.
    """
    latest = deliveries.groupBy("id").agg(F.max("extract_day").alias("last_day")).withColumnRenamed("id", "_id")
    rows = deliveries.join(latest, F.col("id").eqNullSafe(F.col("_id"))).drop("_id")
    rows = rows.withColumn("_kept", F.col("extract_day") == F.col("last_day")).drop("last_day")
    per_file = rows.groupBy(*FILE_COLS).agg(
        F.count(F.lit(1)).alias("delivered_rows"), F.count_if("_kept").alias("_kept_rows")
    )
    staged = [c for c in deliveries.columns if c not in (*FILE_COLS, "date_load")]
    first = rows.where("_kept").groupBy(*staged).agg(F.min(F.struct(*FILE_COLS)).alias("file"))
    current = first.groupBy("file.source_file", "file.extract_day").agg(F.count(F.lit(1)).alias("_current"))
    n_current = F.coalesce("_current", F.lit(0))
    return per_file.join(current, FILE_COLS, "left").select(
        *FILE_COLS,
        "delivered_rows",
        n_current.alias("current_rows"),
        (F.col("_kept_rows") - n_current).alias("repeated_rows"),
        (F.col("delivered_rows") - F.col("_kept_rows")).alias("replaced_rows"),
    )


def quarantine_summary(extract: DataFrame, pages: DataFrame) -> DataFrame:
    """What validation and feed ingestion set aside, per file and reason, with the offending values.

    Extract rows count under ``missing_id``, ``null_date`` (NULL or blank) and ``bad_date``; feed pages, each
    a file of its own, under ``http_status`` and ``not_array``, and their elements under ``not_object``.
    ``offending_values`` has each distinct value once, as delivered. Values are counted before
    they are gathered, so a file gathers no more than it prints.
    """
    flags = date_problems(extract)
    date_text = F.col("incident_date").cast("string")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("id").isNull(), F.struct(F.lit("missing_id").alias("reason"), F.lit(None).cast("string").alias("value"))),
            F.when(flags["null_date"], F.struct(F.lit("null_date").alias("reason"), date_text.alias("value"))),
            F.when(flags["bad_date"], F.struct(F.lit("bad_date").alias("reason"), date_text.alias("value"))),
        )
    )
    rows = extract.select(F.lit("extract").alias("source"), F.col("source_file").alias("file"), F.explode(reasons).alias("r"))
    found = rows.select("source", "file", "r.*").unionByName(
        page_problems(pages).select(F.lit("feed").alias("source"), F.col("page_id").cast("string").alias("file"), "reason", "value")
    )
    counted = found.groupBy("source", "file", "reason", "value").agg(F.count(F.lit(1)).alias("n"))
    # Spark orders strings by their UTF-8 bytes, which is the order of code points.
    values = F.array_sort(F.array_compact(F.collect_list("value")))
    return counted.groupBy("source", "file", "reason").agg(F.sum("n").alias("rows"), values.alias("offending_values"))
