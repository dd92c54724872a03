"""Raw extract to refined dataset: renamed columns, date parts and one load time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.functions.dates import incident_timestamp
from emberstar.functions.text import trim_space
from emberstar.operators.columns import (
    column_ref,
    date_part_columns,
    load_time_column,
    normalize_columns,
    normalized_name,
)
from emberstar.schema import PARTITION_COLS
from emberstar.sinks.files import write_partitioned
from emberstar.sources.files import scan_parquet


def refine(
    raw: DataFrame,
    date_col: str,
    load_time: datetime | None = None,
    load_time_col: Column | None = None,
) -> DataFrame:
    """Refined rows of a raw extract; one output row per input row.

    Date parts are derived from ``date_col`` as named in the raw header, the
    columns are renamed (``normalize_columns``) and ``date_load`` is added:
    ``load_time`` fixed on the driver, or ``load_time_col`` (for a stream, the
    micro-batch time). An input column that would be named year, month or day
    is replaced by the derived one. Values and types of the input columns are
    untouched. Works on batch and streaming frames alike.
    """
    payload = [c for c in raw.columns if normalized_name(c) not in PARTITION_COLS]
    renamed = normalize_columns(raw.select(*[column_ref(c) for c in payload])).columns
    parts = date_part_columns(raw, date_col)
    return raw.select(
        *[column_ref(c).alias(n) for c, n in zip(payload, renamed)],
        load_time_column(load_time) if load_time_col is None else load_time_col.alias("date_load"),
        *[c.alias(n) for n, c in parts.items()],
    )


def refine_extract(
    raw: DataFrame,
    path: str,
    date_col: str = "incident_date",
    load_time: datetime | None = None,
    mode: str = "static",
) -> bool:
    """Refine ``raw`` and write it to ``path`` partitioned by year, month and day.

    Replaces the whole dataset by default. Rows with NULL date parts go to the
    default partition. Returns False, keeping the old dataset, when there are
    no rows.
    """
    return write_partitioned(refine(raw, date_col, load_time), path, PARTITION_COLS, mode=mode)


def read_refined(spark: SparkSession, path: str, partition_filter=None) -> DataFrame:
    """Read the refined dataset back, year, month and day from the folder names."""
    return scan_parquet(spark, path, partition_filter)


def date_problems(df: DataFrame, date_col: str = "incident_date") -> dict[str, F.Column]:
    """Flags of a delivered date: NULL/empty text, or text that fails the date rule."""
    text = trim_space(F.col(date_col).cast("string"))
    null_date = F.col(date_col).isNull() | (text == "")
    bad_date = ~null_date & incident_timestamp(date_col).isNull()
    return {"null_date": null_date, "bad_date": bad_date}


def validate_extract(extract: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Per landed file: rows, rows without id, unusable and missing dates, exact repeats.

    ``duplicate_rows`` is rows minus distinct rows of the file (all columns,
    NULLs equal); it comes from one aggregation over whole rows, partial per
    partition, then a sum per file. With ``quarantine_path``, rows with a NULL
    id or a missing or unusable date are written there with their reason (the
    refined dataset still receives every row).
    """
    flags = date_problems(extract)
    flagged = extract.withColumns(
        {
            "_missing_id": F.col("id").isNull(),
            "_bad_date": flags["bad_date"],
            "_null_date": flags["null_date"],
        }
    )
    if quarantine_path is not None:
        reason = F.concat_ws(
            "; ",
            F.when(F.col("_missing_id"), F.lit("missing id")),
            F.when(F.col("_null_date"), F.lit("missing incident date")),
            F.when(F.col("_bad_date"), F.lit("unusable incident date")),
        )
        bad = flagged.where(F.col("_missing_id") | F.col("_null_date") | F.col("_bad_date"))
        bad = bad.withColumn("reason", reason).drop("_missing_id", "_bad_date", "_null_date")
        bad.write.mode("overwrite").parquet(quarantine_path)
    per_file = flagged.groupBy("source_file").agg(
        F.min("extract_day").alias("extract_day"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_missing_id")).alias("missing_id"),
        F.count_if(F.col("_bad_date")).alias("bad_date"),
        F.count_if(F.col("_null_date")).alias("null_date"),
    )
    distinct_per_file = extract.distinct().groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_distinct")
    )
    return per_file.join(distinct_per_file, "source_file").select(
        "source_file",
        "extract_day",
        "rows",
        "missing_id",
        "bad_date",
        "null_date",
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
    )


def incremental_refine(
    spark: SparkSession,
    extract: DataFrame,
    refined_path: str,
    state_path: str,
    day_col: str = "extract_day",
    date_col: str = "incident_date",
    load_time: datetime | None = None,
) -> date | None:
    """Refine only rows of files newer than the last processed day and append them.

    The last processed day is kept in a small Parquet table at ``state_path``.
    New rows are appended into the partitions of their incident date, so rows
    already there stay; partitions without new rows are not touched. A repeated run for
    a processed day finds no newer rows and adds nothing. The state holds a row
    from before the data write and one from after it: where the second is
    missing, the run before was cut off, and only the rows that its write did not
    bring into place are added. Returns the day now recorded.
    """
    last = last_processed_day(spark, state_path)
    newer = F.lit(True) if last is None else F.col(day_col) > F.lit(last)
    batch = extract.where(newer)
    newest = batch.agg(F.max(day_col)).collect()[0][0]
    if newest is None:
        return last
    rows = refine(batch, date_col, load_time)
    started = last_processed_day(spark, state_path, done=False)
    if started is not None and (last is None or started > last):
        written = _written_rows(spark, refined_path)
        if written is not None:
            newer_written = written if last is None else written.where(F.col(normalized_name(day_col)) > F.lit(last))
            payload = [c for c in rows.columns if c != "date_load"]
            missing = rows.select(*payload).exceptAll(newer_written.select(*payload))
            rows = missing.withColumn("date_load", load_time_column(load_time)).select(*rows.columns)

    def record(done: bool) -> None:
        spark.createDataFrame([(newest, done)], _STATE).write.mode("append").parquet(state_path)

    record(done=False)
    write_partitioned(rows, refined_path, PARTITION_COLS, mode="append")
    record(done=True)
    return newest


_STATE = "last_day date, done boolean"


def _written_rows(spark: SparkSession, refined_path: str) -> DataFrame | None:
    """The refined dataset; None before its first write has put any file into place."""
    try:
        return read_refined(spark, refined_path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def last_processed_day(spark: SparkSession, state_path: str, done: bool = True) -> date | None:
    """The latest day recorded at ``state_path``, or None before the first run.

    With ``done=False`` it is the latest day that a run has started on.
    """
    try:
        state = spark.read.schema(_STATE).parquet(state_path).where(F.col("done") == done)
    except Exception as exc:  # the state table does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return state.agg(F.max("last_day")).collect()[0][0]
