"""Streaming versions of the refine, count and staging steps.

Every query reads landed extract files with a declared schema (a file stream
source cannot infer one), keeps its progress in a checkpoint folder, and runs
with ``availableNow`` by default: it processes what has landed, then stops, so
a scheduled run and a restart both pick up exactly the unprocessed files.
Outputs that ``foreachBatch`` writes go to folders named by batch id and are
overwritten when a batch is replayed after a failure, so no row is counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberstar.functions.text import fold_text
from emberstar.operators.merge import latest_per_key
from emberstar.plans.refine import refine
from emberstar.plans.stage import current_staging_sql, staged_deliveries
from emberstar.plans.tables import Warehouse
from emberstar.schema import EXTRACT_SCHEMA, PARTITION_COLS


def read_extract_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType = EXTRACT_SCHEMA,
    files_per_batch: int | None = 1,
    fmt: str = "parquet",
) -> DataFrame:
    """Landed extract files as a stream, oldest first, ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing)


def _run(writer, available_now: bool, timeout_s: int | None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def micro_batch_time():
    """The micro-batch's time without zone, whole seconds (fixed per batch by Spark)."""
    return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")


def stream_refine(
    spark: SparkSession,
    landing: str,
    refined_path: str,
    checkpoint: str,
    date_col: str = "incident_date",
    files_per_batch: int | None = 1,
    available_now: bool = True,
    timeout_s: int | None = None,
):
    """Refine landed files continuously into the day-partitioned refined dataset.

    The file sink appends each micro-batch into the year/month/day partitions
    (NULL parts to the default partition) and records committed files in its
    own log, so after a restart no row is lost or written twice. The rows of a
    day come together first, so a micro-batch adds one file to each of its days.
    Read the output with ``spark.read.parquet(refined_path)``.
    """
    stream = read_extract_stream(spark, landing, files_per_batch=files_per_batch)
    refined = refine(stream, date_col, load_time_col=micro_batch_time())
    writer = (
        refined.repartition(*PARTITION_COLS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", refined_path)
        .partitionBy(*PARTITION_COLS)
        .outputMode("append")
    )
    return _run(writer, available_now, timeout_s)


def stream_counts_by_district(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    timeout_s: int | None = None,
):
    """Keep distinct incident counts per alarm day and folded district while files land.

    A streaming deduplication on (alarm_day, district, id) keeps each id once
    per group in the state store (no watermark, so no row is dropped as late);
    the count over the deduplicated rows is emitted in update mode, and each
    micro-batch's updated groups are written under its batch id. Read the
    current counts with ``latest_counts``.
    """
    stream = read_extract_stream(spark, landing, files_per_batch=files_per_batch)
    rows = stream.where(F.col("id").isNotNull() & F.col("alarm_dttm").isNotNull()).select(
        F.to_date("alarm_dttm").alias("alarm_day"),
        fold_text("neighborhood_district").alias("district"),
        "id",
    )
    counts = (
        rows.dropDuplicates(["alarm_day", "district", "id"])
        .groupBy("alarm_day", "district")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_path}/batch_id={batch_id}"
        )

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return _run(writer, available_now, timeout_s)


def latest_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest count per (alarm_day, district) among the written micro-batches."""
    updates = spark.read.parquet(out_path)
    latest = latest_per_key(updates, ["alarm_day", "district"], "batch_id", match_nulls=True)
    return latest.select("alarm_day", "district", F.col("incidents").cast("bigint"))


def late_condition(day_col: str = "extract_day", ts_col: str = "alarm_dttm", grace_days: int = 2):
    """A row is late when its alarm is before midnight of the file day minus ``grace_days``, or missing."""
    cutoff = F.date_sub(F.col(day_col), grace_days).cast("timestamp_ntz")
    return F.col(ts_col).isNull() | (F.col(ts_col) < cutoff)


def stream_late_rows(
    spark: SparkSession,
    landing: str,
    counts_path: str,
    late_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    timeout_s: int | None = None,
):
    """Split the stream into on-time rows, counted per alarm day, and late rows.

    Each micro-batch writes its late rows unchanged (with their file) and its
    per-day on-time counts under its batch id; the totals are the sums over
    batches (``on_time_counts``). Late rows never touch the counts.
    """
    stream = read_extract_stream(spark, landing, files_per_batch=files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_late", late_condition())
        flagged.where(F.col("_late")).drop("_late").write.mode("overwrite").parquet(
            f"{late_path}/batch_id={batch_id}"
        )
        on_time = flagged.where(~F.col("_late"))
        on_time.groupBy(F.to_date("alarm_dttm").alias("alarm_day")).agg(
            F.count(F.lit(1)).alias("rows")
        ).write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _run(writer, available_now, timeout_s)


def on_time_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Total on-time rows per alarm day over all written micro-batches."""
    return (
        spark.read.parquet(counts_path)
        .groupBy("alarm_day")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )


def stream_upsert_staging(
    landing: str,
    warehouse: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    timeout_s: int | None = None,
):
    """Keep the table ``staged_incidents`` of ``warehouse`` current while extract files land.

    Each micro-batch adds its staged rows to the table ``streamed_incidents``, of which
    ``staged_incidents`` is a view, and publishes both together, so a reader always finds the state
    after some batch, and no batch writes the rows of earlier ones again. Each row keeps the day of its file, and
    the latest day of an id wins, so the rows do not depend on how files are cut into batches or
    on the order in which they arrive. A batch that is run again after a failure finds its own
    version and changes nothing.
    """
    stream = read_extract_stream(warehouse.spark, landing, files_per_batch=files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tables, run = Warehouse(batch.sparkSession, warehouse.database, warehouse.location), f"batch_{batch_id}"
        refined = refine(batch, "incident_date", load_time_col=micro_batch_time())
        if not tables.is_published(run):
            rows, before = staged_deliveries(refined), tables.read("staged_incidents")
            if before is not None and not tables.has("streamed_incidents"):
                rows = before.unionByName(rows)
            tables.append("streamed_incidents", run, rows)
            tables.define("staged_incidents", run, current_staging_sql(tables.sql_name("streamed_incidents", run)))
            tables.publish(run, ["streamed_incidents", "staged_incidents"])

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _run(writer, available_now, timeout_s)
