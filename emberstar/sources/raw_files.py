"""Landed CSV files under one table name, whose columns grow as later files bring more."""

from __future__ import annotations

import csv
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emberstar.sources.tables import literal, quoted, register_dataset

log = logging.getLogger(__name__)


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files below ``folder``; their contents are not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    return found.load(folder).select(F.col("path").alias("file"))


def _headers(spark: SparkSession, files: list[str]) -> DataFrame:
    """The first line of each file, as ``file`` and ``header``."""
    lines = spark.read.text(files).select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("line")
    )
    first = lines.where(F.col("_metadata.file_block_start") == 0).groupBy("file")
    return first.agg(F.min_by("value", "line").alias("header"))


def register_raw_files(
    spark: SparkSession,
    name: str,
    folder: str,
    types: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Make all CSV files below ``folder`` queryable as ``name``; call again when more have landed.

    The columns are those of all headers, in the order in which they first came; a column that a
    file lacks is NULL in its rows. Columns named in ``types`` have that type, others are text.
    Columns and files that have vanished since the last call are logged, and such columns stay.

    Only headers of new files are read. ``{name}__files`` keeps them; ``name`` is a view that is
    replaced once its new columns are ready. Where every header begins like the longest one, rows
    are read by position; otherwise each row finds its columns through the header of its file.
    Quoted line breaks are allowed, so each file is read by one task; with
    ``options={"multiLine": "false"}`` large files are split. Header lines hold no line breaks.
    """
    versions = sorted(
        (t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}__files_")), key=lambda t: int(t.rsplit("_", 1)[1])
    )
    version = int(versions[-1].rsplit("_", 1)[1]) + 1 if versions else 1
    listed = _listed(spark, folder)
    known = spark.table(versions[-1]) if versions else spark.createDataFrame([], "file string, header string")
    new = [row["file"] for row in listed.join(known, "file", "left_anti").collect()]
    gone = known.join(listed, "file", "left_anti").count()
    if gone:
        log.warning("%s: %d registered files have vanished", name, gone)
    files = known.join(listed, "file", "left_semi")
    if new:
        files = files.unionByName(_headers(spark, new))
    files.write.saveAsTable(f"{name}__files_{version}")

    texts = [row["header"] for row in spark.table(f"{name}__files_{version}").groupBy("header").agg(F.min("file").alias("file")).orderBy("file").collect()]
    headers = [next(csv.reader([text.lstrip("\ufeff")])) for text in texts]
    before = spark.table(name).columns if spark.catalog.tableExists(name) else []
    columns = list(dict.fromkeys([*before, *(c for header in sorted(headers, key=len) for c in header)]))
    vanished = [c for c in before if not any(c in header for header in headers)]
    if vanished:
        log.warning("%s: no file has the columns %s any more", name, vanished)

    declared = {f.name: f.dataType for f in types or []}
    schema = StructType([StructField(c, declared.get(c, StringType())) for c in columns])
    reader = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv", "multiLine": "true"} | dict(options or {})
    raw = f"{name}__raw_{version}"
    if all(header == columns[: len(header)] for header in headers):
        register_dataset(spark, raw, folder, "csv", schema=schema, options=reader)
        chosen, source = [quoted(c) for c in columns], quoted(raw)
    else:
        width = max(map(len, headers))
        places = StructType([StructField(f"_c{i}", StringType()) for i in range(width)])
        register_dataset(spark, raw, folder, "csv", schema=places, options=reader)
        chosen = []
        for field in schema:
            cases = [
                f"WHEN {literal(text)} THEN _c{header.index(field.name)}" for text, header in zip(texts, headers) if field.name in header
            ]
            value = f"CASE header {' '.join(cases)} END" if cases else "NULL"
            chosen.append(f"try_cast({value} AS {field.dataType.simpleString()}) AS {quoted(field.name)}")
        source = f"(SELECT *, _metadata.file_path AS file FROM {quoted(raw)}) JOIN {quoted(f'{name}__files_{version}')} USING (file)"
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS SELECT {', '.join(chosen)} FROM {source}")
    return spark.table(name)
