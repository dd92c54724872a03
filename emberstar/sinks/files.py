"""Writing partitioned Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from emberstar.session import session_settings


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and without ``..``, as Spark itself would name it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def reads_path(df: DataFrame, path: str) -> bool:
    """True when the plan of ``df`` reads a folder or file at, below or above ``path``.

    Only the locations named in the plan are compared; no files are listed.
    """
    target = _qualified(df.sparkSession, path)
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        relation = leaf.relation()
        if relation.getClass().getSimpleName() != "HadoopFsRelation":
            continue
        roots = relation.location().rootPaths()
        for k in range(roots.size()):
            root = _qualified(df.sparkSession, roots.apply(k).toString())
            if f"{root}/".startswith(f"{target}/") or f"{target}/".startswith(f"{root}/"):
                return True
    return False


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = ("year", "month", "day"),
    mode: str = "static",
    fmt: str = "parquet",
) -> bool:
    """Write ``df`` partitioned by ``partition_cols``, replacing data at ``path``.

    ``mode='static'`` replaces the whole dataset; ``'dynamic'`` replaces only
    the partitions present in ``df``; ``'append'`` adds files and keeps every
    existing row. Rows are rebalanced first (``clustered_for_write``), so each
    partition is written by few tasks into few files, while adaptive execution
    splits an oversized partition instead of sending it to one task. NULL
    partition values go to the default partition.

    Returns False, writing nothing, when ``df`` has no rows, so an empty batch
    never wipes the dataset. Refuses to overwrite a path the plan reads.
    """
    if mode not in ("static", "dynamic", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    if mode != "append" and reads_path(df, path):
        raise ValueError(f"refusing to overwrite {path}: the same plan reads it")
    if df.isEmpty():
        return False
    cols = list(partition_cols)
    out = clustered_for_write(df, cols)
    writer = out.write.format(fmt)
    if mode == "append":
        writer = writer.mode("append")
    else:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", mode)
    if cols:
        writer = writer.partitionBy(*cols)
    with partition_write_scope(df.sparkSession):
        writer.save(path)
    return True


def clustered_for_write(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rebalance rows on all partition columns but the last before a partitioned write.

    With one folder per day, a month's days thus come from few tasks, so that
    each is written as few files and a task makes few folders. The task count
    is ``spark.sql.shuffle.partitions``, and at least one per core: adaptive
    execution splits a task that outgrows the advisory size, and every part of
    it writes a file for each of its days, so few large tasks would multiply
    the files. Run the write inside ``partition_write_scope``.
    """
    if not cols:
        return df
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.hint("rebalance", tasks, *(cols[:-1] or cols))


def partition_write_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep a partitioned write's rebalance at full parallelism, and its wide rows in compiled code.

    Writing one folder per day costs a fixed amount per file, so the tasks
    that write them should not be merged into a few by adaptive coalescing;
    splitting oversized partitions stays on. The code that Spark generates for a row
    of many columns may be too long for the JVM to compile (8,000 bytes); with the limit
    set, Spark runs such steps one by one in shorter methods. The settings are restored
    after the write.
    """
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.codegen.hugeMethodLimit": "8000"}
    )
