"""Session helpers: where jobs may write scratch tables, and load times."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put intermediate and published tables below it, so every executor
    can read them and a lost executor never takes data with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # In local mode every task runs on this machine, so a fresh temporary
        # folder is shared by all of them.
        root = tempfile.mkdtemp(prefix="emberstar-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location below the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/emberstar/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Apply session settings inside the block and restore the earlier ones after it."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffles_removed_after_use(spark: SparkSession) -> AbstractContextManager[None]:
    """Inside the block, each query's shuffle files go once the query has ended.

    Spark otherwise keeps them until the driver collects garbage, so that many loads in one
    session fill the executors' disks with the shuffled rows of all of them.
    """
    return session_settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def utc_now_seconds() -> datetime:
    """The current UTC time without zone, truncated to whole seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def whole_seconds(load_time: datetime | None) -> datetime:
    """``load_time`` truncated to whole seconds, or now (UTC) when omitted."""
    if load_time is None:
        return utc_now_seconds()
    if load_time.tzinfo is not None:
        load_time = load_time.astimezone(timezone.utc).replace(tzinfo=None)
    return load_time.replace(microsecond=0)
