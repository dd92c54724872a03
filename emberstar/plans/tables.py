"""Warehouse tables in Spark's catalog: versions written by runs, and a view of the current one."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.operators.merge import upsert
from emberstar.sinks.files import write_partitioned

# A table that grows by a folder at a time is written as a whole once it has so many.
MOST_FOLDERS = 100


class Warehouse:
    """A Spark database whose tables are replaced together, once all of them are complete.

    A run writes each table as a version of its own, ``{name}__{run}``, through Spark's table
    writer. Spark registers a table only after its write has succeeded, so the versions in the
    catalog are the record of finished steps, and files of a write that was cut off are never
    read. ``publish`` then points the views under the plain names to the run's versions. With a
    catalog that outlives the session, an interrupted run can go on in another one.

    Versions stay until someone drops them; ``DROP TABLE`` leaves the files, which lie in a
    folder per version below ``location``.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark, self.database, self.location = spark, database, location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def sql_name(self, name: str, run: str | None = None) -> str:
        """The table's name in SQL."""
        return f"`{self.database}`.`{name if run is None else f'{name}__{run}'}`"

    def has(self, name: str, run: str | None = None) -> bool:
        """Whether ``run`` has finished its version of ``name``; without ``run``, any published run."""
        return self.spark.catalog.tableExists(self.sql_name(name, run))

    def read(self, name: str, run: str | None = None) -> DataFrame | None:
        """The published table, or the version of ``run``; None where there is none."""
        return self.spark.table(self.sql_name(name, run)) if self.has(name, run) else None

    def write(self, name: str, run: str, df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
        """Write the version of ``run``, in a new folder, and return it; a finished one is kept."""
        if not self.has(name, run):
            path = f"{self.location}/{name}/{run}-{uuid.uuid4().hex[:8]}"
            if partition_cols and write_partitioned(df, path, partition_cols):
                # Folders by day are found when the view is read, without an entry for each in the catalog.
                self.spark.sql(f"CREATE VIEW {self.sql_name(name, run)} AS SELECT * FROM parquet.`{path}`")
            else:
                df.write.option("path", path).saveAsTable(self.sql_name(name, run))
        return self.read(name, run)

    def define(self, name: str, run: str, query: str) -> DataFrame:
        """Make the version of ``run`` a view of ``query``, whose rows are worked out when it is read."""
        if not self.has(name, run):
            self.spark.sql(f"CREATE VIEW {self.sql_name(name, run)} AS {query}")
        return self.read(name, run)

    def _files(self, name: str, folders: Iterable[str]) -> str:
        """One relation over ``folders`` of the table ``name``, as SQL."""
        return f"parquet.`{self.location}/{name}/{{{','.join(folders)}}}`"

    def append(self, name: str, run: str, rows: DataFrame) -> DataFrame:
        """Write the version of ``run``: all rows of the published table and ``rows``.

        Only ``rows`` are written, into a folder of their own. A table of ``MOST_FOLDERS`` folders
        is written as a whole again.
        """
        if self.has(name, run):
            return self.read(name, run)
        published, folders = self.read(name), []
        if published is not None:
            folders = sorted({file.rsplit("/", 2)[1] for file in published.inputFiles()})
        if len(folders) >= MOST_FOLDERS:
            return self.write(name, run, published.unionByName(rows))
        folders.append(f"{run}-{uuid.uuid4().hex[:8]}")
        rows.write.parquet(f"{self.location}/{name}/{folders[-1]}")
        return self.define(name, run, f"SELECT * FROM {self._files(name, folders)}")

    def upsert(self, name: str, run: str, batch: DataFrame, key: str, match_nulls: bool = False, buckets: int = 16) -> DataFrame:
        """Write the version of ``run``: the published table with ``batch`` upserted by ``key``.

        Only ``batch`` is written, so many small upserts cost no more than their rows. Whoever reads
        the table gets, for each key, the rows of the last batch that had it. Keys fall into
        ``buckets`` by their hash, and only buckets that several batches had keys for are
        compared in this way. The number of buckets is fixed by the first upsert, and all upserts of a
        table take the same ``match_nulls``. A table that was last written as a whole, or that has
        ``MOST_FOLDERS`` batches, is written as a whole again.
        """
        if self.has(name, run):
            return self.read(name, run)
        stored, published = self.read(f"{name}_buckets"), self.read(name)
        places = {} if stored is None else dict(stored.collect())
        buckets = len(places) or buckets
        batches = {folder for folders in places.values() for folder in folders}
        if published is not None and (stored is None or len(batches) >= MOST_FOLDERS):
            batch, places, batches = upsert(published, batch, key, match_nulls), {}, set()
        folder = f"{run}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location}/{name}/{folder}"
        numbered = batch.withColumns(
            {"_batch": F.lit(len(batches)), "_bucket": F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")}
        )
        numbered.write.parquet(path)
        touched = {row[0] for row in self.spark.read.schema("_bucket int").parquet(path).distinct().collect()}
        places = {b: [*places.get(b, []), *([folder] if b in touched else [])] for b in range(buckets)}
        self.write(f"{name}_buckets", run, self.spark.createDataFrame(sorted(places.items()), "bucket int, folders array<string>"))
        if not any(places.values()):
            return self.write(name, run, batch)
        return self.define(name, run, self._last_batches(name, places, batch.columns, key, match_nulls))

    def _last_batches(self, name: str, places: dict[int, list[str]], columns: list[str], key: str, match_nulls: bool) -> str:
        """SQL for the rows of each key's last batch; without ``match_nulls``, all rows without a key."""
        parts, columns = [], ", ".join(f"`{c}`" for c in columns)
        for several in (False, True):
            found = {b: folders for b, folders in places.items() if folders and (len(folders) > 1) == several}
            if not found:
                continue
            files = self._files(name, sorted({folder for folders in found.values() for folder in folders}))
            rows = f"(SELECT * FROM {files} WHERE _bucket IN ({', '.join(map(str, found))}))"
            # There are about as many keys as rows; Spark may take them for few and collect them on the driver.
            query = f"SELECT {'/*+ MERGE(latest) */ ' if several else ''}{columns} FROM {rows}"
            if several:
                groups = f"`{key}`" if match_nulls else f"`{key}`, CASE WHEN `{key}` IS NULL THEN _batch END"
                last = f"(SELECT `{key}` AS _key, max(_batch) AS _last FROM {rows} GROUP BY {groups})"
                query += f" LEFT SEMI JOIN {last} latest ON `{key}` <=> _key AND _batch = _last"
            parts.append(query)
        return " UNION ALL ".join(parts)

    def publish(self, run: str, names: Iterable[str]) -> None:
        """Show readers the versions of ``run``, all of which must be finished.

        A publication that was cut off is completed by the next call for the same run.
        """
        names = list(names)
        missing = [name for name in names if not self.has(name, run)]
        if missing:
            raise ValueError(f"{run} has not finished {missing}")
        for name in names:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} COMMENT '{run}' AS SELECT * FROM {self.sql_name(name, run)}")
            buckets = f"{name}_buckets"
            if self.has(buckets, run):
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(buckets)} AS SELECT * FROM {self.sql_name(buckets, run)}")
            elif self.has(buckets):
                self.spark.sql(f"DROP VIEW {self.sql_name(buckets)}")
        if not self.is_published(run):
            self.spark.sql(f"CREATE VIEW {self.sql_name('published', run)} AS SELECT '{run}' AS run")

    def is_published(self, run: str) -> bool:
        return self.has("published", run)

    def published_run(self, name: str) -> str | None:
        """The run whose version of ``name`` readers see."""
        return self.spark.catalog.getTable(self.sql_name(name)).description if self.has(name) else None
