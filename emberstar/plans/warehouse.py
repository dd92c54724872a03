"""The daily load, from raw extract to star schema, restartable step by step.

Steps, in order (each writes its tables as versions of a ``Warehouse``):

* ``refine``: the refined dataset, partitioned by incident year, month, day;
* ``land``: the landing tables, this batch only (incidents, battalion, district);
* ``stage``: the staged tables, each batch upserted by its key;
* ``dim_battalion``, ``dim_district``: dimensions with surrogate keys;
* ``calendar``: the date dimension, only when none exists yet;
* ``fact``: the fact table, made of the staged tables. After an earlier load only the rows of
  the batch's incidents are made anew, since members keep their keys.

The tables, dimensions and fact named here are those of ``LoadSpec``'s defaults;
a spec of one's own loads extracts of another shape.

A run is named after its load time. Restarting a run with the same load time and
input skips the steps that it finished; with other input it fails, so that no
extract is taken for one already loaded. Readers get the new versions only after
the last step, so a failed run leaves the tables they see unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstar.functions.hashing import row_hash
from emberstar.operators.calendar import DEFAULT_END, DEFAULT_START, build_calendar
from emberstar.operators.star import build_fact, load_dimension
from emberstar.plans.refine import refine
from emberstar.plans.sql import sql_transform
from emberstar.plans.stage import (
    STAGED_TABLES,
    TableSpec,
    battalion_members,
    district_members,
    split_tables,
    staged_incidents,
    upsert_staged,
)
from emberstar.plans.tables import Warehouse
from emberstar.schema import (
    BATTALION_KEY,
    DIM_BATTALION_SCHEMA,
    DIM_DISTRICT_SCHEMA,
    DISTRICT_KEY,
    PARTITION_COLS,
)
from emberstar.session import shuffles_removed_after_use, whole_seconds


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension ``dim_{name}``: the members of split table ``name``, numbered in column ``sk``."""

    name: str
    sk: str


@dataclass(frozen=True)
class LoadSpec:
    """What a load needs besides its input.

    ``date_col`` is the extract's date, by which refined rows are partitioned. ``tables`` are
    split out of the refined rows, landed and upserted by their keys; ``match_nulls`` makes
    the upserts treat NULL keys as one key, so rows without an id are replaced rather than
    piling up on every run. ``dimensions`` number the members of some of these tables.

    ``fact_query`` is SQL over the views ``staged_{table}``, ``dim_{dimension}`` and
    ``dim_date``; without it the fact is the incidents with their surrogate keys.
    """

    date_col: str = "incident_date"
    calendar_start: date = DEFAULT_START
    calendar_end: date = DEFAULT_END
    match_nulls: bool = True
    tables: tuple[TableSpec, ...] = STAGED_TABLES
    dimensions: tuple[DimensionSpec, ...] = (
        DimensionSpec("battalion", "sk_battalion"),
        DimensionSpec("district", "sk_district"),
    )
    fact_query: str | None = None

    def __post_init__(self):
        if self.calendar_start > self.calendar_end:
            raise ValueError("calendar_start must not be after calendar_end")
        if not self.date_col:
            raise ValueError("date_col is required")
        names = [t.name for t in self.tables]
        if not names or len(set(names)) < len(names):
            raise ValueError("a load needs tables with different names")
        unknown = [d.name for d in self.dimensions if d.name not in names or d.name == "date"]
        if unknown:
            raise ValueError(f"dimensions {unknown} are not among the tables, or take the calendar's name")

    @property
    def steps(self) -> tuple[str, ...]:
        return ("refine", "land", "stage", *[f"dim_{d.name}" for d in self.dimensions], "calendar", "fact")

    @property
    def makes_fact(self) -> bool:
        """Whether the spec has all that its fact is made of."""
        standard = {"staged_incidents", "dim_battalion", "dim_district"}
        has = {f"staged_{t.name}" for t in self.tables} | {f"dim_{d.name}" for d in self.dimensions}
        return bool(self.fact_query) or standard <= has


def run_name(load_time: datetime) -> str:
    return load_time.strftime("load_%Y%m%d_%H%M%S")


def at_once(step: Callable[[Any], None], tables: Iterable[Any]) -> None:
    """Run ``step`` for all tables side by side, so that small ones do not wait for each other."""
    tables = list(tables)
    with ThreadPoolExecutor(max(1, len(tables))) as pool:
        list(pool.map(step, tables))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows in any order, by their number and the sum of their hashes."""
    digest = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum(row_hash(df.columns))).first())
    return digest(a) == digest(b.select(*a.columns))


class DailyLoad:
    """One daily load into a warehouse; ``run(until=...)`` may stop after any step.

    ``prior`` holds dimensions from before the first load, by name. With
    ``keep_refined=False`` the refined dataset is not written. Later steps
    refine the raw extract on the fly either way (the same rows, since refining
    is a projection with the run's fixed load time), so they read only the
    columns they need and none of the day folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: DataFrame,
        warehouse: Warehouse,
        load_time: datetime | None = None,
        prior: Mapping[str, DataFrame] | None = None,
        spec: LoadSpec = LoadSpec(),
        keep_refined: bool = True,
    ):
        self.spark = spark
        self.keep_refined = keep_refined
        self.raw = raw
        self.warehouse = warehouse
        self.load_time = whole_seconds(load_time)
        self.run_id = run_name(self.load_time)
        self.prior = dict(prior or {})
        self.spec = spec
        if spec.date_col not in raw.columns:
            raise ValueError(f"date column {spec.date_col!r} is not among the extract's columns")
        self.dimensions = {f"dim_{d.name}": d for d in spec.dimensions}

    def _table(self, name: str) -> DataFrame | None:
        """A table of this run."""
        return self.warehouse.read(name, self.run_id)

    def run(self, until: str | None = None) -> DataFrame | None:
        """Run the remaining steps; return the fact once published, else None."""
        if until is not None and until not in self.spec.steps:
            raise ValueError(f"unknown step {until!r}; steps are {self.spec.steps}")
        if until in (None, "fact") and not self.spec.makes_fact:
            raise ValueError("a load of these tables needs a fact_query")
        if self.raw.isEmpty():
            # Nothing landed: keep every published table as it is.
            return self.warehouse.read("fact")
        with shuffles_removed_after_use(self.spark):
            self._check_input()
            if self.warehouse.is_published(self.run_id):
                return self.warehouse.read("fact")
            for step in self.spec.steps:
                if step in self.dimensions:
                    # All dimensions at once, unless the run is to stop between them.
                    names = [step] if until in self.dimensions else list(self.dimensions)
                    at_once(self._do_dimension, [self.dimensions[name] for name in names])
                else:
                    getattr(self, f"_do_{step}")()
                if step == until:
                    return None
        self.warehouse.publish(self.run_id, [t for t in self.tables if self.warehouse.has(t, self.run_id)])
        return self.warehouse.read("fact")

    @property
    def tables(self) -> list[str]:
        """All tables that a run may write."""
        split = [f"{layer}_{t.name}" for layer in ("landing", "staged") for t in self.spec.tables]
        return ["refined", *split, *self.dimensions, "dim_date", "fact"]

    def _check_input(self) -> None:
        """Fail where an earlier run of the same name landed other rows."""
        for name, rows in self._split().items():
            landed = self._table(f"landing_{name}")
            if landed is not None and not same_rows(landed, rows):
                raise ValueError(f"{self.run_id} has loaded another extract; give this one its own load time")

    def _write(self, table: str, df: DataFrame, partition_cols: tuple[str, ...] = ()) -> None:
        self.warehouse.write(table, self.run_id, df, partition_cols)

    def _refined(self) -> DataFrame:
        return refine(self.raw, self.spec.date_col, self.load_time)

    def _split(self) -> dict[str, DataFrame]:
        return split_tables(self._refined(), self.spec.tables)

    def _do_refine(self) -> None:
        if self.keep_refined:
            self._write("refined", self._refined(), tuple(PARTITION_COLS))

    def _do_land(self) -> None:
        at_once(lambda table: self._write(f"landing_{table[0]}", table[1]), self._split().items())

    def _do_stage(self) -> None:
        def stage(t: TableSpec) -> None:
            batch = self._table(f"landing_{t.name}")
            if t.key not in {h.name for h in t.hash_keys}:
                # The details, which grow with every load: only buckets with new keys are written.
                self.warehouse.upsert(f"staged_{t.name}", self.run_id, batch, t.key, self.spec.match_nulls)
                return
            self._write(f"staged_{t.name}", upsert_staged(self.warehouse.read(f"staged_{t.name}"), batch, t.key))

        at_once(stage, self.spec.tables)

    def _do_dimension(self, dimension: DimensionSpec) -> None:
        name, sk = f"dim_{dimension.name}", dimension.sk
        if self.warehouse.has(name, self.run_id):
            return
        key = next(t.key for t in self.spec.tables if t.name == dimension.name)
        members = self._table(f"staged_{dimension.name}")
        prior = self.warehouse.read(name)
        if prior is None:
            prior = self.prior.get(dimension.name)
        if prior is None:
            prior = members.select(F.lit(None).cast("bigint").alias(sk), *members.columns).where(F.lit(False))
        self._write(name, load_dimension(prior, members, key, sk))

    def _do_calendar(self) -> None:
        if not self.warehouse.has("dim_date"):
            self._write("dim_date", build_calendar(self.spark, self.spec.calendar_start, self.spec.calendar_end))

    def _do_fact(self) -> None:
        calendar = self._table("dim_date")
        if calendar is None:
            calendar = self.warehouse.read("dim_date")
        if self.spec.fact_query:
            names = [f"staged_{t.name}" for t in self.spec.tables] + list(self.dimensions)
            views = {name: self._table(name) for name in names} | {"dim_date": calendar}
            self._write("fact", sql_transform(self.spark, views, self.spec.fact_query))
            return
        # One load published all that the fact is made of, or none did: then only this batch is new.
        sources = ["fact", "staged_incidents", *self.dimensions]
        by_id = self.spec.match_nulls and any(t.name == "incidents" and t.key == "id" for t in self.spec.tables)
        only_batch = by_id and len({self.warehouse.published_run(name) for name in sources}) == 1
        fact = build_fact(
            self._table("landing_incidents" if only_batch else "staged_incidents"),
            self._table("dim_battalion"),
            self._table("dim_district"),
            calendar,
            date_col="incident_date",
            # Staged rows are distinct by construction when NULL ids match:
            # every upsert keeps target and batch rows with disjoint ids.
            drop_repeats=not self.spec.match_nulls,
        )
        if only_batch:
            self.warehouse.upsert("fact", self.run_id, fact, "id", match_nulls=True)
        else:
            self._write("fact", fact)


def load_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: Warehouse,
    load_time: datetime | None = None,
    prior: Mapping[str, DataFrame] | None = None,
    spec: LoadSpec = LoadSpec(),
    until: str | None = None,
) -> DataFrame | None:
    """Run (or resume) the daily load; return the published fact, or None when stopped early."""
    return DailyLoad(spark, raw, warehouse, load_time, prior, spec).run(until=until)


@dataclass(frozen=True)
class StarFrames:
    """The tables of one load as DataFrames: staged incidents, dimensions, calendar, fact."""

    staged_incidents: DataFrame
    dim_battalion: DataFrame
    dim_district: DataFrame
    dim_date: DataFrame
    fact: DataFrame


def star_frames(
    spark: SparkSession,
    raw: DataFrame,
    load_time: datetime | None = None,
    prior_battalion: DataFrame | None = None,
    prior_district: DataFrame | None = None,
    spec: LoadSpec = LoadSpec(),
) -> StarFrames:
    """The star schema a load would publish, as plans, without writing anything.

    For reports and checks over one extract: the batch is refined, staged and
    keyed exactly as ``DailyLoad`` does into an empty warehouse, so the fact
    equals the one a load publishes. Only the dimension checks (one tuple per
    new key, the prior maximum key) run eagerly; everything else stays lazy.
    """
    refined = refine(raw, spec.date_col, whole_seconds(load_time))
    staged = staged_incidents(refined)
    prior_b = prior_battalion if prior_battalion is not None else spark.createDataFrame([], DIM_BATTALION_SCHEMA)
    prior_d = prior_district if prior_district is not None else spark.createDataFrame([], DIM_DISTRICT_SCHEMA)
    # The dimensions are small and read by several joins: checkpoint them once
    # (in the shared checkpoint folder) instead of recomputing them per join.
    dim_b = load_dimension(prior_b, battalion_members(refined), BATTALION_KEY, "sk_battalion").checkpoint()
    dim_d = load_dimension(prior_d, district_members(refined), DISTRICT_KEY, "sk_district").checkpoint()
    cal = build_calendar(spark, spec.calendar_start, spec.calendar_end)
    fact = build_fact(staged, dim_b, dim_d, cal, date_col="incident_date", drop_repeats=False)
    return StarFrames(staged, dim_b, dim_d, cal, fact)
