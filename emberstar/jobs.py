"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the input tables as
Parquet (``incident_extract``, ``feed_pages``, ``extract_manifest``,
``dim_battalion_prior``, ``dim_district_prior``) and returns a DataFrame.
Jobs that write (refined datasets, staged tables, dimensions, the fact) put
their tables in a fresh folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from emberstar.functions.dates import incident_timestamp
from emberstar.functions.hashing import row_hash
from emberstar.operators.calendar import build_calendar, calendar_attributes as calendar_attrs
from emberstar.operators.columns import (
    add_date_parts as add_parts,
    conform_schema as conform,
    normalize_columns as normalize,
    select_columns as select_cols,
    stamp_load_time as stamp,
)
from emberstar.operators.keys import distinct_rows as distinct, surrogate_keys as number_members
from emberstar.operators.merge import delete_matching as anti_delete, latest_per_key, union_rows as union
from emberstar.operators.merge import upsert as upsert_rows
from emberstar.operators.star import join_dimension as join_dim, lookup_date_key as date_key
from emberstar.operators.star import lookup_keys as key_lookup
from emberstar.plans import analytics, corrections, matching, model, quality, reports
from emberstar.plans.refine import (
    incremental_refine as refine_increment,
    read_refined,
    refine,
    refine_extract as write_refined,
    validate_extract as validate,
)
from emberstar.plans.sql import FACT_KEYS_SQL, sql_transform as run_sql
from emberstar.plans.stage import (
    HashSpec,
    TableSpec,
    district_members,
    staged_incidents,
    with_hash_keys,
)
from emberstar.plans.tables import Warehouse
from emberstar.plans.warehouse import DailyLoad, DimensionSpec, LoadSpec, StarFrames, load_warehouse as run_load
from emberstar.plans.warehouse import star_frames
from emberstar.schema import (
    BATTALION_ATTRS,
    BATTALION_KEY,
    DIMENSION_ATTRS,
    DISTRICT_ATTRS,
    DISTRICT_KEY,
    STAGED_SCHEMA,
)
from emberstar.session import scratch_path, shuffles_removed_after_use, utc_now_seconds
from emberstar.sources.feed import feed_records, split_feed_pages
from emberstar.sources.tables import register_dataset


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Input table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _extract(spark, folder):
    return table(spark, folder, "incident_extract")


def _refined_rows(spark, folder):
    """The refined rows of the whole extract (not written)."""
    return refine(_extract(spark, folder), "incident_date", utc_now_seconds())


def _priors(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The dimensions from before the load, by name."""
    return {name: table(spark, folder, f"dim_{name}_prior") for name in ("battalion", "district")}


def new_warehouse(spark: SparkSession) -> Warehouse:
    """A new, empty warehouse in a database of its own."""
    path = scratch_path(spark, "warehouse")
    return Warehouse(spark, path.rsplit("/", 1)[-1].replace("-", "_"), path)


def _written_refined(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "refined")
    write_refined(_extract(spark, folder), path, load_time=utc_now_seconds())
    return read_refined(spark, path)


# -- projections and keys ---------------------------------------------------------
def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column names lower-cased with spaces as underscores."""
    return normalize(_extract(spark, folder))


def add_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Integer year, month, day of the delivered incident date."""
    return add_parts(_extract(spark, folder), "incident_date")


def hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """Battalion and district hash keys on every extract row."""
    return with_hash_keys(_extract(spark, folder))


def hash_key_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Hash keys that keep NULL, empty text and embedded bars apart."""
    return with_hash_keys(_extract(spark, folder), null_safe=True)


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The incident columns: everything but the five dimension attributes."""
    return select_cols(_extract(spark, folder), exclude=DIMENSION_ATTRS)


def stamp_load_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract row with the run's load time."""
    return stamp(_extract(spark, folder))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Refined rows with hash keys, ordered and typed as the staged table."""
    keyed = with_hash_keys(_refined_rows(spark, folder))
    return conform(keyed, STAGED_SCHEMA, date_cols=("incident_date",))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct battalion and station pairs as delivered."""
    return distinct(_extract(spark, folder), BATTALION_ATTRS)


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """District members numbered 1, 2, 3, ... by ascending hash key."""
    members = district_members(_extract(spark, folder))
    return number_members(members, DISTRICT_KEY, "sk_district")


def delete_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Prior district members whose hash key the extract no longer shows."""
    members = district_members(_extract(spark, folder))
    return anti_delete(table(spark, folder, "dim_district_prior"), members, DISTRICT_KEY)


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of every distinct day holding an extract incident."""
    days = (
        _extract(spark, folder)
        .select(F.to_date(incident_timestamp("incident_date")).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    return calendar_attrs(days, "day")


# -- refine, validate, register -----------------------------------------------------
def refine_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The refined dataset, written partitioned by year, month, day and read back."""
    return _written_refined(spark, folder)


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The refined dataset read back whole, partition values from folder names."""
    return _written_refined(spark, folder)


def validate_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: missing ids, unusable and missing dates, exact repeats."""
    return validate(_extract(spark, folder), scratch_path(spark, "quarantine"))


def check_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The sender's manifest against the rows that landed per file."""
    return quality.check_manifest(table(spark, folder, "extract_manifest"), _extract(spark, folder))


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows missing from or extra in the refined dataset, per day partition."""
    return quality.reconcile_layers(_extract(spark, folder), _written_refined(spark, folder))


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of refined rows over day partitions, per year (partition values as written)."""
    return quality.partition_skew(_refined_rows(spark, folder))


def register_refined(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per partition of the refined dataset, read through its registered name."""
    path = scratch_path(spark, "refined")
    write_refined(_extract(spark, folder), path, load_time=utc_now_seconds())
    name = "refined_incidents_" + path.rsplit("-", 1)[-1]
    registered = register_dataset(spark, name, path, partition_cols=("year", "month", "day"))
    return registered.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


def incremental_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Refine day by day, each run taking only files newer than the last processed day."""
    extract = _extract(spark, folder)
    refined_path = scratch_path(spark, "refined")
    state_path = refined_path + "-state"
    days = [r[0] for r in extract.select("extract_day").distinct().orderBy("extract_day").collect()]
    for day in days:
        refine_increment(spark, extract.where(F.col("extract_day") <= F.lit(day)), refined_path,
                         state_path, load_time=utc_now_seconds())
    return read_refined(spark, refined_path)


# -- staging -----------------------------------------------------------------------
def _after_step(spark: SparkSession, folder: str, name: str, step: str, result: str) -> DataFrame:
    """Run a load of split table ``name`` alone up to ``step``; return its table ``result``."""
    full = LoadSpec()
    spec = LoadSpec(
        tables=tuple(t for t in full.tables if t.name == name),
        dimensions=tuple(d for d in full.dimensions if d.name == name),
    )
    warehouse, prior = new_warehouse(spark), _priors(spark, folder)
    load = DailyLoad(spark, _extract(spark, folder), warehouse, utc_now_seconds(), prior, spec, keep_refined=False)
    load.run(until=step)
    return warehouse.read(result, load.run_id)


def stage_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The staged incident table after the extract's batch is landed and upserted."""
    return _after_step(spark, folder, "incidents", "stage", "staged_incidents")


def stage_battalion(spark: SparkSession, folder: str) -> DataFrame:
    """The staged battalion members after the upsert."""
    return _after_step(spark, folder, "battalion", "stage", "staged_battalion")


def stage_district(spark: SparkSession, folder: str) -> DataFrame:
    """The staged district members after the upsert."""
    return _after_step(spark, folder, "district", "stage", "staged_district")


_STAGED_WITH_DAY = StructType([*STAGED_SCHEMA.fields, StructField("extract_day", DateType())])


def _staged_with_day(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows of every extract day, each tagged with its day (distinct per day)."""
    keyed = with_hash_keys(_refined_rows(spark, folder))
    return conform(keyed, _STAGED_WITH_DAY, date_cols=("incident_date",)).distinct()


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The last file day's staged batch upserted into the staged rows of earlier days."""
    staged = _staged_with_day(spark, folder)
    last = staged.agg(F.max("extract_day")).collect()[0][0]
    target = staged.where(F.col("extract_day") < F.lit(last)).drop("extract_day").distinct()
    batch = staged.where(F.col("extract_day") == F.lit(last)).drop("extract_day").distinct()
    warehouse, run = new_warehouse(spark), f"day_{last:%Y%m%d}"
    warehouse.write("staged_incidents", run, upsert_rows(target, batch, "id"))
    warehouse.publish(run, ["staged_incidents"])
    return warehouse.read("staged_incidents")


def _file_days(extract: DataFrame) -> list[date]:
    return [r[0] for r in extract.select("extract_day").distinct().orderBy("extract_day").collect()]


def replay_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The staged table after one upsert per extract day, in day order."""
    extract, warehouse = _extract(spark, folder), new_warehouse(spark)
    for day in _file_days(extract):
        batch = staged_incidents(refine(extract.where(F.col("extract_day") == F.lit(day)),
                                        "incident_date", utc_now_seconds()))
        with shuffles_removed_after_use(spark):
            warehouse.upsert("staged_incidents", f"day_{day:%Y%m%d}", batch, "id", match_nulls=True)
        warehouse.publish(f"day_{day:%Y%m%d}", ["staged_incidents"])
    return warehouse.read("staged_incidents")


def staged_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract row as staged, repeats included, with its file and day."""
    schema = StructType([*STAGED_SCHEMA.fields, StructField("source_file", StringType()), StructField("extract_day", DateType())])
    return conform(with_hash_keys(_refined_rows(spark, folder)), schema, date_cols=("incident_date",))


def withdraw_files(spark: SparkSession, folder: str) -> DataFrame:
    """The staged table after the files of 15 October 2021 proved wrong and were taken back out."""
    warehouse, extract = new_warehouse(spark), _extract(spark, folder)
    corrections.load_deliveries(warehouse, "first_load", staged_deliveries(spark, folder))
    wrong = extract.where(F.col("extract_day") == F.lit(date(2021, 10, 15)))
    return corrections.withdraw_files(warehouse, "withdrawal", wrong)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract file: rows that are current in the staged table, repeated, or replaced since."""
    return quality.load_audit(staged_deliveries(spark, folder))


def loss_by_property_use(spark: SparkSession, folder: str) -> DataFrame:
    """Losses per property use and incident year over each incident's current version."""
    staged = conform(with_hash_keys(_refined_rows(spark, folder)), _STAGED_WITH_DAY, date_cols=("incident_date",))
    # A hash tells rows of one id apart, so that only the columns of the report are shuffled.
    rows = staged.select(
        "id", "extract_day", "property_use", "year", "estimated_property_loss", "estimated_contents_loss",
        row_hash(STAGED_SCHEMA.fieldNames()).cast("bigint").alias("row_hash"),
    )
    return analytics.loss_by_property_use(latest_per_key(rows, "id", "extract_day", match_nulls=True).distinct())


# -- dimensions, fact, reports -------------------------------------------------------
def load_dim_battalion(spark: SparkSession, folder: str) -> DataFrame:
    """The battalion dimension after the load: prior members plus new keyed members."""
    return _after_step(spark, folder, "battalion", "dim_battalion", "dim_battalion")


def load_dim_district(spark: SparkSession, folder: str) -> DataFrame:
    """The district dimension after the load: prior members plus new keyed members."""
    return _after_step(spark, folder, "district", "dim_district", "dim_district")


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The incident fact rebuilt by the load (published once complete)."""
    extract, prior = _extract(spark, folder), _priors(spark, folder)
    return DailyLoad(spark, extract, new_warehouse(spark), utc_now_seconds(), prior, keep_refined=False).run()


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily load; returns the published fact."""
    return run_load(spark, _extract(spark, folder), new_warehouse(spark), utc_now_seconds(), _priors(spark, folder))


def replay_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after one load per file day, each into the warehouse that the last one left."""
    extract, warehouse, prior = _extract(spark, folder), new_warehouse(spark), _priors(spark, folder)
    for day in _file_days(extract):
        landed = extract.where(F.col("extract_day") == F.lit(day))
        DailyLoad(spark, landed, warehouse, datetime.combine(day, time()), prior, keep_refined=False).run()
    return warehouse.read("fact")


# The feed's records as a star schema of their own: stations, places and situations.
FEED_MEMBERS = {
    "station": ("battalion", "station_area"),
    "place": ("neighborhood_district", "city", "zipcode"),
    "situation": ("primary_situation",),
}
FEED_HASHES = tuple(HashSpec(f"id_{name}", columns) for name, columns in FEED_MEMBERS.items())
FEED_LOAD = LoadSpec(
    date_col="incident_date",
    tables=(
        TableSpec("records", "id", exclude=tuple(c for h in FEED_HASHES for c in h.cols), hash_keys=FEED_HASHES),
        *(TableSpec(name, h.name, include=(h.name, *h.cols), hash_keys=(h,)) for name, h in zip(FEED_MEMBERS, FEED_HASHES)),
    ),
    dimensions=tuple(DimensionSpec(name, f"sk_{name}") for name in FEED_MEMBERS),
    fact_query="""
        SELECT DISTINCT r.id, r.incident_number, r.incident_date, r.alarm_dttm, r.suppression_units,
               r.estimated_property_loss, r.lon, r.lat, r.data_as_of, r.date_load, r.year, r.month, r.day,
               s.sk_station, p.sk_place, t.sk_situation, d.sk_date
        FROM staged_records r
        LEFT JOIN dim_station s ON r.id_station = s.id_station
        LEFT JOIN dim_place p ON r.id_place = p.id_place
        LEFT JOIN dim_situation t ON r.id_situation = t.id_situation
        LEFT JOIN dim_date d ON r.incident_date = d.date
    """,
)


def load_from_spec(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's records loaded into a star schema by ``FEED_LOAD`` alone; returns its fact."""
    records = _feed(spark, folder).drop("page_id", "record_no", "fetched_at")
    return run_load(spark, records, new_warehouse(spark), utc_now_seconds(), spec=FEED_LOAD)


def restart_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped after staging and started again; returns the finished fact."""
    args = (spark, _extract(spark, folder), new_warehouse(spark), utc_now_seconds(), _priors(spark, folder))
    run_load(*args, until="dim_battalion")
    return run_load(*args)


def rerun_idempotent_load(spark: SparkSession, folder: str) -> DataFrame:
    """The district dimension after the same load ran twice."""
    warehouse, first = new_warehouse(spark), utc_now_seconds()
    for load_time in (first, first + timedelta(days=1)):
        run_load(spark, _extract(spark, folder), warehouse, load_time, _priors(spark, folder))
    return warehouse.read("dim_district")


def _star(spark: SparkSession, folder: str) -> StarFrames:
    """The load's star schema over the extract, as plans (nothing written)."""
    return star_frames(
        spark,
        _extract(spark, folder),
        utc_now_seconds(),
        table(spark, folder, "dim_battalion_prior"),
        table(spark, folder, "dim_district_prior"),
    )


def repair_rerun_damage(spark: SparkSession, folder: str) -> DataFrame:
    """The surrogate keys removed from a warehouse whose members earlier reruns had doubled.

    The fact to repair is the plain join of staged rows and dimensions, in which an incident
    occurs once for each key of its members.
    """
    star, warehouse = _star(spark, folder), new_warehouse(spark)
    warehouse.write("dim_battalion", "damaged", star.dim_battalion)
    warehouse.write("dim_district", "damaged", star.dim_district)
    warehouse.write("fact", "damaged", _joined_fact(spark, star).drop("id_battalion", "id_district").distinct())
    warehouse.publish("damaged", ["dim_battalion", "dim_district", "fact"])
    keys = {"battalion": (BATTALION_KEY, "sk_battalion"), "district": (DISTRICT_KEY, "sk_district")}
    return corrections.repair_doubled_members(warehouse, "repair", keys)


def _joined_fact(spark: SparkSession, star: StarFrames) -> DataFrame:
    views = {
        "staged_incidents": star.staged_incidents,
        "dim_battalion": star.dim_battalion,
        "dim_district": star.dim_district,
        "dim_date": star.dim_date,
    }
    return run_sql(spark, views, FACT_KEYS_SQL)


def sql_transform(spark: SparkSession, folder: str) -> DataFrame:
    """The configurable fact query over staged incidents, dimensions and calendar."""
    return _joined_fact(spark, _star(spark, folder))


def lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Battalion and district surrogate keys of the prior dimensions on every extract row."""
    keyed = with_hash_keys(_extract(spark, folder)).select("source_file", "id", "id_battalion", "id_district")
    out = key_lookup(keyed, table(spark, folder, "dim_battalion_prior"), "id_battalion", "sk_battalion")
    out = key_lookup(out, table(spark, folder, "dim_district_prior"), "id_district", "sk_district")
    return out.select("source_file", "id", "id_battalion", "id_district", "sk_battalion", "sk_district")


def _date_keys(spark: SparkSession, folder: str, by_day: bool) -> DataFrame:
    rows = _extract(spark, folder).select(
        "source_file", "id", incident_timestamp("incident_date").alias("incident_date")
    )
    out = date_key(rows, build_calendar(spark), "incident_date", by_day=by_day)
    return out.select("source_file", "id", "incident_date", "sk_date")


def lookup_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar key of each incident by exact midnight equality."""
    return _date_keys(spark, folder, by_day=False)


def lookup_date_key_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar key of each incident by its calendar day."""
    return _date_keys(spark, folder, by_day=True)


def join_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """District attributes on each fact row by surrogate key."""
    star = _star(spark, folder)
    out = join_dim(star.fact.select("id", "sk_district"), star.dim_district, "sk_district", DISTRICT_ATTRS)
    return out.select("id", "sk_district", *DISTRICT_ATTRS)


def report_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per neighborhood district."""
    star = _star(spark, folder)
    return reports.count_by_district(star.fact, star.dim_district)


def report_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per city."""
    star = _star(spark, folder)
    return reports.count_by_city(star.fact, star.dim_district)


def report_by_battalion(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per battalion and station area."""
    star = _star(spark, folder)
    return reports.count_by_battalion(star.fact, star.dim_battalion)


def report_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per calendar year and quarter."""
    star = _star(spark, folder)
    return reports.count_by_quarter(star.fact, star.dim_date)


def battalion_year_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per battalion and calendar year."""
    star = _star(spark, folder)
    return reports.battalion_year_matrix(star.fact, star.dim_battalion, star.dim_date)


# -- quality -------------------------------------------------------------------------
def hash_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hash keys standing for more than one attribute tuple."""
    return quality.hash_key_collisions(_extract(spark, folder))


def unmatched_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows that would get no battalion, district or date key."""
    return quality.unmatched_fact_keys(
        _extract(spark, folder),
        table(spark, folder, "dim_battalion_prior"),
        table(spark, folder, "dim_district_prior"),
    )


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Prior dimension members stored under more than one surrogate key."""
    return quality.dimension_conflicts(
        table(spark, folder, "dim_battalion_prior"), table(spark, folder, "dim_district_prior")
    )


def attribute_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute values delivered in spellings that differ by case or white space."""
    return analytics.attribute_variants(_extract(spark, folder))


# -- analyses --------------------------------------------------------------------------
def incidents_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incidents per calendar day, 2002-2021, zeros included."""
    return analytics.incidents_per_day(spark, _extract(spark, folder))


def monthly_incidents_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incidents per month and folded district."""
    return analytics.monthly_incidents_by_district(_extract(spark, folder))


def response_time_by_battalion(spark: SparkSession, folder: str) -> DataFrame:
    """Responses, mean and maximum seconds per battalion."""
    return analytics.response_time_by_battalion(_extract(spark, folder))


def response_time_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile response seconds per battalion."""
    return analytics.response_time_percentiles(_extract(spark, folder))


def distinct_incidents_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct incident ids per extract day."""
    return analytics.distinct_incidents_approx(_extract(spark, folder))


def top_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty folded addresses with the most distinct incidents."""
    return analytics.top_addresses(_extract(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per extract day and lag from incident date to file day."""
    return analytics.late_arrivals(_extract(spark, folder))


def fact_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per incident day, the latest file day that still delivered a version of its incidents."""
    return analytics.fact_freshness(_extract(spark, folder))


def battalion_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """The most incidents each battalion had open at once, and when."""
    return analytics.battalion_peak_load(_extract(spark, folder))


def correction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents delivered in several versions and the columns that changed."""
    return analytics.correction_history(normalize(_extract(spark, folder)))


def yearly_trend_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct incidents per folded city and year, against the year before."""
    return analytics.yearly_trend_by_city(_extract(spark, folder))


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Extract days whose row count departs from the trailing week."""
    return analytics.daily_volume_anomalies(_extract(spark, folder))


# -- the feed ----------------------------------------------------------------------------
def _feed(spark: SparkSession, folder: str) -> DataFrame:
    usable, _ = split_feed_pages(table(spark, folder, "feed_pages"))
    return feed_records(usable)


def ingest_api_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feed records; unusable pages quarantined, records written by fetch day."""
    pages = table(spark, folder, "feed_pages")
    usable, quarantine = split_feed_pages(pages)
    out = scratch_path(spark, "feed")
    quarantine.write.mode("overwrite").parquet(out + "/quarantine")
    records = feed_records(usable).withColumn("fetch_day", F.to_date("fetched_at"))
    records.write.mode("overwrite").partitionBy("fetch_day").parquet(out + "/records")
    return spark.read.parquet(out + "/records").drop("fetch_day")


def feed_vs_extract_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes whose delivered values differ between extract and feed, per incident."""
    return analytics.feed_vs_extract_diff(_extract(spark, folder), _feed(spark, folder))


def union_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows and feed records in one bag, aligned by name, with their origin."""
    cols = ["id", "incident_number", "incident_date", *DIMENSION_ATTRS, "primary_situation",
            "suppression_units", "estimated_property_loss"]
    ext = _extract(spark, folder).withColumn("incident_date", incident_timestamp("incident_date"))
    ext = ext.select(F.lit("extract").alias("origin"), *cols)
    fd = _feed(spark, folder).select(F.lit("feed").alias("origin"), *cols)
    return union(ext, fd)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and reason, what validation and feed ingestion set aside."""
    return quality.quarantine_summary(_extract(spark, folder), table(spark, folder, "feed_pages"))


def response_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients of response seconds on hour of alarm and battalion."""
    return model.response_time_model(_extract(spark, folder))


def incident_dedup_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and feed records whose id is missing or differs from the incident they match."""
    return matching.match_records(_extract(spark, folder), _feed(spark, folder))


def member_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension members the extract adds, keeps, or no longer delivers, per dimension."""
    return quality.member_churn(
        _extract(spark, folder),
        table(spark, folder, "dim_battalion_prior"),
        table(spark, folder, "dim_district_prior"),
    )
