"""Building, auditing, publishing and extending the warehouse star schema."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.operators import audits, cleaning, repair, star, sync
from pickstar.operators.keys import dense_index
from pickstar.operators.kpis import kpi_row_hotspots
from pickstar.plans.staging import STAGED_ROWS_SQL, materialized_staging, raw_log, staged_rows
from pickstar.schemas import (
    DIM_DATE_TABLE,
    DIM_LOCATION_TABLE,
    DIM_PICKER_TABLE,
    FACT_COLUMNS,
    FACT_TABLE,
    HOTSPOT_VIEW,
    STAGING_TABLE,
)
from pickstar.session import materialize, scratch_path
from pickstar.sources.catalog import (
    commit_run,
    create_layers,
    describe_object,
    namespace_location,
    publish_tables,
    publish_view,
    read_description,
    read_run,
)
from pickstar.sources.csv import scan_clean_csv, write_clean_csv
from pickstar.sources.tables import read_table, table_path

# Descriptions stored in the catalog for each schema and published table.
DESCRIPTIONS = {
    "staging": ("schema", "Cleaned picking tasks as loaded from the raw warehouse log."),
    "dw": ("schema", "Star schema of picking tasks for duration reporting."),
    STAGING_TABLE: ("table", "Typed, cleaned picking tasks: one row per valid scanned task."),
    DIM_DATE_TABLE: ("table", "Date dimension: observed task dates with year, month, ISO week and weekday."),
    DIM_PICKER_TABLE: ("table", "Picker dimension: one row per anonymized picker id."),
    DIM_LOCATION_TABLE: ("table", "Location dimension: bin codes with warehouse row and slot."),
    FACT_TABLE: ("table", "Picking fact: task measures keyed by date, picker and location."),
}

# The hotspot view in Spark SQL: the three slowest qualifying slots per row.
HOTSPOT_VIEW_SQL = """
WITH j AS (
  SELECT l.location_row, l.location_id, f.duration_sec
  FROM {fact} f JOIN {location} l ON f.location_key = l.location_key
  WHERE l.location_row IS NOT NULL
), slot AS (
  SELECT location_row, location_id, sum(duration_sec) AS s, count(duration_sec) AS c, count(*) AS tasks
  FROM j GROUP BY location_row, location_id
), withrow AS (
  SELECT *,
    CAST(round(try_divide(CAST(sum(s) OVER (PARTITION BY location_row) AS DECIMAL(20,0)),
                          sum(c) OVER (PARTITION BY location_row)), 2) AS DECIMAL(18,2)) AS avg_row_duration_sec,
    CAST(round(try_divide(CAST(s AS DECIMAL(20,0)), c), 2) AS DECIMAL(18,2)) AS avg_location_duration_sec
  FROM slot
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_row
                               ORDER BY avg_location_duration_sec DESC NULLS LAST, location_id) AS rn
  FROM withrow WHERE tasks >= {min_tasks}
)
SELECT location_row, location_id, avg_location_duration_sec, avg_row_duration_sec,
       CAST(avg_location_duration_sec - avg_row_duration_sec AS DECIMAL(18,2)) AS deviation_from_row, tasks
FROM ranked WHERE rn <= {n}
"""


# The star as the build job numbers it, from the staged rows of ``pick_log``.
STAR_SQL = """
, dim_date AS (
  SELECT full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
         CAST(weekofyear(full_date) AS INTEGER) AS week_number, dayname(full_date) AS weekday_name,
         dayname(full_date) IN ('Saturday', 'Sunday') AS is_weekend,
         CAST(row_number() OVER (ORDER BY full_date) AS INTEGER) AS date_key
  FROM (SELECT DISTINCT date AS full_date FROM staged WHERE date IS NOT NULL)
), dim_picker AS (
  SELECT picker, CAST(row_number() OVER (ORDER BY picker) AS INTEGER) AS picker_key
  FROM (SELECT DISTINCT picker FROM staged WHERE picker IS NOT NULL)
), dim_location AS (
  SELECT location, location_row, location_id,
         CAST(row_number() OVER (ORDER BY location, location_row, location_id) AS INTEGER) AS location_key
  FROM (SELECT DISTINCT location, location_row, location_id FROM staged WHERE location IS NOT NULL)
), fact0 AS (
  SELECT p.picker_key, l.location_key, d.date_key, s.duration_sec, s.volume, s.wm_vsola, s.start_time,
         s.finish_time, s.product_id, s.collli_id
  FROM staged s JOIN dim_picker p ON s.picker = p.picker JOIN dim_location l ON s.location = l.location
  JOIN dim_date d ON s.date = d.full_date
), fact AS (
  SELECT CAST(row_number() OVER (ORDER BY picker_key NULLS LAST, location_key NULLS LAST, date_key NULLS LAST,
         duration_sec NULLS LAST, volume NULLS LAST, wm_vsola NULLS LAST, start_time NULLS LAST,
         finish_time NULLS LAST, product_id NULLS LAST, collli_id NULLS LAST) AS BIGINT) AS picking_id, *
  FROM fact0
)
"""

BUILD_DIM_DATE_SQL = STAGED_ROWS_SQL + STAR_SQL + "SELECT * FROM dim_date"
BUILD_DIM_PICKER_SQL = STAGED_ROWS_SQL + STAR_SQL + "SELECT * FROM dim_picker"
BUILD_DIM_LOCATION_SQL = STAGED_ROWS_SQL + STAR_SQL + "SELECT * FROM dim_location"
BUILD_WAREHOUSE_STAR_SQL = STAGED_ROWS_SQL + STAR_SQL + """
SELECT p.picker, l.location, d.full_date, f.duration_sec, f.volume, f.wm_vsola, f.start_time,
       f.finish_time, f.product_id, f.collli_id
FROM fact f JOIN dim_picker p ON f.picker_key = p.picker_key JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_date d ON f.date_key = d.date_key
"""
REFRESH_WAREHOUSE_SQL = STAGED_ROWS_SQL + STAR_SQL + """
SELECT 'staging.clean_picking_data' AS table_name, count(*) AS row_count FROM staged
UNION ALL SELECT 'dw.dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dw.dim_picker', count(*) FROM dim_picker
UNION ALL SELECT 'dw.dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dw.fact_picking', count(*) FROM fact
"""
LAYOUT_FACT_TABLE_SQL = "SELECT " + ", ".join(FACT_COLUMNS) + " FROM pick_fact"


#: Names under which the parts of a repaired star are published.
REPAIRED_TABLES = {"fact": "repaired_fact", "picker_dim": "repaired_picker_dim", "location_dim": "repaired_location_dim",
                   "date_dim": "repaired_date_dim", "replaced_keys": "replaced_keys", "rejected": "rejected_facts"}


REPAIR_PUBLISHED_STAR_SQL = """
WITH place AS (SELECT * FROM location_dim WHERE location_key IN (SELECT location_key FROM location_dim GROUP BY 1 HAVING count(*) = 1)),
p AS (SELECT picker_key AS k, min(picker_key) OVER (PARTITION BY picker) AS picker_key FROM picker_dim),
l AS (SELECT location_key AS k, min(location_key) OVER (PARTITION BY location) AS location_key FROM place),
d AS (SELECT date_key AS k, min(date_key) OVER (PARTITION BY full_date) AS date_key FROM date_dim)
SELECT min(f.picking_id) AS picking_id, p.picker_key, l.location_key, d.date_key, f.duration_sec, f.volume, f.wm_vsola,
       f.start_time, f.finish_time, f.product_id, f.collli_id
FROM pick_fact f JOIN p ON f.picker_key = p.k JOIN l ON f.location_key = l.k JOIN d ON f.date_key = d.k
WHERE f.duration_sec IS NOT NULL
GROUP BY ALL
"""

# The fact in line with staging; rows that have to be added have no id yet.
SYNC_FACT_WITH_STAGING_SQL = STAGED_ROWS_SQL + """
, loadable AS (
  SELECT s.*, p.k AS picker_key, l.k AS location_key, d.k AS date_key FROM staged s
  JOIN (SELECT picker, min(picker_key) AS k FROM picker_dim GROUP BY 1) p ON s.picker = p.picker
  JOIN (SELECT location, min(location_key) AS k FROM location_dim GROUP BY 1) l ON s.location = l.location
  JOIN (SELECT full_date, min(date_key) AS k FROM date_dim GROUP BY 1) d ON s.date = d.full_date
), rows AS (
  SELECT picking_id, picker_key, location_key, date_key, duration_sec, volume, wm_vsola, start_time, finish_time, product_id, collli_id,
         NULL AS picker, NULL AS location, 0 AS staged FROM log_fact
  UNION ALL
  SELECT NULL, picker_key, location_key, date_key, duration_sec, volume, wm_vsola, start_time, finish_time, product_id, collli_id,
         picker, location, 1 FROM loadable
), ranked AS (
  SELECT *, sum(staged) OVER task AS wanted, sum(1 - staged) OVER task AS held,
         row_number() OVER (PARTITION BY collli_id, product_id, start_time, finish_time, staged ORDER BY picking_id, picker, location,
                            volume NULLS LAST, wm_vsola NULLS LAST) AS place
  FROM rows WINDOW task AS (PARTITION BY collli_id, product_id, start_time, finish_time)
)
SELECT picking_id, picker_key, location_key, date_key, duration_sec, volume, wm_vsola, start_time, finish_time, product_id, collli_id
FROM ranked WHERE place <= CASE staged WHEN 0 THEN wanted ELSE wanted - held END
"""


class IntegrityError(RuntimeError):
    """The star breaks a key, uniqueness, not-null or reference rule."""


def build_star(staging: DataFrame) -> dict[str, DataFrame]:
    """The three dimensions and the fact, with dense keys, not yet published."""
    dim_date = star.build_dim_date(staging)
    dim_picker = star.build_dim_picker(staging)
    dim_location = star.build_dim_location(staging)
    fact = star.build_fact(staging, dim_date, dim_picker, dim_location)
    return {DIM_DATE_TABLE: dim_date, DIM_PICKER_TABLE: dim_picker,
            DIM_LOCATION_TABLE: dim_location, FACT_TABLE: fact}


def check_star(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Run every integrity audit; raise ``IntegrityError`` on any violation."""
    fact = tables[FACT_TABLE]
    dims = {"date_dim": tables[DIM_DATE_TABLE], "picker_dim": tables[DIM_PICKER_TABLE],
            "location_dim": tables[DIM_LOCATION_TABLE]}
    found = {
        "primary_keys": audits.audit_primary_keys({
            "fact": (fact, "picking_id"), "date_dim": (dims["date_dim"], "date_key"),
            "picker_dim": (dims["picker_dim"], "picker_key"),
            "location_dim": (dims["location_dim"], "location_key")}).count(),
        "unique": (audits.audit_unique(dims["picker_dim"], "picker", "picker_dim")
                   .unionByName(audits.audit_unique(dims["location_dim"], "location", "location_dim"))
                   .unionByName(audits.audit_unique(dims["date_dim"], "full_date", "date_dim")).count()),
        "not_null": audits.audit_not_null(fact, ["picker_key", "location_key", "date_key", "duration_sec"])
        .where(F.col("null_rows") > 0).count(),
        "foreign_keys": audits.audit_foreign_keys(fact, dims).where(F.col("orphan_rows") > 0).count(),
    }
    bad = {k: v for k, v in found.items() if v}
    if bad:
        raise IntegrityError(f"star violates its constraints: {bad}")
    return found


def fact_with_names(fact: DataFrame, dim_date: DataFrame, dim_picker: DataFrame,
                    dim_location: DataFrame) -> DataFrame:
    """The fact joined back to picker, location and date."""
    return (fact.join(dim_picker.select("picker_key", "picker"), "picker_key")
            .join(dim_location.select("location_key", "location"), "location_key")
            .join(dim_date.select("date_key", "full_date"), "date_key")
            .select("picking_id", "picker", "location", "full_date", "duration_sec", "volume", "wm_vsola",
                    "start_time", "finish_time", "product_id", "collli_id"))


def publish_star(spark: SparkSession, staging: DataFrame) -> dict[str, DataFrame]:
    """Build, audit and publish the star; nothing is published on a violation."""
    create_layers(spark)
    tables = build_star(staging)
    check_star(tables)
    return publish_tables(spark, tables)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the staged start dates and overwrite its table."""
    create_layers(spark)
    return publish_tables(spark, {DIM_DATE_TABLE: star.build_dim_date(staged_rows(spark, data_dir))})[DIM_DATE_TABLE]


def build_dim_picker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the picker dimension from the staged pickers and overwrite its table."""
    create_layers(spark)
    dim = star.build_dim_picker(staged_rows(spark, data_dir))
    return publish_tables(spark, {DIM_PICKER_TABLE: dim})[DIM_PICKER_TABLE]


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from the staged codes and overwrite its table."""
    create_layers(spark)
    dim = star.build_dim_location(staged_rows(spark, data_dir))
    return publish_tables(spark, {DIM_LOCATION_TABLE: dim})[DIM_LOCATION_TABLE]


def build_warehouse_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, audit and publish the star from the staged log; return the fact with names."""
    published = publish_star(spark, materialized_staging(spark, data_dir))
    return fact_with_names(published[FACT_TABLE], published[DIM_DATE_TABLE],
                           published[DIM_PICKER_TABLE], published[DIM_LOCATION_TABLE])


def document_warehouse(spark: SparkSession) -> DataFrame:
    """Attach the descriptions to schemas and tables and read them back from the catalog."""
    for name, (kind, text) in DESCRIPTIONS.items():
        describe_object(spark, name, kind, text)
    rows = [(name, kind, read_description(spark, name, kind)) for name, (kind, _) in DESCRIPTIONS.items()]
    return spark.createDataFrame(rows, "object_name string, object_type string, description string")


def hotspot_view_sql(fact: str, location: str, n: int = 3, min_tasks: int = 50) -> str:
    return HOTSPOT_VIEW_SQL.format(fact=fact, location=location, n=n, min_tasks=min_tasks)


def refresh(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The full, rerunnable refresh; returns one row count per published table.

    Stage the log, build the star from the staged rows and audit it. Only then
    do staging and star switch to the new data, in one step. Last, describe
    everything and create the hotspot view again over the new tables.
    """
    create_layers(spark)
    export = scratch_path(spark, "clean_export")
    write_clean_csv(cleaning.clean_picking(raw), export)
    staging = materialize(scan_clean_csv(spark, export), "staged_rows")
    tables = build_star(staging)
    check_star(tables)
    published = publish_tables(spark, {STAGING_TABLE: staging} | tables)
    document_warehouse(spark)
    publish_view(spark, HOTSPOT_VIEW, hotspot_view_sql(FACT_TABLE, DIM_LOCATION_TABLE))
    counts = [(t, df.count()) for t, df in published.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerunnable full refresh of staging, dimensions, fact and view from the folder's log."""
    return refresh(spark, raw_log(spark, data_dir))


def document_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse, then list each schema and table with its stored description."""
    refresh(spark, raw_log(spark, data_dir))
    return document_warehouse(spark)


def kpi_row_hotspots_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the hotspot view over the folder's published star and read it."""
    create_layers(spark)
    fact = f"parquet.`{table_path(data_dir, 'pick_fact')}`"
    location = f"parquet.`{table_path(data_dir, 'location_dim')}`"
    name = "dw.v_row_hotspots_" + hashlib.sha1(data_dir.encode()).hexdigest()[:8]
    return publish_view(spark, name, hotspot_view_sql(fact, location))


def row_hotspots_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship run: raw log to staging to star to the five slowest slots per row."""
    published = publish_star(spark, materialized_staging(spark, data_dir))
    return kpi_row_hotspots(published[FACT_TABLE], published[DIM_LOCATION_TABLE])


def layout_fact(fact: DataFrame, path: str, keys=("date_key", "picker_key", "location_key")) -> DataFrame:
    """Rewrite the fact so each file covers a contiguous range of keys, sorted within.

    Ranges run over all three keys, so that a busy date, or all rows without
    one, spread over several files. Their number follows the shuffled size.
    Sorting within by date, picker and location keeps Parquet min/max statistics tight, so lookups on any of the three
    keys skip most row groups. NULL keys sort together, first.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    (fact.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("errorifexists").parquet(path))
    return fact.sparkSession.read.parquet(path)


def layout_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the folder's fact clustered by date, picker and location keys; read it back."""
    fact = read_table(spark, data_dir, "pick_fact")
    return layout_fact(fact, scratch_path(spark, "fact_layout")).select(*FACT_COLUMNS)


#: The folder's tables that grow with each log, and what new members of the dimensions are keyed by.
GROWING = {"picker_dim": ("picker", "picker_key", ()),
           "location_dim": ("location", "location_key", ("location_row", "location_id"))}


def _growing_root(spark: SparkSession, data_dir: str) -> str:
    create_layers(spark)
    return f"{namespace_location(spark, 'dw')}/growing-{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"


def growing_star(spark: SparkSession, data_dir: str, state: dict) -> dict[str, DataFrame]:
    """The folder's published fact and dimensions with all that later logs have added to them."""
    return {name: spark.read.parquet(table_path(data_dir, name)).unionByName(spark.read.parquet(*parts))
            if (parts := state.get(name)) else read_table(spark, data_dir, name)
            for name in ("pick_fact", *GROWING)}


def merge_members(spark: SparkSession, data_dir: str, staged: DataFrame, names=tuple(GROWING)) -> dict:
    """Write the staged rows' unseen pickers and locations as additions; return the state that includes them."""
    root = _growing_root(spark, data_dir)
    state = read_run(spark, root)
    tables = growing_star(spark, data_dir, state)
    for name in names:
        natural, key, extra = GROWING[name]
        added = star.new_members(tables[name], staged, natural, key, extra)
        added = added.select(*[F.col(f.name).cast(f.dataType) for f in tables[name].schema.fields])
        if not added.isEmpty():
            path = f"{root}/{name}/{uuid.uuid4().hex}"
            added.write.mode("errorifexists").parquet(path)
            state = state | {name: [*state.get(name, []), path]}
    return state


def merge_picker_dim(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Add the staged log's new pickers to the published picker dimension; existing keys stay."""
    state = merge_members(spark, data_dir, staged_rows(spark, data_dir) if staged is None else staged, ("picker_dim",))
    commit_run(spark, _growing_root(spark, data_dir), state)
    return growing_star(spark, data_dir, state)["picker_dim"]


def merge_location_dim(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    """Add the staged log's new location codes to the published location dimension; existing keys stay."""
    state = merge_members(spark, data_dir, staged_rows(spark, data_dir) if staged is None else staged, ("location_dim",))
    commit_run(spark, _growing_root(spark, data_dir), state)
    return growing_star(spark, data_dir, state)["location_dim"]


def new_fact_rows(fact: DataFrame, staged: DataFrame, pickers: DataFrame, locations: DataFrame,
                  dates: DataFrame) -> DataFrame:
    """Fact rows for staged tasks with a picker, keys resolved, ids above the old maximum."""
    pick = star.resolve_smallest_key(pickers, "picker", "picker_key")
    loc = star.resolve_smallest_key(locations, "location", "location_key")
    day = star.resolve_smallest_key(dates.withColumnRenamed("full_date", "date"), "date", "date_key")
    rows = (staged.where(F.col("picker").isNotNull())
            .join(pick, "picker", "left").join(loc, "location", "left").join(day, "date", "left")
            .select(*[c for c in FACT_COLUMNS if c != "picking_id"]))
    top = fact.agg(F.max("picking_id")).first()[0] or 0
    return dense_index(rows, "picking_id", start=int(top) + 1, cast="bigint").select(*FACT_COLUMNS)


def log_fingerprint(raw: DataFrame) -> str:
    """A name for a log by its rows: the same rows in any order or place have the same name."""
    # Hashing skips NULLs, so where they stand is hashed as well.
    row = F.xxhash64(*raw.columns, *[F.col(c).isNull() for c in raw.columns])
    count, mixed, total = raw.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(20,0)"))).first()
    return hashlib.sha1(f"{count} {mixed} {total}".encode()).hexdigest()


def append_log(spark: SparkSession, data_dir: str, raw: DataFrame) -> dict[str, DataFrame]:
    """Add a log's pickers, locations and tasks to the folder's published star, once.

    Only the additions are written; one marker file then publishes them all.
    A log whose rows were loaded before adds nothing, whatever its path. Keys
    and ids that were given once never change.
    """
    root = _growing_root(spark, data_dir)
    name = log_fingerprint(raw)
    state = read_run(spark, root)
    if name not in state.get("logs", []):
        staged = materialize(cleaning.clean_picking(raw), "staged_rows")
        state = merge_members(spark, data_dir, staged)
        tables = growing_star(spark, data_dir, state)
        path = f"{root}/pick_fact/{uuid.uuid4().hex}"
        rows = new_fact_rows(tables["pick_fact"], staged, tables["picker_dim"], tables["location_dim"],
                             read_table(spark, data_dir, "date_dim"))
        rows.write.mode("errorifexists").parquet(path)
        state = state | {"pick_fact": [*state.get("pick_fact", []), path], "logs": [*state.get("logs", []), name]}
        commit_run(spark, root, state)
    return growing_star(spark, data_dir, state)


def append_log_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log's pickers and locations, then append its tasks to the published fact once."""
    return append_log(spark, data_dir, raw_log(spark, data_dir))["pick_fact"].select(*FACT_COLUMNS)


def repair_published_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the folder's star, audit it and publish all its tables in one step; returns the repaired fact.

    Rejected fact rows and replaced keys are published with it, as
    ``dw.rejected_facts`` and ``dw.replaced_keys``.
    """
    create_layers(spark)
    dims = {name: read_table(spark, data_dir, name) for name in repair.DIMENSIONS}
    repaired = repair.repair_star(read_table(spark, data_dir, "pick_fact"), dims)
    stored = {name: materialize(df, name) for name, df in repaired.items()}
    check_star({FACT_TABLE: stored["fact"], DIM_DATE_TABLE: stored["date_dim"], DIM_PICKER_TABLE: stored["picker_dim"],
                DIM_LOCATION_TABLE: stored["location_dim"]})
    published = publish_tables(spark, {f"dw.{REPAIRED_TABLES[name]}": df for name, df in stored.items()})
    return published["dw." + REPAIRED_TABLES["fact"]].select(*FACT_COLUMNS)


def sync_fact_with_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the fact loaded from the folder's log back in line with the staged rows; returns the corrected fact.

    It is published as ``dw.synced_fact``, in one step with ``dw.sync_report``,
    which says how many rows were added and removed.
    """
    create_layers(spark)
    dims = {name: read_table(spark, data_dir, name) for name in repair.DIMENSIONS}
    parts = sync.sync_fact(read_table(spark, data_dir, "log_fact"), staged_rows(spark, data_dir), dims)
    report = spark.createDataFrame([(parts["added"].count(), parts["removed"].count())], "added_rows bigint, removed_rows bigint")
    published = publish_tables(spark, {"dw.synced_fact": parts["kept"].unionAll(parts["added"]), "dw.sync_report": report})
    return published["dw.synced_fact"].select(*FACT_COLUMNS)
