"""Jobs over the raw picking log: staging, quarantine, imputation and checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.operators import cleaning, profiling
from pickstar.schemas import DELIVERY_REPORT_TABLE, LOAD_REPORT_TABLE, RAW_COLUMNS, STAGING_SCHEMA, STAGING_TABLE
from pickstar.session import materialize, scratch_path, work_root
from pickstar.sources.catalog import create_layers, publish_versions, rebuild_table, write_version
from pickstar.sources.csv import scan_clean_csv, scan_raw_csv, write_clean_csv
from pickstar.sources.tables import read_raw_log

# Cleaning rules in SQL: the staged rows of a raw log registered as ``pick_log``.
STAGED_ROWS_SQL = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(replace(volume, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(replace(volume, ',', '.') AS DECIMAL(28,10)) END AS p_volume,
    CASE WHEN regexp_full_match(wm_vsola, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(wm_vsola AS DECIMAL(28,10)) END AS p_qty,
    CASE WHEN regexp_full_match(calday, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         THEN TRY_CAST(calday AS TIMESTAMP) END AS p_calday,
    CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         THEN TRY_CAST(start_time AS TIMESTAMP) END AS p_start,
    CASE WHEN regexp_full_match(finish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         THEN TRY_CAST(finish_time AS TIMESTAMP) END AS p_finish
  FROM pick_log
), kept AS (
  SELECT *, date_diff('microsecond', p_start, p_finish) AS us,
         CASE WHEN p_volume > 0 THEN p_volume END AS v
  FROM parsed
  WHERE p_start IS NOT NULL AND date_diff('microsecond', p_start, p_finish) > 0
), med AS (
  SELECT product_id, CAST(median(v) AS DECIMAL(28,10)) AS m
  FROM kept WHERE product_id IS NOT NULL GROUP BY product_id
), staged AS (
  SELECT kept.location,
         CAST(CASE WHEN kept.product_id IS NULL THEN NULL ELSE coalesce(kept.v, med.m) END AS DECIMAL(28,10)) AS volume,
         kept.picker, p_calday AS calday, kept.collli_id, p_start AS start_time, p_finish AS finish_time,
         CASE WHEN regexp_full_match(kept.wm_vltyp, '[+-]?[0-9]+') THEN TRY_CAST(kept.wm_vltyp AS INTEGER) END AS wm_vltyp,
         kept.product_id,
         CAST((us + 500000) // 1000000 AS INTEGER) AS duration_sec,
         CAST(p_start AS DATE) AS date,
         dayname(p_start) AS weekday_name,
         dayname(p_start) IN ('Saturday', 'Sunday') AS is_weekend,
         CAST(substr(kept.location, 4, 2) AS INTEGER) AS location_row,
         CAST(substr(kept.location, 7, 3) AS INTEGER) AS location_id,
         p_qty AS wm_vsola
  FROM kept LEFT JOIN med ON kept.product_id = med.product_id
)
"""

STAGE_PICKING_LOG_SQL = STAGED_ROWS_SQL + "SELECT * FROM staged"

RUN_LOAD_CHECKS_SQL = STAGED_ROWS_SQL + """
SELECT count(*) AS total_rows,
       count_if(duration_sec IS NULL OR duration_sec <= 0) AS invalid_duration_rows,
       count_if(volume IS NULL OR volume <= 0) AS invalid_volume_rows,
       min(date) AS min_date, max(date) AS max_date
FROM staged
"""

AUDIT_ROW_REMOVAL_SQL = STAGED_ROWS_SQL + """
SELECT (SELECT count(*) FROM pick_log) AS raw_rows,
       (SELECT count(*) FROM parsed WHERE p_start IS NOT NULL) AS rows_with_start,
       (SELECT count(*) FROM kept) AS kept_rows,
       (SELECT count(*) FROM pick_log) - (SELECT count(*) FROM kept) AS removed_rows,
       18 AS raw_columns, 16 AS kept_columns
"""

COUNT_NONPOSITIVE_VOLUME_SQL = STAGED_ROWS_SQL + """
SELECT count_if(p_volume <= 0) AS nonpositive_volumes FROM kept
"""

AUDIT_VOLUME_IMPUTATION_SQL = STAGED_ROWS_SQL + """
SELECT (SELECT count_if(v IS NULL) FROM kept) AS null_before,
       (SELECT count_if(volume IS NULL) FROM staged) AS null_after
"""

IMPUTE_VOLUME_BY_PRODUCT_SQL = STAGED_ROWS_SQL + """
SELECT product_id, CAST(median(v) AS DECIMAL(28,10)) AS median_volume,
       count(v) AS valid_volumes, count_if(v IS NULL) AS filled_rows
FROM kept WHERE product_id IS NOT NULL GROUP BY product_id
"""

QUARANTINE_REJECTED_ROWS_SQL = STAGED_ROWS_SQL + """
SELECT area, warehouse, calday, calweek, calmonth, calyear, picker, location, product_id, collli_id,
       wm_tapos, wm_vltyp, volume, wm_vsola, start_time, finish_time, wm_srsrc, wm_qdocno,
       CASE WHEN p_start IS NULL THEN 'no_start' WHEN p_finish IS NULL THEN 'no_finish'
            ELSE 'not_positive' END AS reason
FROM parsed
WHERE p_start IS NULL OR p_finish IS NULL OR date_diff('microsecond', p_start, p_finish) <= 0
"""

PROFILE_RAW_COLUMNS_SQL = "SELECT column_name, 'string' AS data_type, non_null FROM (UNPIVOT (SELECT " + ", ".join(
    f"count({c}) AS {c}" for c in RAW_COLUMNS) + " FROM pick_log) ON COLUMNS(*) INTO NAME column_name VALUE non_null)"

_PARSED_COLUMNS = {
    "volume": "p_volume", "wm_vsola": "p_qty", "calday": "p_calday", "start_time": "p_start",
    "finish_time": "p_finish",
    "calmonth": "CASE WHEN regexp_full_match(calmonth, '[0-9]{4}-[0-9]{2}') THEN TRY_CAST(calmonth || '-01' AS DATE) END",
    "calyear": "CASE WHEN regexp_full_match(calyear, '[0-9]{4}') THEN TRY_CAST(calyear || '-01-01' AS DATE) END",
}
TOP_NULL_COLUMNS_SQL = STAGED_ROWS_SQL + "SELECT column_name, null_count FROM (UNPIVOT (SELECT " + ", ".join(
    [f"count_if(({_PARSED_COLUMNS.get(c, c)}) IS NULL) AS {c}" for c in RAW_COLUMNS]
    + ["count_if(p_start IS NULL OR p_finish IS NULL) AS duration_sec"]
) + " FROM parsed) ON COLUMNS(*) INTO NAME column_name VALUE null_count) ORDER BY null_count DESC, column_name LIMIT 10"

CLEAN_EXPORT_ROUNDTRIP_SQL = STAGE_PICKING_LOG_SQL
STREAM_STAGE_PICKING_LOG_SQL = STAGE_PICKING_LOG_SQL
LOAD_STAGING_DATABASE_SQL = STAGE_PICKING_LOG_SQL

STREAM_DAILY_STATS_SQL = STAGED_ROWS_SQL + """
SELECT date, count(*) AS tasks,
       CAST(((200 * sum(duration_sec) + count(duration_sec)) // (2 * count(duration_sec))) / 100.0 AS DECIMAL(18,2))
         AS avg_duration_sec
FROM staged GROUP BY date
"""

STREAM_HOURLY_ROW_LOAD_SQL = STAGED_ROWS_SQL + """
SELECT location_row, date_trunc('hour', start_time) AS window_start, count(*) AS tasks,
       CAST(((200 * sum(duration_sec) + count(duration_sec)) // (2 * count(duration_sec))) / 100.0 AS DECIMAL(18,2))
         AS avg_duration_sec
FROM staged GROUP BY 1, 2
"""

STREAM_PICKER_SESSIONS_SQL = STAGED_ROWS_SQL + """
, ordered AS (
  SELECT picker, start_time, finish_time, duration_sec,
         CASE WHEN lag(start_time) OVER (PARTITION BY picker ORDER BY start_time) IS NULL
                OR start_time >= lag(start_time) OVER (PARTITION BY picker ORDER BY start_time) + INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS is_new
  FROM staged WHERE picker IS NOT NULL
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY picker ORDER BY start_time, is_new DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered
)
SELECT picker, min(start_time) AS session_start, max(finish_time) AS session_end, count(*) AS tasks,
       CAST(sum(duration_sec) AS BIGINT) AS busy_sec
FROM numbered GROUP BY picker, session_no
"""

FIND_REPEATED_LOG_ROWS_SQL = "SELECT " + ", ".join(RAW_COLUMNS) + ", count(*) AS copies FROM pick_log GROUP BY ALL HAVING count(*) > 1"

VALIDATE_LOCATION_CODES_SQL = r"""
SELECT location, count(*) AS raw_rows,
       coalesce(regexp_full_match(substr(location, 4, 2), '[0-9]+'), false)
       AND coalesce(regexp_full_match(substr(location, 7, 3), '[0-9]+'), false) AS parses
FROM pick_log
WHERE NOT coalesce(regexp_full_match(location, 'WH-[0-9]{2}-[0-9]{3}-[0-9]'), false)
GROUP BY location
"""


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_log(spark, data_dir)


def staged_rows(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """The cleaned staging rows of the folder's raw log, as a lazy plan."""
    return cleaning.clean_picking(raw_log(spark, data_dir), strict=strict)


def staged_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged rows without their volumes, for jobs that need no medians: one scan and no shuffle."""
    return raw_log(spark, data_dir).transform(cleaning.kept_tasks).transform(cleaning.derive_date)


def materialized_staging(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """The staged rows computed once and stored as Parquet in the shared work folder.

    Jobs that read the staged rows several times (three dimensions and the
    fact) would otherwise repeat the parse and the median shuffle for each
    read. A lost executor then costs a re-read, not a re-clean.
    """
    return materialize(staged_rows(spark, data_dir, strict=strict), "staged_rows")


def run_staging(spark: SparkSession, raw: DataFrame, export_path: str, table: str = STAGING_TABLE,
                strict: bool = True) -> tuple[DataFrame, dict]:
    """The staging job: clean, export as headed CSV, read back by name, load the table.

    Returns the loaded table and a report of raw, kept and removed rows, which
    is also published as the one row of ``staging.load_report``.
    """
    create_layers(spark)
    cleaned = cleaning.clean_picking(raw, strict=strict)
    write_clean_csv(cleaned, export_path)
    staged = write_version(scan_clean_csv(spark, export_path), table)
    raw_rows, kept_rows = raw.count(), spark.read.parquet(staged).count()
    report = {"raw_rows": raw_rows, "kept_rows": kept_rows, "removed_rows": raw_rows - kept_rows}
    counts = spark.createDataFrame([tuple(report.values())], ", ".join(f"{name} bigint" for name in report))
    return publish_versions(spark, {table: staged, LOAD_REPORT_TABLE: write_version(counts, LOAD_REPORT_TABLE)})[table], report


def stage_delimited_log(spark: SparkSession, path: str) -> DataFrame:
    """Stage a log that was delivered as semicolon-separated text into the staging table and return it."""
    loaded, _ = run_staging(spark, scan_raw_csv(spark, path), scratch_path(spark, "clean_export"))
    return loaded


def stage_picking_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the folder's raw log into the typed 16-column staging table and return it."""
    loaded, _ = run_staging(spark, raw_log(spark, data_dir), scratch_path(spark, "clean_export"))
    return loaded


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Every raw row cleaning removes, unchanged, with the reason it was removed."""
    parsed = raw.select(*RAW_COLUMNS,
                        cleaning.parse_timestamp("start_time").alias("_start"),
                        cleaning.parse_timestamp("finish_time").alias("_finish"))
    parsed = parsed.withColumn("_us", F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("_finish")))
    reason = (F.when(F.col("_start").isNull(), "no_start").when(F.col("_finish").isNull(), "no_finish")
              .when(F.col("_us") <= 0, "not_positive"))
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the removed raw rows, with reasons, to a quarantine table and return it."""
    create_layers(spark)
    rows = quarantine_rows(raw_log(spark, data_dir))
    return rebuild_table(rows, "staging.rejected_picking_rows")


def impute_volume_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-product exact median volume table used to fill missing volumes."""
    return cleaning.volume_medians(cleaning.kept_tasks(raw_log(spark, data_dir)))


def approx_volume_imputation(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per-product approximate median volume from a mergeable sketch, with exact counts."""
    kept = cleaning.kept_tasks(raw_log(spark, data_dir)).where(F.col("product_id").isNotNull())
    return kept.groupBy("product_id").agg(
        F.percentile_approx("volume", 0.5, accuracy).cast("double").alias("approx_median_volume"),
        F.count("volume").alias("valid_volumes"),
        F.count_if(F.col("volume").isNull()).alias("filled_rows"),
    )


def audit_row_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts before and after cleaning."""
    return profiling.audit_row_removal(raw_log(spark, data_dir))


def count_nonpositive_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tasks whose parsed volume is zero or negative."""
    return profiling.count_nonpositive(raw_log(spark, data_dir))


def audit_volume_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing volumes before and after the per-product median fill."""
    return profiling.audit_imputation(raw_log(spark, data_dir))


def run_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-load checks over the rows that staging keeps."""
    return profiling.check_log(raw_log(spark, data_dir))


def preview_staging(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A few staged rows with the derived calendar and location fields."""
    cols = ["date", "weekday_name", "is_weekend", "location_row", "location_id"]
    return profiling.preview(staged_rows(spark, data_dir), n, cols)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, type and non-NULL count of every raw column."""
    return profiling.profile_columns(raw_log(spark, data_dir))


def top_null_columns(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The columns with the most NULLs after parsing, before any filter."""
    return profiling.top_null_counts(profiling.parsed_for_profile(raw_log(spark, data_dir)), k)


def find_repeated_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows sent more than once, with their number of copies."""
    return profiling.find_repeated_rows(raw_log(spark, data_dir))


def validate_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-canonical location codes, their rows, and whether row and slot still parse."""
    return profiling.validate_location_codes(raw_log(spark, data_dir))


def clean_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows as a headed CSV export and read them back with staging types."""
    path = scratch_path(spark, "clean_export")
    write_clean_csv(staged_rows(spark, data_dir), path)
    return scan_clean_csv(spark, path)


def load_staging_database(spark: SparkSession, data_dir: str, url: str | None = None,
                          table: str = "clean_picking_data", mode: str = "overwrite") -> DataFrame:
    """Load the staged rows into a database table and read the table back.

    Without ``url`` the rows go to an embedded in-memory Derby database inside
    this process, reachable by no other process.
    """
    from pickstar.sources.jdbc import load_table, read_db_table
    props = {}
    if url is None:
        url = f"jdbc:derby:memory:{work_root(spark).split('/')[-1]}_staging;create=true"
        props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    load_table(staged_rows(spark, data_dir), table, mode=mode, url=url, properties=props)
    stored = read_db_table(spark, table, url, props, split_by="date")
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields])


def stage_deliveries(spark: SparkSession, deliveries: list[tuple[DataFrame, str]]) -> DataFrame:
    """Stage several logs, each with its own date format, together into the staging table and return it.

    Missing volumes take medians over all deliveries. ``staging.delivery_report``
    gets the raw, kept and removed rows of each.
    """
    logs = [cleaning.conform_dates(raw, date_format) for raw, date_format in deliveries]
    loaded, _ = run_staging(spark, reduce(DataFrame.unionByName, logs), scratch_path(spark, "clean_export"))
    counts = [profiling.audit_row_removal(log).select(F.lit(k + 1).alias("delivery"), "raw_rows", "kept_rows", "removed_rows")
              for k, log in enumerate(logs)]
    rebuild_table(reduce(DataFrame.unionByName, counts), DELIVERY_REPORT_TABLE)
    return loaded
