"""Integrity audits of a published star: ``pick_fact`` and its three dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickstar.operators import audits
from pickstar.plans.staging import STAGED_ROWS_SQL, staged_tasks
from pickstar.sources.tables import read_star, read_table

AUDIT_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS occurrences FROM {t} "
    f"GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in (("pick_fact", "picking_id"), ("picker_dim", "picker_key"),
                 ("location_dim", "location_key"), ("date_dim", "date_key")))

AUDIT_UNIQUE_NATURAL_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {v} AS value, count(*) AS occurrences FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c, v in (("picker_dim", "picker", "picker"), ("location_dim", "location", "location"),
                    ("date_dim", "full_date", "strftime(full_date, '%Y-%m-%d')")))

AUDIT_FACT_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_rows FROM pick_fact"
    for c in ("picker_key", "location_key", "date_key", "duration_sec"))

AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS column_name, count(*) AS orphan_rows FROM pick_fact f "
    f"WHERE f.{k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} WHERE {d}.{k} = f.{k})"
    for k, d in audits.FOREIGN_KEYS)

FIND_ORPHAN_FACTS_SQL = " UNION ALL ".join(
    f"SELECT f.*, '{k}' AS failed_key FROM pick_fact f "
    f"WHERE f.{k} IS NULL OR NOT EXISTS (SELECT 1 FROM {d} WHERE {d}.{k} = f.{k})"
    for k, d in audits.FOREIGN_KEYS)

_SHARED = ("picker_key, location_key, date_key, duration_sec, volume, wm_vsola, start_time, finish_time, "
           "product_id, collli_id")
FIND_REPEATED_FACT_TASKS_SQL = (f"SELECT {_SHARED}, count(*) AS copies, list_sort(list(picking_id)) AS picking_ids "
                                f"FROM pick_fact GROUP BY {_SHARED} HAVING count(*) > 1")

AUDIT_DATE_DIM_CONSISTENCY_SQL = """
SELECT date_key, full_date, bad_columns FROM (
  SELECT date_key, full_date, concat_ws(',',
    CASE WHEN year IS DISTINCT FROM year(full_date) THEN 'year' END,
    CASE WHEN month IS DISTINCT FROM month(full_date) THEN 'month' END,
    CASE WHEN week_number IS DISTINCT FROM weekofyear(full_date) THEN 'week_number' END,
    CASE WHEN weekday_name IS DISTINCT FROM dayname(full_date) THEN 'weekday_name' END,
    CASE WHEN is_weekend IS DISTINCT FROM (dayname(full_date) IN ('Saturday', 'Sunday')) THEN 'is_weekend' END
  ) AS bad_columns FROM date_dim)
WHERE bad_columns <> ''
"""

AUDIT_LOCATION_DIM_CODES_SQL = """
SELECT * FROM (
  SELECT location_key, location, location_row, location_id,
    CASE WHEN regexp_full_match(substr(location, 4, 2), '[0-9]+') THEN CAST(substr(location, 4, 2) AS INTEGER) END AS parsed_row,
    CASE WHEN regexp_full_match(substr(location, 7, 3), '[0-9]+') THEN CAST(substr(location, 7, 3) AS INTEGER) END AS parsed_id
  FROM location_dim)
WHERE location_row IS DISTINCT FROM parsed_row OR location_id IS DISTINCT FROM parsed_id
   OR parsed_row IS NULL OR parsed_id IS NULL
"""


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or repeated key values in the four star tables."""
    t = read_star(spark, data_dir)
    return audits.audit_primary_keys({
        "pick_fact": (t["pick_fact"], "picking_id"), "picker_dim": (t["picker_dim"], "picker_key"),
        "location_dim": (t["location_dim"], "location_key"), "date_dim": (t["date_dim"], "date_key")})


def audit_unique_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picker names, location codes and calendar dates stored more than once."""
    t = read_star(spark, data_dir)
    return (audits.audit_unique(t["picker_dim"], "picker", "picker_dim")
            .unionByName(audits.audit_unique(t["location_dim"], "location", "location_dim"))
            .unionByName(audits.audit_unique(t["date_dim"], "full_date", "date_dim")))


def audit_fact_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing foreign keys and durations in the fact."""
    fact = read_table(spark, data_dir, "pick_fact")
    return audits.audit_not_null(fact, ["picker_key", "location_key", "date_key", "duration_sec"])


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose non-NULL key has no dimension row, per key."""
    t = read_star(spark, data_dir)
    return audits.audit_foreign_keys(t["pick_fact"], t)


def find_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that drop out of star joins, one row per failing key."""
    t = read_star(spark, data_dir)
    return audits.find_orphans(t["pick_fact"], t)


def find_repeated_fact_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks stored more than once under different ids."""
    return audits.find_repeated_fact_tasks(read_table(spark, data_dir, "pick_fact"))


def audit_date_dim_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows whose stored fields disagree with their date."""
    return audits.audit_date_dim(read_table(spark, data_dir, "date_dim"))


def audit_location_dim_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location rows whose stored row or slot disagrees with their code."""
    return audits.audit_location_codes(read_table(spark, data_dir, "location_dim"))


AUDIT_STAGING_AGAINST_FACT_SQL = STAGED_ROWS_SQL + """
, task AS (
  SELECT collli_id, product_id, start_time, finish_time, 1 AS s, 0 AS f,
         CASE WHEN picker IS NULL THEN 1 WHEN picker NOT IN (SELECT picker FROM picker_dim) THEN 2
              WHEN location NOT IN (SELECT location FROM location_dim) THEN 3
              WHEN date NOT IN (SELECT full_date FROM date_dim) THEN 4 ELSE 5 END AS place
  FROM staged
  UNION ALL SELECT collli_id, product_id, start_time, finish_time, 0, 1, NULL FROM log_fact
)
SELECT collli_id, product_id, start_time, finish_time, CAST(sum(s) AS BIGINT) AS staged_rows, CAST(sum(f) AS BIGINT) AS fact_rows,
       CASE WHEN sum(s) > sum(f)
            THEN ['no_picker', 'unknown_picker', 'unknown_location', 'unknown_date', 'not_loaded'][min(place)]
            WHEN sum(s) > 0 THEN 'loaded_again' ELSE 'not_staged' END AS reason
FROM task GROUP BY 1, 2, 3, 4 HAVING sum(s) != sum(f)
"""


def audit_staging_against_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks that the staged log and the fact loaded from it hold a different number of times, with the reason."""
    dims = {name: read_table(spark, data_dir, name) for name in ("picker_dim", "location_dim", "date_dim")}
    return audits.audit_staging_against_fact(staged_tasks(spark, data_dir), read_table(spark, data_dir, "log_fact"), dims)
