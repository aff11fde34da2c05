"""Integrity audits of the star schema.

Parquet tables cannot enforce keys, uniqueness or references, so each
constraint is a job that reports its violations: empty output means the
constraint holds. Dimension keys are de-duplicated before anti-joins so a
repeated key never multiplies fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickstar.functions.calendar import iso_week, is_weekend, weekday_name
from pickstar.functions.parsing import location_part

# Fact foreign keys and the dimension each points to.
FOREIGN_KEYS = (("date_key", "date_dim"), ("picker_key", "picker_dim"), ("location_key", "location_dim"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def audit_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values found in more than one row, and the NULL key if present at all."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counted.where((F.col("occurrences") > 1) | F.col(key).isNull())
    return bad.select(F.lit(table_name).alias("table_name"),
                      F.col(key).cast("bigint").alias("key_value"), "occurrences")


def audit_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Primary-key violations of several tables, one row per table and bad value."""
    return _union([audit_primary_key(df, key, name) for name, (df, key) in tables.items()])


def audit_unique(df: DataFrame, col: str, table_name: str) -> DataFrame:
    """Non-NULL values stored in more than one row; NULLs never collide."""
    c = F.col(col)
    text = F.date_format(c, "yyyy-MM-dd") if dict(df.dtypes)[col] == "date" else c.cast("string")
    counted = df.where(c.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("occurrences") > 1).select(
        F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
        text.alias("value"), "occurrences")


def audit_not_null(df: DataFrame, cols) -> DataFrame:
    """NULL count of each listed column, one row per column, in one scan."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column_name", "null_rows")


def _dim_keys(dim: DataFrame, key: str) -> DataFrame:
    # Distinct keys only; Spark broadcasts them when its size check allows.
    return dim.select(key).where(F.col(key).isNotNull()).distinct()


def audit_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame], keys=FOREIGN_KEYS) -> DataFrame:
    """Per foreign key: fact rows whose non-NULL key matches no dimension row."""
    frames = []
    for key, dim_name in keys:
        orphans = (fact.select(key).where(F.col(key).isNotNull())
                   .join(_dim_keys(dims[dim_name], key), key, "left_anti"))
        frames.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))
                      .select(F.lit(key).alias("column_name"), "orphan_rows"))
    return _union(frames)


def find_orphans(fact: DataFrame, dims: dict[str, DataFrame], keys=FOREIGN_KEYS) -> DataFrame:
    """Fact rows that drop out of a star join, NULL keys included, one row per failing key."""
    joined = fact
    for key, dim_name in keys:
        known = _dim_keys(dims[dim_name], key).distinct().withColumn(f"_{key}", F.lit(True))
        joined = joined.join(known, key, "left")
    failed = F.array_compact(F.array(*[F.when(F.col(f"_{key}").isNull(), F.lit(key)) for key, _ in keys]))
    return joined.select(*fact.columns, F.explode(failed).alias("failed_key"))


def find_repeated_fact_tasks(fact: DataFrame, key: str = "picking_id") -> DataFrame:
    """Tasks stored more than once under different ids, with the ids ascending."""
    shared = [c for c in fact.columns if c != key]
    grouped = fact.groupBy(*shared).agg(F.count(F.lit(1)).alias("copies"),
                                        F.array_sort(F.collect_list(key)).alias("picking_ids"))
    return grouped.where(F.col("copies") > 1)


def audit_date_dim(date_dim: DataFrame) -> DataFrame:
    """Calendar rows whose stored fields disagree with their date or are NULL.

    ``bad_columns`` lists the differing columns in table order, comma-joined.
    """
    d = F.col("full_date")
    expected = {
        "year": F.year(d),
        "month": F.month(d),
        "week_number": iso_week(d),
        "weekday_name": weekday_name(d),
        "is_weekend": is_weekend(weekday_name(d)),
    }
    flags = [F.when(~F.coalesce(F.col(c) == e, F.lit(False)), F.lit(c)) for c, e in expected.items()]
    out = date_dim.select("date_key", "full_date", F.concat_ws(",", *flags).alias("bad_columns"))
    return out.where(F.col("bad_columns") != "")


def audit_location_codes(location_dim: DataFrame) -> DataFrame:
    """Location rows whose stored row or slot disagrees with the digits in the code."""
    parsed = location_dim.select(
        "location_key", "location", "location_row", "location_id",
        location_part("location", 4, 2, strict=False).alias("parsed_row"),
        location_part("location", 7, 3, strict=False).alias("parsed_id"))
    differs = (~F.col("location_row").eqNullSafe(F.col("parsed_row"))
               | ~F.col("location_id").eqNullSafe(F.col("parsed_id"))
               | F.col("parsed_row").isNull() | F.col("parsed_id").isNull())
    return parsed.where(differs)


#: What identifies a task in the staged rows and in the fact.
TASK = ("collli_id", "product_id", "start_time", "finish_time")
#: Why a staged task is missing from the fact, the first that holds for any of its rows.
MISSING_REASONS = ("no_picker", "unknown_picker", "unknown_location", "unknown_date", "not_loaded")


def audit_staging_against_fact(staged: DataFrame, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Tasks that the staged rows and the fact loaded from them hold a different number of times, with the reason.

    Both sides are counted together in one aggregate, so that NULL equals NULL
    and a repeated task is never multiplied.
    """
    known = staged
    for column, dim, natural in (("picker", "picker_dim", "picker"), ("location", "location_dim", "location"),
                                 ("date", "date_dim", "full_date")):
        names = dims[dim].select(F.col(natural).alias(column)).where(F.col(column).isNotNull()).distinct()
        known = known.join(names.withColumn(f"_{column}", F.lit(True)), column, "left")
    rank = (F.when(F.col("picker").isNull(), 0).when(F.col("_picker").isNull(), 1).when(F.col("_location").isNull(), 2)
            .when(F.col("_date").isNull(), 3).otherwise(4))
    both = known.select(*TASK, F.lit(1).alias("s"), F.lit(0).alias("f"), rank.alias("rank")).unionAll(
        fact.select(*TASK, F.lit(0), F.lit(1), F.lit(None).cast("int")))
    counted = both.groupBy(*TASK).agg(F.sum("s").alias("staged_rows"), F.sum("f").alias("fact_rows"), F.min("rank").alias("rank"))
    reason = (F.when(F.col("staged_rows") > F.col("fact_rows"), F.element_at(F.array(*map(F.lit, MISSING_REASONS)), F.col("rank") + 1))
              .when(F.col("staged_rows") > 0, "loaded_again").otherwise("not_staged"))
    return counted.where("staged_rows != fact_rows").select(*TASK, "staged_rows", "fact_rows", reason.alias("reason"))
