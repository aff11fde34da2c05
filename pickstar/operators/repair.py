"""Repair of a star whose keys and constraints don't hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each dimension's key and the natural value that may stand in it only once.
DIMENSIONS = {"picker_dim": ("picker_key", "picker"), "location_dim": ("location_key", "location"), "date_dim": ("date_key", "full_date")}


def unambiguous(dim: DataFrame, key: str) -> DataFrame:
    """The rows whose key no other row has."""
    shared = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return dim.join(shared, key, "left_anti").select(dim.columns)


def merge_members(dim: DataFrame, key: str, natural: str) -> tuple[DataFrame, DataFrame]:
    """One row for each natural value, with its smallest key, and ``old_key`` and ``kept_key`` of the replaced ones.

    Rows without a natural value stay as they are.
    """
    alike = Window.partitionBy(natural)
    ranked = dim.withColumns({"_kept": F.min(key).over(alike), "_place": F.row_number().over(alike.orderBy(key))})
    named = F.col(natural).isNotNull()
    merged = ranked.where(~named | (F.col("_place") == 1)).select(dim.columns)
    replaced = ranked.where(named & (F.col(key) != F.col("_kept"))).select(
        F.col(key).cast("bigint").alias("old_key"), F.col("_kept").cast("bigint").alias("kept_key")).distinct()
    return merged, replaced


def repair_star(fact: DataFrame, dims: dict[str, DataFrame], fact_key: str = "picking_id",
                required: tuple[str, ...] = ("duration_sec",)) -> dict[str, DataFrame]:
    """The repaired fact and dimensions, the ``replaced_keys`` and the ``rejected`` fact rows with a ``reason``.

    1. Members whose key several rows share leave their dimension.
    2. Members stored under several keys keep the smallest; facts follow.
    3. Facts without a key or a required value, or whose key is unknown now, are rejected.
    4. Tasks stored several times keep the smallest id.

    The result passes every audit of the star, and repairing it again changes nothing.
    """
    repaired, redirects, rows, reasons = {}, [], fact, []
    for name, (key, natural) in DIMENSIONS.items():
        repaired[name], replaced = merge_members(unambiguous(dims[name], key), key, natural)
        redirects.append(replaced.select(F.lit(name).alias("dimension"), "old_key", "kept_key"))
        rows = (rows.join(replaced.withColumnRenamed("old_key", key), key, "left")
                .withColumn(key, F.coalesce("kept_key", key).cast(fact.schema[key].dataType)).drop("kept_key"))
        known = repaired[name].select(key).distinct().withColumn(f"_{key}", F.lit(True))
        rows = rows.join(known, key, "left")
        reasons += [F.when(F.col(key).isNull(), f"no_{key}").when(F.col(f"_{key}").isNull(), f"unknown_{key}")]
    reasons += [F.when(F.col(c).isNull(), f"no_{c}") for c in required]
    judged = rows.select(*fact.columns, F.coalesce(*reasons).alias("reason"))
    shared = [c for c in fact.columns if c != fact_key]
    tasks = judged.where("reason IS NULL").groupBy(*shared).agg(F.min(fact_key).alias(fact_key)).select(fact.columns)
    return {"fact": tasks, **repaired, "replaced_keys": redirects[0].unionAll(redirects[1]).unionAll(redirects[2]),
            "rejected": judged.where("reason IS NOT NULL")}
