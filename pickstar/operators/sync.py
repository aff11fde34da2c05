"""Bringing a loaded fact back in line with the staged rows it was loaded from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickstar.operators.audits import TASK
from pickstar.operators.keys import dense_index
from pickstar.operators.star import resolve_smallest_key
from pickstar.session import materialize

#: Fact ids that are ranked together; a task stored very often is ranked in several such blocks.
IDS_IN_BLOCK = 1 << 20


def _loadable(staged: DataFrame, dims: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Staged rows whose picker, location and date are known, with their keys; equal rows once, with their number."""
    for column, dim, natural, key in (("picker", "picker_dim", "picker", "picker_key"), ("location", "location_dim", "location", "location_key"),
                                      ("date", "date_dim", "full_date", "date_key")):
        staged = staged.join(resolve_smallest_key(dims[dim].withColumnRenamed(natural, column), column, key), column)
    return staged.groupBy("picker", "location", *columns).agg(F.count(F.lit(1)).alias("copies"))


def sync_fact(fact: DataFrame, staged: DataFrame, dims: dict[str, DataFrame], key: str = "picking_id") -> dict[str, DataFrame]:
    """The ``kept``, ``removed`` and ``added`` rows after which the fact holds each task as often as it is staged.

    Only tasks that the two sides hold a different number of times are looked
    at any further. Surplus rows with the largest ids go. Missing rows come
    from the task's staged rows by picker, location, volume and quantity, get
    the smallest key of each member and new ids above all old ones. Applied
    to its own result, this adds and removes nothing.
    """
    columns = [c for c in fact.columns if c != key]
    loadable = materialize(_loadable(staged, dims, columns), "loadable")
    counted = (loadable.select(*TASK, F.col("copies").alias("s"), F.lit(0).alias("f")).unionAll(fact.select(*TASK, F.lit(0), F.lit(1)))
               .groupBy(*TASK).agg(F.sum("s").alias("staged_rows"), F.sum("f").alias("fact_rows")).where("staged_rows != fact_rows"))
    differ = materialize(counted.toDF(*[f"_{c}" for c in TASK], "staged_rows", "fact_rows")
                         .withColumn("task", F.monotonically_increasing_id()), "differing-tasks")
    same: Column = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TASK])

    surplus = differ.where("fact_rows > staged_rows")
    held = fact.join(surplus, same).withColumn("block", F.floor(F.col(key) / IDS_IN_BLOCK))
    earlier = Window.partitionBy("task").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (held.groupBy("task", "block").agg(F.count(F.lit(1)).alias("n"))
              .select("task", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    place = F.col("before") + F.row_number().over(Window.partitionBy("task", "block").orderBy(key))
    ranked = held.join(blocks, ["task", "block"]).withColumn("place", place)

    by_value = (Window.partitionBy("task").orderBy("picker", "location", F.col("volume").asc_nulls_last(), F.col("wm_vsola").asc_nulls_last())
                .rowsBetween(Window.unboundedPreceding, -1))
    wanted = F.col("staged_rows") - F.col("fact_rows") - F.coalesce(F.sum("copies").over(by_value), F.lit(0))
    missing = (loadable.join(differ.where("staged_rows > fact_rows"), same).withColumn("taken", F.least("copies", wanted)).where("taken > 0")
               .withColumn("_copy", F.explode(F.sequence(F.lit(1), "taken"))).select(*columns))
    top = fact.agg(F.max(key)).first()[0] or 0
    added = dense_index(missing, key, start=top + 1)
    return {"kept": fact.join(surplus, same, "left_anti").unionAll(ranked.where("place <= staged_rows").select(fact.columns)),
            "removed": ranked.where("place > staged_rows").select(fact.columns),
            "added": added.select(*[F.col(f.name).cast(f.dataType) for f in fact.schema.fields])}
