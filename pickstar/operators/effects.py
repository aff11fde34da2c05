"""Additive duration model: overall mean plus picker effect plus row effect.

The least-squares fit of duration = mu + a[picker] + b[row] is found by
backfitting on cell totals: the rows collapse first to one record per
(picker, row) with count and sum, which is partitioned by picker once and
reused. Each pass broadcasts the row effects (one per warehouse row, at most
100 since the row is a two-digit code), updates every picker effect with a
narrow aggregation, and returns new row effects as a small aggregate. Only
the row-effect vector crosses the driver, so lineage stays one pass deep.
Effects are then centred so that their task-weighted sums are zero within
each connected part of the picker-row graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickstar.operators.graph import bipartite_components
from pickstar.session import checkpoint_root


def fit_two_way_effects(rows: DataFrame, y: str, a_key: str, b_key: str, tol: float = 1e-10,
                        max_passes: int = 500) -> DataFrame:
    """Fit mu, a[a_key], b[b_key] by least squares with weighted sum-to-zero effects.

    Raises an error if the fit has not settled after ``max_passes``.
    Returns (factor, level, effect, tasks): one row per level of each factor
    and one 'overall' row with level NULL holding mu.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    data = rows.where(F.col(y).isNotNull() & F.col(a_key).isNotNull() & F.col(b_key).isNotNull())
    cells = (data.groupBy(a_key, b_key)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(y).cast("double")).alias("s")))
    parts = bipartite_components(
        cells.select(F.col(a_key).cast("bigint").alias("_a"), F.col(b_key).cast("bigint").alias("_b")),
        "_a", "_b").select(F.col("_a").alias(a_key), F.col("group_id").alias("part"))
    cells = cells.join(parts, a_key)
    part_mean = cells.groupBy("part").agg((F.sum("s") / F.sum("n")).alias("m"))
    cells = (cells.join(F.broadcast(part_mean), "part")
             .withColumn("r", F.col("s") - F.col("n") * F.col("m"))
             .repartition(a_key).checkpoint(eager=True))
    b_levels = [r[0] for r in cells.select(b_key).distinct().collect()]
    b = {lvl: 0.0 for lvl in b_levels}

    def picker_effects(b_now: dict) -> DataFrame:
        b_df = spark.createDataFrame([(k, float(v)) for k, v in b_now.items()], f"{b_key} {cells.schema[b_key].dataType.simpleString()}, b double")
        with_b = cells.join(F.broadcast(b_df), b_key)
        return with_b.groupBy(a_key).agg(
            ((F.sum("r") - F.sum(F.col("n") * F.col("b"))) / F.sum("n")).alias("a"))

    for _ in range(max_passes):
        a_df = picker_effects(b)
        new_b_rows = (cells.join(a_df, a_key).groupBy(b_key)
                      .agg(((F.sum("r") - F.sum(F.col("n") * F.col("a"))) / F.sum("n")).alias("b"))
                      .collect())
        new_b = {r[0]: r[1] for r in new_b_rows}
        delta = max((abs(new_b[k] - b[k]) for k in b), default=0.0)
        b = new_b
        if delta < tol:
            break
    else:
        raise RuntimeError(f"effects still move by {delta:g} after {max_passes} passes")
    a_df = picker_effects(b).checkpoint(eager=True)
    b_df = spark.createDataFrame([(k, float(v)) for k, v in b.items()],
                                 f"{b_key} {cells.schema[b_key].dataType.simpleString()}, b double")
    # Centre per connected part: shift c moves weight from a to b without changing the fit.
    weights = cells.join(a_df, a_key).join(F.broadcast(b_df), b_key)
    shift = weights.groupBy("part").agg((F.sum(F.col("n") * F.col("a")) / F.sum("n")).alias("c"))
    a_counts = cells.groupBy(a_key, "part").agg(F.sum("n").alias("tasks"))
    a_out = (a_counts.join(a_df, a_key).join(F.broadcast(shift), "part")
             .select(F.lit(a_key).alias("factor"), F.col(a_key).cast("bigint").alias("level"),
                     (F.col("a") - F.col("c")).alias("effect"), F.col("tasks").cast("bigint").alias("tasks")))
    b_counts = cells.groupBy(b_key, "part").agg(F.sum("n").alias("tasks"))
    b_out = (b_counts.join(F.broadcast(b_df), b_key).join(F.broadcast(shift), "part")
             .groupBy(b_key).agg(F.first(F.col("b") + F.col("c")).alias("effect"), F.sum("tasks").alias("tasks"))
             .select(F.lit(b_key).alias("factor"), F.col(b_key).cast("bigint").alias("level"),
                     "effect", F.col("tasks").cast("bigint").alias("tasks")))
    overall = data.agg(F.lit("overall").alias("factor"), F.lit(None).cast("bigint").alias("level"),
                       F.avg(F.col(y).cast("double")).alias("effect"), F.count(F.lit(1)).alias("tasks"))
    return overall.unionByName(a_out).unionByName(b_out)
