"""Stratified random sampling of tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, fractions: dict | None = None,
                      fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """A Bernoulli sample per stratum: each row is kept with its stratum's fraction.

    ``fractions`` maps stratum values to their own fraction; other strata use
    ``fraction``. Each row's draw is a hash of the seed and its content, so a
    rerun keeps the same rows however they are partitioned. It needs no shuffle, and a stratum holding a third of all rows is sampled in
    parallel like any other. Adds ``sample_fraction`` so a reader can weight
    sampled tasks back to totals.
    """
    rate = F.lit(float(fraction))
    for value, f in (fractions or {}).items():
        rate = F.when(F.col(stratum) == F.lit(value), F.lit(float(f))).otherwise(rate)
    drawn = df.withColumn("sample_fraction", rate).withColumn(
        "_draw", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(1 << 30)) / (1 << 30))
    return drawn.where(F.col("_draw") < F.col("sample_fraction")).drop("_draw")
