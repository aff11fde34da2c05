"""Exact and approximate per-group quantiles.

Exact medians and percentiles first count rows per (group, value), so the
shuffle moves one row per distinct value rather than one per task; a group
that holds a third of all rows sends only its distinct values on. Ranks are
then running sums of those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Rows per (group, value), NULL values included as their own bucket."""
    return df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))


def exact_median(hist: DataFrame, by: list[str], value: str, out: str = "median",
                 out_type: str = "decimal(28,10)") -> DataFrame:
    """Exact median per group from a value histogram, NULL values ignored.

    For an even count it is the mean of the two middle values, computed in
    decimal. Returns ``by``, ``out`` and ``valid_values`` (the non-NULL count);
    groups with no non-NULL value are absent.
    """
    h = hist.where(F.col(value).isNotNull())
    group = Window.partitionBy(*by)
    ordered = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (h.withColumn("_hi", F.sum("_n").over(ordered))
              .withColumn("_cnt", F.sum("_n").over(group))
              .withColumn("_lo", F.col("_hi") - F.col("_n") + 1))
    k1 = F.floor((F.col("_cnt") + 1) / 2)
    k2 = F.ceil((F.col("_cnt") + 1) / 2)
    hit1 = (F.col("_lo") <= k1) & (k1 <= F.col("_hi"))
    hit2 = (F.col("_lo") <= k2) & (k2 <= F.col("_hi"))
    picked = ranked.where(hit1 | hit2)
    agg = picked.groupBy(*by).agg(
        F.min(F.when(hit1, F.col(value))).alias("_v1"),
        F.min(F.when(hit2, F.col(value))).alias("_v2"),
        F.max("_cnt").alias("valid_values"),
    )
    median = ((F.col("_v1") + F.col("_v2")) / 2).cast(out_type)
    return agg.select(*by, median.alias(out), "valid_values")


def exact_percentiles(df: DataFrame, by: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Linear-interpolation percentiles at position 1 + p(n-1), per group.

    Uses Spark's ``percentile`` aggregate, which keeps one counter per
    distinct value, combines partial results map-side and returns a double.
    Groups whose values are all NULL are absent. Adds ``tasks``, the count of
    non-NULL values.
    """
    v = F.col(value)
    aggs = [F.percentile(v, F.lit(p)).alias(name) for name, p in probs.items()]
    out = df.where(v.isNotNull()).groupBy(*by).agg(*aggs, F.count(v).alias("tasks"))
    return out


def approx_percentiles(df: DataFrame, by: list[str], value: str, probs: dict[str, float],
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles with a mergeable sketch per group.

    ``percentile_approx`` keeps a Greenwald-Khanna summary whose rank error is
    at most n / accuracy, so 10,000 stays well inside a 1% rank bound while the
    state per group stays small whatever the group's size.
    """
    v = F.col(value)
    aggs = [F.percentile_approx(v, p, accuracy).alias(name) for name, p in probs.items()]
    return df.where(v.isNotNull()).groupBy(*by).agg(*aggs, F.count(v).alias("tasks"))
