"""Slow-task detection against each slot's interquartile range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickstar.operators.quantiles import exact_percentiles
from pickstar.session import materialize


def flag_slow_tasks(tasks: DataFrame, by=("location_row", "location_id"), value: str = "duration_sec",
                    min_tasks: int = 20, k: float = 3.0) -> DataFrame:
    """Tasks above q3 + k (q3 - q1) of their slot, for slots with enough tasks.

    Quartiles interpolate linearly at position 1 + p(n-1). The per-slot
    thresholds form a table bounded by the number of slots; Spark
    broadcasts it while it is small enough.
    """
    by = list(by)
    q = exact_percentiles(tasks, by, value, {"q1": 0.25, "slot_q3": 0.75}).where(F.col("tasks") >= min_tasks)
    limits = q.select(*by, "slot_q3",
                      (F.col("slot_q3") + k * (F.col("slot_q3") - F.col("q1"))).alias("threshold"))
    limits = materialize(limits, "slot-limits")
    joined = tasks.where(F.col(value).isNotNull()).join(limits, by)
    return joined.where(F.col(value) > F.col("threshold"))
