"""Daily number of tasks per warehouse row, and its forecast."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days before the forecast that set each row's level, and those that set the pattern of the week.
LEVEL_DAYS, PATTERN_DAYS = 84, 364


def daily_workload(tasks: DataFrame, rows: DataFrame, days: DataFrame) -> DataFrame:
    """``tasks`` for every ``location_row`` of ``rows`` on every ``full_date`` of ``days``, 0 where there are none.

    The grid has one cell for each warehouse row and calendar day, whatever
    the number of tasks.
    """
    counts = tasks.groupBy("location_row", "full_date").agg(F.count(F.lit(1)).alias("tasks"))
    calendar = days.where("full_date IS NOT NULL").agg(F.collect_set("full_date").alias("days")).withColumn("_one", F.lit(1))
    grid = (rows.select("location_row").distinct().withColumn("_one", F.lit(1)).join(calendar, "_one")
            .select("location_row", F.explode("days").alias("full_date")))
    # NULL is a row of its own, so the join has to match it.
    same = grid["location_row"].eqNullSafe(counts["location_row"]) & (grid["full_date"] == counts["full_date"])
    return grid.join(counts, same, "left").select(grid["location_row"], grid["full_date"], F.coalesce("tasks", F.lit(0)).alias("tasks"))


def forecast_workload(workload: DataFrame, start: datetime.date) -> DataFrame:
    """``predicted_tasks`` for each row and day from ``start`` on, learned from earlier days only.

    The forecast is the row's mean workload over the last weeks times what
    share of an average day falls on that weekday over all rows. Without
    earlier days it is 0.
    """
    weekday = F.dayofweek("full_date").alias("weekday")
    back = F.datediff(F.lit(start), F.col("full_date"))
    past = workload.where(back > 0)
    level = past.where(back <= LEVEL_DAYS).groupBy("location_row").agg(F.avg("tasks").alias("level"))
    pattern = past.where(back <= PATTERN_DAYS).groupBy(weekday).agg(F.avg("tasks").alias("usual")).withColumn("_one", F.lit(1))
    usual = past.where(back <= PATTERN_DAYS).agg(F.avg("tasks").alias("overall")).withColumn("_one", F.lit(1))
    factors = pattern.join(usual, "_one").select("weekday", F.try_divide("usual", "overall").alias("factor"))
    ahead = workload.where(back <= 0).select("location_row", "full_date", weekday)
    return (ahead.join(level, ahead["location_row"].eqNullSafe(level["location_row"]), "left").drop(level["location_row"])
            .join(factors, "weekday", "left")
            .select("location_row", "full_date", F.coalesce(F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)).alias("predicted_tasks")))
