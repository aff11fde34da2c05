"""Analyses over a published star: percentiles, outliers, teams, effects, sampling, prediction."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.operators import affinity, effects, graph, model, outliers, quantiles, repair, sampling, workload
from pickstar.operators.kpis import with_dates, with_locations, with_pickers
from pickstar.sources.tables import read_table

PICKER_DURATION_PERCENTILES_SQL = (
    "SELECT p.picker, quantile_cont(f.duration_sec, 0.5) AS median_duration_sec, "
    "quantile_cont(f.duration_sec, 0.9) AS p90_duration_sec, count(f.duration_sec) AS tasks "
    "FROM pick_fact f JOIN picker_dim p ON f.picker_key = p.picker_key "
    "WHERE f.duration_sec IS NOT NULL GROUP BY p.picker")

FLAG_SLOW_TASKS_SQL = """
WITH j AS (
  SELECT f.picking_id, l.location_row, l.location_id, f.duration_sec
  FROM pick_fact f JOIN location_dim l ON f.location_key = l.location_key
  WHERE f.duration_sec IS NOT NULL
), q AS (
  SELECT location_row, location_id, quantile_cont(duration_sec, 0.25) AS q1,
         quantile_cont(duration_sec, 0.75) AS q3
  FROM j GROUP BY location_row, location_id HAVING count(*) >= 20
)
SELECT j.picking_id, j.location_row, j.location_id, j.duration_sec, q.q3 AS slot_q3,
       q.q3 + 3 * (q.q3 - q.q1) AS threshold
FROM j JOIN q ON j.location_row IS NOT DISTINCT FROM q.location_row
             AND j.location_id IS NOT DISTINCT FROM q.location_id
WHERE j.duration_sec > q.q3 + 3 * (q.q3 - q.q1)
"""

# First day of the prediction period; earlier tasks train the model.
PREDICTION_START = datetime.date(2024, 7, 1)


def picker_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of duration per picker."""
    fact, pickers = (read_table(spark, data_dir, n) for n in ("pick_fact", "picker_dim"))
    out = quantiles.exact_percentiles(with_pickers(fact, pickers), ["picker"], "duration_sec",
                                      {"median_duration_sec": 0.5, "p90_duration_sec": 0.9})
    return out.select("picker", "median_duration_sec", "p90_duration_sec", "tasks")


def approx_picker_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile of duration per picker."""
    fact, pickers = (read_table(spark, data_dir, n) for n in ("pick_fact", "picker_dim"))
    out = quantiles.approx_percentiles(with_pickers(fact, pickers), ["picker"], "duration_sec",
                                       {"approx_median_sec": 0.5, "approx_p90_sec": 0.9})
    return out.select("picker", F.col("approx_median_sec").cast("int"), F.col("approx_p90_sec").cast("int"), "tasks")


def approx_distinct_products_daily(spark: SparkSession, data_dir: str, method: str = "pairs",
                                   rsd: float = 0.01) -> DataFrame:
    """Distinct products per day, with exact task counts.

    ``pairs`` (the default) counts distinct (day, product) pairs in two
    map-side-combined aggregations, so the count is exact and only one row
    per pair and partition is shuffled. ``sketch`` uses HyperLogLog++ with
    relative standard deviation ``rsd``: cheaper state, but on small days a
    register collision can move the estimate by one, which for a day with
    fewer than twenty products is more than 5%.
    """
    fact, dates = (read_table(spark, data_dir, n) for n in ("pick_fact", "date_dim"))
    joined = with_dates(fact, dates, "full_date")
    if method == "sketch":
        out = joined.groupBy("full_date").agg(F.approx_count_distinct("product_id", rsd).alias("approx_products"),
                                              F.count(F.lit(1)).alias("tasks"))
    else:
        pairs = joined.groupBy("full_date", "product_id").agg(F.count(F.lit(1)).alias("_n"))
        out = pairs.groupBy("full_date").agg(F.count("product_id").alias("approx_products"),
                                             F.sum("_n").alias("tasks"))
    return out.select("full_date", "approx_products", F.col("tasks").cast("bigint")).orderBy("full_date")


def flag_slow_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks far slower than usual for their slot."""
    fact, locs = (read_table(spark, data_dir, n) for n in ("pick_fact", "location_dim"))
    tasks = with_locations(fact, locs, "location_row", "location_id")
    out = outliers.flag_slow_tasks(tasks)
    return out.select("picking_id", "location_row", "location_id", "duration_sec", "slot_q3", "threshold")


def sample_tasks_per_row(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """A reproducible 5% random sample of tasks in every warehouse row, for time studies."""
    fact, locs = (read_table(spark, data_dir, n) for n in ("pick_fact", "location_dim"))
    tasks = with_locations(fact, locs, "location", "location_row", "location_id")
    out = sampling.stratified_sample(tasks, "location_row", fraction=fraction, seed=seed)
    return out.select("picking_id", "location_row", "location_id", "location", "picker_key", "date_key",
                      "start_time", "finish_time", "duration_sec", "volume", "sample_fraction")


def picker_handoff_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams of pickers linked through shared packages, labelled by their smallest key."""
    fact = read_table(spark, data_dir, "pick_fact")
    return graph.bipartite_components(fact.select("picker_key", "collli_id"), "picker_key", "collli_id")


def picker_location_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall mean, picker effects and row effects of an additive duration model."""
    fact, locs = (read_table(spark, data_dir, n) for n in ("pick_fact", "location_dim"))
    rows = with_locations(fact, locs, "location_row")
    return effects.fit_two_way_effects(rows, "duration_sec", "picker_key", "location_row")


def _located_tasks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The folder's tasks with date and place, before the prediction period and from it on."""
    fact, locs, dates = (read_table(spark, data_dir, n) for n in ("pick_fact", "location_dim", "date_dim"))
    places = repair.unambiguous(locs, "location_key")
    tasks = with_locations(with_dates(fact, dates, "full_date"), places, "location_row", "location_id")
    return tasks.where(F.col("full_date") < F.lit(PREDICTION_START)), tasks.where(F.col("full_date") >= F.lit(PREDICTION_START))


def predict_pick_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of tasks from the second half of 2024, trained on earlier tasks."""
    return model.fit_and_predict(*_located_tasks(spark, data_dir))


def predict_pick_duration_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the duration model per warehouse row and month, beside that of the row's mean."""
    return model.monthly_errors(*_located_tasks(spark, data_dir))


PRODUCT_AFFINITY_SQL = """
WITH held AS (SELECT DISTINCT collli_id, product_id FROM pick_fact WHERE collli_id IS NOT NULL AND product_id IS NOT NULL),
     counts AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
     pairs AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
               FROM held a JOIN held b ON a.collli_id = b.collli_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT a AS product_a, b AS product_b, pairs.n AS packages_together, x.n AS packages_a, y.n AS packages_b,
       pairs.n * (SELECT count(DISTINCT collli_id) FROM held) / (x.n * y.n) AS lift
FROM pairs JOIN counts x ON x.product_id = a JOIN counts y ON y.product_id = b
"""

#: First day that the workload forecast covers.
FORECAST_START = datetime.date(2024, 12, 1)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that are often picked for the same package."""
    return affinity.product_affinity(read_table(spark, data_dir, "pick_fact"))


def forecast_daily_workload(spark: SparkSession, data_dir: str, start: datetime.date = FORECAST_START) -> DataFrame:
    """Expected number of tasks per warehouse row and day from ``start`` on."""
    fact, locs, dates = (read_table(spark, data_dir, n) for n in ("pick_fact", "location_dim", "date_dim"))
    tasks = with_dates(with_locations(fact, locs, "location_row"), dates, "full_date")
    return workload.forecast_workload(workload.daily_workload(tasks, locs, dates), start)
