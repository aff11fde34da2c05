"""Robust additive model of task duration: row median plus a picker adjustment.

Durations are skewed by forgotten scans that last hours, so the model aims at
the median rather than the mean. It is fitted in two grouped passes, like one
sweep of a median polish:

1. ``row_median``: median training duration of each warehouse row;
2. ``picker_adjustment``: median, over a picker's training tasks, of the
   duration minus the row median.

A prediction is the row median plus the picker adjustment; an unseen row
takes the overall median and an unseen picker no adjustment, so every task
gets a value. Each median is a mergeable quantile sketch per group, so a hot
row or picker costs a bounded summary, and both fitted tables (one row per
row or picker) join back to the tasks like dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000


def _median(c) -> F.Column:
    return F.percentile_approx(c, 0.5, ACCURACY).cast("double")


def fit_duration_model(train: DataFrame, label: str = "duration_sec", row: str = "location_row",
                       picker: str = "picker_key") -> tuple[DataFrame, DataFrame, float]:
    """Fit the row medians, picker adjustments and overall median on ``train``."""
    train = train.where(F.col(label).isNotNull())
    overall = train.agg(_median(F.col(label))).first()[0]
    overall = float(overall) if overall is not None else 0.0
    rows = train.groupBy(row).agg(_median(F.col(label)).alias("row_median"))
    residual = train.join(rows, row).withColumn("_res", F.col(label) - F.col("row_median"))
    pickers = (residual.where(F.col(picker).isNotNull()).groupBy(picker)
               .agg(_median(F.col("_res")).alias("picker_adjustment")))
    return rows, pickers, overall


def predict_duration(tasks: DataFrame, rows: DataFrame, pickers: DataFrame, overall: float,
                     row: str = "location_row", picker: str = "picker_key") -> DataFrame:
    """Add ``predicted_duration_sec`` to every task; never NULL."""
    scored = tasks.join(rows, row, "left").join(pickers, picker, "left")
    value = F.coalesce(F.col("row_median"), F.lit(overall)) + F.coalesce(F.col("picker_adjustment"), F.lit(0.0))
    return scored.withColumn("predicted_duration_sec", value.cast("double")).drop("row_median", "picker_adjustment")


def fit_and_predict(train: DataFrame, score: DataFrame, label: str = "duration_sec") -> DataFrame:
    """Train on ``train`` and return (picking_id, predicted_duration_sec) for ``score``."""
    rows, pickers, overall = fit_duration_model(train, label)
    return predict_duration(score, rows, pickers, overall).select("picking_id", "predicted_duration_sec")


def monthly_errors(train: DataFrame, score: DataFrame, label: str = "duration_sec", row: str = "location_row") -> DataFrame:
    """Mean absolute error of the model on ``score`` per row and month of ``full_date``.

    ``baseline_mae_sec`` is the error of the row's mean training duration,
    NULL for rows without training tasks. Tasks without a duration are left out.
    """
    scored = predict_duration(score.where(F.col(label).isNotNull()), *fit_duration_model(train, label))
    means = train.where(F.col(label).isNotNull()).groupBy(row).agg(F.avg(label).alias("usual"))
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col(label)))
    return (scored.join(means, row, "left").groupBy(row, F.trunc("full_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("tasks"), error("predicted_duration_sec").alias("mae_sec"), error("usual").alias("baseline_mae_sec")))
