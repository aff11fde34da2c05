"""Aggregate expressions for the duration reports.

Every report states its mean as the exact mean of whole seconds rounded half
away from zero to two places. Spark's ``avg`` of an integer is a double, and
its ``avg`` of a decimal rounds twice, so the mean is computed as an exact
decimal quotient of the sum and the count and rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAN_TYPE = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_mean(c, places: int = 2) -> Column:
    """Exact mean of the non-NULL values of an integer column, rounded half up.

    The quotient of a decimal(20,0) sum and the count keeps 18 fractional
    digits, which is exact enough that rounding it to two places equals
    rounding the true fraction, for any count below 10^15.
    """
    c = _col(c)
    quotient = F.try_divide(F.sum(c).cast("decimal(20,0)"), F.count(c))
    return F.round(quotient, places).cast(MEAN_TYPE)


def mean_from_parts(total, count, places: int = 2) -> Column:
    """Rounded exact mean from a pre-aggregated sum and count of integers."""
    quotient = F.try_divide(_col(total).cast("decimal(20,0)"), _col(count))
    return F.round(quotient, places).cast(MEAN_TYPE)


def duration_stats(duration="duration_sec", mean_name: str = "avg_duration_sec",
                   count_name: str = "tasks") -> list[Column]:
    """The two report measures: rounded mean duration and the row count."""
    return [rounded_mean(duration).alias(mean_name), F.count(F.lit(1)).alias(count_name)]
