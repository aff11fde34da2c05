"""Calendar fields derived from a timestamp or date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the days that count as weekend.
WEEKEND_DAYS = ("Saturday", "Sunday")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(c) -> Column:
    """Full English weekday name ('Monday' ... 'Sunday')."""
    return F.date_format(_col(c), "EEEE")


def is_weekend(name) -> Column:
    """True on Saturday and Sunday, from a weekday name column."""
    return _col(name).isin(*WEEKEND_DAYS)


def iso_week(c) -> Column:
    """ISO week number (1-53); paired with the calendar year in the date dimension."""
    return F.weekofyear(_col(c))
