"""Column expressions shared by the jobs; all are built-in Spark functions."""

from pickstar.functions.calendar import is_weekend, weekday_name
from pickstar.functions.parsing import (
    location_part,
    parse_comma_decimal,
    parse_int,
    parse_plain_decimal,
    parse_timestamp,
)
from pickstar.functions.stats import duration_stats, rounded_mean
