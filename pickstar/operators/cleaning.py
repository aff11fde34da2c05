"""Cleaning the raw picking log into typed staging rows.

The steps run in this order, as one lazy plan:

1. parse volume (decimal comma), quantity, calendar fields and task times;
2. derive the duration in microseconds and keep tasks with a start time and a
   positive duration;
3. clear volumes at or below zero, then fill missing volumes with the exact
   median of the product's remaining volumes;
4. derive date, weekday, weekend flag, warehouse row and slot;
5. drop the unused raw columns and impose the staging types.

Only the median imputation shuffles; everything else is a narrow projection
or filter inside one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickstar.functions.calendar import is_weekend, weekday_name
from pickstar.functions.parsing import (
    ISO_DATE,
    iso_date_text,
    location_part,
    parse_comma_decimal,
    parse_int,
    parse_month,
    parse_plain_decimal,
    parse_timestamp,
    parse_year,
)
from pickstar.operators.quantiles import exact_median, value_histogram
from pickstar.schemas import DROPPED_COLUMNS, STAGING_SCHEMA

MICROS = 1_000_000


def parse_decimal_comma(df: DataFrame, col: str = "volume") -> DataFrame:
    """Volume written with a decimal comma, as decimal(28,10); bad text is NULL."""
    return df.withColumn(col, parse_comma_decimal(col))


def conform_dates(raw: DataFrame, date_format: str = ISO_DATE) -> DataFrame:
    """The raw log with ISO dates in its shift day and task times; text in another format than the given one is NULL."""
    return raw.withColumns({c: iso_date_text(c, date_format) for c in ("calday", "start_time", "finish_time")})


def coerce_numeric(df: DataFrame, col: str = "wm_vsola") -> DataFrame:
    """A plain decimal with no comma fix, so '1,5' is NULL."""
    return df.withColumn(col, parse_plain_decimal(col))


def coerce_calendar(df: DataFrame, day: str = "calday", month: str | None = "calmonth",
                    year: str | None = "calyear") -> DataFrame:
    """Parse the shift day to a midnight timestamp, and month and year to dates."""
    df = df.withColumn(day, parse_timestamp(day))
    if month and month in df.columns:
        df = df.withColumn(month, parse_month(month))
    if year and year in df.columns:
        df = df.withColumn(year, parse_year(year))
    return df


def coerce_timestamps(df: DataFrame, cols=("start_time", "finish_time")) -> DataFrame:
    """Parse the task times; unparseable or impossible times are NULL."""
    for c in cols:
        df = df.withColumn(c, parse_timestamp(c))
    return df


def derive_duration(df: DataFrame, start: str = "start_time", finish: str = "finish_time",
                    out: str = "duration_us") -> DataFrame:
    """Finish minus start in whole microseconds; NULL if either is NULL."""
    return df.withColumn(out, F.timestamp_diff("MICROSECOND", F.col(start), F.col(finish)))


def drop_missing_start(df: DataFrame, start: str = "start_time") -> DataFrame:
    """Keep rows that have a parsed start time."""
    return df.where(F.col(start).isNotNull())


def keep_positive_duration(df: DataFrame, col: str = "duration_us") -> DataFrame:
    """Drop zero, negative and NULL durations; there is no upper limit."""
    return df.where(F.col(col) > 0)


def nullify_nonpositive(df: DataFrame, col: str = "volume") -> DataFrame:
    """Set values at or below zero to NULL and keep the row."""
    return df.withColumn(col, F.when(F.col(col) > 0, F.col(col)))


def volume_medians(df: DataFrame, col: str = "volume", by: str = "product_id") -> DataFrame:
    """Per product: exact median volume, values it rests on, rows it fills.

    One row per non-NULL product. ``median_volume`` is NULL when the product
    has no valid volume. Rows per (product, volume) are counted first, so a
    hot product costs one row per distinct volume after the map side.
    """
    hist = value_histogram(df.where(F.col(by).isNotNull()), [by], col)
    med = exact_median(hist, [by], col, out="median_volume")
    counts = hist.groupBy(by).agg(
        F.sum(F.when(F.col(col).isNotNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("valid_volumes"),
        F.sum(F.when(F.col(col).isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("filled_rows"),
    )
    return (counts.join(med.drop("valid_values"), by, "left")
            .select(by, "median_volume", "valid_volumes", "filled_rows"))


def impute_group_median(df: DataFrame, col: str = "volume", by: str = "product_id",
                        medians: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with the group's exact median; a NULL group key blanks the value.

    Only rows that lack a value meet the median table, which has one row per
    product; all others stay where they are read. The few that travel are
    streamed past a hash table of medians and not sorted, so that neither a
    large log nor a hot product fills one task's memory.
    """
    if medians is None:
        known = df.where(F.col(by).isNotNull() & F.col(col).isNotNull())
        medians = exact_median(value_histogram(known, [by], col), [by], col, out="median_volume")
    dtype = STAGING_SCHEMA[col].dataType
    lacking = F.col(by).isNotNull() & F.col(col).isNull()
    medians = medians.select(by, F.col("median_volume").cast(dtype).alias(col)).hint("shuffle_hash")
    filled = df.where(lacking).drop(col).join(medians, by, "left")
    kept = df.where(~lacking).withColumn(col, F.when(F.col(by).isNotNull(), F.col(col)).cast(dtype))
    return kept.unionByName(filled)


def derive_date(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """``date``: the day the task started."""
    return df.withColumn("date", F.to_date(F.col(ts)))


def derive_weekday_name(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """``weekday_name``: full English day name of the start."""
    return df.withColumn("weekday_name", weekday_name(ts))


def derive_weekend_flag(df: DataFrame) -> DataFrame:
    """``is_weekend``: true on Saturday and Sunday."""
    return df.withColumn("is_weekend", is_weekend("weekday_name"))


def split_location(df: DataFrame, col: str = "location", strict: bool = True) -> DataFrame:
    """Warehouse row (characters 4-5) and slot (7-9) as integers.

    With ``strict`` a code whose slices are not all digits stops the job;
    otherwise the parts become NULL.
    """
    return (df.withColumn("location_row", location_part(col, 4, 2, strict))
            .withColumn("location_id", location_part(col, 7, 3, strict)))


def drop_system_columns(df: DataFrame, cols=DROPPED_COLUMNS) -> DataFrame:
    """Drop the unused raw columns; fail if one of them is absent."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop absent columns: {missing}")
    return df.drop(*cols)


def evaluate_once(df: DataFrame, cols=("volume", "start_time", "finish_time")) -> DataFrame:
    """Compute the columns once for each row; filters on them would otherwise parse the same text again and again."""
    others = [c for c in df.columns if c not in cols]
    return df.select(*others, F.inline(F.array(F.struct(*cols)))).select(*df.columns)


def parse_log(raw: DataFrame) -> DataFrame:
    """All raw rows with volume, quantity, calendar and task times parsed."""
    return (raw.transform(parse_decimal_comma)
            .transform(coerce_numeric)
            .transform(coerce_calendar)
            .transform(coerce_timestamps)
            .transform(evaluate_once)
            .transform(derive_duration))


def kept_tasks(raw: DataFrame) -> DataFrame:
    """Parsed rows that pass the duration filters, volumes <= 0 cleared."""
    return (parse_log(raw).transform(drop_missing_start)
            .transform(keep_positive_duration)
            .transform(nullify_nonpositive))


def rounded_seconds(us_col: str = "duration_us"):
    """Whole seconds from positive microseconds, half a second rounding up."""
    return F.floor((F.col(us_col) + MICROS // 2) / MICROS).cast("int")


def conform_staging(df: DataFrame) -> DataFrame:
    """Impose the 16-column typed staging contract, columns matched by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields])


def clean_picking(raw: DataFrame, strict: bool = True) -> DataFrame:
    """The whole cleaning job: 18 raw text columns in, 16 typed staging columns out."""
    kept = kept_tasks(raw)
    return (kept.transform(impute_group_median)
            .withColumn("duration_sec", rounded_seconds())
            .withColumn("wm_vltyp", parse_int("wm_vltyp"))
            .transform(derive_date)
            .transform(derive_weekday_name)
            .transform(derive_weekend_flag)
            .transform(lambda d: split_location(d, strict=strict))
            .transform(drop_system_columns)
            .transform(conform_staging))


def rejection_reason(parsed: DataFrame) -> DataFrame:
    """Why cleaning removes a parsed row: no_start, no_finish or not_positive; NULL if kept."""
    reason = (F.when(F.col("start_time").isNull(), F.lit("no_start"))
              .when(F.col("finish_time").isNull(), F.lit("no_finish"))
              .when(F.col("duration_us") <= 0, F.lit("not_positive")))
    return parsed.withColumn("reason", reason)
