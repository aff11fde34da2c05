"""Dimensional modelling: the date, picker and location dimensions and the fact.

Dimensions are small next to the fact: dates and location codes are bounded
by the calendar and the warehouse layout, pickers grow slowly. Each is
de-duplicated with a map-side partial aggregate, numbered with dense keys and
joined to the staged rows; Spark broadcasts it while it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickstar.functions.calendar import iso_week, is_weekend, weekday_name
from pickstar.operators.keys import dense_index


def calendar(staging: DataFrame) -> DataFrame:
    """Distinct observed start dates with calendar fields.

    Missing days stay missing. ``week_number`` is the ISO week paired with the
    calendar year, so 2021-01-03 is year 2021, week 53.
    """
    dates = staging.where(F.col("date").isNotNull()).select(F.col("date").alias("full_date")).distinct()
    return dates.select(
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        iso_week("full_date").alias("week_number"),
        weekday_name("full_date").alias("weekday_name"),
    ).withColumn("is_weekend", is_weekend("weekday_name"))


def build_dim_date(staging: DataFrame) -> DataFrame:
    """The observed start dates with a dense ``date_key``."""
    return dense_index(calendar(staging), "date_key", ["full_date"], cast="int")


def build_dim_picker(staging: DataFrame) -> DataFrame:
    """Distinct non-NULL picker texts, compared exactly, with a dense ``picker_key``."""
    pickers = staging.where(F.col("picker").isNotNull()).select("picker").distinct()
    return dense_index(pickers, "picker_key", ["picker"], cast="int")


def build_dim_location(staging: DataFrame) -> DataFrame:
    """Distinct (location, row, slot) for non-NULL codes, with a dense ``location_key``."""
    locs = (staging.where(F.col("location").isNotNull())
            .select("location", "location_row", "location_id").distinct())
    return dense_index(locs, "location_key", ["location", "location_row", "location_id"], cast="int")


def build_fact(staging: DataFrame, dim_date: DataFrame, dim_picker: DataFrame,
               dim_location: DataFrame, with_id: bool = True) -> DataFrame:
    """Swap picker, location and date for their keys; keep the task measures.

    Three inner equi-joins on the natural keys, so tasks with a NULL picker,
    location or date drop out; repeated tasks stay as separate rows. The
    dimensions are passed in materialized. ``picking_id`` numbers the rows 1..N
    as they lie, without a sort.
    """
    fact = (staging
            .join(dim_picker.select("picker", "picker_key"), "picker")
            .join(dim_location.select("location", "location_key"), "location")
            .join(dim_date.select(F.col("full_date").alias("date"), "date_key"), "date")
            .select("picker_key", "location_key", "date_key", "duration_sec", "volume", "wm_vsola",
                    "start_time", "finish_time", "product_id", "collli_id"))
    if not with_id:
        return fact
    return add_fact_id(fact)


def add_fact_id(fact: DataFrame, key: str = "picking_id", order_by=None, start: int = 1) -> DataFrame:
    """Append a dense 64-bit id; work spreads over all partitions."""
    out = dense_index(fact, key, order_by, start=start, cast="bigint")
    return out.select(key, *[c for c in out.columns if c != key])


def new_members(existing: DataFrame, incoming: DataFrame, natural: str, key: str,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """The rows that ``incoming`` adds to a dimension: its unseen natural keys, with new keys.

    New values get max(existing key) + 1, + 2, ... in ascending text order, so
    existing keys never change and a second run with the same input adds
    nothing.
    """
    cols = (natural, *extra)
    new = (incoming.where(F.col(natural).isNotNull()).select(*cols).distinct()
           .join(existing.select(natural).distinct(), natural, "left_anti"))
    # One number, the current largest key, comes back to the driver.
    top = existing.agg(F.max(key)).first()[0] or 0
    added = dense_index(new, key, [natural, *extra], start=int(top) + 1,
                        cast=existing.schema[key].dataType.simpleString())
    return added.select(key, *cols)


def resolve_smallest_key(dim: DataFrame, natural: str, key: str) -> DataFrame:
    """One key per natural value: the smallest, for values stored under several keys."""
    return dim.groupBy(natural).agg(F.min(key).alias(key))

