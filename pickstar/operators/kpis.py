"""Pick-duration reports over the published star.

Every report shares one measure pair: ``avg_duration_sec``, the exact mean of
whole seconds rounded half away from zero to two places, and ``tasks``, the
joined row count. A fact row counts once per matching dimension row, so a key
stored twice in a dimension counts its tasks twice, and NULL or unknown keys
drop out, as with a SQL inner join. Dimensions are broadcast when Spark's size
check allows (the planner's estimate, then AQE's measured size); the fact is aggregated partially on the map side before any shuffle,
so a hot key costs one partial row per partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickstar.functions.stats import duration_stats, mean_from_parts, rounded_mean

AVG = "avg_duration_sec"

# Volume category bounds: below the first is Low, below the second Medium.
VOLUME_BOUNDS = (Decimal("0.01"), Decimal("0.05"))


def _dim(dim: DataFrame, *cols: str) -> DataFrame:
    # Only the join key and the reported attributes leave the scan. Spark
    # broadcasts the dimension when its estimated size is under
    # spark.sql.autoBroadcastJoinThreshold, and AQE re-checks the measured
    # size at run time; a larger dimension is joined by shuffle instead.
    return dim.select(*cols)


def with_dates(fact: DataFrame, date_dim: DataFrame, *cols: str) -> DataFrame:
    """Fact rows inner-joined to the date dimension on ``date_key``."""
    return fact.join(_dim(date_dim, "date_key", *cols), "date_key")


def with_locations(fact: DataFrame, location_dim: DataFrame, *cols: str) -> DataFrame:
    """Fact rows inner-joined to the location dimension on ``location_key``."""
    return fact.join(_dim(location_dim, "location_key", *cols), "location_key")


def with_pickers(fact: DataFrame, picker_dim: DataFrame) -> DataFrame:
    """Fact rows inner-joined to the picker dimension on ``picker_key``."""
    return fact.join(_dim(picker_dim, "picker_key", "picker"), "picker_key")


def grouped_stats(df: DataFrame, *by) -> DataFrame:
    """The two report measures per group, group columns first."""
    return df.groupBy(*by).agg(*duration_stats())


def kpi_avg_duration(fact: DataFrame) -> DataFrame:
    """Overall rounded mean duration of all fact rows, NULL for none."""
    return fact.agg(rounded_mean("duration_sec").alias("avg_picking_duration_sec"))


def kpi_total_tasks(fact: DataFrame) -> DataFrame:
    """Number of fact rows, whatever their NULLs."""
    return fact.agg(F.count(F.lit(1)).alias("total_picking_tasks"))


def kpi_by_weekday(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Stats per stored weekday name, fastest first."""
    out = grouped_stats(with_dates(fact, date_dim, "weekday_name"), "weekday_name")
    return out.orderBy(F.col(AVG).asc_nulls_last(), F.col("weekday_name").asc_nulls_last())


def kpi_weekend_split(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Stats per stored weekend flag, weekend first."""
    out = grouped_stats(with_dates(fact, date_dim, "is_weekend"), "is_weekend")
    return out.orderBy(F.col("is_weekend").desc_nulls_first())


def picker_stats(fact: DataFrame, picker_dim: DataFrame) -> DataFrame:
    """Stats per exact picker text; two keys with one name form one group."""
    return grouped_stats(with_pickers(fact, picker_dim), "picker")


def kpi_picker_ranking(fact: DataFrame, picker_dim: DataFrame, min_tasks: int = 100) -> DataFrame:
    """Pickers with at least ``min_tasks`` tasks, slowest first."""
    out = picker_stats(fact, picker_dim).where(F.col("tasks") >= min_tasks)
    return out.orderBy(F.col(AVG).desc_nulls_first(), F.col("picker").asc_nulls_last())


def kpi_low_activity_pickers(fact: DataFrame, picker_dim: DataFrame, max_tasks: int = 100) -> DataFrame:
    """Pickers with at most ``max_tasks`` tasks, slowest first (the bound is inclusive)."""
    out = picker_stats(fact, picker_dim).where(F.col("tasks") <= max_tasks)
    return out.orderBy(F.col(AVG).desc_nulls_first(), F.col("picker").asc_nulls_last())


def kpi_fastest_pickers(fact: DataFrame, picker_dim: DataFrame, k: int = 10, min_tasks: int = 100) -> DataFrame:
    """The ``k`` lowest rounded means among pickers with enough tasks."""
    out = picker_stats(fact, picker_dim).where(F.col("tasks") >= min_tasks)
    return out.orderBy(F.col(AVG).asc_nulls_last(), F.col("picker").asc_nulls_last()).limit(k)


def kpi_slowest_pickers(fact: DataFrame, picker_dim: DataFrame, k: int = 10, min_tasks: int = 100) -> DataFrame:
    """The ``k`` highest rounded means among pickers with enough tasks."""
    out = picker_stats(fact, picker_dim).where(F.col("tasks") >= min_tasks)
    return out.orderBy(F.col(AVG).desc_nulls_last(), F.col("picker").asc_nulls_last()).limit(k)


def kpi_by_row(fact: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Stats per warehouse row, slowest first, no threshold."""
    out = grouped_stats(with_locations(fact, location_dim, "location_row"), "location_row")
    return out.orderBy(F.col(AVG).desc_nulls_first(), F.col("location_row").asc_nulls_last())


def kpi_slowest_locations(fact: DataFrame, location_dim: DataFrame, k: int = 15,
                          min_tasks: int = 50) -> DataFrame:
    """The ``k`` slowest exact location codes with at least ``min_tasks`` tasks."""
    keys = ["location", "location_row", "location_id"]
    out = grouped_stats(with_locations(fact, location_dim, *keys), *keys).where(F.col("tasks") >= min_tasks)
    return out.orderBy(F.col(AVG).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys]).limit(k)


def kpi_row_hotspots(fact: DataFrame, location_dim: DataFrame, n: int = 5, min_tasks: int = 50,
                     mean_name: str = AVG) -> DataFrame:
    """The ``n`` slowest qualifying slots per warehouse row, with the row mean.

    One scan: sum, count and rows per slot (all levels and code variants of a
    slot merge); row totals come from a window over the slot aggregates taken
    before the threshold, so the row mean covers every task of the row. Slots
    then need ``min_tasks`` rows and are ranked per row by rounded mean, ties
    by slot ascending; a tie never adds rows. The deviation subtracts the two
    rounded means. Rows with a NULL row number are left out.
    """
    joined = with_locations(fact, location_dim, "location_row", "location_id")
    return hotspots_from_rows(joined, n=n, min_tasks=min_tasks, mean_name=mean_name)


def hotspots_from_rows(joined: DataFrame, n: int = 5, min_tasks: int = 50, mean_name: str = AVG) -> DataFrame:
    """The hotspot report over task rows that already carry ``location_row`` and ``location_id``."""
    slots = (joined.where(F.col("location_row").isNotNull())
             .groupBy("location_row", "location_id")
             .agg(F.sum("duration_sec").alias("_sum"), F.count("duration_sec").alias("_cnt"),
                  F.count(F.lit(1)).alias("tasks")))
    row = Window.partitionBy("location_row")
    slots = (slots.withColumn("avg_row_duration_sec",
                              mean_from_parts(F.sum("_sum").over(row), F.sum("_cnt").over(row)))
             .withColumn(mean_name, mean_from_parts("_sum", "_cnt"))
             .where(F.col("tasks") >= min_tasks))
    rank = Window.partitionBy("location_row").orderBy(F.col(mean_name).desc_nulls_last(),
                                                      F.col("location_id").asc_nulls_last())
    top = slots.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= n)
    out = top.select("location_row", "location_id", mean_name, "avg_row_duration_sec",
                     (F.col(mean_name) - F.col("avg_row_duration_sec")).cast("decimal(18,2)")
                     .alias("deviation_from_row"), "tasks")
    return out.orderBy(F.col("location_row").asc_nulls_last(), F.col(mean_name).desc_nulls_last(),
                       F.col("location_id").asc_nulls_last())


def kpi_row_hotspots_view(fact: DataFrame, location_dim: DataFrame, n: int = 3, min_tasks: int = 50) -> DataFrame:
    """The hotspot report cut at three slots per row, slot mean renamed for the view."""
    return kpi_row_hotspots(fact, location_dim, n=n, min_tasks=min_tasks, mean_name="avg_location_duration_sec")


def volume_category(col: str = "volume", bounds=VOLUME_BOUNDS):
    """'Low' below the first bound, 'Medium' below the second, else 'High' (NULL too)."""
    v = F.col(col)
    lo, hi = (F.lit(b) for b in bounds)
    return F.when(v < lo, "Low").when(v < hi, "Medium").otherwise("High")


def kpi_volume_category(fact: DataFrame) -> DataFrame:
    """Stats per volume category, slowest first."""
    out = grouped_stats(fact.withColumn("volume_category", volume_category()), "volume_category")
    return out.orderBy(F.col(AVG).desc_nulls_first(), "volume_category")


def volume_bucket(col: str = "volume", lo: str = "0", hi: str = "0.5", n: int = 10):
    """Equal-width bucket number in exact decimal: 0 below ``lo``, n+1 at ``hi`` and above."""
    v = F.col(col)
    lo_d, hi_d = Decimal(lo), Decimal(hi)
    scale = F.lit(Decimal(n) / (hi_d - lo_d))
    inner = (F.floor((v - F.lit(lo_d)) * scale) + 1).cast("int")
    return F.when(v < F.lit(lo_d), 0).when(v >= F.lit(hi_d), n + 1).otherwise(inner)


def kpi_volume_buckets(fact: DataFrame, lo: str = "0", hi: str = "0.5", n: int = 10) -> DataFrame:
    """Stats per equal-width volume band, NULL volumes excluded, in band order."""
    df = fact.where(F.col("volume").isNotNull()).withColumn("volume_bucket", volume_bucket("volume", lo, hi, n))
    return grouped_stats(df, "volume_bucket").orderBy("volume_bucket")


def kpi_daily_trend(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Stats per calendar day present, in date order."""
    return grouped_stats(with_dates(fact, date_dim, "full_date"), "full_date").orderBy("full_date")


def kpi_weekday_by_row(fact: DataFrame, date_dim: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Stats per (warehouse row, weekday)."""
    df = with_locations(with_dates(fact, date_dim, "weekday_name"), location_dim, "location_row")
    return grouped_stats(df, "location_row", "weekday_name").orderBy("location_row", "weekday_name")


def kpi_monthly_trend(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Stats per stored (year, month), in month order."""
    return grouped_stats(with_dates(fact, date_dim, "year", "month"), "year", "month").orderBy("year", "month")


def kpi_weekly_trend(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Stats per stored (year, ISO week) pair of the date dimension."""
    out = grouped_stats(with_dates(fact, date_dim, "year", "week_number"), "year", "week_number")
    return out.orderBy("year", "week_number")


def kpi_picker_daily(fact: DataFrame, picker_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Per (picker, day): rounded mean duration, tasks and exact picked volume."""
    df = with_dates(with_pickers(fact, picker_dim), date_dim, "full_date")
    out = df.groupBy("picker", "full_date").agg(
        *duration_stats(), F.sum("volume").cast("decimal(38,10)").alias("total_volume"))
    return out.orderBy("picker", "full_date")


def kpi_product_duration(fact: DataFrame, min_tasks: int = 100) -> DataFrame:
    """Stats per product with at least ``min_tasks`` rows, slowest first."""
    out = grouped_stats(fact.where(F.col("product_id").isNotNull()), "product_id")
    out = out.where(F.col("tasks") >= min_tasks)
    return out.orderBy(F.col(AVG).desc_nulls_first(), "product_id")


def kpi_colli_summary(fact: DataFrame) -> DataFrame:
    """Per package: tasks, total time, first start, last finish and distinct pickers."""
    return fact.groupBy("collli_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("duration_sec").cast("bigint").alias("total_duration_sec"),
        F.min("start_time").alias("first_start"),
        F.max("finish_time").alias("last_finish"),
        F.countDistinct("picker_key").alias("pickers"),
    )


def kpi_hourly_profile(fact: DataFrame) -> DataFrame:
    """Stats per hour of day the task started (wall-clock time, no zone)."""
    df = fact.withColumn("start_hour", F.hour("start_time"))
    return grouped_stats(df, "start_hour").orderBy("start_hour")


def kpi_volume_category_by_weekday(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Stats per (weekday, volume category)."""
    df = with_dates(fact, date_dim, "weekday_name").withColumn("volume_category", volume_category())
    return grouped_stats(df, "weekday_name", "volume_category").orderBy("weekday_name", "volume_category")


def kpi_row_monthly_trend(fact: DataFrame, location_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Stats per (warehouse row, year, month)."""
    df = with_dates(with_locations(fact, location_dim, "location_row"), date_dim, "year", "month")
    return grouped_stats(df, "location_row", "year", "month").orderBy("location_row", "year", "month")


def kpi_slot_trend_change(fact: DataFrame, location_dim: DataFrame, date_dim: DataFrame, min_tasks: int = 50) -> DataFrame:
    """Each slot's largest change of its rounded mean duration from one calendar month to the next.

    Both months need ``min_tasks`` tasks; after a month without enough, nothing
    is compared. Of equal changes the earliest counts. Largest change first.
    """
    joined = with_dates(with_locations(fact, location_dim, "location_row", "location_id"), date_dim, "full_date")
    slot = ["location_row", "location_id"]
    months = (joined.where(F.col("duration_sec").isNotNull())
              .groupBy(*slot, F.trunc("full_date", "month").alias("month"))
              .agg(rounded_mean("duration_sec").alias("avg_after_sec"), F.count(F.lit(1)).alias("tasks_after"))
              .where(F.col("tasks_after") >= min_tasks))
    by_month = Window.partitionBy(*slot).orderBy("month")
    change = (F.col("avg_after_sec") - F.col("avg_before_sec")).cast("decimal(18,2)")
    pairs = (months.withColumns({"avg_before_sec": F.lag("avg_after_sec").over(by_month), "tasks_before": F.lag("tasks_after").over(by_month),
                                 "_before": F.lag("month").over(by_month)})
             .where(F.add_months("_before", 1) == F.col("month")).withColumn("change_sec", change))
    largest = Window.partitionBy(*slot).orderBy(F.abs("change_sec").desc(), "month")
    return (pairs.withColumn("_place", F.row_number().over(largest)).where("_place = 1")
            .select(*slot, "month", "avg_before_sec", "avg_after_sec", "change_sec", "tasks_before", "tasks_after")
            .orderBy(F.abs("change_sec").desc(), *slot))


def kpi_package_cycle_time(fact: DataFrame) -> DataFrame:
    """Per day: how long packages that began then took from their first start to their last finish."""
    packages = fact.where(F.col("collli_id").isNotNull()).groupBy("collli_id").agg(
        F.min("start_time").alias("start"), F.max("finish_time").alias("finish"))
    cycle = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("finish")) / 1e6
    return packages.select(F.to_date("start").alias("start_date"), cycle.alias("cycle")).groupBy("start_date").agg(
        F.count(F.lit(1)).alias("packages"), F.min("cycle").alias("min_cycle_sec"), F.percentile("cycle", 0.5).alias("median_cycle_sec"),
        F.percentile("cycle", 0.9).alias("p90_cycle_sec"), F.max("cycle").alias("max_cycle_sec"))


def kpi_order_cycle_time(tasks: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order: its lines, how many are picked, and the time from their first start to their last finish.

    A line is picked by all tasks with its package and position. The tasks are
    summed up by line first, so repeats and re-sent lines multiply nothing.
    """
    line = ["collli_id", "wm_tapos"]
    picked = tasks.groupBy(*line).agg(F.min("start_time").alias("start"), F.max("finish_time").alias("finish"))
    return (lines.select("order_id", *line).join(picked, line, "left").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("start").alias("picked_lines"),
                 F.min("start").alias("first_start"), F.max("finish").alias("last_finish"))
            .withColumn("cycle_sec", F.timestamp_diff("MICROSECOND", F.col("first_start"), F.col("last_finish")) / 1e6))


def kpi_shift_cycle_time(tasks: DataFrame, lines: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per work shift: its time span, how long its orders take within it, and how many go on in a later shift.

    A task is worked in the shift of its order line. As above, the tasks are
    summed up by line first. Lines without a known shift are left out.
    """
    line = ["collli_id", "wm_tapos"]
    picked = tasks.groupBy(*line).agg(F.min("start_time").alias("start"), F.max("finish_time").alias("finish"))
    orders = (lines.select("order_id", "shift_id", *line).join(picked, line).groupBy("shift_id", "order_id")
              .agg(F.min("start").alias("start"), F.max("finish").alias("finish"))
              .join(shifts.select("shift_id", "shift_date", "shift_name", "planned_start"), "shift_id")
              .withColumn("last_shift", F.max("planned_start").over(Window.partitionBy("order_id"))))

    def seconds(start, finish):
        return F.timestamp_diff("MICROSECOND", start, finish) / 1e6

    order_sec = seconds(F.col("start"), F.col("finish"))
    return orders.groupBy("shift_id", "shift_date", "shift_name").agg(
        seconds(F.min("start"), F.max("finish")).alias("shift_sec"), F.count(F.lit(1)).alias("orders"),
        F.percentile(order_sec, 0.5).alias("median_order_sec"), F.percentile(order_sec, 0.9).alias("p90_order_sec"),
        F.count_if(F.col("last_shift") > F.col("planned_start")).alias("handed_over"))
