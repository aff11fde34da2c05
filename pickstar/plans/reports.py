"""Duration reports over a published star: ``pick_fact`` and its three dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickstar.operators import cleaning, congestion, kpis, repair, sessions, slotting
from pickstar.plans.staging import STAGED_ROWS_SQL
from pickstar.sources.tables import read_raw_log, read_table


def _mean(col: str = "duration_sec") -> str:
    """SQL for the exact mean of whole seconds rounded half up to cents (integer hundredths)."""
    return (f"CAST(((200 * sum({col}) + count({col})) // (2 * count({col}))) / 100.0 AS DECIMAL(18,2))")


_STATS = f"{_mean()} AS avg_duration_sec, count(*) AS tasks"

KPI_AVG_DURATION_SQL = f"SELECT {_mean()} AS avg_picking_duration_sec FROM pick_fact"
KPI_TOTAL_TASKS_SQL = "SELECT count(*) AS total_picking_tasks FROM pick_fact"
KPI_BY_WEEKDAY_SQL = (f"SELECT d.weekday_name, {_STATS} FROM pick_fact f JOIN date_dim d ON f.date_key = d.date_key "
                      "GROUP BY d.weekday_name")
KPI_WEEKEND_SPLIT_SQL = (f"SELECT d.is_weekend, {_STATS} FROM pick_fact f JOIN date_dim d ON f.date_key = d.date_key "
                         "GROUP BY d.is_weekend")
_PICKERS = (f"SELECT p.picker, {_STATS} FROM pick_fact f JOIN picker_dim p ON f.picker_key = p.picker_key "
            "GROUP BY p.picker")
KPI_PICKER_RANKING_SQL = f"SELECT * FROM ({_PICKERS}) WHERE tasks >= 100"
KPI_LOW_ACTIVITY_PICKERS_SQL = f"SELECT * FROM ({_PICKERS}) WHERE tasks <= 100"
KPI_FASTEST_PICKERS_SQL = (f"SELECT * FROM ({_PICKERS}) WHERE tasks >= 100 "
                           "ORDER BY avg_duration_sec ASC NULLS LAST, picker LIMIT 10")
KPI_SLOWEST_PICKERS_SQL = (f"SELECT * FROM ({_PICKERS}) WHERE tasks >= 100 "
                           "ORDER BY avg_duration_sec DESC NULLS LAST, picker LIMIT 10")
KPI_BY_ROW_SQL = (f"SELECT l.location_row, {_STATS} FROM pick_fact f JOIN location_dim l "
                  "ON f.location_key = l.location_key GROUP BY l.location_row")
KPI_SLOWEST_LOCATIONS_SQL = (
    f"SELECT l.location, l.location_row, l.location_id, {_STATS} FROM pick_fact f JOIN location_dim l "
    "ON f.location_key = l.location_key GROUP BY l.location, l.location_row, l.location_id HAVING count(*) >= 50 "
    "ORDER BY avg_duration_sec DESC NULLS LAST, location, location_row, location_id LIMIT 15")


_CATEGORY = ("CASE WHEN volume < 0.01 THEN 'Low' WHEN volume < 0.05 THEN 'Medium' ELSE 'High' END")
KPI_VOLUME_CATEGORY_SQL = f"SELECT {_CATEGORY} AS volume_category, {_STATS} FROM pick_fact GROUP BY 1"
KPI_VOLUME_BUCKETS_SQL = (
    "SELECT CAST(CASE WHEN volume < 0 THEN 0 WHEN volume >= 0.5 THEN 11 "
    "ELSE 1 + CAST(floor(CAST(volume * 20 AS DECIMAL(38,10))) AS BIGINT) END AS INTEGER) AS volume_bucket, "
    f"{_STATS} FROM pick_fact WHERE volume IS NOT NULL GROUP BY 1")
KPI_DAILY_TREND_SQL = (f"SELECT d.full_date, {_STATS} FROM pick_fact f JOIN date_dim d ON f.date_key = d.date_key "
                       "GROUP BY d.full_date")
KPI_WEEKDAY_BY_ROW_SQL = (
    f"SELECT l.location_row, d.weekday_name, {_STATS} FROM pick_fact f "
    "JOIN date_dim d ON f.date_key = d.date_key JOIN location_dim l ON f.location_key = l.location_key "
    "GROUP BY l.location_row, d.weekday_name")
KPI_MONTHLY_TREND_SQL = (f"SELECT d.year, d.month, {_STATS} FROM pick_fact f JOIN date_dim d "
                         "ON f.date_key = d.date_key GROUP BY d.year, d.month")
KPI_WEEKLY_TREND_SQL = (f"SELECT d.year, d.week_number, {_STATS} FROM pick_fact f JOIN date_dim d "
                        "ON f.date_key = d.date_key GROUP BY d.year, d.week_number")
KPI_PICKER_DAILY_SQL = (
    f"SELECT p.picker, d.full_date, {_STATS}, CAST(sum(f.volume) AS DECIMAL(38,10)) AS total_volume "
    "FROM pick_fact f JOIN picker_dim p ON f.picker_key = p.picker_key JOIN date_dim d ON f.date_key = d.date_key "
    "GROUP BY p.picker, d.full_date")
KPI_PRODUCT_DURATION_SQL = (f"SELECT product_id, {_STATS} FROM pick_fact WHERE product_id IS NOT NULL "
                            "GROUP BY product_id HAVING count(*) >= 100")
KPI_COLLI_SUMMARY_SQL = (
    "SELECT collli_id, count(*) AS tasks, CAST(sum(duration_sec) AS BIGINT) AS total_duration_sec, "
    "min(start_time) AS first_start, max(finish_time) AS last_finish, count(DISTINCT picker_key) AS pickers "
    "FROM pick_fact GROUP BY collli_id")
KPI_HOURLY_PROFILE_SQL = (f"SELECT CAST(hour(start_time) AS INTEGER) AS start_hour, {_STATS} FROM pick_fact "
                          "GROUP BY 1")
KPI_VOLUME_CATEGORY_BY_WEEKDAY_SQL = (
    f"SELECT d.weekday_name, {_CATEGORY} AS volume_category, {_STATS} FROM pick_fact f "
    "JOIN date_dim d ON f.date_key = d.date_key GROUP BY 1, 2")
KPI_ROW_MONTHLY_TREND_SQL = (
    f"SELECT l.location_row, d.year, d.month, {_STATS} FROM pick_fact f "
    "JOIN location_dim l ON f.location_key = l.location_key JOIN date_dim d ON f.date_key = d.date_key "
    "GROUP BY l.location_row, d.year, d.month")


def _star(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def kpi_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall rounded mean picking duration of all published tasks."""
    (fact,) = _star(spark, data_dir, "pick_fact")
    return kpis.kpi_avg_duration(fact)


def kpi_total_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of published picking tasks."""
    (fact,) = _star(spark, data_dir, "pick_fact")
    return kpis.kpi_total_tasks(fact)


def kpi_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and task count per weekday, fastest first."""
    return kpis.kpi_by_weekday(*_star(spark, data_dir, "pick_fact", "date_dim"))


def kpi_weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and task count on weekends against weekdays."""
    return kpis.kpi_weekend_split(*_star(spark, data_dir, "pick_fact", "date_dim"))


def kpi_picker_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickers with at least 100 tasks, slowest first."""
    return kpis.kpi_picker_ranking(*_star(spark, data_dir, "pick_fact", "picker_dim"))


def kpi_low_activity_pickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickers with at most 100 tasks, slowest first."""
    return kpis.kpi_low_activity_pickers(*_star(spark, data_dir, "pick_fact", "picker_dim"))


def kpi_fastest_pickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest pickers among those with at least 100 tasks."""
    return kpis.kpi_fastest_pickers(*_star(spark, data_dir, "pick_fact", "picker_dim"))


def kpi_slowest_pickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten slowest pickers among those with at least 100 tasks."""
    return kpis.kpi_slowest_pickers(*_star(spark, data_dir, "pick_fact", "picker_dim"))


def kpi_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and task count per warehouse row, slowest first."""
    return kpis.kpi_by_row(*_star(spark, data_dir, "pick_fact", "location_dim"))


def kpi_slowest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen slowest bin locations with at least 50 tasks."""
    return kpis.kpi_slowest_locations(*_star(spark, data_dir, "pick_fact", "location_dim"))


def kpi_row_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five slowest slots per warehouse row, with the row mean and the deviation."""
    return kpis.kpi_row_hotspots(*_star(spark, data_dir, "pick_fact", "location_dim"))


def kpi_volume_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration for small, medium and large picked volumes."""
    return kpis.kpi_volume_category(*_star(spark, data_dir, "pick_fact"))


def kpi_volume_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration in ten equal-width volume bands from 0 to 0.5."""
    return kpis.kpi_volume_buckets(*_star(spark, data_dir, "pick_fact"))


def kpi_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and task count per calendar day."""
    return kpis.kpi_daily_trend(*_star(spark, data_dir, "pick_fact", "date_dim"))


def kpi_weekday_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per warehouse row and weekday."""
    return kpis.kpi_weekday_by_row(*_star(spark, data_dir, "pick_fact", "date_dim", "location_dim"))


def kpi_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and task count per calendar month."""
    return kpis.kpi_monthly_trend(*_star(spark, data_dir, "pick_fact", "date_dim"))


def kpi_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and task count per (year, ISO week) of the date dimension."""
    return kpis.kpi_weekly_trend(*_star(spark, data_dir, "pick_fact", "date_dim"))


def kpi_picker_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks, mean duration and picked volume per picker and day."""
    return kpis.kpi_picker_daily(*_star(spark, data_dir, "pick_fact", "picker_dim", "date_dim"))


def kpi_product_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per product with at least 100 tasks, slowest first."""
    return kpis.kpi_product_duration(*_star(spark, data_dir, "pick_fact"))


def kpi_colli_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package: tasks, total time, time span and pickers involved."""
    return kpis.kpi_colli_summary(*_star(spark, data_dir, "pick_fact"))


def kpi_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and task count by the hour a task started."""
    return kpis.kpi_hourly_profile(*_star(spark, data_dir, "pick_fact"))


def kpi_volume_category_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration by volume category on each weekday."""
    return kpis.kpi_volume_category_by_weekday(*_star(spark, data_dir, "pick_fact", "date_dim"))


def kpi_row_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration per warehouse row and month."""
    return kpis.kpi_row_monthly_trend(*_star(spark, data_dir, "pick_fact", "location_dim", "date_dim"))


KPI_SLOT_TREND_CHANGE_SQL = f"""
WITH months AS (
  SELECT l.location_row, l.location_id, CAST(date_trunc('month', d.full_date) AS DATE) AS month,
         {_mean('f.duration_sec')} AS mean, count(*) AS tasks
  FROM pick_fact f JOIN location_dim l ON f.location_key = l.location_key JOIN date_dim d ON f.date_key = d.date_key
  WHERE f.duration_sec IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 50
)
SELECT b.location_row, b.location_id, b.month, a.mean AS avg_before_sec, b.mean AS avg_after_sec,
       CAST(b.mean - a.mean AS DECIMAL(18,2)) AS change_sec, a.tasks AS tasks_before, b.tasks AS tasks_after
FROM months a JOIN months b ON a.location_row = b.location_row AND a.location_id = b.location_id
  AND b.month = a.month + INTERVAL 1 MONTH
QUALIFY row_number() OVER (PARTITION BY b.location_row, b.location_id ORDER BY abs(b.mean - a.mean) DESC, b.month) = 1
"""

KPI_PACKAGE_CYCLE_TIME_SQL = """
WITH package AS (
  SELECT min(start_time) AS start, date_diff('microsecond', min(start_time), max(finish_time)) / 1e6 AS cycle
  FROM pick_fact WHERE collli_id IS NOT NULL GROUP BY collli_id
)
SELECT CAST(start AS DATE) AS start_date, count(*) AS packages, min(cycle) AS min_cycle_sec,
       quantile_cont(cycle, 0.5) AS median_cycle_sec, quantile_cont(cycle, 0.9) AS p90_cycle_sec, max(cycle) AS max_cycle_sec
FROM package GROUP BY 1
"""

KPI_ROW_TRANSITIONS_SQL = """
WITH place AS (
  SELECT location_key, min(location_row) AS location_row FROM location_dim GROUP BY 1 HAVING count(*) = 1
), ordered AS (
  SELECT location_row, start_time, finish_time, lead(location_row) OVER w AS to_row, lead(start_time) OVER w AS next_start
  FROM pick_fact JOIN place USING (location_key) WHERE picker_key IS NOT NULL
  WINDOW w AS (PARTITION BY picker_key ORDER BY start_time, picking_id)
), moves AS (
  SELECT *, date_diff('microsecond', finish_time, next_start) / 1e6 AS gap FROM ordered
  WHERE next_start < start_time + INTERVAL 30 MINUTE AND next_start >= finish_time
)
SELECT location_row AS from_row, to_row, count(*) AS moves, quantile_cont(gap, 0.5) AS median_gap_sec, sum(gap) AS total_gap_sec
FROM moves GROUP BY 1, 2
"""

KPI_PICKER_UTILIZATION_SQL = STAGED_ROWS_SQL + """
, task AS (
  SELECT picker, epoch_us(start_time) AS s, max(epoch_us(finish_time)) AS e FROM staged WHERE picker IS NOT NULL GROUP BY 1, 2
), ordered AS (
  SELECT *, coalesce(s - lag(s) OVER (PARTITION BY picker ORDER BY s) >= 1800000000, true) AS opens FROM task
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY picker ORDER BY s) AS session FROM ordered
), added AS (
  SELECT *, greatest(0, e - greatest(s, coalesce(max(e) OVER (PARTITION BY picker, session ORDER BY s
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s))) AS busy
  FROM numbered
), length AS (SELECT picker, session, max(e) - min(s) AS length, sum(busy) AS busy FROM added GROUP BY 1, 2)
SELECT picker, count(*) AS sessions, sum(length) / 1e6 AS session_sec, sum(busy) / 1e6 AS task_sec, sum(busy) / sum(length) AS utilization
FROM length GROUP BY picker
"""

KPI_ORDER_CYCLE_TIME_SQL = STAGED_ROWS_SQL + """
, task AS (
  SELECT collli_id, wm_tapos, min(p_start) AS s, max(p_finish) AS e FROM kept WHERE wm_tapos IS NOT NULL GROUP BY 1, 2
)
SELECT order_id, count(*) AS lines, count(s) AS picked_lines, min(s) AS first_start, max(e) AS last_finish,
       date_diff('microsecond', min(s), max(e)) / 1e6 AS cycle_sec
FROM order_line o LEFT JOIN task t ON o.collli_id = t.collli_id AND o.wm_tapos = t.wm_tapos GROUP BY order_id
"""

KPI_SHIFT_CYCLE_TIME_SQL = STAGED_ROWS_SQL + """
, task AS (
  SELECT o.order_id, s.*, k.p_start AS s, k.p_finish AS e
  FROM kept k JOIN order_line o ON k.collli_id = o.collli_id AND k.wm_tapos = o.wm_tapos JOIN shift_dim s ON o.shift_id = s.shift_id
), part AS (
  SELECT order_id, shift_id, shift_date, shift_name, planned_start, min(s) AS s, max(e) AS e,
         date_diff('microsecond', min(s), max(e)) / 1e6 AS sec
  FROM task GROUP BY 1, 2, 3, 4, 5
)
SELECT shift_id, shift_date, shift_name, date_diff('microsecond', min(s), max(e)) / 1e6 AS shift_sec, count(*) AS orders,
       quantile_cont(sec, 0.5) AS median_order_sec, quantile_cont(sec, 0.9) AS p90_order_sec,
       count_if(EXISTS (SELECT 1 FROM part later WHERE later.order_id = part.order_id AND later.planned_start > part.planned_start)) AS handed_over
FROM part GROUP BY 1, 2, 3
"""

KPI_ROW_CONGESTION_SQL = f"""
WITH place AS (
  SELECT location_key, min(location_row) AS location_row FROM location_dim GROUP BY 1 HAVING count(*) = 1
), task AS MATERIALIZED (
  SELECT row_number() OVER () AS id, location_row, picker_key, duration_sec, start_time, finish_time
  FROM pick_fact JOIN place USING (location_key) WHERE picker_key IS NOT NULL AND duration_sec IS NOT NULL
), crowd AS (
  SELECT t.id, count(DISTINCT o.picker_key) AS other_pickers
  FROM task t JOIN task o ON t.location_row = o.location_row AND t.picker_key != o.picker_key
    AND o.start_time <= t.start_time AND o.finish_time > t.start_time
  GROUP BY 1
)
SELECT location_row, coalesce(other_pickers, 0) AS other_pickers, count(*) AS tasks, {_mean()} AS avg_duration_sec
FROM task LEFT JOIN crowd USING (id) GROUP BY 1, 2
"""

PLAN_SLOT_ASSIGNMENT_SQL = f"""
WITH task AS (
  SELECT location_row, location_id, duration_sec, product_id FROM pick_fact JOIN location_dim USING (location_key)
  WHERE duration_sec IS NOT NULL
), slot AS (
  SELECT row_number() OVER (ORDER BY sum(duration_sec) / count(*), location_row, location_id) AS slot_rank, location_row, location_id,
         {_mean()} AS avg_duration_sec
  FROM task GROUP BY location_row, location_id HAVING count(*) >= 50
), product AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, product_id) AS slot_rank, product_id, count(*) AS product_tasks
  FROM task WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT * FROM slot JOIN product USING (slot_rank)
"""


def kpi_slot_trend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots whose mean duration changed most from one month to the next."""
    fact, locations, dates = (read_table(spark, data_dir, n) for n in ("pick_fact", "location_dim", "date_dim"))
    return kpis.kpi_slot_trend_change(fact, locations, dates)


def kpi_package_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of package cycle times by the day on which the packages began."""
    return kpis.kpi_package_cycle_time(read_table(spark, data_dir, "pick_fact"))


def kpi_row_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time that pickers lose on the way from one warehouse row to the next."""
    places = repair.unambiguous(read_table(spark, data_dir, "location_dim"), "location_key")
    return sessions.row_transitions(kpis.with_locations(read_table(spark, data_dir, "pick_fact"), places, "location_row"))


def kpi_picker_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each picker's session time that is spent inside tasks, from the raw log."""
    return sessions.session_times(cleaning.kept_tasks(read_raw_log(spark, data_dir)))


def kpi_order_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from first start to last finish of each order, and how many of its lines are picked."""
    return kpis.kpi_order_cycle_time(cleaning.kept_tasks(read_raw_log(spark, data_dir)), read_table(spark, data_dir, "order_line"))


def kpi_shift_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long orders take within each work shift, and how many are handed over to a later one."""
    return kpis.kpi_shift_cycle_time(cleaning.kept_tasks(read_raw_log(spark, data_dir)),
                                     *_star(spark, data_dir, "order_line", "shift_dim"))


def kpi_row_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration by how many other pickers are in the same warehouse row when a task starts."""
    places = repair.unambiguous(read_table(spark, data_dir, "location_dim"), "location_key")
    return congestion.row_congestion(kpis.with_locations(read_table(spark, data_dir, "pick_fact"), places, "location_row"))


def plan_slot_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A slot for each of the most picked products: the more it is picked, the faster the slot."""
    fact, locations = _star(spark, data_dir, "pick_fact", "location_dim")
    return slotting.plan_slots(kpis.with_locations(fact, locations, "location_row", "location_id"))
