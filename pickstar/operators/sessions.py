"""Work sessions of pickers: time spent in tasks, and moves from one task to the next.

A session ends where a picker starts no task for 30 minutes. Tasks are dealt to
(picker, half hour): within one half hour no session can end, so breaks show
between the half hours, of which there are few, however many tasks a busy
picker has. No window ever runs over all tasks of a picker.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Least time between the starts of two tasks that belong to different sessions.
BREAK_US = 30 * 60 * 1_000_000
_EPOCH = datetime.datetime(1970, 1, 1)


def micros(ts: str) -> Column:
    """Microseconds from 1970 to a timestamp, no time zone applied."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ts))


def half_hour(start_us: str) -> Column:
    """The half hour in which a task starts, counted from 1970."""
    return F.floor(F.col(start_us) / BREAK_US)


def session_times(tasks: DataFrame) -> DataFrame:
    """Per picker: ``sessions``, ``session_sec``, ``task_sec`` and ``utilization``, from start and finish times.

    A session lasts from its first start to its latest finish. ``task_sec`` is
    the time that at least one of its tasks covers: tasks are taken by start,
    and each adds what lies after the latest finish so far. Repeated tasks
    change nothing; tasks without a picker are left out.
    """
    timed = (tasks.where(F.col("picker").isNotNull())
             .select("picker", micros("start_time").alias("start"), micros("finish_time").alias("finish"))
             .withColumn("slot", half_hour("start")).groupBy("picker", "slot", "start").agg(F.max("finish").alias("finish")))
    slots = timed.groupBy("picker", "slot").agg(F.min("start").alias("first"), F.max("start").alias("last"),
                                                F.max("finish").alias("end"))
    by_time = Window.partitionBy("picker").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(by_time) >= BREAK_US, F.lit(True))
    numbered = slots.withColumn("opens", opens).withColumn("session", F.count_if("opens").over(by_time))
    earlier = Window.partitionBy("picker", "session").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    numbered = numbered.select("picker", "slot", "session", F.max("end").over(earlier).alias("covered"))
    before = Window.partitionBy("picker", "slot").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.max("finish").over(before), "covered")  # ignores NULL
    sessions = (timed.join(numbered, ["picker", "slot"])
                .withColumn("added", F.greatest(F.lit(0), F.col("finish") - covered))
                .groupBy("picker", "session").agg((F.max("finish") - F.min("start")).alias("length"), F.sum("added").alias("busy")))
    return sessions.groupBy("picker").agg(
        F.count(F.lit(1)).alias("sessions"), (F.sum("length") / 1e6).alias("session_sec"), (F.sum("busy") / 1e6).alias("task_sec"),
        (F.sum("busy") / F.sum("length")).alias("utilization"))


def row_transitions(tasks: DataFrame) -> DataFrame:
    """Per pair of warehouse rows: ``moves`` between them and the median and total time lost on the way.

    ``tasks`` has ``picker_key``, ``picking_id``, ``location_row`` and the task
    times. A move is a task and the picker's next one by start time, equal
    times by id, if that starts in the same session and not before the first
    finishes. The next task lies in the same half hour or is the first one of
    the half hour after it, which is therefore lent to the one before.
    """
    timed = (tasks.where(F.col("picker_key").isNotNull())
             .select("picker_key", F.struct(micros("start_time").alias("start"), "picking_id", "location_row").alias("task"),
                     micros("finish_time").alias("finish"))
             .withColumn("slot", half_hour("task.start")))
    lent = (timed.groupBy("picker_key", "slot").agg(F.min("task").alias("task"))
            .select("picker_key", "task", F.lit(None).cast("bigint").alias("finish"), (F.col("slot") - 1).alias("slot")))
    in_order = Window.partitionBy("picker_key", "slot").orderBy("task.start", "task.picking_id")
    gap = F.col("next.start") - F.col("finish")
    moves = (timed.unionByName(lent).withColumn("next", F.lead("task").over(in_order))
             .where(F.col("finish").isNotNull() & (F.col("next.start") - F.col("task.start") < BREAK_US) & (gap >= 0)))
    return moves.groupBy(F.col("task.location_row").alias("from_row"), F.col("next.location_row").alias("to_row")).agg(
        F.count(F.lit(1)).alias("moves"), (F.percentile(gap, 0.5) / 1e6).alias("median_gap_sec"), (F.sum(gap) / 1e6).alias("total_gap_sec"))
