"""How many other pickers are in the same warehouse row when a task starts.

Every picker's presence in a row is cut into pieces that don't overlap, and the
pieces' starts and ends are counted along time. Both steps run within half
hours: what earlier half hours pass on is one number each, so neither a busy
picker nor a warehouse row is ever handled by one task alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickstar.functions.stats import mean_from_parts
from pickstar.operators.sessions import half_hour, micros


def presence(tasks: DataFrame) -> DataFrame:
    """Each task with ``enters``, from when on it adds to its picker's presence, and ``inside``, whether that covers its start.

    A task that earlier ones cover, or that doesn't finish after its start,
    adds nothing; its ``enters`` isn't before its ``finish``.
    """
    who = ["location_row", "picker_key"]
    slots = tasks.groupBy(*who, "slot").agg(F.max("finish").alias("end"))
    earlier = Window.partitionBy(*who).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = slots.select(*who, "slot", F.max("end").over(earlier).alias("covered"))
    by_start = Window.partitionBy(*who, "slot").orderBy("start")
    before = F.max("finish").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    until_now = F.max("finish").over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    return (tasks.join(passed_on, [*who, "slot"])  # GREATEST ignores NULL
            .withColumns({"enters": F.greatest("start", before, "covered"), "inside": F.greatest(until_now, "covered") > F.col("start")}))


def row_congestion(tasks: DataFrame) -> DataFrame:
    """Per ``location_row`` and ``other_pickers``: number of tasks and their mean duration.

    A picker is in a row from a task's start until just before its finish.
    ``other_pickers`` are those in the task's row at its start, its own picker
    left out; those who start at the same moment count. Tasks without a row,
    picker or duration are left out.
    """
    timed = (tasks.dropna(subset=["location_row", "picker_key", "duration_sec"])
             .select("location_row", "picker_key", micros("start_time").alias("start"), micros("finish_time").alias("finish"), "duration_sec")
             .withColumn("slot", half_hour("start")))
    event = "struct({} AS time, {} AS change, {} AS own, {} AS tasks, {} AS total)".format
    adds = "if(enters < finish, {}, 0)".format
    events = F.expr(f"""inline(array({event('start', '0', 'int(inside)', '1', 'bigint(duration_sec)')},
                                     {event('enters', adds(1), '0', '0', '0L')}, {event('finish', adds(-1), '0', '0', '0L')}))""")
    moments = (presence(timed).select("location_row", events).where("tasks > 0 OR change != 0")
               .groupBy("location_row", "time", "own").agg(*[F.sum(c).alias(c) for c in ("change", "tasks", "total")])
               .withColumn("slot", half_hour("time")))
    earlier = Window.partitionBy("location_row").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = (moments.groupBy("location_row", "slot").agg(F.sum("change").alias("change"))
                 .select("location_row", "slot", F.sum("change").over(earlier).alias("present")))
    until_now = Window.partitionBy("location_row", "slot").orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    others = F.sum("change").over(until_now) + F.coalesce("present", F.lit(0)) - F.col("own")
    return (moments.join(passed_on, ["location_row", "slot"]).withColumn("other_pickers", others).where("tasks > 0")
            .groupBy("location_row", "other_pickers")
            .agg(F.sum("tasks").alias("tasks"), mean_from_parts(F.sum("total"), F.sum("tasks")).alias("avg_duration_sec"))
            .orderBy("location_row", "other_pickers"))
