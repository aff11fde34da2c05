"""Streaming jobs over a folder's raw log, each with its own store and checkpoint.

Given the same ``root`` again, a job resumes where it stopped and reads only
log files that it has not read yet. Without one, it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickstar.session import scratch_path
from pickstar.sources.tables import table_path
from pickstar.streaming import jobs


def log_files(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Where the stream finds the log: a table of part files, or one file in ``data_dir``."""
    log = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "pick_log"))
    status = log.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(log)
    return {"folder": log.toString()} if status.isDirectory() else {"folder": data_dir, "pattern": log.getName()}


def _places(spark: SparkSession, data_dir: str, name: str, root: str | None) -> dict[str, str]:
    root = root or scratch_path(spark, name)
    return {"store": f"{root}/store", "checkpoint": f"{root}/checkpoint"} | log_files(spark, data_dir)


def stream_stage_picking_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage the folder's log read as a stream; return the final staging rows."""
    return jobs.stage_stream(spark, **_places(spark, data_dir, "stream_stage", root))


def stream_daily_stats(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running daily task count and mean duration from the log read as a stream."""
    return jobs.daily_stats_stream(spark, **_places(spark, data_dir, "stream_daily", root))


def stream_picker_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Work sessions per picker from the log read as a stream."""
    return jobs.picker_sessions_stream(spark, **_places(spark, data_dir, "stream_sessions", root))


def stream_hourly_row_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Tasks and mean duration per warehouse row and hour from the log read as a stream."""
    return jobs.hourly_row_load_stream(spark, **_places(spark, data_dir, "stream_hourly", root))
