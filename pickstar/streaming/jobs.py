"""Streaming jobs over a folder of raw picking-log files.

Each job runs with ``availableNow`` by default: it processes every file
present, in micro-batches of about ``BATCH_BYTES`` or of ``max_files`` files, then stops; run it again
(or with a processing-time trigger) to pick up files that land later. The
checkpoint folder records which files each batch holds, so after a stop the
same batch is replayed with the same rows, and the batch sinks skip batches
they already committed.

* staging: kept rows are appended per batch; the staging table is the stored
  rows with volumes filled from medians over all rows read so far.
* daily and hourly load: running sums and counts are streaming state, keyed by
  day or by (row, hour); each batch writes only the keys it changed.
* picker sessions: Spark's session windows merge tasks whose starts are less
  than the gap apart; late tasks merge sessions in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.functions.stats import mean_from_parts
from pickstar.operators import cleaning
from pickstar.schemas import RAW_COLUMNS, RAW_SCHEMA
from pickstar.sources.batches import read_batches, write_batch_once


#: Size of the log files that one micro-batch takes on.
BATCH_BYTES = 32 << 30


def read_log_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """The raw log files of ``folder`` as a stream of 18 text columns."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.parquet(folder)
    return df.select(*[F.col(c).cast("string") for c in RAW_COLUMNS])


def _run(stream_writer, checkpoint: str, trigger_once: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def _kept(batch: DataFrame) -> DataFrame:
    """A batch's rows that pass the filters, volumes <= 0 cleared, before imputation."""
    kept = cleaning.kept_tasks(batch)
    return kept.select("location", "volume", "picker", "calday", "collli_id", "start_time", "finish_time",
                       "wm_vltyp", "product_id", "wm_vsola", "duration_us")


KEPT_SCHEMA = ("location string, volume decimal(28,10), picker string, calday timestamp_ntz, collli_id string, "
               "start_time timestamp_ntz, finish_time timestamp_ntz, wm_vltyp string, product_id string, "
               "wm_vsola decimal(28,10), duration_us bigint")


def stage_stream(spark: SparkSession, folder: str, store: str, checkpoint: str, pattern: str | None = None,
                 max_files: int | None = None, strict: bool = True) -> DataFrame:
    """Stage the log as it lands; return the staging rows over everything read so far."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(_kept(batch), store, batch_id)

    stream = read_log_stream(spark, folder, pattern, max_files)
    _run(stream.writeStream.foreachBatch(sink), checkpoint)
    from pyspark.sql.types import _parse_datatype_string
    kept = read_batches(spark, store, _parse_datatype_string(KEPT_SCHEMA)).drop("batch")
    return finish_staging(kept, strict=strict)


def finish_staging(kept: DataFrame, strict: bool = True) -> DataFrame:
    """Fill volumes from medians over all kept rows and derive the staging columns."""
    return (kept.transform(cleaning.impute_group_median)
            .withColumn("duration_sec", cleaning.rounded_seconds())
            .withColumn("wm_vltyp", cleaning.parse_int("wm_vltyp"))
            .transform(cleaning.derive_date)
            .transform(cleaning.derive_weekday_name)
            .transform(cleaning.derive_weekend_flag)
            .transform(lambda d: cleaning.split_location(d, strict=strict))
            .transform(cleaning.conform_staging))


def _keyed_stats_stream(spark: SparkSession, folder: str, store: str, checkpoint: str, keys: list,
                        pattern: str | None, max_files: int | None) -> DataFrame:
    """Running count and duration sum per key; each batch stores only the keys it changed."""
    rows = _kept(read_log_stream(spark, folder, pattern, max_files)).withColumn(
        "duration_sec", cleaning.rounded_seconds())
    rows = rows.select(*[expr.alias(name) for name, expr in keys], "duration_sec")
    names = [name for name, _ in keys]
    state = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("tasks"),
                                     F.sum("duration_sec").alias("total_sec"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, store, batch_id)

    _run(state.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    schema = rows.select(*names).schema
    from pyspark.sql.types import LongType, StructField, StructType
    full = StructType(schema.fields + [StructField("tasks", LongType()), StructField("total_sec", LongType())])
    updates = read_batches(spark, store, full)
    # The newest update of each key holds its running totals.
    newest = F.max_by(F.struct("tasks", "total_sec"), "batch")
    return updates.groupBy(*names).agg(newest.alias("_v")).select(*names, "_v.tasks", "_v.total_sec")


def daily_stats_stream(spark: SparkSession, folder: str, store: str, checkpoint: str,
                       pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running tasks and rounded mean duration per start date."""
    latest = _keyed_stats_stream(spark, folder, store, checkpoint, [("date", F.to_date("start_time"))],
                                 pattern, max_files)
    return latest.select("date", "tasks", mean_from_parts("total_sec", "tasks").alias("avg_duration_sec"))


def hourly_row_load_stream(spark: SparkSession, folder: str, store: str, checkpoint: str,
                           pattern: str | None = None, max_files: int | None = None, strict: bool = True) -> DataFrame:
    """Tasks and rounded mean duration per warehouse row and start hour."""
    keys = [("location_row", cleaning.location_part("location", 4, 2, strict)),
            ("window_start", F.date_trunc("hour", F.col("start_time")).cast("timestamp_ntz"))]
    latest = _keyed_stats_stream(spark, folder, store, checkpoint, keys, pattern, max_files)
    return latest.select("location_row", "window_start", "tasks",
                         mean_from_parts("total_sec", "tasks").alias("avg_duration_sec"))


def picker_sessions_stream(spark: SparkSession, folder: str, store: str, checkpoint: str,
                           pattern: str | None = None, max_files: int | None = None, gap_minutes: int = 30) -> DataFrame:
    """Work sessions per picker: a task starting ``gap_minutes`` or more after the previous start opens a new one.

    Spark merges session windows that touch, so the window gap is one
    microsecond (the timestamp resolution) short of the pause: starts exactly
    the pause apart then fall in different sessions.
    """
    gap = f"{gap_minutes * 60 * 1_000_000 - 1} microseconds"
    rows = _kept(read_log_stream(spark, folder, pattern, max_files)).where(F.col("picker").isNotNull())
    rows = rows.withColumn("duration_sec", cleaning.rounded_seconds())
    sessions = (rows.groupBy("picker", F.session_window("start_time", gap).alias("s"))
                .agg(F.min("start_time").alias("session_start"), F.max("finish_time").alias("session_end"),
                     F.count(F.lit(1)).alias("tasks"), F.sum("duration_sec").cast("bigint").alias("busy_sec"))
                .drop("s"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, store, batch_id)

    _run(sessions.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
    schema = StructType([StructField("picker", StringType()), StructField("session_start", TimestampNTZType()),
                         StructField("session_end", TimestampNTZType()), StructField("tasks", LongType()),
                         StructField("busy_sec", LongType())])
    stored = read_batches(spark, store, schema)
    # Complete mode: the newest batch holds every session.
    newest = stored.agg(F.max("batch")).first()[0]
    return stored.where(F.col("batch") == F.lit(newest)).drop("batch")
