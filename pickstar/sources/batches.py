"""Exactly-once batch folders for streaming and incremental sinks.

A streaming query re-runs a batch with the same id and the same rows after a
restart. Each batch is written under ``<store>/batch=<id>/attempt=<uuid>``;
Spark's file committer makes an attempt's files visible only when its job
commits, and the success marker records the commit. A batch that already has
a committed attempt is skipped, so a rerun never writes its rows twice, and
nothing that an earlier run wrote is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def committed_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    """The committed attempt folder of one batch, if any."""
    fs, base, jvm = _fs(spark, batch_dir)
    if not fs.exists(base):
        return None
    for status in fs.listStatus(base):
        attempt = status.getPath().toString()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt + "/_SUCCESS")):
            return attempt
    return None


def write_batch_once(df: DataFrame, store: str, batch_id) -> str:
    """Write ``df`` as batch ``batch_id`` of ``store`` unless it is already committed."""
    spark = df.sparkSession
    batch_dir = f"{store}/batch={batch_id}"
    done = committed_attempt(spark, batch_dir)
    if done:
        return done
    attempt = f"{batch_dir}/attempt={uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").parquet(attempt)
    return attempt


def read_batches(spark: SparkSession, store: str, schema) -> DataFrame:
    """All committed rows of a batch store, with ``batch`` as a column.

    Each batch counts with the one attempt that has a success marker. Files
    of an attempt that was stopped on the way are never read.
    """
    fs, base, _ = _fs(spark, store)
    batches = [s.getPath().toString() for s in fs.listStatus(base)] if fs.exists(base) else []
    paths = [p for p in (committed_attempt(spark, b) for b in batches) if p]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("bigint"))
    df = spark.read.option("basePath", store).parquet(*paths)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], F.col("batch").cast("bigint"))
