"""Catalog sinks: namespaces, full-refresh tables, descriptions and views."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def create_layers(spark: SparkSession, names=("staging", "dw")) -> None:
    """Create the staging and warehouse namespaces if they are absent."""
    for name in names:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}")


def namespace_location(spark: SparkSession, namespace: str) -> str:
    """The storage folder of a namespace, from the catalog."""
    for row in spark.sql(f"DESCRIBE NAMESPACE {namespace}").collect():
        if (row[0] or "").strip().lower() == "location":
            return row[1].rstrip("/")
    raise ValueError(f"namespace {namespace} has no location")


def _version_path(spark: SparkSession, table: str) -> str:
    namespace, name = table.split(".", 1)
    return f"{namespace_location(spark, namespace)}/{name}/v-{uuid.uuid4().hex[:16]}"


def _point_table(spark: SparkSession, table: str, path: str) -> None:
    """Make ``table`` read the Parquet files at ``path`` (a catalog-only change)."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


def read_run(spark: SparkSession, root: str) -> dict:
    """What the newest complete run under ``root`` has published, or an empty dictionary."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{root}/_runs")
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True) if fs.exists(folder) else []
    newest = next((n for n in names if n.endswith(".json")), None)
    return json.loads(spark.read.text(f"{root}/_runs/{newest}", wholetext=True).first()[0]) if newest else {}


def commit_run(spark: SparkSession, root: str, state: dict) -> None:
    """Publish ``state`` in one step: the rename of a complete marker file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    name = f"{root}/_runs/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    part, final = hadoop.Path(name + ".part"), hadoop.Path(name + ".json")
    fs = part.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(part, False)
    out.write(bytearray(json.dumps(state).encode()))
    out.close()
    if not fs.rename(part, final):
        raise OSError(f"could not publish {final}")


def published_tables(spark: SparkSession, tables: list[str]) -> dict[str, DataFrame]:
    """The named tables as the newest run published them, all from that run or earlier ones it kept."""
    state = read_run(spark, namespace_location(spark, "dw"))
    return {t: spark.read.parquet(state[t]) for t in tables}


def follow_newest_run(spark: SparkSession) -> None:
    """Point the catalog's tables at the newest run, also after a stop in the middle of that."""
    for table, path in read_run(spark, namespace_location(spark, "dw")).items():
        _point_table(spark, table, path)


def write_version(df: DataFrame, table: str) -> str:
    """Write the rows as a new version of ``table``, which no reader sees yet; returns its folder."""
    path = _version_path(df.sparkSession, table)
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_versions(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Switch the tables to versions that were written before, all together."""
    root = namespace_location(spark, "dw")
    commit_run(spark, root, read_run(spark, root) | paths)
    for table, path in paths.items():
        _point_table(spark, table, path)
    return {table: spark.table(table) for table in paths}


def publish_tables(spark: SparkSession, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write several tables, then switch them all to the new data together.

    Each run writes every table to a fresh version folder first. Then one
    marker file switches to all of them at once: ``published_tables`` reads
    through it and never mixes runs. The catalog's tables follow it one by
    one; if a run stops in between, ``follow_newest_run`` completes the step.
    Earlier version folders are left in place for a retention job.
    """
    return publish_versions(spark, {table: write_version(df, table) for table, df in frames.items()})


def rebuild_table(df: DataFrame, table: str) -> DataFrame:
    """Full refresh of one table: write a new version, then switch to it; returns the table."""
    return publish_tables(df.sparkSession, {table: df})[table]


def describe_object(spark: SparkSession, name: str, kind: str, text: str) -> None:
    """Attach a description to a schema or table in the catalog."""
    quoted = text.replace("'", "\\'")
    if kind == "schema":
        spark.sql(f"COMMENT ON NAMESPACE {name} IS '{quoted}'")
    else:
        spark.sql(f"COMMENT ON TABLE {name} IS '{quoted}'")


def read_description(spark: SparkSession, name: str, kind: str) -> str | None:
    """The description stored for a schema or table, or None."""
    if kind == "schema":
        rows = spark.sql(f"DESCRIBE NAMESPACE EXTENDED {name}").collect()
        for r in rows:
            key = (r[0] or "").strip().lower()
            if key == "comment" and r[1]:
                return r[1]
            if key == "properties" and r[1] and "comment" in r[1]:
                return r[1]
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if (r[0] or "").strip().lower() == "comment" and r[1]:
            return r[1]
    return None


def publish_view(spark: SparkSession, name: str, df_sql: str) -> DataFrame:
    """Create or replace a catalog view over saved tables and read through it."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {df_sql}")
    return spark.table(name)
