"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pickstar.schemas import RAW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_log(spark: SparkSession, data_dir: str, name: str = "pick_log") -> DataFrame:
    """The raw picking log with its 18 columns as text, in the standard order."""
    df = read_table(spark, data_dir, name)
    missing = [c for c in RAW_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"raw log lacks columns: {missing}")
    return df.select(*[df[c].cast("string").alias(c) for c in RAW_COLUMNS])


def read_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The published fact and its three dimensions."""
    return {name: read_table(spark, data_dir, name)
            for name in ("pick_fact", "picker_dim", "location_dim", "date_dim")}
