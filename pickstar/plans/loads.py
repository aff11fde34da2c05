"""Loading one log after another into a warehouse that starts empty and is never rebuilt."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.operators import cleaning, star
from pickstar.plans.warehouse import check_star, log_fingerprint
from pickstar.schemas import DIM_DATE_TABLE, DIM_LOCATION_TABLE, DIM_PICKER_TABLE, FACT_MEASURES, FACT_TABLE
from pickstar.session import materialize
from pickstar.sources.catalog import commit_run, create_layers, namespace_location, read_run

#: Columns of each growing table; those of a dimension begin with its key and natural value.
TABLES = {
    DIM_DATE_TABLE: "date_key int, full_date date, year int, month int, week_number int, weekday_name string, is_weekend boolean",
    DIM_PICKER_TABLE: "picker_key int, picker string",
    DIM_LOCATION_TABLE: "location_key int, location string, location_row int, location_id int",
    FACT_TABLE: "picking_id bigint, picker_key int, location_key int, date_key int, duration_sec int, volume decimal(28,10), "
                "wm_vsola decimal(28,10), start_time timestamp_ntz, finish_time timestamp_ntz, product_id string, collli_id string, log int",
}


def warehouse_root(spark: SparkSession, name: str) -> str:
    """The folder of the growing warehouse ``name``."""
    create_layers(spark)
    return f"{namespace_location(spark, 'dw')}/grown-{name}"


def _read(spark: SparkSession, state: dict) -> dict[str, DataFrame]:
    return {table: spark.read.schema(schema).parquet(*state[table]) if state.get(table) else spark.createDataFrame([], schema)
            for table, schema in TABLES.items()}


def grown_tables(spark: SparkSession, name: str) -> dict[str, DataFrame]:
    """The dimensions and the fact as the last complete load left them, all from the same load."""
    return _read(spark, read_run(spark, warehouse_root(spark, name)))


def load_report(spark: SparkSession, name: str) -> DataFrame:
    """Raw, kept and removed rows of each loaded log."""
    loads = read_run(spark, warehouse_root(spark, name)).get("loads", [])
    rows = [(k + 1, x["raw_rows"], x["kept_rows"], x["raw_rows"] - x["kept_rows"]) for k, x in enumerate(loads)]
    return spark.createDataFrame(rows, "log int, raw_rows bigint, kept_rows bigint, removed_rows bigint")


def load_log(spark: SparkSession, name: str, raw: DataFrame) -> None:
    """Stage a log by itself and add its dates, pickers, locations and tasks to the warehouse ``name``, once.

    Only additions are written; existing rows, keys and ids never change. The
    merged dimensions and the new tasks are audited, then one marker file
    publishes all of them. After a stop anywhere before it, nothing of the log
    is visible and loading it again starts afresh. A log that was loaded before
    is recognised by its rows, whatever its path or order, and adds nothing.
    """
    root = warehouse_root(spark, name)
    state, log = read_run(spark, root), log_fingerprint(raw)
    loads = state.get("loads", [])
    if log in [x["name"] for x in loads]:
        return
    staged = materialize(cleaning.clean_picking(raw), "staged_rows")
    tables = _read(spark, state)
    incoming = {DIM_DATE_TABLE: star.calendar(staged), DIM_PICKER_TABLE: staged, DIM_LOCATION_TABLE: staged}
    state = dict(state)

    def add(table: str, rows: DataFrame) -> DataFrame:
        path = f"{root}/{table}/{uuid.uuid4().hex}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in tables[table].schema.fields]).write.mode("errorifexists").parquet(path)
        state[table] = [*state.get(table, []), path]
        return spark.read.schema(TABLES[table]).parquet(path)

    merged = {}
    for table, rows in incoming.items():
        key, natural, *extra = tables[table].columns
        merged[table] = tables[table].unionByName(add(table, star.new_members(tables[table], rows, natural, key, tuple(extra))))
    tasks = star.build_fact(staged, merged[DIM_DATE_TABLE], merged[DIM_PICKER_TABLE], merged[DIM_LOCATION_TABLE], with_id=False)
    top = tables[FACT_TABLE].agg(F.max("picking_id")).first()[0] or 0
    added = add(FACT_TABLE, star.add_fact_id(tasks, start=top + 1).withColumn("log", F.lit(len(loads) + 1)))
    check_star(merged | {FACT_TABLE: added})
    state["loads"] = [*loads, {"name": log, "raw_rows": raw.count(), "kept_rows": staged.count()}]
    commit_run(spark, root, state)


def loaded_tasks(spark: SparkSession, name: str) -> DataFrame:
    """All loaded tasks with their log's number, picker, location and date."""
    tables = grown_tables(spark, name)
    return (tables[FACT_TABLE].join(tables[DIM_PICKER_TABLE], "picker_key").join(tables[DIM_LOCATION_TABLE], "location_key")
            .join(tables[DIM_DATE_TABLE], "date_key")
            .select("log", "picking_id", "picker", "location", "full_date", *FACT_MEASURES))
