"""Sinks and incremental jobs: round trips, reruns, restarts and layout."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from pickstar.plans import staging, streams, warehouse
from pickstar.streaming import jobs
from tests.helpers import rows_of


def test_export_roundtrip_keeps_everything(spark, data_root):
    data_dir = f"{data_root}/odd"
    back = staging.clean_export_roundtrip(spark, data_dir)
    assert back.dtypes == staging.staged_rows(spark, data_dir).dtypes
    assert rows_of(back) == rows_of(staging.staged_rows(spark, data_dir))


def test_refresh_is_rerunnable(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, data_dir).collect()}
    fact1 = rows_of(spark.table("dw.fact_picking"))
    second = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, data_dir).collect()}
    assert first == second
    assert rows_of(spark.table("dw.fact_picking")) == fact1
    view = spark.table("dw.v_row_hotspots").collect()
    assert all(r.tasks >= 50 for r in view)
    docs = {r.object_name: r.description for r in warehouse.document_warehouse(spark).collect()}
    assert len(docs) == 7 and all(docs.values())


def test_merge_dimensions_keep_keys(spark, sf_dir):
    existing = spark.read.parquet(f"{sf_dir}/picker_dim.parquet")
    merged = warehouse.merge_picker_dim(spark, sf_dir)
    old = {r.picker_key: r.picker for r in existing.collect()}
    new = {r.picker_key: r.picker for r in merged.collect()}
    assert all(new[k] == v for k, v in old.items())
    added = sorted((k, v) for k, v in new.items() if k not in old)
    assert rows_of(warehouse.merge_picker_dim(spark, sf_dir)) == rows_of(merged)
    top = max(old)
    assert [k for k, _ in added] == list(range(top + 1, top + 1 + len(added)))
    assert [v for _, v in added] == sorted(v for _, v in added)
    staged = {r.picker for r in staging.staged_rows(spark, sf_dir).select("picker").distinct().collect() if r.picker}
    assert {v for _, v in added} == staged - set(old.values())
    locs = warehouse.merge_location_dim(spark, sf_dir)
    assert locs.count() >= spark.read.parquet(f"{sf_dir}/location_dim.parquet").count()


def test_append_once(spark, sf_dir):
    fact = spark.read.parquet(f"{sf_dir}/pick_fact.parquet")
    first = warehouse.append_log_to_fact(spark, sf_dir)
    again = warehouse.append_log_to_fact(spark, sf_dir)
    staged = staging.staged_rows(spark, sf_dir).where(F.col("picker").isNotNull()).count()
    assert first.count() == fact.count() + staged == again.count()
    ids = [r.picking_id for r in first.select("picking_id").collect()]
    assert len(ids) == len(set(ids))
    top = fact.agg(F.max("picking_id")).first()[0]
    assert first.join(fact.select("picking_id"), "picking_id", "left_anti").agg(F.min("picking_id")).first()[0] > top


def test_layout_files_cover_date_ranges(spark, sf_dir):
    out = warehouse.layout_fact_table(spark, sf_dir)
    assert rows_of(out) == rows_of(spark.read.parquet(f"{sf_dir}/pick_fact.parquet"))
    ranges = (out.withColumn("f", F.input_file_name()).groupBy("f")
              .agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")).where("lo IS NOT NULL")
              .orderBy("lo").collect())
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo


def test_stream_restart_gives_batch_result(spark, data_root):
    # Split the small log into files so the stream sees several batches, stop after two, then resume.
    src = tempfile.mkdtemp(prefix="stream-src-")
    log = spark.read.parquet(f"{data_root}/sf0.001/pick_log.parquet")
    for i, part in enumerate(log.randomSplit([1.0] * 4, seed=1)):
        part.write.parquet(os.path.join(src, f"part{i}"))
        for f in os.listdir(os.path.join(src, f"part{i}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(src, f"part{i}", f), os.path.join(src, f"log{i}-{f}"))
    root = tempfile.mkdtemp(prefix="stream-run-")
    store, ckpt = f"{root}/store", f"{root}/ckpt"
    flat = tempfile.mkdtemp(prefix="stream-flat-")
    files = sorted(f for f in os.listdir(src) if f.startswith("log"))
    for f in files[:2]:
        shutil.copy(os.path.join(src, f), os.path.join(flat, f))
    jobs.daily_stats_stream(spark, flat, f"{store}/d", f"{ckpt}/d", max_files=1)
    jobs.stage_stream(spark, flat, f"{store}/s", f"{ckpt}/s")
    for f in files[2:]:
        shutil.copy(os.path.join(src, f), os.path.join(flat, f))
    daily = jobs.daily_stats_stream(spark, flat, f"{store}/d", f"{ckpt}/d")
    staged = jobs.stage_stream(spark, flat, f"{store}/s", f"{ckpt}/s")
    batch_staged = staging.staged_rows(spark, f"{data_root}/sf0.001")
    assert rows_of(staged) == rows_of(batch_staged)
    want = batch_staged.groupBy("date").agg(F.count(F.lit(1)).alias("tasks")).collect()
    assert {r.date: r.tasks for r in daily.collect()} == {r.date: r.tasks for r in want}
