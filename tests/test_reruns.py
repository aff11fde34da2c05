"""Loads that repeat, follow one another or stop half-way, and texts with line breaks."""

import pytest
from pyspark.sql import functions as F

from pickstar.operators.star import build_dim_picker
from pickstar.plans import staging, streams, warehouse
from pickstar.schemas import RAW_COLUMNS, STAGING_TABLE
from pickstar.sources import batches, catalog
from tests.helpers import rows_of


@pytest.fixture
def folder(spark, data_root, tmp_path):
    """A folder of its own whose log is a table of several part files."""
    for name in ("pick_fact", "picker_dim", "location_dim", "date_dim"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    log = spark.read.parquet(f"{data_root}/sf0.001/pick_log.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/pick_log.parquet")
    return str(tmp_path)


def test_streams_read_a_log_in_parts(spark, data_root, folder):
    root = f"{folder}/run"
    first = streams.stream_daily_stats(spark, folder, root)
    want = rows_of(streams.stream_daily_stats(spark, f"{data_root}/sf0.001"))
    assert want and rows_of(first) == want
    assert rows_of(streams.stream_daily_stats(spark, folder, root)) == want


def test_uncommitted_attempts_are_not_read(spark, tmp_path):
    store, rows = str(tmp_path / "store"), spark.range(5)
    batches.write_batch_once(rows, store, 0)
    # A made-up stop between the files and the success marker.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/batch=0/attempt=cut")
    assert batches.read_batches(spark, store, rows.schema).count() == 5


def test_logs_in_turn(spark, folder):
    raw = staging.raw_log(spark, folder)
    # Made-up second log: the same tasks by pickers that are new, one of them sorted before known ones.
    other = raw.withColumn("picker", F.concat(F.lit("AA"), "picker")).limit(200)
    before = warehouse.append_log(spark, folder, raw)
    old = {r.picking_id: r for r in before["pick_fact"].collect()}
    keys = {r.picker_key: r.picker for r in before["picker_dim"].collect()}
    after = warehouse.append_log(spark, folder, other)
    new = {r.picking_id: r for r in after["pick_fact"].collect()}
    assert len(new) == after["pick_fact"].count() > len(old)
    assert all(new[k] == r for k, r in old.items())
    later = {r.picker_key: r.picker for r in after["picker_dim"].collect()}
    assert len(later) > len(keys) and all(later[k] == p for k, p in keys.items())
    for log in (raw, other):
        assert warehouse.append_log(spark, folder, log)["pick_fact"].count() == len(new)


def test_stopped_publish_reads_one_run(spark, monkeypatch):
    catalog.create_layers(spark)
    names = ["dw.a", "dw.b"]
    catalog.publish_tables(spark, {n: spark.range(1) for n in names})
    point = catalog._point_table

    def stop(spark, table, path):
        if table == "dw.b":
            raise KeyboardInterrupt
        point(spark, table, path)

    monkeypatch.setattr(catalog, "_point_table", stop)
    with pytest.raises(KeyboardInterrupt):
        catalog.publish_tables(spark, {n: spark.range(2) for n in names})
    assert [t.count() for t in catalog.published_tables(spark, names).values()] == [2, 2]
    monkeypatch.undo()
    catalog.follow_newest_run(spark)
    assert [spark.table(n).count() for n in names] == [2, 2]


def test_broken_star_publishes_nothing(spark, data_root, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    warehouse.refresh_warehouse(spark, data_dir)
    before = spark.table(STAGING_TABLE).inputFiles()
    monkeypatch.setattr(warehouse.star, "build_dim_picker", lambda s: build_dim_picker(s).unionAll(build_dim_picker(s)))
    with pytest.raises(warehouse.IntegrityError):
        warehouse.refresh_warehouse(spark, data_dir)
    assert spark.table(STAGING_TABLE).inputFiles() == before


def test_line_breaks(spark, tmp_path):
    good = {"location": "WH-01-002-1", "picker": "P;1\n\"x\" ", "start_time": "2024-01-01 10:00:00",
            "finish_time": "2024-01-01 10:01:00", "volume": "0,5", "product_id": "007"}
    rows = [good, good | {"volume": "1.5\n"}, good | {"start_time": "2024-01-01\n"}]
    log = spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    log.write.parquet(f"{tmp_path}/pick_log.parquet")
    staged = staging.stage_picking_log(spark, str(tmp_path)).collect()
    # The third row has no valid start; the second one's volume is filled with the product's median.
    assert [(r.picker, str(r.volume)) for r in staged] == [(good["picker"], "0.5000000000")] * 2
    assert spark.table("staging.load_report").first().asDict() == {"raw_rows": 3, "kept_rows": 2, "removed_rows": 1}
    quote = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    text = "\n".join([";".join(reversed(RAW_COLUMNS))] + [";".join(quote(r.get(c)) for c in reversed(RAW_COLUMNS)) for r in rows])
    (tmp_path / "log.csv").write_text(text + "\n")
    assert rows_of(staging.stage_delimited_log(spark, str(tmp_path / "log.csv"))) == {
        k: n for k, n in rows_of(staging.stage_picking_log(spark, str(tmp_path))).items()}
