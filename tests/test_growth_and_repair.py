"""Loads that stop on the way, and repairs that are repeated."""

import pytest

from pickstar.operators.repair import DIMENSIONS, repair_star
from pickstar.plans import loads, warehouse
from pickstar.plans.staging import raw_log
from tests.helpers import rows_of


def test_a_stopped_load_counts_each_task_once(spark, data_root, monkeypatch):
    raw = raw_log(spark, f"{data_root}/sf0.001")
    first, second = raw.where("calyear = '2023'"), raw.where("calyear = '2024'")
    loads.load_log(spark, "stopped", first)
    before = rows_of(loads.loaded_tasks(spark, "stopped"))

    class Stop(Exception):
        pass

    def stop(*args):
        raise Stop

    for step in ("check_star", "commit_run", "_read"):
        with monkeypatch.context() as broken:
            broken.setattr(loads, step, stop)
            with pytest.raises(Stop):
                loads.load_log(spark, "stopped", second)
        assert rows_of(loads.loaded_tasks(spark, "stopped")) == before
    loads.load_log(spark, "stopped", second)
    after = rows_of(loads.loaded_tasks(spark, "stopped"))
    loads.load_log(spark, "stopped", second.repartition(5))
    loads.load_log(spark, "stopped", first)
    assert rows_of(loads.loaded_tasks(spark, "stopped")) == after and not before - after
    report = loads.load_report(spark, "stopped").orderBy("log").collect()
    assert [r.raw_rows for r in report] == [first.count(), second.count()]
    assert sum(after.values()) == sum(r.kept_rows for r in report) - warehouse.materialize(
        warehouse.cleaning.kept_tasks(first.unionAll(second)).where("picker IS NULL").select("location")).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repairing_twice_changes_nothing(spark, data_root, folder):
    tables = {n: spark.read.parquet(f"{data_root}/{folder}/{n}.parquet") for n in ("pick_fact", *DIMENSIONS)}
    once = repair_star(tables["pick_fact"], {n: tables[n] for n in DIMENSIONS})
    once = {n: warehouse.materialize(df) for n, df in once.items()}
    twice = repair_star(once["fact"], {n: once[n] for n in DIMENSIONS})
    for name in ("fact", *DIMENSIONS):
        assert rows_of(twice[name]) == rows_of(once[name])
    assert twice["rejected"].isEmpty() and twice["replaced_keys"].isEmpty()
    assert not once["rejected"].isEmpty() and not once["replaced_keys"].isEmpty()


def test_repair_by_hand(spark):
    dims = {"picker_dim": spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "picker_key long, picker string"),
            "location_dim": spark.createDataFrame([(1, "x"), (2, "y"), (2, "z"), (5, "x")], "location_key long, location string"),
            "date_dim": spark.createDataFrame([(1, "d")], "date_key long, full_date string")}
    rows = [(10, 1, 1, 1, 5), (9, 3, 5, 1, 5), (11, 2, 1, 1, 5), (12, 2, 2, 1, 5), (13, None, 1, 1, 5), (14, 2, 1, 7, 5), (15, 2, 1, 1, None)]
    found = repair_star(spark.createDataFrame(rows, "picking_id long, picker_key long, location_key long, date_key long, duration_sec int"), dims)
    assert sorted(map(tuple, found["fact"].collect())) == [(9, 1, 1, 1, 5), (11, 2, 1, 1, 5)]
    assert sorted((r.picking_id, r.reason) for r in found["rejected"].collect()) == [
        (12, "unknown_location_key"), (13, "no_picker_key"), (14, "unknown_date_key"), (15, "no_duration_sec")]
    assert sorted(map(tuple, found["replaced_keys"].collect())) == [("location_dim", 5, 1), ("picker_dim", 3, 1)]
