"""Jobs over the raw log keep each task's memory and repeated work small; all rows below are made up for the test."""

from collections import Counter
from pathlib import Path

import pytest

from pickstar.operators import cleaning
from pickstar.plans import staging
from pickstar.schemas import RAW_COLUMNS
from pickstar.session import scratch_path, work_root

ROW = {"area": "A1", "warehouse": "W1", "calday": "2024-03-01", "picker": "P1", "location": "WH-01-002-1", "product_id": "A",
       "collli_id": "C1", "wm_vltyp": "100", "volume": "0,010", "wm_vsola": "3", "start_time": "2024-03-01 08:00:00",
       "finish_time": "2024-03-01 08:00:30"}


def log_of(spark, *changes):
    return spark.createDataFrame([tuple((ROW | c).get(k) for k in RAW_COLUMNS) for c in changes],
                                 ", ".join(f"{c} string" for c in RAW_COLUMNS))


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_medians_are_joined_without_sorting_the_log(spark, no_broadcast):
    raw = log_of(spark, {}, {"volume": "0,030"}, {"volume": None}, {"volume": "0"}, {"product_id": None}, {"product_id": "B", "volume": "x"})
    staged = cleaning.clean_picking(raw)
    volumes = Counter((r.product_id, None if r.volume is None else float(r.volume)) for r in staged.collect())
    assert volumes == Counter({("A", 0.01): 1, ("A", 0.03): 1, ("A", 0.02): 2, (None, None): 1, ("B", None): 1})
    assert "SortMergeJoin" not in staged._jdf.queryExecution().executedPlan().toString()


def test_staged_rows_are_stored_once(spark):
    def copies():
        return len(list(Path(work_root(spark).removeprefix("file:")).glob("staged_rows-*")))

    before = copies()
    loaded, report = staging.run_staging(spark, log_of(spark, {}, {}, {"start_time": "bad"}), scratch_path(spark, "export"), "staging.stored_once")
    assert (loaded.count(), report) == (2, {"raw_rows": 3, "kept_rows": 2, "removed_rows": 1})
    assert copies() == before


def test_times_are_parsed_once(spark):
    tasks = cleaning.kept_tasks(log_of(spark, {}, {"finish_time": None})).select("start_time", "finish_time")
    assert tasks.count() == 1
    assert tasks._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") <= 3  # both times and the volume
