"""The fact after a sync with staging, and pickers who meet in a warehouse row."""

import datetime
import random
from collections import Counter

import pytest

from pickstar.operators import sync
from pickstar.operators.congestion import row_congestion
from pickstar.operators.slotting import plan_slots
from pickstar.plans import warehouse
from pickstar.session import materialize
from tests.helpers import duck, rows_of, sql_rows

DAY = datetime.datetime(2024, 2, 29, 23, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_matches_sql_and_settles(spark, data_root, folder, monkeypatch):
    data_dir = f"{data_root}/{folder}"
    monkeypatch.setattr(sync, "IDS_IN_BLOCK", 1000)  # tasks stored twice lie in two blocks
    fact = spark.read.parquet(f"{data_dir}/log_fact.parquet")
    top = fact.agg({"picking_id": "max"}).first()[0]
    synced = materialize(warehouse.sync_fact_with_staging(spark, data_dir))
    found, added = Counter(), []
    for row, n in rows_of(synced).items():
        if row[0] > top:
            added += [row[0]] * n
        found[(row[0] if row[0] <= top else None, *row[1:])] += n
    assert found == sql_rows(duck(data_dir), warehouse.SYNC_FACT_WITH_STAGING_SQL)
    report = spark.table("dw.sync_report").first()
    assert report.added_rows == len(added) == len(set(added)) > 0 and report.removed_rows == fact.count() + len(added) - synced.count() > 0
    dims = {n: spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("picker_dim", "location_dim", "date_dim")}
    again = sync.sync_fact(synced, warehouse.staged_rows(spark, data_dir), dims)
    assert again["added"].isEmpty() and again["removed"].isEmpty() and rows_of(again["kept"]) == rows_of(synced)


def test_congestion_against_every_pair(spark):
    rng = random.Random(3)
    tasks = [(1, 1, 0, 600, 5), (1, 2, 599, 601, 7), (1, 2, 600, 600, 9), (1, 1, 100, 90, 4)]  # very long, empty and backward tasks
    for _ in range(600):
        start = rng.randrange(300)
        tasks.append((rng.randint(1, 2), rng.choice([1, 1, 1, 2, 3, 4]), start, start + rng.choice([-1, 0, 1, 5, 40]), rng.randrange(90)))
    want = Counter()
    for row, picker, start, _, _ in tasks:
        want[row, len({p for r, p, s, f, _ in tasks if r == row and p != picker and s <= start < f})] += 1
    rows = [(r, p, DAY + datetime.timedelta(minutes=s), DAY + datetime.timedelta(minutes=f), d) for r, p, s, f, d in tasks]
    left_out = [(None, 1, DAY, DAY, 1), (1, None, DAY, DAY, 1), (1, 1, DAY, DAY, None)]
    frame = spark.createDataFrame(rows + left_out, "location_row int, picker_key long, start_time timestamp_ntz, finish_time timestamp_ntz, duration_sec int")
    assert {(r.location_row, r.other_pickers): r.tasks for r in row_congestion(frame).collect()} == want
    assert row_congestion(frame.limit(0)).collect() == []


def test_slots_by_hand(spark):
    tasks = [(1, 1, 10, "b"), (1, 1, 11, "b"), (1, 2, 10, "a"), (1, 2, 10, "a"), (2, 1, 21, None), (2, 1, 0, "c"), (2, 2, 1, "c"), (1, 1, None, "c")]
    frame = spark.createDataFrame(tasks, "location_row int, location_id int, duration_sec int, product_id string")
    assert [tuple(r)[:3] + (r.product_id,) for r in plan_slots(frame, min_tasks=2).collect()] == [(1, 1, 2, "a"), (2, 1, 1, "b"), (3, 2, 1, "c")]
    assert [r.product_id for r in plan_slots(frame, min_tasks=1).collect()] == ["a", "b", "c"]
