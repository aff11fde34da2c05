"""Sessions, moves, product pairs, forecasts and dates: worked by hand or compared with plain Python."""

import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from pickstar.functions.parsing import iso_date_text, parse_timestamp
from pickstar.operators.affinity import product_affinity
from pickstar.operators.sessions import row_transitions, session_times
from pickstar.operators.workload import forecast_workload
from pickstar.plans import analytics
from pickstar.plans.warehouse import log_fingerprint

DAY = datetime.datetime(2024, 2, 29, 23, 0)


def at(minute):
    return DAY + datetime.timedelta(minutes=minute)


def times(spark, tasks):
    return spark.createDataFrame([(p, at(s), at(e)) for p, s, e in tasks], "picker string, start_time timestamp_ntz, finish_time timestamp_ntz")


def test_session_times_by_hand(spark):
    tasks = [("nested", 0, 20), ("nested", 5, 10), ("nested", 15, 25),          # 25 of 25 minutes
             ("touching", 0, 10), ("touching", 10, 20), ("touching", 28, 29),    # 21 of 29
             ("repeated", 0, 10), ("repeated", 0, 10), ("repeated", 20, 30),     # 20 of 30
             ("break", 0, 1), ("break", 30, 31), ("break", 59, 60),              # exactly 30 minutes end a session
             ("long", 0, 200), ("long", 29, 30), ("long", 100, 101),             # sessions overlap, each counts in full
             (None, 0, 5)]
    found = {r.picker: (r.sessions, r.session_sec / 60, r.task_sec / 60) for r in session_times(times(spark, tasks)).collect()}
    assert found == {"nested": (1, 25, 25), "touching": (1, 29, 21), "repeated": (1, 30, 20), "break": (2, 31, 3), "long": (2, 201, 201)}


def test_row_transitions_by_hand(spark):
    # (id, start, finish, row) in minutes; half hours end at 30 and 60.
    tasks = [(1, 0, 2, 1), (2, 5, 6, 2), (3, 5, 7, 3), (4, 6.5, 8, 1), (5, 29, 31, 2), (6, 35, 36, 1), (7, 65, 66, 1), (8, 94, 95, 2)]
    rows = [(1, i, at(s), at(e), r) for i, s, e, r in tasks] + [(None, 9, at(0), at(1), 1)]
    frame = spark.createDataFrame(rows, "picker_key long, picking_id long, start_time timestamp_ntz, finish_time timestamp_ntz, location_row int")
    found = {(r.from_row, r.to_row): (r.moves, r.median_gap_sec / 60, r.total_gap_sec / 60) for r in row_transitions(frame).collect()}
    # 2 to 3 starts before 2 finishes, 3 to 4 too; 6 to 7 is a break of 30 minutes.
    assert found == {(1, 2): (3, 21, 52), (2, 1): (1, 4, 4)}


def test_affinity_counts_large_packages_in_full(spark):
    rng = random.Random(5)
    packages = {f"c{k}": set(rng.sample(range(40), rng.randint(1, 6))) for k in range(80)} | {"big": set(range(1200)), "big2": set(range(600, 700))}
    rows = [(c, f"p{p:04}") for c, products in packages.items() for p in products for _ in range(rng.randint(1, 2))]
    frame = spark.createDataFrame(rows + [(None, "p0001"), ("c1", None), ("none", None)], "collli_id string, product_id string")
    together, alone = {}, {}
    for products in packages.values():
        for p in products:
            alone[p] = alone.get(p, 0) + 1
        for pair in itertools.combinations(sorted(products), 2):
            together[pair] = together.get(pair, 0) + 1
    want = {(f"p{a:04}", f"p{b:04}"): (n, alone[a], alone[b], n * len(packages) / (alone[a] * alone[b]))
            for (a, b), n in together.items() if n >= 2}
    for block in (256, 7):
        found = {(r[0], r[1]): tuple(r)[2:] for r in product_affinity(frame, block=block).collect()}
        assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_mean_workload(spark, data_root, folder):
    data_dir, start = f"{data_root}/{folder}", analytics.FORECAST_START
    fact, locs, dates = (spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("pick_fact", "location_dim", "date_dim"))
    grid = analytics.workload.daily_workload(fact.join(locs, "location_key").join(dates, "date_key"), locs, dates).toPandas()
    usual = grid[grid.full_date < start].groupby("location_row").tasks.mean()
    ahead = grid[grid.full_date >= start].merge(analytics.forecast_daily_workload(spark, data_dir).toPandas(), how="outer")
    assert len(ahead) == 12 * 31 and (ahead.predicted_tasks >= 0).all()
    error = (ahead.predicted_tasks - ahead.tasks).abs().sum()
    assert error <= 0.9 * (ahead.location_row.map(usual) - ahead.tasks).abs().sum()


def test_forecast_without_a_past(spark):
    ahead = spark.createDataFrame([(1, datetime.date(2024, 12, 1), 5), (None, datetime.date(2024, 12, 2), 0)],
                                  "location_row int, full_date date, tasks long")
    assert [r.predicted_tasks for r in forecast_workload(ahead, datetime.date(2024, 12, 1)).collect()] == [0, 0]


def test_model_errors_stay_below_the_mean_duration(spark, data_root):
    rows = [r for r in analytics.predict_pick_duration_accuracy(spark, f"{data_root}/sf0.1").collect() if r.baseline_mae_sec is not None]
    assert sum(r.tasks * r.mae_sec for r in rows) <= 0.95 * sum(r.tasks * r.baseline_mae_sec for r in rows)


def test_date_formats(spark):
    # Dates that are wrong on purpose.
    texts = ["31.12.2023 08:00:00", "03.04.2024", "03.04.2024 10:11:12.5", "2024-04-03", "31.02.2024", "1.2.2024", "03-04-2024", "bad", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in frame.select(parse_timestamp(iso_date_text("t", "dd.MM.yyyy"))).collect()]
    assert found == [datetime.datetime(2023, 12, 31, 8), datetime.datetime(2024, 4, 3), datetime.datetime(2024, 4, 3, 10, 11, 12, 500000)] + [None] * 6
    assert frame.select(iso_date_text("t")).collect() == frame.collect()
    with pytest.raises(ValueError):
        iso_date_text("t", "dd.MM")


def test_logs_that_differ_in_the_place_of_a_value_have_two_names(spark):
    one, other = (spark.createDataFrame([r], "a string, b string") for r in (("x", None), (None, "x")))
    assert log_fingerprint(one) != log_fingerprint(other) and log_fingerprint(one) == log_fingerprint(one.select(F.col("a"), "b"))
