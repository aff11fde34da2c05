"""Analyses without a SQL statement, checked against brute-force versions on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickstar.operators.effects import fit_two_way_effects
from pickstar.operators.graph import bipartite_components
from pickstar.operators.quantiles import approx_percentiles
from pickstar.plans import analytics, staging


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_item = {}
    for p, item in pairs:
        find(p)
        if item is not None:
            by_item.setdefault(item, []).append(p)
    for members in by_item.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {p: min(q for q in parent if find(q) == find(p)) for p in parent}


def test_handoff_groups_match_union_find(spark):
    pairs = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, None), (6, "d"), (7, "d"), (7, "e"),
             (8, "e"), (8, "a"), (9, "z")]
    df = spark.createDataFrame(pairs, "picker_key bigint, collli_id string")
    got = {r.picker_key: (r.group_id, r.group_size) for r in bipartite_components(df, "picker_key", "collli_id").collect()}
    want = _union_find(pairs)
    sizes = {g: list(want.values()).count(g) for g in set(want.values())}
    assert got == {p: (g, sizes[g]) for p, g in want.items()}


def test_handoff_groups_on_fact(spark, sf_dir):
    fact = spark.read.parquet(f"{sf_dir}/pick_fact.parquet").select("picker_key", "collli_id").collect()
    want = _union_find([(r.picker_key, r.collli_id) for r in fact if r.picker_key is not None])
    got = {r.picker_key: r.group_id for r in analytics.picker_handoff_groups(spark, sf_dir).collect()}
    assert got == want


def test_effects_match_least_squares(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(400):
        p, r = int(rng.integers(1, 8)), int(rng.integers(1, 5))
        rows.append((p, r, int(30 + 3 * p - 2 * r + rng.integers(0, 10))))
    df = spark.createDataFrame(rows, "picker_key bigint, location_row int, duration_sec int")
    out = {(r.factor, r.level): r.effect for r in fit_two_way_effects(df, "duration_sec", "picker_key", "location_row").collect()}
    pickers = sorted({p for p, _, _ in rows})
    rws = sorted({r for _, r, _ in rows})
    y = np.array([d for _, _, d in rows], float)
    mu = out[("overall", None)]
    fitted = np.array([mu + out[("picker_key", p)] + out[("location_row", r)] for p, r, _ in rows])
    # Least squares with the same design: compare residual sums of squares.
    X = np.zeros((len(rows), 1 + len(pickers) + len(rws)))
    X[:, 0] = 1
    for i, (p, r, _) in enumerate(rows):
        X[i, 1 + pickers.index(p)] = 1
        X[i, 1 + len(pickers) + rws.index(r)] = 1
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.allclose(fitted, X @ beta, atol=1e-6)
    counts_p = {p: sum(1 for q, _, _ in rows if q == p) for p in pickers}
    assert abs(sum(counts_p[p] * out[("picker_key", p)] for p in pickers)) < 1e-6
    counts_r = {r: sum(1 for _, q, _ in rows if q == r) for r in rws}
    assert abs(sum(counts_r[r] * out[("location_row", r)] for r in rws)) < 1e-6
    assert abs(mu - y.mean()) < 1e-9


def test_approx_quantiles_rank_bound(spark):
    values = [(1, int(v)) for v in np.random.default_rng(5).integers(0, 500, 5000)]
    df = spark.createDataFrame(values, "g int, d int")
    got = approx_percentiles(df, ["g"], "d", {"m": 0.5, "p90": 0.9}).first()
    xs = sorted(v for _, v in values)
    n = len(xs)
    for value, p in ((got.m, 0.5), (got.p90, 0.9)):
        lo = xs.index(value) + 1
        hi = n - xs[::-1].index(value)
        target = p * n
        assert min(abs(lo - target), abs(hi - target)) <= max(1, 0.01 * n) or lo <= target <= hi


def test_approx_volume_median_rank_bound(spark, sf_dir):
    from pickstar.operators import cleaning
    kept = cleaning.kept_tasks(staging.raw_log(spark, sf_dir)).where(F.col("product_id").isNotNull())
    values = {}
    for r in kept.select("product_id", "volume").collect():
        if r.volume is not None:
            values.setdefault(r.product_id, []).append(float(r.volume))
    approx = {r.product_id: r for r in staging.approx_volume_imputation(spark, sf_dir).collect()}
    exact = {r.product_id: r for r in staging.impute_volume_by_product(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    for pid, r in approx.items():
        assert (r.valid_volumes, r.filled_rows) == (exact[pid].valid_volumes, exact[pid].filled_rows)
        xs = sorted(values.get(pid, []))
        if not xs:
            assert r.approx_median_volume is None
            continue
        ranks = [i + 1 for i, v in enumerate(xs) if v == r.approx_median_volume]
        middle = (len(xs) + 1) / 2
        assert min(abs(k - middle) for k in ranks) <= max(1, 0.01 * len(xs))


def test_approx_distinct_products(spark, sf_dir):
    fact = spark.read.parquet(f"{sf_dir}/pick_fact.parquet")
    dates = spark.read.parquet(f"{sf_dir}/date_dim.parquet")
    exact = {r.full_date: r.n for r in fact.join(dates, "date_key").groupBy("full_date")
             .agg(F.countDistinct("product_id").alias("n")).collect()}
    for r in analytics.approx_distinct_products_daily(spark, sf_dir).collect():
        assert abs(r.approx_products - exact[r.full_date]) <= 0.05 * max(exact[r.full_date], 1)


def test_prediction_beats_row_mean(spark, sf_dir):
    pred = analytics.predict_pick_duration(spark, sf_dir)
    fact = spark.read.parquet(f"{sf_dir}/pick_fact.parquet")
    locs = spark.read.parquet(f"{sf_dir}/location_dim.parquet")
    dates = spark.read.parquet(f"{sf_dir}/date_dim.parquet")
    single = locs.groupBy("location_key").agg(F.count(F.lit(1)).alias("n"), F.first("location_row").alias("location_row")).where("n = 1")
    tasks = fact.join(dates.select("date_key", "full_date"), "date_key").join(single, "location_key")
    train = tasks.where("full_date < DATE'2024-07-01' AND duration_sec IS NOT NULL")
    row_mean = train.groupBy("location_row").agg(F.avg("duration_sec").alias("m"))
    test = tasks.where("full_date >= DATE'2024-07-01'")
    assert pred.count() == test.count()
    assert pred.where(F.col("predicted_duration_sec").isNull()).count() == 0
    scored = test.where("duration_sec IS NOT NULL").join(pred, "picking_id").join(row_mean, "location_row", "left")
    overall = train.agg(F.avg("duration_sec")).first()[0]
    err = scored.agg(F.avg(F.abs(F.col("duration_sec") - F.col("predicted_duration_sec"))).alias("model"),
                     F.avg(F.abs(F.col("duration_sec") - F.coalesce("m", F.lit(overall)))).alias("base")).first()
    assert err.model <= 0.95 * err.base


def test_slow_tasks_are_above_threshold(spark, sf_dir):
    rows = analytics.flag_slow_tasks(spark, sf_dir).collect()
    assert all(r.duration_sec > r.threshold for r in rows)


@pytest.mark.parametrize("fraction", [0.05])
def test_sample_is_subset(spark, sf_dir, fraction):
    sample = analytics.sample_tasks_per_row(spark, sf_dir, fraction=fraction)
    fact = spark.read.parquet(f"{sf_dir}/pick_fact.parquet")
    assert sample.join(fact, "picking_id", "left_anti").count() == 0
    again = analytics.sample_tasks_per_row(spark, sf_dir, fraction=fraction)
    assert sorted(r.picking_id for r in sample.collect()) == sorted(r.picking_id for r in again.collect())
