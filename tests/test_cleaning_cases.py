"""Hand-worked cleaning cases: every value below is made up for the test."""

from decimal import Decimal

import pytest

from pickstar.operators import cleaning, kpis
from pickstar.operators.star import build_dim_date, build_dim_location, build_dim_picker, build_fact
from pickstar.schemas import RAW_COLUMNS

BASE = {"area": "A1", "warehouse": "W1", "calday": "2024-03-01", "calweek": "9", "calmonth": "2024-03",
        "calyear": "2024", "picker": "P1", "location": "WH-01-002-1", "product_id": "A", "collli_id": "C1",
        "wm_tapos": "1", "wm_vltyp": "100", "volume": "0,010", "wm_vsola": "3",
        "start_time": "2024-03-01 08:00:00", "finish_time": "2024-03-01 08:00:30",
        "wm_srsrc": None, "wm_qdocno": None}

CASES = [
    {},                                                                         # 1
    {"volume": "0,090", "start_time": "2024-03-02 23:59:50", "finish_time": "2024-03-03 00:00:20"},  # 2
    {"volume": "0,000"},                                                        # 3
    {"volume": "bad"},                                                          # 4
    {"volume": "9,000", "finish_time": "2024-03-01 08:00:00"},                  # 5
    {"volume": "0,020", "finish_time": "2024-03-01 07:59:55"},                  # 6
    {"volume": "0,020", "start_time": "bad"},                                   # 7
    {"volume": "0,020", "finish_time": None},                                   # 8
    {"product_id": "B", "volume": "-0,010"},                                    # 9
    {"product_id": None, "volume": "0,200"},                                    # 10
    {"product_id": "C", "volume": "0,500", "picker": None},                     # 11
    {"product_id": "C", "volume": "0,500", "start_time": "2021-01-03 08:00:00",
     "finish_time": "2021-01-03 08:00:30"},                                     # 12
    {"product_id": "D", "volume": "0,005", "finish_time": "2024-03-01 08:00:00.400"},  # 13
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [tuple({**BASE, **c}[k] for k in RAW_COLUMNS) for c in CASES]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


@pytest.fixture(scope="module")
def staged(raw):
    return cleaning.clean_picking(raw).cache()


def test_values(staged):
    by_vol = {(r.product_id, r.start_time.isoformat()): r for r in staged.collect()}
    first = by_vol[("A", "2024-03-01T08:00:00")]
    assert first.duration_sec == 30 and first.location_row == 1 and first.location_id == 2
    night = by_vol[("A", "2024-03-02T23:59:50")]
    assert night.weekday_name == "Saturday" and night.is_weekend and str(night.date) == "2024-03-02"
    a_volumes = sorted(r.volume for r in staged.where("product_id = 'A'").collect())
    # A's valid volumes are 0.010 and 0.090: median 0.05 fills the two cleared rows.
    assert a_volumes == [Decimal("0.01"), Decimal("0.05"), Decimal("0.05"), Decimal("0.09")]
    assert staged.where("product_id = 'B'").first().volume is None
    assert staged.where("product_id IS NULL").first().volume is None
    short = staged.where("product_id = 'D'").first()
    assert short.duration_sec == 0
    assert staged.schema["duration_sec"].dataType.simpleString() == "int"


def test_star_and_reports(staged):
    dd, dp, dl = build_dim_date(staged), build_dim_picker(staged), build_dim_location(staged)
    assert dp.count() == 1
    old = dd.where("full_date = DATE'2021-01-03'").first()
    assert (old.year, old.week_number) == (2021, 53)
    fact = build_fact(staged, dd, dp, dl)
    assert fact.count() == 8
    assert sorted(r.picking_id for r in fact.collect()) == list(range(1, 9))
    cats = {r.volume_category: r.tasks for r in kpis.kpi_volume_category(fact).collect()}
    assert cats == {"Low": 1, "Medium": 1, "High": 6}
    buckets = {r.volume_bucket: r.tasks for r in kpis.kpi_volume_buckets(fact).collect()}
    assert buckets == {1: 2, 2: 3, 11: 1}


def test_strict_location(spark):
    rows = [tuple({**BASE, "location": loc}[k] for k in RAW_COLUMNS) for loc in ["WH-A1-002-1"]]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    with pytest.raises(Exception):
        cleaning.clean_picking(raw).collect()
    lenient = cleaning.clean_picking(raw, strict=False).first()
    assert lenient.location_row is None and lenient.location_id == 2


def test_mean_rounding(spark):
    from pickstar.functions.stats import rounded_mean
    a = spark.createDataFrame([(1,)] * 199 + [(2,)], "d int").agg(rounded_mean("d")).first()[0]
    b = spark.createDataFrame([(1,)] * 200 + [(2,)], "d int").agg(rounded_mean("d")).first()[0]
    assert (str(a), str(b)) == ("1.01", "1.00")


def test_volume_bucket_edges(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("0.15", "0.30", "0.35", "0.5", "-0.01", "0")],
                               "volume decimal(28,10)")
    got = [r[0] for r in df.select(kpis.volume_bucket()).collect()]
    assert got == [4, 7, 8, 11, 0, 1]


def test_hotspot_thresholds(spark):
    rows = ([(1, 1, 1, 10)] * 50) + ([(2, 1, 2, 100)] * 49)
    fact = spark.createDataFrame([(k, d) for k, _, _, d in rows], "location_key bigint, duration_sec int")
    loc = spark.createDataFrame([(1, "WH-01-001-1", 1, 1), (2, "WH-01-002-1", 1, 2)],
                                "location_key bigint, location string, location_row int, location_id int")
    out = kpis.kpi_row_hotspots(fact, loc).collect()
    assert len(out) == 1
    assert (out[0].location_id, str(out[0].avg_row_duration_sec), str(out[0].deviation_from_row)) == (1, "54.55", "-44.55")


def test_hotspot_ties_and_merged_codes(spark):
    # Slot 3 is stored under two codes with 30 tasks each; slots 1 and 2 tie, and only the smaller one fits.
    tasks = [(1, 20)] * 50 + [(2, 20)] * 50 + [(3, 40)] * 30 + [(4, 60)] * 30
    fact = spark.createDataFrame(tasks, "location_key bigint, duration_sec int")
    loc = spark.createDataFrame([(1, "WH-01-001-1", 1, 1), (2, "WH-01-002-1", 1, 2), (3, "WH-01-003-1", 1, 3),
                                 (4, "wh-01-003-1", 1, 3)],
                                "location_key bigint, location string, location_row int, location_id int")
    out = kpis.kpi_row_hotspots(fact, loc, n=2).collect()
    assert [(r.location_id, r.tasks, str(r.avg_duration_sec), str(r.deviation_from_row)) for r in out] == [
        (3, 60, "50.00", "18.75"), (1, 50, "20.00", "-11.25")]


def test_parsers(spark):
    from pickstar.functions.parsing import parse_comma_decimal, parse_plain_decimal, parse_timestamp
    df = spark.createDataFrame([("1.234,5", "1,5", "2023-02-30 10:00:00"), ("0,015", "12.0", "2024-01-01"),
                                ("n/a", " 5", "00:00:00"), ("", "1e3", "2024-01-01 10:00:00.123456")],
                               "v string, q string, t string")
    got = df.select(parse_comma_decimal("v"), parse_plain_decimal("q"), parse_timestamp("t")).collect()
    assert got[0][0] is None and got[0][1] is None and got[0][2] is None
    assert got[1][0] == Decimal("0.015") and got[1][1] == Decimal("12") and got[1][2].hour == 0
    assert got[2][0] is None and got[2][1] is None and got[2][2] is None
    assert got[3][0] is None and got[3][1] is None and got[3][2].microsecond == 123456


def test_hot_product_median(spark):
    # One product holds most rows; its exact median must not depend on partitioning.
    from pickstar.operators.quantiles import exact_median, value_histogram
    rows = [("HOT", Decimal(i % 7) / 100) for i in range(3001)] + [("X", Decimal("0.02")), ("X", Decimal("0.05"))]
    df = spark.createDataFrame(rows, "p string, v decimal(28,10)").repartition(7)
    med = {r.p: r.median for r in exact_median(value_histogram(df, ["p"], "v"), ["p"], "v").collect()}
    vals = sorted(v for p, v in rows if p == "HOT")
    assert med["HOT"] == vals[1500]
    assert med["X"] == Decimal("0.035")
