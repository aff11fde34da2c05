"""The log jobs against SQL statements of the same cleaning rules, on clean and odd data."""

import pytest

from pickstar.plans import staging, streams, warehouse
from tests.helpers import assert_same, duck

CASES = [
    (staging, "run_load_checks"), (staging, "audit_row_removal"), (staging, "count_nonpositive_volume"),
    (staging, "audit_volume_imputation"), (staging, "impute_volume_by_product"),
    (staging, "quarantine_rejected_rows"), (staging, "profile_raw_columns"), (staging, "top_null_columns"),
    (staging, "find_repeated_log_rows"), (staging, "validate_location_codes"),
    (staging, "clean_export_roundtrip"), (staging, "stage_picking_log"),
    (warehouse, "build_dim_date"), (warehouse, "build_dim_picker"), (warehouse, "build_dim_location"),
    (warehouse, "refresh_warehouse"), (warehouse, "layout_fact_table"),
]

STREAMS = [(streams, "stream_stage_picking_log"), (streams, "stream_daily_stats"),
           (streams, "stream_picker_sessions"), (streams, "stream_hourly_row_load")]


def _sql(name):
    for mod in (staging, warehouse):
        if hasattr(mod, name.upper() + "_SQL"):
            return getattr(mod, name.upper() + "_SQL")
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_root, folder, module, name):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(module, name)(spark, data_dir), duck(data_dir), _sql(name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_star_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    fact = warehouse.build_warehouse_star(spark, data_dir)
    assert_same(fact.drop("picking_id"), duck(data_dir), warehouse.BUILD_WAREHOUSE_STAR_SQL)
    ids = [r[0] for r in fact.select("picking_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("module,name", STREAMS, ids=[c[1] for c in STREAMS])
def test_stream_matches_sql(spark, data_root, module, name):
    data_dir = f"{data_root}/sf0.001"
    assert_same(getattr(module, name)(spark, data_dir), duck(data_dir), _sql(name))
