"""Every report with a SQL statement of its result must equal that statement's rows."""

import pytest

from pickstar.plans import analytics, audits, reports, warehouse
from tests.helpers import assert_same, duck

CASES = [
    (reports, "kpi_avg_duration"), (reports, "kpi_total_tasks"), (reports, "kpi_by_weekday"),
    (reports, "kpi_weekend_split"), (reports, "kpi_picker_ranking"), (reports, "kpi_low_activity_pickers"),
    (reports, "kpi_fastest_pickers"), (reports, "kpi_slowest_pickers"), (reports, "kpi_by_row"),
    (reports, "kpi_slowest_locations"), (reports, "kpi_volume_category"),
    (reports, "kpi_volume_buckets"), (reports, "kpi_daily_trend"), (reports, "kpi_weekday_by_row"),
    (reports, "kpi_monthly_trend"), (reports, "kpi_weekly_trend"), (reports, "kpi_picker_daily"),
    (reports, "kpi_product_duration"), (reports, "kpi_colli_summary"), (reports, "kpi_hourly_profile"),
    (reports, "kpi_volume_category_by_weekday"), (reports, "kpi_row_monthly_trend"),
    (audits, "audit_primary_keys"), (audits, "audit_unique_natural_keys"), (audits, "audit_fact_not_null"),
    (audits, "audit_foreign_keys"), (audits, "find_orphan_facts"), (audits, "find_repeated_fact_tasks"),
    (audits, "audit_date_dim_consistency"), (audits, "audit_location_dim_codes"),
    (analytics, "picker_duration_percentiles"), (analytics, "flag_slow_tasks"), (analytics, "product_affinity"),
    (reports, "kpi_slot_trend_change"), (reports, "kpi_package_cycle_time"), (reports, "kpi_row_transitions"),
    (reports, "kpi_picker_utilization"), (reports, "kpi_order_cycle_time"), (audits, "audit_staging_against_fact"),
    (warehouse, "repair_published_star"), (reports, "kpi_shift_cycle_time"), (reports, "kpi_row_congestion"),
    (reports, "plan_slot_assignment"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_root, folder, module, name):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    assert_same(getattr(module, name)(spark, data_dir), con, getattr(module, name.upper() + "_SQL"))


def test_report_order(spark, sf_dir):
    rows = reports.kpi_picker_ranking(spark, sf_dir).collect()
    means = [r.avg_duration_sec for r in rows]
    assert means == sorted(means, reverse=True)
    days = [r.full_date for r in reports.kpi_daily_trend(spark, sf_dir).collect()]
    assert days == sorted(days)
    hot = reports.kpi_row_hotspots(spark, sf_dir).collect()
    assert [(r.location_row, -r.avg_duration_sec) for r in hot] == sorted((r.location_row, -r.avg_duration_sec) for r in hot)


def test_task_counts_add_up(spark, sf_dir):
    total = reports.kpi_total_tasks(spark, sf_dir).first()[0]
    by_cat = sum(r.tasks for r in reports.kpi_volume_category(spark, sf_dir).collect())
    assert by_cat == total
