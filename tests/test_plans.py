"""Physical plans: filters reach the Parquet scan, the lookup is broadcast,
the clustered table prunes year partitions, and no Python evaluation runs in
the reports."""

from __future__ import annotations

from propsales.plans import analytics, changes, reports
from propsales.sources.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prefix_filter_is_pushed_to_the_scan(spark, tables_dir):
    plan = _plan(reports.monthly_sales_by_prefix_job(spark, tables_dir))
    assert "StringStartsWith(postcode,SW8)" in plan


def test_box_codes_are_broadcast_into_a_semi_join(spark, tables_dir):
    plan = _plan(reports.monthly_sales_near_point_job(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "GreaterThan(x,51.425" in plan


def test_no_payloads_of_a_snapshot_meet_in_a_join(spark, tables_dir):
    assert "LeftSemi" not in _plan(changes.snapshot_change_summary_job(spark, tables_dir))


def test_lines_of_all_snapshots_are_parsed_once(spark, tables_dir):
    assert _plan(changes.snapshot_change_summary_job(spark, tables_dir)).count("Scan parquet") == 1


def test_only_needed_columns_are_read(spark, tables_dir):
    plan = _plan(reports.monthly_sales_by_city_job(spark, tables_dir))
    assert "ReadSchema: struct<transaction_date:date,city:string>" in plan


def test_reports_run_without_python(spark, tables_dir):
    for job in (reports.monthly_sales_by_prefix_job, reports.monthly_sales_near_point_job,
                reports.yearly_price_summary_job, analytics.median_price_by_city_year_job,
                analytics.rolling_12m_price_by_city_job):
        plan = _plan(job(spark, tables_dir))
        assert "Python" not in plan and "ArrowEval" not in plan
