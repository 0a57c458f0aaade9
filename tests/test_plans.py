"""Physical plans: pruned scans, top-k instead of sorts, no per-row Python."""

import re

import pytest

from tablewright import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.call_type_counts(spark, small_dir))
    assert "ReadSchema: struct<call_type:string>" in plan or "struct<call_type:string>" in plan


def test_top_k_is_not_a_full_sort(spark, small_dir):
    for job in (jobs.longest_dispatch_delays, jobs.calls_preview, jobs.top_addresses, jobs.top_departure_airports):
        assert "TakeOrderedAndProject" in plan_of(job(spark, small_dir))


@pytest.mark.parametrize("job", [
    jobs.call_type_counts, jobs.fire_calls_latest_versions, jobs.version_changes, jobs.calls_column_profile,
    jobs.unit_concurrency_peak, jobs.first_unit_on_scene, jobs.fire_call_lines_parse, jobs.diamond_relisted_stones,
    jobs.dispatch_delay_median_by_battalion, jobs.flight_route_counts, jobs.rolling_7day_calls_by_battalion,
])
def test_no_python_in_plan(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_latest_versions_aggregates_partially(spark, small_dir):
    plan = plan_of(jobs.fire_calls_latest_versions(spark, small_dir))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(jobs.zip_neighbourhoods(spark, small_dir))
    assert "PushedFilters: [In(zipcode_of_incident" in plan


def test_profile_counts_few_columns_at_once(spark, small_dir):
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan_of(jobs.calls_column_profile(spark, small_dir)))
    assert scans and all(len(columns.split(",")) <= 4 for columns in scans)
