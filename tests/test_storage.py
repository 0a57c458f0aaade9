"""Written outputs: found by name from other sessions, replaced in one step, and fine without rows."""

import pytest

from tablewright import jobs
from tablewright.operators.profile import column_profile
from tablewright.plans import call_storage, export_lines, flights
from tablewright.plans.service_calls import clean_calls
from tablewright.session import unique_name
from tablewright.sources.tables import load_table


def test_another_session_reads_the_newest_output(spark, small_dir, tmp_path):
    calls, name = clean_calls(load_table(spark, small_dir, "fire_calls")), unique_name("by_month")
    call_storage.write_by_call_month(calls.limit(5), str(tmp_path / "a"), name)
    assert spark.newSession().table(name).count() == 5
    broken = calls.withColumn("call_type", calls.call_type.cast("int"))  # the text is no number
    with pytest.raises(Exception):
        call_storage.write_by_call_month(broken, str(tmp_path / "b"), name)
    assert spark.newSession().table(name).count() == 5
    call_storage.write_by_call_month(calls.limit(7), str(tmp_path / "c"), name)
    assert spark.newSession().table(name).count() == 7


def test_outputs_without_rows(spark, small_dir, tmp_path):
    calls, flown = load_table(spark, small_dir, "fire_calls").where("false"), load_table(spark, small_dir, "flights").where("false")
    name = unique_name("nothing")
    assert call_storage.write_by_call_month(clean_calls(calls), str(tmp_path / "a"), name).count() == 0
    assert spark.table(name).count() == 0 and "call_year" in spark.table(name).columns
    assert flights.write_by_month(flown, str(tmp_path / "b"), name).count() == 0 == spark.table(name).count()
    good, bad = export_lines.parse_lines_to(load_table(spark, small_dir, "fire_call_lines").where("false"), str(tmp_path / "c"))
    assert good.count() == bad.count() == 0
    profile = column_profile(calls).collect()
    assert [r.column_name for r in profile] == calls.columns and all(r.row_count == 0 and r.max_length is None for r in profile)


def test_cleaned_and_valid_calls_are_kept(spark, small_dir):
    cleaned = jobs.fire_calls_clean(spark, small_dir)
    try:
        assert cleaned.storageLevel.useMemory
        assert "InMemoryTableScan" in jobs.call_type_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        cleaned.unpersist()
    bad = jobs.calls_validation_quarantine(spark, small_dir).count()
    assert spark.table("calls_quarantine").count() == bad
    assert spark.table("calls_valid").count() + bad == load_table(spark, small_dir, "fire_calls").count()
