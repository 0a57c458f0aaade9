"""Laws that tie the answers together, round trips of the parsers, and ANSI independence."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright import jobs
from tablewright.functions import temporal
from tablewright.plans import service_calls as sc
from tablewright.sources.tables import load_table


def test_answers_agree_with_each_other(spark, small_dir):
    calls = sc.clean_calls(load_table(spark, small_dir, "fire_calls"))
    typed = calls.where(F.col("call_type").isNotNull()).count()
    assert sc.call_type_counts(calls).agg(F.sum("call_type_count")).first()[0] == typed
    assert sc.call_type_cardinality(calls).first()[0] == sc.distinct_call_types(calls).count()
    for r in jobs.fire_calls_conversion_audit(spark, small_dir).collect():
        assert r["null_inputs"] + r["parsed"] + r["failed"] == r["row_count"] == calls.count()
    good, bad = jobs.quarantine_and_clean(spark, small_dir)
    assert good.count() + bad.count() == calls.count()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.datetimes(min_value=datetime.datetime(1900, 1, 1), max_value=datetime.datetime(2099, 12, 31)),
                min_size=1, max_size=20))
def test_format_then_parse_returns_the_time(spark, stamps):
    stamps = [s.replace(microsecond=0) for s in stamps]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz").select(
        F.date_format("ts", temporal.CALL_TIME_FORMAT).alias("t"), F.date_format("ts", temporal.CALL_DATE_FORMAT).alias("d"),
        F.date_format("ts", "M/d/y").alias("f"))
    rows = df.select(temporal.parse_timestamp("t").alias("t"), temporal.parse_date("d").alias("d"),
                     temporal.parse_date("f", temporal.FLEXIBLE_DATE_FORMAT).alias("f")).collect()
    assert [r["t"] for r in rows] == stamps
    assert [r["d"] for r in rows] == [s.date() for s in stamps] == [r["f"] for r in rows]
