"""Streaming jobs reach the batch results, also when stopped part-way and restarted."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.functions.temporal import parse_timestamp, parse_version_time, seconds_between
from tablewright.plans import call_versions, export_lines
from tablewright.sources.tables import load_table
from tablewright.streaming import feed


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def staged(spark, small_dir, tmp_path_factory):
    """The small feed as Parquet files in load order, four chunks."""
    raw = load_table(spark, small_dir, "fire_calls")
    loaded = F.coalesce(F.to_date(parse_version_time("data_loaded_at")), F.lit("9999-12-31").cast("date"))
    days = raw.select(loaded.alias("d")).distinct().withColumn("chunk", F.ntile(4).over(Window.orderBy("d")))
    keyed = raw.withColumn("d", loaded).join(days, on="d").drop("d")
    path = str(tmp_path_factory.mktemp("feed"))
    for i in range(1, 5):
        keyed.where(F.col("chunk") == i).drop("chunk").coalesce(1).write.parquet(f"{path}/part{i}")
    return raw, path


def test_latest_state_survives_restart(spark, staged, tmp_path):
    raw, source = staged
    root = str(tmp_path / "state")
    feed.latest_state(spark, source, root, available_now=False, stop_after_batches=2)
    final = feed.latest_state(spark, source, root)
    assert _same(final, call_versions.latest_versions(raw))


def test_call_type_counts_equal_batch_counts(spark, staged, tmp_path):
    raw, source = staged
    root = str(tmp_path / "counts")
    feed.call_type_counts(spark, source, root, available_now=False, stop_after_batches=1)
    got = feed.call_type_counts(spark, source, root)
    want = call_versions.latest_versions(raw).groupBy("call_type").agg(F.count("*").alias("responses"))
    assert _same(got, want)


def test_dedup_versions_equal_batch_dedup(spark, staged, tmp_path):
    raw, source = staged
    root = str(tmp_path / "dedup")
    feed.dedup_versions(spark, source, root, available_now=False, stop_after_batches=2)
    got = feed.dedup_versions(spark, source, root)
    assert _same(got, raw.distinct())


def test_alerts_once_per_version(spark, staged, tmp_path):
    raw, source = staged
    got = feed.long_dispatch_alerts(spark, source, str(tmp_path / "alerts"))
    delay = seconds_between(parse_timestamp("received_dttm"), parse_timestamp("dispatch_dttm"))
    want = (raw.select("row_id", "data_as_of", "call_number", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > 900).distinct())
    assert _same(got.select(*want.columns), want)


def test_load_totals_equal_batch_totals(spark, staged, tmp_path):
    raw, source = staged
    root = str(tmp_path / "totals")
    feed.load_totals(spark, source, root, available_now=False, stop_after_batches=2)
    got = feed.load_totals(spark, source, root)
    dated = raw.select(F.to_date(parse_version_time("data_loaded_at")).alias("load_date"), "call_number") \
        .where(F.col("load_date").isNotNull())
    want = dated.groupBy("load_date").agg(F.count("*").alias("rows"), F.count_distinct("call_number").alias("calls"))
    assert _same(got, want)


def test_hourly_counts_never_exceed_batch_counts(spark, staged, tmp_path):
    raw, source = staged
    got = feed.hourly_calls(spark, source, str(tmp_path / "hourly"))
    assert got.count() > 0
    hours = raw.select("call_number", F.date_trunc("hour", parse_timestamp("received_dttm")).alias("h")) \
        .where(F.col("h").isNotNull()).distinct()
    total_calls = hours.select("call_number").distinct().count()
    assert got.agg(F.sum("calls")).first()[0] <= total_calls


def test_export_ingest_equals_batch_parse(spark, small_dir, tmp_path):
    lines = load_table(spark, small_dir, "fire_call_lines")
    source = str(tmp_path / "exports")
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_number")
     .select("file_name", "line").write.partitionBy("file_name").text(source))
    root = str(tmp_path / "ingest")
    feed.export_lines_ingest(spark, source, root, max_files=20, available_now=False, stop_after_batches=1)
    good, bad = feed.export_lines_ingest(spark, source, root, max_files=20)
    want_good, want_bad = export_lines.parse_lines(lines)
    assert _same(good, want_good.select(*good.columns))
    assert _same(bad, want_bad)


def test_export_lines_are_judged_once_for_both_outputs(spark, small_dir, tmp_path, monkeypatch):
    lines = load_table(spark, small_dir, "fire_call_lines").limit(20)
    lines.select("line").coalesce(1).write.text(str(tmp_path / "exports"))
    plans, commit = [], feed.BatchLedger.commit

    def seen(self, batch_id, outputs):
        plans.extend(out._jdf.queryExecution().executedPlan().toString() for out in outputs.values())
        commit(self, batch_id, outputs)

    monkeypatch.setattr(feed.BatchLedger, "commit", seen)
    feed.export_lines_ingest(spark, str(tmp_path / "exports"), str(tmp_path / "ingest"))
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
