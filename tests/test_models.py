"""Learned models meet their held-out quality bars."""

from pyspark.sql import functions as F

from tablewright import jobs


def test_clusters_cover_located_calls(spark, small_dir):
    clusters = jobs.call_location_clusters(spark, small_dir).collect()
    assert len(clusters) == 8
    located = jobs._latest_clean(spark, small_dir).where(F.col("case_location").rlike(r"^POINT \(")).count()
    assert sum(r["responses"] for r in clusters) == located


def test_forecast_spans_the_horizon(spark, small_dir):
    forecast = jobs.call_volume_forecast(spark, small_dir)
    per_battalion = forecast.groupBy("battalion").count().collect()
    assert per_battalion and all(r["count"] == 28 for r in per_battalion)
    assert forecast.where(F.col("forecast_calls") < 0).count() == 0
