"""Interval operators: the peak number of distinct members busy at one instant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_concurrency(df: DataFrame, groups: Sequence[str], member: str,
                     start: str, end: str) -> DataFrame:
    """Per group: ``intervals`` (half-open [start, end) rows) and ``peak_units``.

    ``peak_units`` is the largest number of distinct members whose intervals cover one
    instant. A member's overlapping intervals are first merged into islands, so it counts
    once; then a sweep over +1/-1 events (ends before starts at the same instant, as the
    intervals are half-open) gives the running count. Everything is windows and
    aggregations partitioned by the group, so each task holds one group's intervals.
    """
    g = list(groups)
    counted = df.groupBy(*g).agg(F.count("*").alias("intervals"))

    # Merge each member's overlapping intervals into islands.
    wm = Window.partitionBy(*g, member).orderBy(start, end)
    prior_end = F.max(end).over(wm.rowsBetween(Window.unboundedPreceding, -1))
    marked = df.select(*g, member, start, end,
                       F.when(prior_end.isNull() | (F.col(start) > prior_end), 1)
                       .otherwise(0).alias("_new"))
    islands = (marked.withColumn("_island", F.sum("_new").over(wm.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(*g, member, "_island")
               .agg(F.min(start).alias("_s"), F.max(end).alias("_e")))

    # Sweep: +1 at island start, -1 at island end; ends sort first at equal instants.
    events = islands.select(*g, F.col("_s").alias("_t"), F.lit(1).alias("_d")).unionByName(
        islands.select(*g, F.col("_e").alias("_t"), F.lit(-1).alias("_d")))
    at_instant = events.groupBy(*g, "_t").agg(F.sum("_d").alias("_net"))
    ws = Window.partitionBy(*g).orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    # Level just after the instant = running sum of nets; ends at the same instant have
    # already left, starts have arrived, which is exactly the half-open rule.
    levels = at_instant.withColumn("_level", F.sum("_net").over(ws))
    peaks = levels.groupBy(*g).agg(F.max("_level").cast("bigint").alias("peak_units"))
    return counted.join(peaks, on=g, how="inner").select(*g, "intervals", "peak_units")
