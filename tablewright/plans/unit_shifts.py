"""Shifts of the units: responses that follow each other without a long pause.

Dispatches in the same stretch of eight hours are always less than eight hours apart, so a
unit's responses are first joined stretch by stretch. Only the joined pieces, which time and
not the number of rows limits, are then put in order for the whole unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.plans.call_analytics import LATEST_CALLS_SQL
from tablewright.plans.oracle_text import epoch_sql

#: A pause without a dispatch that ends a shift, in seconds.
PAUSE = 8 * 3600


def unit_shifts(latest: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Per unit and shift: first and last dispatch, responses, and minutes with a response under way.

    ``latest`` holds the newest version of every response. A response belongs to the shift of
    the one before if it is dispatched less than ``pause`` seconds after it. Time that several
    responses share counts once; a response without an end after its dispatch takes no time.
    """
    start, end = F.unix_timestamp("dispatch_ts"), F.unix_timestamp("available_ts")
    busy = latest.where("dispatch_ts is not null").select("unit_id", start.alias("start"), F.greatest(start, end).alias("end"))
    busy = busy.withColumn("stretch", F.floor(F.col("start") / pause))

    # Pieces: responses of one stretch that overlap or touch.
    in_stretch = Window.partitionBy("unit_id", "stretch").orderBy("start", "end")
    before = F.max("end").over(in_stretch.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(before >= F.col("start"), 0).otherwise(1)
    pieces = (busy.withColumn("apart", apart).withColumn("piece", F.sum("apart").over(in_stretch.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("unit_id", "stretch", "piece")
              .agg(F.min("start").alias("start"), F.max("start").alias("last"), F.max("end").alias("end"), F.count("*").alias("responses")))

    of_unit = Window.partitionBy("unit_id").orderBy("start")
    rested = F.coalesce(F.col("start") - F.lag("last").over(of_unit) >= pause, F.lit(True)).cast("int")
    shifts = pieces.withColumn("rested", rested).withColumn("shift", F.sum("rested").over(of_unit))
    in_shift = Window.partitionBy("unit_id", "shift").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.max("end").over(in_shift)))
    return (shifts.withColumn("taken", taken).groupBy("unit_id", "shift")
            .agg(F.timestamp_seconds(F.min("start")).alias("shift_start"), F.timestamp_seconds(F.max("last")).alias("last_dispatch"),
                 F.sum("responses").alias("responses"), (F.sum("taken") / 60.0).alias("busy_minutes")).drop("shift"))


UNIT_SHIFTS_SQL = f"""
WITH {LATEST_CALLS_SQL},
r AS (SELECT unit_id, dispatch_ts, {epoch_sql('dispatch_ts')} AS s,
    greatest({epoch_sql('dispatch_ts')}, coalesce({epoch_sql('available_ts')}, 0)) AS e
  FROM lc WHERE dispatch_ts IS NOT NULL),
n AS (SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY unit_id ORDER BY s) < {PAUSE} THEN 0 ELSE 1 END AS fresh FROM r),
k AS (SELECT *, sum(fresh) OVER (PARTITION BY unit_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS shift FROM n),
b AS (SELECT *, max(e) OVER (PARTITION BY unit_id, shift ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM k)
SELECT unit_id, min(dispatch_ts) AS shift_start, max(dispatch_ts) AS last_dispatch, count(*)::BIGINT AS responses,
  sum(greatest(0, e - greatest(s, coalesce(covered, s)))) / 60.0 AS busy_minutes
FROM b GROUP BY unit_id, shift
"""
