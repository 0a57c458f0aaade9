"""What a battalion was doing when a call came in: busy units, and its latest arrival.

Both are questions about a moment in a long history, asked once for every call. A battalion
can hold a large part of all rows, so its history is cut into days. What earlier days hand
over is one row a day, and each day is then read on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.plans.call_analytics import LATEST_CALLS_SQL
from tablewright.session import run_dir

_DAY = 86400


def _day(time: str) -> Column:
    return F.floor(F.col(time) / _DAY)


def _up_to(order: str, *keys: str, last: int = Window.currentRow) -> WindowSpec:
    return Window.partitionBy("battalion", *keys).orderBy(order).rangeBetween(Window.unboundedPreceding, last)


def _busy_spans(responses: DataFrame) -> DataFrame:
    """``battalion, unit_id, start, end``: the times at which a unit has any response, without overlap."""
    w = Window.partitionBy("battalion", "unit_id").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True)).cast("int")
    return (responses.withColumn("apart", apart).withColumn("span", F.sum("apart").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("battalion", "unit_id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("span"))


def busy_units(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``busy_units`` to ``calls``: units with a response to another call under way at ``at``.

    ``calls``: ``call_number, battalion, at``; ``responses``: ``call_number, battalion, unit_id,
    start, end``, each from its start until before its end. Times are seconds.
    """
    spans = _busy_spans(responses)
    steps = spans.select("battalion", F.col("start").alias("at"), F.lit(1).alias("step")).unionByName(
        spans.select("battalion", F.col("end").alias("at"), F.lit(-1).alias("step"))).groupBy("battalion", "at").agg(F.sum("step").alias("step"))
    asked = calls.select("battalion", "at").distinct().withColumn("step", F.lit(0))
    days = steps.groupBy("battalion", _day("at").alias("day")).agg(F.sum("step").alias("change"))
    moments = steps.unionByName(asked).groupBy("battalion", "at").agg(F.sum("step").alias("step")).withColumn("day", _day("at"))
    opening = (moments.select("battalion", "day").distinct().join(days, ["battalion", "day"], "left")
               .withColumn("opening", F.coalesce(F.sum("change").over(_up_to("day", last=-1)), F.lit(0))).drop("change"))
    level = (moments.join(opening, ["battalion", "day"])
             .select("battalion", "at", (F.col("opening") + F.sum("step").over(_up_to("at", "day"))).alias("level")))

    # Few responses to a call start before it comes in. Their units count only if another call has them busy too.
    own = (responses.join(calls, ["call_number", "battalion"]).where("start <= at and at < end")
           .groupBy("call_number", "battalion", "unit_id", "at").agg(F.count("*").alias("own")))
    runs = (responses.select("battalion", "unit_id", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("s"))
        .select("battalion", "unit_id", "s.*").unionByName(own.select("battalion", "unit_id", "at", F.lit(0).alias("step")))
        .groupBy("battalion", "unit_id", "at").agg(F.sum("step").alias("step"))
        .withColumn("running", F.sum("step").over(_up_to("at", "unit_id"))))
    alone = (own.join(runs, ["battalion", "unit_id", "at"]).where("own = running")
             .groupBy("call_number", "battalion").agg(F.count("*").alias("alone")))
    return (calls.join(level, ["battalion", "at"]).join(alone, ["call_number", "battalion"], "left")
            .select(*calls.columns, (F.col("level") - F.coalesce("alone", F.lit(0))).alias("busy_units")))


def _with_latest_two(rows: DataFrame, *keys: str) -> DataFrame:
    """Add to rows of ``at, call`` the ``latest`` arrival before each, and the latest for an ``other`` call than that.

    Rows with a null ``call`` only ask; arrivals at the same moment come after them.
    """
    w = Window.partitionBy(*keys).orderBy("at", F.col("call").isNotNull(), "call").rowsBetween(Window.unboundedPreceding, -1)
    arrival = F.when(F.col("call").isNotNull(), F.struct("at", "call"))
    known = rows.withColumn("latest", F.last(arrival, ignorenulls=True).over(w))
    # Where the call changes, the arrival before is the latest for another one.
    turn = F.when(F.col("latest.call") != F.col("call"), F.col("latest"))
    return known.withColumn("other", F.last(turn, ignorenulls=True).over(w))


def last_arrivals(calls: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``last_arrival`` to ``calls``: the battalion's latest arrival before ``at`` for another call, or null.

    ``calls`` and ``arrivals``: ``call_number, battalion, at``. Arrivals for two calls are
    carried along, so one is left when the call's own is set aside.
    """
    seen = arrivals.select("battalion", F.col("call_number").alias("call"), "at").distinct().withColumn("day", _day("at"))
    ends = seen.groupBy("battalion", "day", "call").agg(F.max("at").alias("at"))
    by_time = Window.partitionBy("battalion", "day").orderBy(F.desc("at"), F.desc("call"))
    two = ends.withColumn("place", F.row_number().over(by_time)).where("place <= 2").select("battalion", "at", "call")

    asks = calls.select("battalion", "at", F.lit(None).cast("long").alias("call")).distinct().withColumn("day", _day("at"))
    mornings = asks.select("battalion", "call", (F.col("day") * _DAY).alias("at")).distinct()
    opening = (_with_latest_two(two.unionByName(mornings), "battalion").where("call is null")
               .select("battalion", _day("at").alias("day"), F.array("latest", "other").alias("before")))
    told = (_with_latest_two(seen.unionByName(asks), "battalion", "day").where("call is null").join(opening, ["battalion", "day"])
            .select("battalion", "at", F.concat(F.array("latest", "other"), "before").alias("known")))
    others = F.filter("known", lambda a: a["call"] != F.col("call_number"))
    return calls.join(told, ["battalion", "at"]).select(*calls.columns, F.array_max(F.transform(others, lambda a: a["at"])).alias("last_arrival"))


def battalion_load(latest: DataFrame) -> DataFrame:
    """Per call and battalion: when it came in, the battalion's busy units then, and its last arrival before.

    ``latest`` holds the newest version of every response. Only responses to other calls
    count. A response keeps its unit busy from dispatch until before it is available again; a
    unit with several counts once. Rows without a battalion, and calls without a reception
    time, are left out.

    The seven columns needed are written once to a folder of this run: finding the newest
    versions and parsing their times costs more than all that follows, which reads them often.
    """
    spark, folder = latest.sparkSession, run_dir(latest.sparkSession, "battalion_load")
    latest.where("battalion is not null").select(
        "call_number", "battalion", "unit_id", *[F.unix_timestamp(f"{c}_ts").alias(c) for c in ("received", "dispatch", "available", "on_scene")]).write.parquet(folder)
    rows = spark.read.parquet(folder)
    calls = rows.where("received is not null").groupBy("call_number", "battalion").agg(F.min("received").alias("at"))
    responses = rows.where("dispatch < available").select("call_number", "battalion", "unit_id", F.col("dispatch").alias("start"), F.col("available").alias("end"))
    arrivals = rows.where("on_scene is not null").select("call_number", "battalion", F.col("on_scene").alias("at"))
    loads = busy_units(calls, responses).join(last_arrivals(calls, arrivals), ["call_number", "battalion", "at"])
    return loads.select("call_number", "battalion", F.timestamp_seconds("at").alias("received_ts"), "busy_units",
                        F.timestamp_seconds("last_arrival").alias("last_arrival_ts"))


BATTALION_LOAD_SQL = f"""
WITH {LATEST_CALLS_SQL},
c AS (SELECT call_number, battalion, min(received_ts) AS received_ts FROM lc
  WHERE battalion IS NOT NULL AND received_ts IS NOT NULL GROUP BY 1, 2)
SELECT call_number, battalion, received_ts,
  (SELECT count(DISTINCT unit_id) FROM lc r WHERE r.battalion = c.battalion AND r.call_number <> c.call_number
    AND r.dispatch_ts <= c.received_ts AND c.received_ts < r.available_ts)::BIGINT AS busy_units,
  (SELECT max(on_scene_ts) FROM lc r WHERE r.battalion = c.battalion AND r.call_number <> c.call_number
    AND r.on_scene_ts < c.received_ts) AS last_arrival_ts
FROM c
"""
