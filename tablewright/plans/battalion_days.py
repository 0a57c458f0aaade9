"""A daily summary per battalion that is kept current as loads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.temporal import parse_date, parse_timestamp, parse_version_time, seconds_between
from tablewright.plans.call_versions import FIRE_CALLS_LATEST_VERSIONS_SQL, latest_versions, load_key, load_names, pending_loads
from tablewright.plans.oracle_text import date_sql, epoch_sql, time_sql, version_time_sql
from tablewright.streaming.ledger import BatchLedger

_READ = ["row_id", "call_number", "call_date", "battalion", "received_dttm", "dispatch_dttm", "data_as_of", "data_loaded_at"]
_SUMMARY = "call_date date, battalion string, calls bigint, responses bigint, avg_dispatch_minutes double, last_load_date date"


def summarise(latest: DataFrame) -> DataFrame:
    """Calls, responses, mean minutes to dispatch and last load date per call date and battalion."""
    delay = seconds_between(parse_timestamp("received_dttm"), parse_timestamp("dispatch_dttm")) / 60
    return (latest.withColumn("call_date", parse_date("call_date")).where("call_date is not null")
            .groupBy("call_date", "battalion")
            .agg(F.count_distinct("call_number").alias("calls"), F.count("*").alias("responses"),
                 F.avg(delay).alias("avg_dispatch_minutes"),
                 F.max(F.to_date(parse_version_time("data_loaded_at"))).alias("last_load_date")))


def refresh_battalion_days(spark: SparkSession, raw: DataFrame, root: str, max_loads: int | None = None) -> DataFrame:
    """Take in the feed's new loads, or the first ``max_loads`` of them, and return the summary.

    Under ``root`` are the newest version of every unit response and the summary. A run rebuilds
    the days that its rows are dated to, and those that earlier versions of them were dated to;
    other days stay as written. Everything a run writes is recorded in one step with the names
    of its loads, so a run that stops leaves nothing behind and a repeated one changes nothing.
    """
    ledger = BatchLedger(spark, root)
    loads = pending_loads(ledger, raw, max_loads)
    if loads:
        run = ledger.next_batch()
        rows = raw.where(load_key(raw).isin(loads)).select(_READ)
        stored = ledger.read_upserted("responses", rows.schema, latest_versions)
        replaced = stored.join(rows.select("row_id").distinct(), "row_id", "left_semi")
        days = rows.select("call_date").union(replaced.select("call_date")).where("call_date is not null").distinct()
        current = latest_versions(stored.unionByName(rows)).join(days, "call_date", "left_semi")
        ledger.commit(run, {
            **ledger.upsert("responses", rows, rows.schema, latest_versions), "loads": load_names(spark, loads),
            "days": days.select(parse_date("call_date").alias("call_date"), F.lit(run).alias("run")),
            "summary": summarise(current).withColumn("run", F.lit(run))})
    # A day's rows are those of the run that rebuilt it last; a day may have lost all of them.
    rebuilt = ledger.read_all("days", StructType.fromDDL("call_date date, run int")).groupBy("call_date").agg(F.max("run").alias("run"))
    summary = ledger.read_all("summary", StructType.fromDDL(_SUMMARY + ", run int"))
    return summary.join(rebuilt, ["call_date", "run"], "left_semi").drop("run")


BATTALION_DAYS_SQL = f"""
WITH t AS (SELECT *, {date_sql('call_date')} AS d, {time_sql('received_dttm')} AS r, {time_sql('dispatch_dttm')} AS s
           FROM ({FIRE_CALLS_LATEST_VERSIONS_SQL}))
SELECT d AS call_date, battalion, COUNT(DISTINCT call_number)::BIGINT AS calls, COUNT(*)::BIGINT AS responses,
  AVG(({epoch_sql('s')} - {epoch_sql('r')}) / 60.0) AS avg_dispatch_minutes,
  CAST(MAX({version_time_sql('data_loaded_at')}) AS DATE) AS last_load_date
FROM t WHERE d IS NOT NULL GROUP BY 1, 2
"""
