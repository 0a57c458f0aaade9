"""Operational analyses of the service-call feed beyond the eleven questions.

Functions take either the raw feed (table names, text times) or the cleaned frame
(frame names, parsed times); the parameter name says which. ``latest`` means the cleaned
frame of the newest version of every unit response. Each ``*_SQL`` constant states the
same result in DuckDB SQL over the raw ``fire_calls`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.temporal import (
    CALL_DATE_FORMAT, CALL_TIME_FORMAT, VERSION_TIME_FORMAT, minutes_between, parse_date,
    parse_timestamp, parse_version_time, seconds_between,
)
from tablewright.operators.components import connected_components
from tablewright.operators.intervals import peak_concurrency
from tablewright.operators.profile import column_profile
from tablewright.plans import call_columns as cc
from tablewright.plans.call_versions import FIRE_CALLS_LATEST_VERSIONS_SQL, latest_versions
from tablewright.plans.oracle_text import date_sql, epoch_sql, time_sql, version_time_sql
from tablewright.plans.service_calls import clean_calls

NEIGHBOURHOOD = "neighborhood_analysis_boundaries"


def latest_clean(raw: DataFrame) -> DataFrame:
    """The cleaned frame of the newest version of every unit response."""
    return clean_calls(latest_versions(raw, whole_rows=False))


# A DuckDB view of the newest versions, cleaned, for the statements below.
LATEST_CALLS_SQL = f"""latest AS ({FIRE_CALLS_LATEST_VERSIONS_SQL}),
lc AS (SELECT *, {date_sql('call_date')} AS call_dt,
  {time_sql('received_dttm')} AS received_ts, {time_sql('dispatch_dttm')} AS dispatch_ts,
  {time_sql('response_dttm')} AS response_ts, {time_sql('on_scene_dttm')} AS on_scene_ts,
  {time_sql('transport_dttm')} AS transport_ts, {time_sql('hospital_dttm')} AS hospital_ts,
  {time_sql('available_dttm')} AS available_ts FROM latest)"""

_CLEAN_CTE = f"""c AS (SELECT *, {date_sql('call_date')} AS call_dt,
  {time_sql('received_dttm')} AS received_ts, {time_sql('dispatch_dttm')} AS dispatch_ts
  FROM fire_calls)"""


# ---- conversion audit and validation ------------------------------------------------

_CONVERTED = [("call_date", "call_date", CALL_DATE_FORMAT), ("watch_date", "watch_date", CALL_DATE_FORMAT)] + [
    (t, f, CALL_TIME_FORMAT) for t, f in cc.TIME_COLUMNS.items()]


def _parse(column: str, fmt: str) -> Column:
    if fmt == CALL_DATE_FORMAT:
        return parse_date(column, fmt)
    return parse_timestamp(column, fmt)


def conversion_audit(raw: DataFrame) -> DataFrame:
    """Per converted column: input rows, NULL inputs, parsed and failed texts (one scan)."""
    aggs = []
    for table, frame, fmt in _CONVERTED:
        text = F.col(table)
        aggs += [F.count_if(text.isNull()).alias(f"{frame}__null"),
                 F.count_if(text.isNotNull() & _parse(table, fmt).isNotNull()).alias(f"{frame}__ok"),
                 F.count_if(text.isNotNull() & _parse(table, fmt).isNull()).alias(f"{frame}__bad")]
    wide = raw.agg(F.count("*").alias("row_count"), *aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(frame).alias("column_name"), F.col("row_count"),
                 F.col(f"{frame}__null").alias("null_inputs"), F.col(f"{frame}__ok").alias("parsed"),
                 F.col(f"{frame}__bad").alias("failed"))
        for i, (_, frame, _) in enumerate(_CONVERTED)]))
    return wide.select(rows.alias("r")).select("r.*").orderBy("pos").drop("pos")


FIRE_CALLS_CONVERSION_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{frame}' AS column_name, COUNT(*)::BIGINT AS row_count,
  COUNT(*) FILTER (WHERE {table} IS NULL)::BIGINT AS null_inputs,
  COUNT(*) FILTER (WHERE {table} IS NOT NULL AND {(date_sql if fmt == CALL_DATE_FORMAT else time_sql)(table)} IS NOT NULL)::BIGINT AS parsed,
  COUNT(*) FILTER (WHERE {table} IS NOT NULL AND {(date_sql if fmt == CALL_DATE_FORMAT else time_sql)(table)} IS NULL)::BIGINT AS failed
FROM fire_calls""" for table, frame, fmt in _CONVERTED)

# Checked columns of validation, in source order, with their formats.
_VALIDATED = [(t, CALL_DATE_FORMAT) for t in cc.DATE_COLUMNS] + [
    (t, CALL_TIME_FORMAT) for t in cc.TIME_COLUMNS] + [(t, VERSION_TIME_FORMAT) for t in cc.VERSION_COLUMNS]
_VALIDATED.sort(key=lambda p: cc.TABLE_NAMES.index(p[0]))


def bad_columns(raw: DataFrame) -> Column:
    """Array of header names whose non-NULL text does not parse, in source column order."""
    flags = []
    for table, fmt in _VALIDATED:
        parsed = parse_version_time(table) if fmt == VERSION_TIME_FORMAT else _parse(table, fmt)
        flags.append(F.when(F.col(table).isNotNull() & parsed.isNull(), F.lit(cc.HEADER_OF[table])))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, bad rows as ``row_id, data_as_of, bad_columns``)."""
    checked = raw.withColumn("_bad", bad_columns(raw))
    good = checked.where(F.size("_bad") == 0).drop("_bad")
    bad = checked.where(F.size("_bad") > 0).select("row_id", "data_as_of", F.col("_bad").alias("bad_columns"))
    return good, bad


def _bad_sql() -> str:
    parts = []
    for table, fmt in _VALIDATED:
        p = {CALL_DATE_FORMAT: date_sql, CALL_TIME_FORMAT: time_sql, VERSION_TIME_FORMAT: version_time_sql}[fmt](table)
        parts.append(f"CASE WHEN {table} IS NOT NULL AND {p} IS NULL THEN '{cc.HEADER_OF[table]}' END")
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


CALLS_VALIDATION_QUARANTINE_SQL = f"""
WITH b AS (SELECT row_id, data_as_of, {_bad_sql()} AS bad_columns FROM fire_calls)
SELECT * FROM b WHERE len(bad_columns) > 0
"""


def column_profile_of_calls(raw: DataFrame) -> DataFrame:
    """Profile of every raw column under its export header."""
    return column_profile(raw.select(*cc.TABLE_NAMES), [cc.HEADER_OF[c] for c in cc.TABLE_NAMES])


CALLS_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{cc.HEADER_OF[c]}' AS column_name, COUNT(*)::BIGINT AS row_count,
  (COUNT(*) - COUNT({c}))::BIGINT AS null_count, COUNT(DISTINCT CAST({c} AS VARCHAR))::BIGINT AS distinct_count,
  MIN(length(CAST({c} AS VARCHAR)))::INTEGER AS min_length, MAX(length(CAST({c} AS VARCHAR)))::INTEGER AS max_length
FROM fire_calls""" for c in cc.TABLE_NAMES)


# ---- load timing ----------------------------------------------------------------------

def late_arrivals_by_load(raw: DataFrame, days: int = 7) -> DataFrame:
    """Per load date: rows loaded, rows received more than ``days`` before their load, max lag."""
    loaded = parse_version_time("data_loaded_at")
    received = parse_timestamp("received_dttm")
    lag = seconds_between(received, loaded)
    return (raw.select(loaded.alias("_l"), lag.alias("_lag"))
            .where(F.col("_l").isNotNull())
            .groupBy(F.to_date("_l").alias("load_date"))
            .agg(F.count("*").alias("rows_loaded"),
                 F.count_if(F.col("_lag") > days * 86400).alias("late_rows"),
                 F.max(F.col("_lag") / F.lit(86400.0)).alias("max_lag_days")))


LATE_ARRIVALS_BY_LOAD_SQL = f"""
WITH t AS (SELECT {version_time_sql('data_loaded_at')} AS l, {time_sql('received_dttm')} AS r FROM fire_calls),
u AS (SELECT l, {epoch_sql('l')} - {epoch_sql('r')} AS lag FROM t WHERE l IS NOT NULL)
SELECT CAST(l AS DATE) AS load_date, COUNT(*)::BIGINT AS rows_loaded,
  COUNT(*) FILTER (WHERE lag > 604800)::BIGINT AS late_rows, MAX(lag / 86400.0) AS max_lag_days
FROM u GROUP BY 1
"""


# ---- calendar patterns (cleaned frame) ------------------------------------------------

def calls_by_hour_and_weekday(calls: DataFrame) -> DataFrame:
    """Distinct calls per (weekday 1=Monday..7, hour of reception)."""
    return (calls.where(F.col("received_ts").isNotNull())
            .groupBy((F.weekday("received_ts") + 1).alias("weekday"), F.hour("received_ts").alias("hour"))
            .agg(F.count_distinct("call_number").alias("calls")))


CALLS_BY_HOUR_AND_WEEKDAY_SQL = f"""
WITH {_CLEAN_CTE}
SELECT CAST(isodow(received_ts) AS INTEGER) AS weekday, CAST(hour(received_ts) AS INTEGER) AS hour,
  COUNT(DISTINCT call_number)::BIGINT AS calls FROM c WHERE received_ts IS NOT NULL GROUP BY 1, 2
"""


def monthly_calls_by_group(calls: DataFrame) -> DataFrame:
    """Distinct calls per month of the call date and call type group (NULL group kept)."""
    return (calls.where(F.col("call_date").isNotNull())
            .groupBy(F.trunc("call_date", "month").alias("month"), "call_type_group")
            .agg(F.count_distinct("call_number").alias("calls")))


MONTHLY_CALLS_BY_GROUP_SQL = f"""
WITH {_CLEAN_CTE}
SELECT CAST(date_trunc('month', call_dt) AS DATE) AS month, call_type_group,
  COUNT(DISTINCT call_number)::BIGINT AS calls FROM c WHERE call_dt IS NOT NULL GROUP BY 1, 2
"""


def daily_call_counts_filled(calls: DataFrame) -> DataFrame:
    """Distinct calls on every day from the first to the last call date, 0 on quiet days.

    The calendar is generated from the span (one row per day) and joined to the daily
    counts; both sides are one row per day.
    """
    dated = calls.where(F.col("call_date").isNotNull())
    daily = dated.groupBy("call_date").agg(F.count_distinct("call_number").alias("calls"))
    span = dated.agg(F.min("call_date").alias("lo"), F.max("call_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("call_date"))
    return (days.join(daily, on="call_date", how="left")
            .select("call_date", F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls")))


DAILY_CALL_COUNTS_FILLED_SQL = f"""
WITH {_CLEAN_CTE},
d AS (SELECT call_dt, COUNT(DISTINCT call_number) AS calls FROM c WHERE call_dt IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(MIN(call_dt), MAX(call_dt), INTERVAL 1 DAY)) AS DATE) AS call_date
      FROM c WHERE call_dt IS NOT NULL HAVING MIN(call_dt) IS NOT NULL)
SELECT s.call_date, COALESCE(d.calls, 0)::BIGINT AS calls FROM s LEFT JOIN d ON s.call_date = d.call_dt
"""


def rolling_7day_calls_by_battalion(calls: DataFrame) -> DataFrame:
    """Daily distinct calls per battalion and their trailing seven-calendar-day total."""
    daily = (calls.where(F.col("call_date").isNotNull() & F.col("battalion").isNotNull())
             .groupBy("battalion", "call_date").agg(F.count_distinct("call_number").alias("daily_calls")))
    w = Window.partitionBy("battalion").orderBy(F.unix_date("call_date")).rangeBetween(-6, 0)
    return daily.withColumn("calls_7d", F.sum("daily_calls").over(w).cast("bigint"))


ROLLING_7DAY_CALLS_BY_BATTALION_SQL = f"""
WITH {_CLEAN_CTE},
d AS (SELECT battalion, call_dt AS call_date, COUNT(DISTINCT call_number)::BIGINT AS daily_calls
      FROM c WHERE call_dt IS NOT NULL AND battalion IS NOT NULL GROUP BY 1, 2)
SELECT battalion, call_date, daily_calls,
  (SUM(daily_calls) OVER (PARTITION BY battalion ORDER BY call_date
     RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))::BIGINT AS calls_7d FROM d
"""


def neighbourhood_yearly_rank(calls: DataFrame) -> DataFrame:
    """Distinct calls per (year, neighbourhood), ranked within the year (ties share a rank)."""
    counted = (calls.where(F.col("call_date").isNotNull() & F.col(NEIGHBOURHOOD).isNotNull())
               .groupBy(F.year("call_date").alias("year"), F.col(NEIGHBOURHOOD).alias("neighbourhood"))
               .agg(F.count_distinct("call_number").alias("calls")))
    w = Window.partitionBy("year").orderBy(F.desc("calls"))
    return counted.withColumn("rank", F.rank().over(w).cast("int"))


NEIGHBOURHOOD_YEARLY_RANK_SQL = f"""
WITH {_CLEAN_CTE},
n AS (SELECT CAST(year(call_dt) AS INTEGER) AS year, neighborhood AS neighbourhood,
      COUNT(DISTINCT call_number)::BIGINT AS calls FROM c
      WHERE call_dt IS NOT NULL AND neighborhood IS NOT NULL GROUP BY 1, 2)
SELECT year, neighbourhood, calls, CAST(rank() OVER (PARTITION BY year ORDER BY calls DESC) AS INTEGER) AS rank FROM n
"""


def top_addresses(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k addresses with the most distinct calls, ties by address (code point order)."""
    counted = (raw.where(F.col("address").isNotNull())
               .groupBy("address").agg(F.count_distinct("call_number").alias("calls")))
    top = counted.orderBy(F.desc("calls"), F.asc("address")).limit(k)
    w = Window.orderBy(F.desc("calls"), F.asc("address"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "address", "calls")


TOP_ADDRESSES_SQL = """
WITH a AS (SELECT address, COUNT(DISTINCT call_number)::BIGINT AS calls FROM fire_calls
           WHERE address IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, address COLLATE "binary") AS INTEGER) AS rank, address, calls
FROM a ORDER BY calls DESC, address COLLATE "binary" LIMIT 20
"""


# ---- approximate summaries ------------------------------------------------------------

def approx_distinct_incidents_by_neighbourhood(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct incidents per neighbourhood (relative error ~rsd)."""
    return (raw.where(F.col("neighborhood").isNotNull())
            .groupBy(F.col("neighborhood").alias("neighbourhood"))
            .agg(F.approx_count_distinct("incident_number", rsd).cast("double").alias("approx_incidents")))


def approx_frequent_addresses(raw: DataFrame, min_share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Addresses with at least ``min_share`` of all rows, counts within ``error * N``.

    One aggregate over one scan: a sketch of bounded size and the number of rows.
    """
    tracked, most = int(8 / error), int(1 / (min_share - error)) + 2  # one place more for the null address
    seen = raw.agg(F.expr(f"approx_top_k(address, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    return (seen.select("n", F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") >= (min_share - error) * F.col("n")))
            .select(F.col("item").alias("address"), F.col("count").cast("bigint").alias("approx_rows")))


def _timed_delays(latest: DataFrame) -> DataFrame:
    return (latest.where(F.col("received_ts").isNotNull() & F.col("dispatch_ts").isNotNull())
            .withColumn("delay", seconds_between(F.col("received_ts"), F.col("dispatch_ts"))))


def dispatch_delay_percentiles_approx(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 delay per battalion; rank error about responses / accuracy."""
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (_timed_delays(latest).where(F.col("battalion").isNotNull())
            .groupBy("battalion").agg(F.count("*").alias("responses"), q.alias("q"))
            .select("battalion", "responses", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def dispatch_delay_median_by_battalion(latest: DataFrame) -> DataFrame:
    """Exact median and maximum delay per battalion and reception year.

    ``percentile`` keeps a value -> count map per group and merges partial maps, so its
    memory grows with the distinct delays of a group, not with its rows.
    """
    return (_timed_delays(latest).where(F.col("battalion").isNotNull())
            .groupBy("battalion", F.year("received_ts").alias("year"))
            .agg(F.count("*").alias("responses"),
                 F.percentile("delay", 0.5).cast("double").alias("median_delay_seconds"),
                 F.max("delay").cast("bigint").alias("max_delay_seconds")))


DISPATCH_DELAY_MEDIAN_BY_BATTALION_SQL = f"""
WITH {LATEST_CALLS_SQL},
d AS (SELECT battalion, received_ts, {epoch_sql('dispatch_ts')} - {epoch_sql('received_ts')} AS delay
      FROM lc WHERE battalion IS NOT NULL AND received_ts IS NOT NULL AND dispatch_ts IS NOT NULL)
SELECT battalion, CAST(year(received_ts) AS INTEGER) AS year, COUNT(*)::BIGINT AS responses,
  CAST(quantile_cont(delay, 0.5) AS DOUBLE) AS median_delay_seconds, MAX(delay)::BIGINT AS max_delay_seconds
FROM d GROUP BY 1, 2
"""


def dispatch_delay_outliers(latest: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Responses whose delay exceeds their call type's mean by more than ``sigmas`` sample SDs.

    Per-type statistics come from a partial aggregation and are joined back on call
    type; adaptive execution broadcasts the statistics (one row per type) once their
    measured size is small, and splits a skewed type otherwise.
    """
    timed = _timed_delays(latest).where(F.col("call_type").isNotNull())
    stats = timed.groupBy("call_type").agg(F.avg("delay").alias("mean_delay"),
                                           F.stddev_samp("delay").alias("std_delay"))
    return (timed.join(stats, on="call_type")
            .where(F.col("std_delay").isNotNull()
                   & (F.col("delay") > F.col("mean_delay") + F.lit(sigmas) * F.col("std_delay")))
            .select("row_id", "call_type", F.col("delay").cast("bigint").alias("delay_seconds"),
                    "mean_delay", "std_delay"))


DISPATCH_DELAY_OUTLIERS_SQL = f"""
WITH {LATEST_CALLS_SQL},
d AS (SELECT row_id, call_type, {epoch_sql('dispatch_ts')} - {epoch_sql('received_ts')} AS delay
      FROM lc WHERE call_type IS NOT NULL AND received_ts IS NOT NULL AND dispatch_ts IS NOT NULL),
s AS (SELECT call_type, AVG(delay) AS mean_delay, STDDEV_SAMP(delay) AS std_delay FROM d GROUP BY 1)
SELECT row_id, d.call_type, delay::BIGINT AS delay_seconds, mean_delay, std_delay
FROM d JOIN s ON d.call_type = s.call_type
WHERE std_delay IS NOT NULL AND delay > mean_delay + 3 * std_delay
"""


# ---- response stages, transports, units (newest versions) ------------------------------

def response_stage_durations(latest: DataFrame) -> DataFrame:
    """Per call type (NULL kept): responses and the mean minutes of each response stage."""
    def stage(a, b):
        return F.avg(minutes_between(F.col(a), F.col(b)))
    return latest.groupBy("call_type").agg(
        F.count("*").alias("responses"),
        stage("received_ts", "dispatch_ts").alias("avg_to_dispatch"),
        stage("dispatch_ts", "response_ts").alias("avg_to_response"),
        stage("response_ts", "on_scene_ts").alias("avg_to_scene"),
        stage("on_scene_ts", "available_ts").alias("avg_on_scene_to_available"))


def _avg_minutes_sql(a: str, b: str) -> str:
    return f"AVG(({epoch_sql(b)} - {epoch_sql(a)}) / 60.0)"


RESPONSE_STAGE_DURATIONS_SQL = f"""
WITH {LATEST_CALLS_SQL}
SELECT call_type, COUNT(*)::BIGINT AS responses,
  {_avg_minutes_sql('received_ts', 'dispatch_ts')} AS avg_to_dispatch,
  {_avg_minutes_sql('dispatch_ts', 'response_ts')} AS avg_to_response,
  {_avg_minutes_sql('response_ts', 'on_scene_ts')} AS avg_to_scene,
  {_avg_minutes_sql('on_scene_ts', 'available_ts')} AS avg_on_scene_to_available
FROM lc GROUP BY 1
"""


def transport_rate_by_call_type(latest: DataFrame) -> DataFrame:
    """Per call type (NULL kept): responses, transports (parsed transport time) and their share."""
    return (latest.groupBy("call_type")
            .agg(F.count("*").alias("responses"), F.count("transport_ts").alias("transports"))
            .withColumn("transport_rate", F.col("transports") / F.col("responses")))


TRANSPORT_RATE_BY_CALL_TYPE_SQL = f"""
WITH {LATEST_CALLS_SQL}
SELECT call_type, COUNT(*)::BIGINT AS responses, COUNT(transport_ts)::BIGINT AS transports,
  COUNT(transport_ts) / COUNT(*) AS transport_rate FROM lc GROUP BY 1
"""


def unit_response_funnel(latest: DataFrame) -> DataFrame:
    """Per call type (NULL kept): responses, and the shares with a readable time of each stage."""
    stages = ["dispatch", "on_scene", "transport", "hospital"]
    return latest.groupBy("call_type").agg(
        F.count("*").alias("responses"),
        *[(F.count(f"{stage}_ts") / F.count("*")).alias(f"{stage}_share") for stage in stages])


UNIT_RESPONSE_FUNNEL_SQL = f"""
WITH {LATEST_CALLS_SQL}
SELECT call_type, COUNT(*)::BIGINT AS responses, COUNT(dispatch_ts) / COUNT(*) AS dispatch_share,
  COUNT(on_scene_ts) / COUNT(*) AS on_scene_share, COUNT(transport_ts) / COUNT(*) AS transport_share,
  COUNT(hospital_ts) / COUNT(*) AS hospital_share FROM lc GROUP BY 1
"""


def neighbourhood_backfill(latest: DataFrame) -> DataFrame:
    """Each unit response with its neighbourhood, a missing one taken from its address.

    The most frequent neighbourhood given at exactly that address fills the gap, the first in
    binary order among equals. Without an address, or where none is given there, it stays NULL.
    """
    given = (latest.where(F.col("address").isNotNull() & F.col(NEIGHBOURHOOD).isNotNull())
             .groupBy("address", NEIGHBOURHOOD).agg(F.count("*").alias("n")))
    usual = given.groupBy("address").agg(
        F.min(F.struct(-F.col("n"), F.col(NEIGHBOURHOOD).alias("name")))["name"].alias("usual"))
    missing = F.col(NEIGHBOURHOOD).isNull()
    return latest.select("row_id", "address", NEIGHBOURHOOD).join(usual, "address", "left").select(
        "row_id", F.coalesce(NEIGHBOURHOOD, "usual").alias("neighbourhood"),
        (missing & F.col("usual").isNotNull()).alias("was_filled"))


NEIGHBOURHOOD_BACKFILL_SQL = f"""
WITH latest AS ({FIRE_CALLS_LATEST_VERSIONS_SQL}),
n AS (SELECT address, neighborhood, COUNT(*) AS n FROM latest
      WHERE address IS NOT NULL AND neighborhood IS NOT NULL GROUP BY 1, 2),
u AS (SELECT address, neighborhood AS usual FROM n
      QUALIFY row_number() OVER (PARTITION BY address ORDER BY n DESC, neighborhood) = 1)
SELECT row_id, COALESCE(neighborhood, usual) AS neighbourhood,
  neighborhood IS NULL AND usual IS NOT NULL AS was_filled FROM latest LEFT JOIN u USING (address)
"""


def hospital_turnaround_by_neighbourhood(latest: DataFrame) -> DataFrame:
    """Per neighbourhood: transports timed at both ends, mean and max minutes to hospital."""
    minutes = minutes_between(F.col("transport_ts"), F.col("hospital_ts"))
    return (latest.where(F.col(NEIGHBOURHOOD).isNotNull() & F.col("transport_ts").isNotNull()
                         & F.col("hospital_ts").isNotNull())
            .groupBy(F.col(NEIGHBOURHOOD).alias("neighbourhood"))
            .agg(F.count("*").alias("transports"), F.avg(minutes).alias("avg_minutes"),
                 F.max(minutes).alias("max_minutes")))


HOSPITAL_TURNAROUND_BY_NEIGHBOURHOOD_SQL = f"""
WITH {LATEST_CALLS_SQL},
m AS (SELECT neighborhood, ({epoch_sql('hospital_ts')} - {epoch_sql('transport_ts')}) / 60.0 AS mins
      FROM lc WHERE neighborhood IS NOT NULL AND transport_ts IS NOT NULL AND hospital_ts IS NOT NULL)
SELECT neighborhood AS neighbourhood, COUNT(*)::BIGINT AS transports, AVG(mins) AS avg_minutes,
  MAX(mins) AS max_minutes FROM m GROUP BY 1
"""


def first_unit_on_scene(latest: DataFrame) -> DataFrame:
    """Per call: the first unit on scene (ties by unit id) and minutes from reception.

    ``min_by`` over a (time, unit) key is a partial aggregation: no sort of a call's rows.
    """
    first = (latest.where(F.col("on_scene_ts").isNotNull())
             .groupBy("call_number")
             .agg(F.min_by(F.struct("unit_id", "on_scene_ts", "received_ts"),
                           F.struct("on_scene_ts", "unit_id")).alias("f")))
    return first.select("call_number", F.col("f.unit_id").alias("first_unit"),
                        F.col("f.on_scene_ts").alias("on_scene_ts"),
                        minutes_between(F.col("f.received_ts"), F.col("f.on_scene_ts")).alias("minutes_to_scene"))


FIRST_UNIT_ON_SCENE_SQL = f"""
WITH {LATEST_CALLS_SQL},
r AS (SELECT call_number, unit_id, on_scene_ts, received_ts,
        row_number() OVER (PARTITION BY call_number ORDER BY on_scene_ts, unit_id) AS rn
      FROM lc WHERE on_scene_ts IS NOT NULL)
SELECT call_number, unit_id AS first_unit, on_scene_ts,
  ({epoch_sql('on_scene_ts')} - {epoch_sql('received_ts')}) / 60.0 AS minutes_to_scene FROM r WHERE rn = 1
"""


def priority_change_counts(latest_raw: DataFrame) -> DataFrame:
    """Responses per (original, final) priority pair, and whether the pair is a change."""
    o, f = F.col("original_priority"), F.col("final_priority")
    return (latest_raw.groupBy("original_priority", "final_priority").agg(F.count("*").alias("responses"))
            .withColumn("changed", F.when(o.isNotNull() & f.isNotNull(), o != f)))


PRIORITY_CHANGE_COUNTS_SQL = f"""
WITH {LATEST_CALLS_SQL}
SELECT original_priority, final_priority, COUNT(*)::BIGINT AS responses,
  CASE WHEN original_priority IS NOT NULL AND final_priority IS NOT NULL
       THEN original_priority <> final_priority END AS changed
FROM latest GROUP BY 1, 2
"""


def units_per_incident(latest: DataFrame) -> DataFrame:
    """Per incident: distinct calls, distinct units, unit responses, first reception time."""
    return latest.groupBy("incident_number").agg(
        F.count_distinct("call_number").alias("call_count"),
        F.count_distinct("unit_id").alias("unit_count"),
        F.count("*").alias("unit_responses"),
        F.min("received_ts").alias("first_received_ts"))


UNITS_PER_INCIDENT_SQL = f"""
WITH {LATEST_CALLS_SQL}
SELECT incident_number, COUNT(DISTINCT call_number)::BIGINT AS call_count,
  COUNT(DISTINCT unit_id)::BIGINT AS unit_count, COUNT(*)::BIGINT AS unit_responses,
  MIN(received_ts) AS first_received_ts FROM lc GROUP BY 1
"""


def unit_monthly_workload(latest: DataFrame) -> DataFrame:
    """Per unit and month of reception: responses and minutes busy (dispatch to available)."""
    busy = F.when(F.col("dispatch_ts").isNotNull() & F.col("available_ts").isNotNull()
                  & (F.col("available_ts") >= F.col("dispatch_ts")),
                  minutes_between(F.col("dispatch_ts"), F.col("available_ts")))
    return (latest.where(F.col("received_ts").isNotNull())
            .groupBy("unit_id", F.trunc(F.to_date("received_ts"), "month").alias("month"))
            .agg(F.count("*").alias("responses"),
                 F.coalesce(F.sum(busy), F.lit(0.0)).alias("busy_minutes")))


UNIT_MONTHLY_WORKLOAD_SQL = f"""
WITH {LATEST_CALLS_SQL}
SELECT unit_id, CAST(date_trunc('month', received_ts) AS DATE) AS month, COUNT(*)::BIGINT AS responses,
  COALESCE(SUM(CASE WHEN dispatch_ts IS NOT NULL AND available_ts IS NOT NULL AND available_ts >= dispatch_ts
    THEN ({epoch_sql('available_ts')} - {epoch_sql('dispatch_ts')}) / 60.0 END), 0.0) AS busy_minutes
FROM lc WHERE received_ts IS NOT NULL GROUP BY 1, 2
"""


def unit_concurrency_peak(latest: DataFrame) -> DataFrame:
    """Per battalion and dispatch date: busy intervals and the peak of distinct busy units."""
    busy = latest.where(F.col("battalion").isNotNull() & F.col("dispatch_ts").isNotNull()
                        & F.col("available_ts").isNotNull() & (F.col("available_ts") > F.col("dispatch_ts"))) \
        .select("battalion", F.to_date("dispatch_ts").alias("dispatch_date"), "unit_id",
                "dispatch_ts", "available_ts")
    return peak_concurrency(busy, ["battalion", "dispatch_date"], "unit_id", "dispatch_ts", "available_ts")


# ---- related calls ----------------------------------------------------------------------

def related_call_groups(raw: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Connected groups of calls linked by a shared incident, or by the same address with
    reception times at most ``window_seconds`` apart.

    Links are built without pairing all calls of a group: every call of an incident is
    linked to the incident's smallest call, and calls at one address are linked to their
    predecessor in reception order (two calls within the window are then connected
    through every call between them). To keep a busy address from landing in one task,
    time is cut into buckets of ``window_seconds``: calls are chained inside each
    (address, bucket), and the last call of a bucket is linked to the first call of the
    next bucket when they are close enough.
    """
    received = parse_timestamp("received_dttm")
    nodes = raw.select(F.col("call_number").alias("node")).distinct()

    by_incident = raw.groupBy("incident_number").agg(F.min("call_number").alias("root"))
    incident_edges = (raw.select("incident_number", "call_number").distinct()
                      .join(by_incident, on="incident_number")
                      .select(F.col("call_number").alias("src"), F.col("root").alias("dst")))

    stamped = (raw.where(F.col("address").isNotNull())
               .select("address", "call_number", F.unix_timestamp(received).alias("t"))
               .where(F.col("t").isNotNull()).distinct()
               .withColumn("bucket", F.floor(F.col("t") / window_seconds)))
    w = Window.partitionBy("address", "bucket").orderBy("t", "call_number")
    chained = stamped.select("address", "bucket", "call_number", "t",
                             F.lag("call_number").over(w).alias("prev_call"),
                             F.lag("t").over(w).alias("prev_t"))
    inside = chained.where(F.col("prev_call").isNotNull() & (F.col("t") - F.col("prev_t") <= window_seconds)) \
        .select(F.col("call_number").alias("src"), F.col("prev_call").alias("dst"))
    ends = stamped.groupBy("address", "bucket").agg(
        F.min_by(F.struct("t", "call_number"), F.struct("t", "call_number")).alias("first"),
        F.max_by(F.struct("t", "call_number"), F.struct("t", "call_number")).alias("last"))
    nxt = ends.select("address", (F.col("bucket") - 1).alias("bucket"), F.col("first").alias("next_first"))
    across = (ends.join(nxt, on=["address", "bucket"])
              .where(F.col("next_first.t") - F.col("last.t") <= window_seconds)
              .select(F.col("next_first.call_number").alias("src"), F.col("last.call_number").alias("dst")))

    edges = incident_edges.unionByName(inside).unionByName(across)
    labelled = connected_components(nodes, edges)
    sizes = labelled.groupBy("component").agg(F.count("*").alias("group_size"))
    return (labelled.join(sizes, on="component")
            .select(F.col("node").alias("call_number"), F.col("component").alias("group_id"), "group_size"))


UNIT_CONCURRENCY_PEAK_SQL = f"""
WITH {LATEST_CALLS_SQL},
busy AS (SELECT battalion, CAST(dispatch_ts AS DATE) AS d, unit_id, dispatch_ts AS s, available_ts AS e FROM lc
         WHERE battalion IS NOT NULL AND dispatch_ts IS NOT NULL AND available_ts IS NOT NULL
           AND available_ts > dispatch_ts),
counted AS (SELECT battalion, d, COUNT(*)::BIGINT AS intervals FROM busy GROUP BY 1, 2),
instants AS (SELECT DISTINCT battalion, d, s AS t FROM busy),
covering AS (SELECT i.battalion, i.d, i.t, COUNT(DISTINCT b.unit_id) AS n FROM instants i JOIN busy b
             ON b.battalion = i.battalion AND b.d = i.d AND b.s <= i.t AND i.t < b.e GROUP BY 1, 2, 3)
SELECT c.battalion, c.d AS dispatch_date, c.intervals, MAX(v.n)::BIGINT AS peak_units
FROM counted c JOIN covering v ON c.battalion = v.battalion AND c.d = v.d GROUP BY 1, 2, 3
"""

RELATED_CALL_GROUPS_SQL = f"""
WITH RECURSIVE c AS (SELECT call_number, incident_number, address,
                            epoch({time_sql('received_dttm')})::BIGINT AS t FROM fire_calls),
nodes AS (SELECT DISTINCT call_number AS node FROM c),
edges AS (SELECT DISTINCT a.call_number AS src, b.call_number AS dst FROM c a JOIN c b
            ON a.incident_number = b.incident_number
          UNION
          SELECT DISTINCT a.call_number, b.call_number FROM c a JOIN c b
            ON a.address = b.address AND a.t IS NOT NULL AND b.t IS NOT NULL AND abs(a.t - b.t) <= 600),
reach(node, comp) AS (SELECT node, node FROM nodes
                      UNION SELECT e.dst, r.comp FROM reach r JOIN edges e ON r.node = e.src),
labels AS (SELECT node, MIN(comp) AS group_id FROM reach GROUP BY 1)
SELECT node AS call_number, group_id, (COUNT(*) OVER (PARTITION BY group_id))::BIGINT AS group_size FROM labels
"""
