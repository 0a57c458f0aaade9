"""Service-call cleaning and the eleven questions asked of the calls.

``clean_calls`` turns raw feed rows (table names, times as text) into the cleaned frame:
frame names, two DATE columns and eight TIMESTAMP columns, no row dropped. Each question
takes the cleaned frame and returns a small result frame. Every ``*_SQL`` constant states
the same result in DuckDB SQL over the raw ``fire_calls`` table; the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.codes import whole_number
from tablewright.functions.temporal import (
    CALL_DATE_FORMAT, CALL_TIME_FORMAT, parse_date, parse_timestamp, seconds_between, year_range,
)
from tablewright.plans import call_columns as cc
from tablewright.plans.oracle_text import date_sql, epoch_sql, time_sql


def clean_calls(raw: DataFrame, on_error: str = "null") -> DataFrame:
    """Rename the 37 columns to frame names and parse 2 dates and 8 timestamps.

    ``raw`` may carry export headers, table names or frame names. No row is dropped;
    text that does not parse becomes NULL (or raises with ``on_error="raise"``).
    ``data_as_of`` and ``data_loaded_on`` stay text. One projection does all of it, so
    Catalyst prunes any column a later question does not read.
    """
    source, types = cc.resolve_columns(raw), dict(raw.dtypes)
    out = []
    for _, table, frame, typ in cc.CALL_COLUMNS:
        c = F.col(f"`{source[table]}`")
        if types[source[table]] in ("date", "timestamp"):
            pass  # parsed before, as in the ingested table or an earlier cleaned frame
        elif table in cc.DATE_COLUMNS:
            c = parse_date(c, CALL_DATE_FORMAT, on_error)
        elif table in cc.TIME_COLUMNS:
            c = parse_timestamp(c, CALL_TIME_FORMAT, on_error)
        else:
            c = c.cast(typ)
        out.append(c.alias(frame))
    return raw.select(*out)


def dispatch_minutes(calls: DataFrame) -> Column:
    """Reception-to-dispatch delay in minutes, rounded to 2 places half away from zero."""
    return F.round(seconds_between(F.col("received_ts"), F.col("dispatch_ts")) / F.lit(60.0), 2)


# 1. How many distinct call types?
def call_type_cardinality(calls: DataFrame) -> DataFrame:
    """One row: the number of distinct non-NULL call types (0 on empty input)."""
    return calls.agg(F.count_distinct("call_type").cast("bigint").alias("distinct_call_type_count"))


CALL_TYPE_CARDINALITY_SQL = """
SELECT COUNT(DISTINCT call_type)::BIGINT AS distinct_call_type_count FROM fire_calls
"""


# 2. Which call types?
def distinct_call_types(calls: DataFrame) -> DataFrame:
    """Distinct non-NULL call types exactly as stored, ascending."""
    return (calls.where(F.col("call_type").isNotNull())
            .select(F.col("call_type").alias("distinct_call_types")).distinct()
            .orderBy("distinct_call_types"))


DISTINCT_CALL_TYPES_SQL = """
SELECT DISTINCT call_type AS distinct_call_types FROM fire_calls
WHERE call_type IS NOT NULL ORDER BY 1
"""


# 3. Which responses have an original priority of at most 2?
def calls_by_priority(calls: DataFrame, threshold: int = 2, inclusive: bool = True,
                      sort: bool = True) -> DataFrame:
    """Rows whose original priority text is a whole number <= threshold (< when not inclusive).

    Letter codes, fractional text and NULL never qualify. Repeats are kept.
    """
    value = whole_number("original_priority")
    keep = value <= threshold if inclusive else value < threshold
    out = calls.where(keep).select("call_number", "original_priority")
    return out.orderBy("call_number") if sort else out


CALLS_BY_PRIORITY_SQL = """
SELECT call_number, original_priority FROM fire_calls
WHERE regexp_full_match(original_priority, ' *[+-]?[0-9]+ *')
  AND TRY_CAST(trim(original_priority) AS BIGINT) <= 2
"""


# 4. What were the most common call types?
def call_type_counts(calls: DataFrame) -> DataFrame:
    """Rows per non-NULL call type, most first (ties by type)."""
    return (calls.where(F.col("call_type").isNotNull())
            .groupBy("call_type").agg(F.count("*").alias("call_type_count"))
            .orderBy(F.desc("call_type_count"), "call_type"))


CALL_TYPE_COUNTS_SQL = """
SELECT call_type, COUNT(*)::BIGINT AS call_type_count FROM fire_calls
WHERE call_type IS NOT NULL GROUP BY call_type ORDER BY 2 DESC, 1
"""


# 5. Rows per call type and ZIP code.
def calls_by_type_and_zip(calls: DataFrame, by_count: bool = False) -> DataFrame:
    """Rows per (call type, ZIP), both present; sorted by ZIP then type, or by count."""
    out = (calls.where(F.col("call_type").isNotNull() & F.col("zip_code_of_incident").isNotNull())
           .groupBy("call_type", "zip_code_of_incident")
           .agg(F.count("*").alias("call_type_count")))
    if by_count:
        return out.orderBy(F.desc("call_type_count"), "zip_code_of_incident", "call_type")
    return out.orderBy("zip_code_of_incident", "call_type")


CALLS_BY_TYPE_AND_ZIP_SQL = """
SELECT call_type, zipcode_of_incident AS zip_code_of_incident, COUNT(*)::BIGINT AS call_type_count
FROM fire_calls WHERE call_type IS NOT NULL AND zipcode_of_incident IS NOT NULL
GROUP BY call_type, zipcode_of_incident ORDER BY 2, 1
"""


# 6. Which neighbourhoods are in given ZIP codes?
def zip_neighbourhoods(calls: DataFrame, zips=("94102", "94103")) -> DataFrame:
    """Distinct (ZIP, neighbourhood) pairs for the given ZIP codes; NULL neighbourhood kept."""
    return (calls.where(F.col("zip_code_of_incident").isin(list(zips)))
            .select(F.col("zip_code_of_incident").alias("zip_code"),
                    F.col("neighborhood_analysis_boundaries").alias("neighbourhood"))
            .distinct().orderBy(F.asc("zip_code"), F.asc_nulls_first("neighbourhood")))


ZIP_NEIGHBOURHOODS_SQL = """
SELECT DISTINCT zipcode_of_incident AS zip_code, neighborhood AS neighbourhood
FROM fire_calls WHERE zipcode_of_incident IN ('94102', '94103')
"""


# 7. Total number of alarms.
def total_alarms(calls: DataFrame) -> DataFrame:
    """One row: the sum of number_of_alarms over all rows; NULL when no row has a value."""
    return calls.agg(F.sum("number_of_alarms").cast("bigint").alias("total_alarm_sum"))


TOTAL_ALARMS_SQL = """
SELECT SUM(number_of_alarms)::BIGINT AS total_alarm_sum FROM fire_calls
"""


# 8. Which years of call dates are present?
def distinct_call_years(calls: DataFrame, count_only: bool = False) -> DataFrame:
    """Distinct years of the parsed call date, descending, NULL as its own row.

    With ``count_only`` the answer is one row: how many non-NULL years there are.
    """
    years = calls.select(F.year("call_date").alias("distinct_years")).distinct()
    if count_only:
        return years.agg(F.count("distinct_years").alias("distinct_year_count"))
    return years.orderBy(F.desc_nulls_last("distinct_years"))


DISTINCT_CALL_YEARS_SQL = f"""
SELECT DISTINCT CAST(year({date_sql('call_date')}) AS INTEGER) AS distinct_years FROM fire_calls
"""


# 9. Rows per ISO week for calls dated in one year.
def calls_per_week(calls: DataFrame, year: int = 2022, top: int | None = None) -> DataFrame:
    """Rows per ISO week number of call dates in ``year`` (calendar year, ISO week).

    1-2 January of a year can fall in week 52 or 53 and count together with late
    December. ``top`` keeps only the busiest weeks.
    """
    out = (calls.where(year_range(F.col("call_date"), year))
           .groupBy(F.weekofyear("call_date").alias("week_number"))
           .agg(F.count("*").alias("call_count")))
    if top is not None:
        return out.orderBy(F.desc("call_count"), "week_number").limit(top)
    return out


CALLS_PER_WEEK_SQL = f"""
WITH d AS (SELECT {date_sql('call_date')} AS dt FROM fire_calls)
SELECT CAST(weekofyear(dt) AS INTEGER) AS week_number, COUNT(*)::BIGINT AS call_count
FROM d WHERE year(dt) = 2022 GROUP BY 1
"""


# 10. The responses with the largest reception-to-dispatch delay.
def longest_dispatch_delays(calls: DataFrame, k: int = 50) -> DataFrame:
    """The k rows with the largest rounded delay in minutes; ties by call, then times.

    Planned as a top-k (each task keeps k rows), never a full sort.
    """
    timed = (calls.where(F.col("received_ts").isNotNull() & F.col("dispatch_ts").isNotNull())
             .select("call_number",
                     F.col("received_ts").alias("reception_ts"),
                     F.col("dispatch_ts"),
                     dispatch_minutes(calls).alias("response_time_in_minutes")))
    return timed.orderBy(F.desc("response_time_in_minutes"), "call_number",
                         "reception_ts", "dispatch_ts").limit(k)


LONGEST_DISPATCH_DELAYS_SQL = f"""
WITH t AS (
  SELECT call_number, {time_sql('received_dttm')} AS reception_ts,
         {time_sql('dispatch_dttm')} AS dispatch_ts FROM fire_calls)
SELECT call_number, reception_ts, dispatch_ts,
       round(({epoch_sql('dispatch_ts')} - {epoch_sql('reception_ts')}) / 60.0, 2) AS response_time_in_minutes
FROM t WHERE reception_ts IS NOT NULL AND dispatch_ts IS NOT NULL
ORDER BY response_time_in_minutes DESC, call_number, reception_ts, dispatch_ts
LIMIT 50
"""


# 11. Largest delay per neighbourhood in one year.
def neighbourhood_max_delays(calls: DataFrame, year: int = 2018) -> DataFrame:
    """Largest rounded delay per neighbourhood among calls dated in ``year``, descending."""
    return (calls.where(year_range(F.col("call_date"), year)
                        & F.col("neighborhood_analysis_boundaries").isNotNull()
                        & F.col("received_ts").isNotNull() & F.col("dispatch_ts").isNotNull())
            .groupBy(F.col("neighborhood_analysis_boundaries").alias("neighbourhood"))
            .agg(F.max(dispatch_minutes(calls)).alias("max_delay_minutes"))
            .orderBy(F.desc("max_delay_minutes"), "neighbourhood"))


NEIGHBOURHOOD_MAX_DELAYS_SQL = f"""
WITH t AS (
  SELECT neighborhood, {date_sql('call_date')} AS dt, {time_sql('received_dttm')} AS r,
         {time_sql('dispatch_dttm')} AS d FROM fire_calls)
SELECT neighborhood AS neighbourhood,
       max(round(({epoch_sql('d')} - {epoch_sql('r')}) / 60.0, 2)) AS max_delay_minutes
FROM t WHERE year(dt) = 2018 AND neighborhood IS NOT NULL AND r IS NOT NULL AND d IS NOT NULL
GROUP BY 1
"""

# The eleven questions in the order they are asked, under the names of their answers.
QUESTIONS = {
    "call_type_cardinality": call_type_cardinality,
    "distinct_call_types": distinct_call_types,
    "calls_by_priority": calls_by_priority,
    "call_type_counts": call_type_counts,
    "calls_by_type_and_zip": calls_by_type_and_zip,
    "zip_neighbourhoods": zip_neighbourhoods,
    "total_alarms": total_alarms,
    "distinct_call_years": distinct_call_years,
    "calls_per_week": calls_per_week,
    "longest_dispatch_delays": longest_dispatch_delays,
    "neighbourhood_max_delays": neighbourhood_max_delays,
}


def row_count(raw: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats and versions included."""
    return raw.agg(F.count("*").alias("row_count"))


CALLS_ROW_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS row_count FROM fire_calls"


def preview(raw: DataFrame, n: int = 20, order=("row_id", "data_as_of"),
            columns=("call_number", "row_id", "call_type", "received_dttm", "data_as_of")) -> DataFrame:
    """A repeatable preview: the first n rows in the given order (planned as a top-k)."""
    return raw.orderBy(*[F.asc(c) for c in order]).select(*columns).limit(n)


CALLS_PREVIEW_SQL = """
SELECT call_number, row_id, call_type, received_dttm, data_as_of FROM fire_calls
ORDER BY row_id, data_as_of LIMIT 20
"""


def view_call_type_counts(spark, raw: DataFrame, view: str) -> DataFrame:
    """``Call Type, Call Type Count`` answered in SQL over a global view of the export rows.

    The raw rows are published under their export header names as ``global_temp.<view>``
    (readable from any session of the application), then counted with SQL. Counting the
    column itself gives the NULL call type a group with count 0. Most frequent first.
    """
    from tablewright.sources.catalog import publish_global_view
    headed = raw.select(*[F.col(c).alias(cc.HEADER_OF[c]) for c in cc.TABLE_NAMES])
    name = publish_global_view(headed, view)
    return spark.sql(f"""
        SELECT `Call Type`, COUNT(`Call Type`) AS `Call Type Count`
        FROM {name} GROUP BY `Call Type` ORDER BY 2 DESC, 1""")


VIEW_CALL_TYPE_COUNTS_SQL = """
SELECT call_type AS "Call Type", COUNT(call_type)::BIGINT AS "Call Type Count" FROM fire_calls GROUP BY 1
"""


def _clean_sql() -> str:
    from tablewright.plans.oracle_text import date_sql, time_sql
    cols = []
    for _, table, frame, _ in cc.CALL_COLUMNS:
        if table in cc.DATE_COLUMNS:
            cols.append(f"{date_sql(table)} AS {frame}")
        elif table in cc.TIME_COLUMNS:
            cols.append(f"{time_sql(table)} AS {frame}")
        else:
            cols.append(f"{table} AS {frame}")
    return "SELECT " + ", ".join(cols) + " FROM fire_calls"


FIRE_CALLS_CLEAN_SQL = _clean_sql()
