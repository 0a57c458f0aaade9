"""Scheduled flights: dates from parts, routes, daily and carrier summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.codes import signed_minutes
from tablewright.functions.temporal import date_from_parts, unpadded_date_from_parts
from tablewright.sources.catalog import write_partitioned


def flight_date(df: DataFrame):
    return date_from_parts("Year", "Month", "DayOfMonth")


def flight_dates(flights: DataFrame) -> DataFrame:
    """Origin, destination, distance and the true calendar date of every flight."""
    return flights.select("Origin", "Dest", "Distance", flight_date(flights).alias("FlightDate"))


_TRUE_DATE_SQL = ("CASE WHEN Year IS NOT NULL AND Month BETWEEN 1 AND 12 AND DayOfMonth >= 1 "
                  "AND DayOfMonth <= day(last_day(make_date(Year, Month, 1))) "
                  "THEN make_date(Year, Month, DayOfMonth) END")

FLIGHT_DATES_SQL = f"SELECT Origin, Dest, Distance, {_TRUE_DATE_SQL} AS FlightDate FROM flights"


def flight_dates_unpadded(flights: DataFrame) -> DataFrame:
    """The projection with parts joined unpadded and read as yyyyMMdd (NULL unless 8 digits)."""
    return flights.select("Origin", "Dest", "Distance",
                          unpadded_date_from_parts("Year", "Month", "DayOfMonth").alias("FlightDate"))


FLIGHT_DATES_UNPADDED_SQL = """
WITH t AS (SELECT Origin, Dest, Distance, CAST(Year AS VARCHAR) || CAST(Month AS VARCHAR) || CAST(DayOfMonth AS VARCHAR) AS s FROM flights)
SELECT Origin, Dest, Distance,
  CASE WHEN regexp_full_match(s, '[0-9]{8}') THEN CAST(try_strptime(s, '%Y%m%d') AS DATE) END AS FlightDate FROM t
"""


def route_counts(flights: DataFrame) -> DataFrame:
    """Per (origin, destination): flights, cancellations and the most frequent distance.

    ``mode`` keeps a value -> count map per route, bounded by the route's distinct
    distances; ties go to the smallest distance.
    """
    return (flights.groupBy(F.col("Origin").alias("origin"), F.col("Dest").alias("dest"))
            .agg(F.count("*").alias("flights"), F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
                 F.mode("Distance", deterministic=True).cast("int").alias("distance")))


FLIGHT_ROUTE_COUNTS_SQL = """
WITH r AS (SELECT Origin AS origin, Dest AS dest, COUNT(*)::BIGINT AS flights,
             COUNT(*) FILTER (WHERE Cancelled = 1)::BIGINT AS cancelled FROM flights GROUP BY 1, 2),
d AS (SELECT Origin AS origin, Dest AS dest, Distance, COUNT(*) AS n FROM flights WHERE Distance IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT origin, dest, Distance, row_number() OVER (PARTITION BY origin, dest ORDER BY n DESC, Distance) AS rn FROM d)
SELECT r.origin, r.dest, r.flights, r.cancelled, CAST(m.Distance AS INTEGER) AS distance
FROM r LEFT JOIN m ON r.origin = m.origin AND r.dest = m.dest AND m.rn = 1
"""


def flights_per_day(flights: DataFrame) -> DataFrame:
    """Flights and cancellations per true flight date (rows without a valid date left out)."""
    return (flights.select(flight_date(flights).alias("flight_date"), "Cancelled")
            .where(F.col("flight_date").isNotNull()).groupBy("flight_date")
            .agg(F.count("*").alias("flights"), F.count_if(F.col("Cancelled") == 1).alias("cancelled")))


FLIGHTS_PER_DAY_SQL = f"""
WITH t AS (SELECT {_TRUE_DATE_SQL} AS flight_date, Cancelled FROM flights)
SELECT flight_date, COUNT(*)::BIGINT AS flights, COUNT(*) FILTER (WHERE Cancelled = 1)::BIGINT AS cancelled
FROM t WHERE flight_date IS NOT NULL GROUP BY 1
"""


def carrier_monthly_delays(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per carrier, year and month: flights, flights with a numeric arrival delay, the
    mean delay and the share of them more than ``late_minutes`` late."""
    delay = signed_minutes("ArrDelay")
    return (flights.select(F.col("UniqueCarrier").alias("carrier"), F.col("Year").alias("year"),
                           F.col("Month").alias("month"), delay.alias("d"))
            .groupBy("carrier", "year", "month")
            .agg(F.count("*").alias("flights"), F.count("d").alias("with_delay"),
                 F.avg("d").alias("avg_arr_delay"),
                 F.avg(F.when(F.col("d").isNotNull(), (F.col("d") > late_minutes).cast("double")))
                 .alias("late_share")))


CARRIER_MONTHLY_DELAYS_SQL = """
WITH t AS (SELECT UniqueCarrier AS carrier, Year AS year, Month AS month,
             CASE WHEN regexp_full_match(ArrDelay, '-?[0-9]+') THEN TRY_CAST(ArrDelay AS INTEGER) END AS d FROM flights)
SELECT carrier, year, month, COUNT(*)::BIGINT AS flights, COUNT(d)::BIGINT AS with_delay, AVG(d) AS avg_arr_delay,
  AVG(CASE WHEN d IS NOT NULL THEN CAST(d > 15 AS DOUBLE) END) AS late_share FROM t GROUP BY 1, 2, 3
"""


def cancellation_reasons_by_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, cancellations, cancellation rate and cancellations per reason code."""
    cancelled = F.col("Cancelled") == 1

    def by_code(code):
        return F.count_if(cancelled & (F.col("CancellationCode") == code)).alias(f"code_{code.lower()}")
    return (flights.groupBy(F.col("UniqueCarrier").alias("carrier"))
            .agg(F.count("*").alias("flights"), F.count_if(cancelled).alias("cancelled"),
                 by_code("A"), by_code("B"), by_code("C"), by_code("D"))
            .select("carrier", "flights", "cancelled", (F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
                    "code_a", "code_b", "code_c", "code_d"))


CANCELLATION_REASONS_BY_CARRIER_SQL = """
SELECT UniqueCarrier AS carrier, COUNT(*)::BIGINT AS flights, COUNT(*) FILTER (WHERE Cancelled = 1)::BIGINT AS cancelled,
  (COUNT(*) FILTER (WHERE Cancelled = 1)) / COUNT(*) AS cancel_rate,
  COUNT(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'A')::BIGINT AS code_a,
  COUNT(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'B')::BIGINT AS code_b,
  COUNT(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'C')::BIGINT AS code_c,
  COUNT(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'D')::BIGINT AS code_d
FROM flights GROUP BY 1
"""


def top_departure_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k origins with the most departures (ties by origin), ranked 1..k."""
    counted = flights.groupBy(F.col("Origin").alias("origin")).agg(F.count("*").alias("departures"))
    top = counted.orderBy(F.desc("departures"), F.asc("origin")).limit(k)
    w = Window.orderBy(F.desc("departures"), F.asc("origin"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "origin", "departures")


TOP_DEPARTURE_AIRPORTS_SQL = """
WITH a AS (SELECT Origin AS origin, COUNT(*)::BIGINT AS departures FROM flights GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY departures DESC, origin) AS INTEGER) AS rank, origin, departures
FROM a ORDER BY departures DESC, origin LIMIT 10
"""


def write_by_month(flights: DataFrame, path: str, publish_as: str | None = None) -> DataFrame:
    """Write every flight with its true date, partitioned by Year and Month; read it back.

    ``path`` must be new, and readers of the catalog view ``publish_as`` (if given) move to it
    in one step once it is complete.
    """
    back = write_partitioned(flights.withColumn("FlightDate", flight_date(flights)), path, ["Year", "Month"], publish_as)
    return back.select("Year", "Month", "DayOfMonth", "Origin", "Dest", "FlightNum", "FlightDate")


FLIGHTS_PARTITIONED_WRITE_SQL = f"""
SELECT Year, Month, DayOfMonth, Origin, Dest, FlightNum, {_TRUE_DATE_SQL} AS FlightDate FROM flights
"""
