"""How far every airport is from the busiest one, in flights and in miles.

The search spreads from the hub. Each round, the airports whose numbers improved in the last
one pass them on along their routes; it ends when nothing improves. Routes are few compared
to flights, and no task ever holds the whole network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir


def airport_reach(flights: DataFrame) -> DataFrame:
    """Per airport the fewest flights and the shortest way from the airport with most departures.

    A route exists if any flight has its origin and destination; its length is the smallest
    distance given, nulls and negative ones ignored, and a route without one has no miles to
    offer. Both numbers are 0 for the hub and null for airports out of reach. The two may
    belong to different ways. No flights give no rows.
    """
    ensure_checkpoint_dir(flights.sparkSession)
    named = flights.select(F.col("Origin").alias("airport"), F.col("Dest").alias("to"), F.col("Distance").alias("miles"))
    counted = named.groupBy("airport", "to").agg(F.count("*").alias("flights"), F.min(F.when(F.col("miles") >= 0, F.col("miles"))).cast("long").alias("length")).checkpoint()
    routes = counted.select("airport", "to", "length")
    hub = counted.groupBy("airport").agg(F.sum("flights").alias("flights")).orderBy(F.desc("flights"), "airport").limit(1)
    reached = hub.select("airport", F.lit(0).alias("fewest_flights"), F.lit(0).cast("long").alias("shortest_miles")).checkpoint()
    news = reached
    while not news.isEmpty():
        told = (news.join(routes, "airport").groupBy(F.col("to").alias("airport"))
                .agg(F.min(F.col("fewest_flights") + 1).alias("flights"), F.min(F.col("shortest_miles") + F.col("length")).alias("miles")))
        fewer = F.coalesce(F.col("flights") < F.col("fewest_flights"), F.col("fewest_flights").isNull())
        shorter = F.coalesce(F.col("miles") < F.col("shortest_miles"), F.col("miles").isNotNull() & F.col("shortest_miles").isNull())
        both = reached.join(told, "airport", "full").select(
            "airport", F.least("fewest_flights", "flights").alias("fewest_flights"), F.least("shortest_miles", "miles").alias("shortest_miles"),
            F.coalesce(fewer | shorter, F.lit(False)).alias("better")).checkpoint()
        reached, news = both.drop("better"), both.where("better").drop("better")
    airports = routes.select(F.explode(F.array("airport", "to")).alias("airport")).distinct()
    return airports.join(reached, "airport", "left")


AIRPORT_REACH_SQL = """
WITH RECURSIVE r AS (SELECT Origin AS o, Dest AS d, min(CASE WHEN Distance >= 0 THEN Distance END)::BIGINT AS m FROM flights GROUP BY 1, 2),
hub AS (SELECT Origin AS h FROM flights GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
steps(a, n) AS (SELECT h, 0 FROM hub UNION SELECT d, n + 1 FROM steps JOIN r ON o = a WHERE n < 12),
miles(a, n, m) AS (SELECT h, 0, 0::BIGINT FROM hub
  UNION SELECT d, n, min(m) FROM (SELECT r.d, miles.n + 1 AS n, miles.m + r.m AS m FROM miles JOIN r ON o = a WHERE miles.n < 12 AND r.m IS NOT NULL) GROUP BY d, n),
a AS (SELECT o AS airport FROM r UNION SELECT d FROM r)
SELECT airport, (SELECT min(n) FROM steps WHERE steps.a = airport)::INT AS fewest_flights,
  (SELECT min(m) FROM miles WHERE miles.a = airport)::BIGINT AS shortest_miles FROM a
"""
