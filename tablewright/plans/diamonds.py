"""Diamond listings: prices by colour, cut and clarity, re-listed stones, a price model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.codes import normalised_grade

ATTRIBUTES = ["carat", "cut", "color", "clarity", "depth", "table_pct", "price", "x", "y", "z"]


def average_by(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Mean of ``value`` per distinct ``key`` (NULL key is a group), ascending by key."""
    return (df.select(key, value).groupBy(key)
            .agg(F.avg(value).cast("double").alias(name or f"avg_{value}"))
            .orderBy(F.asc_nulls_first(key)))


def price_by_color(diamonds: DataFrame) -> DataFrame:
    """Average price per colour value, exact text, NULL colour as one group."""
    return average_by(diamonds, "color", "price", "avg_price")


DIAMOND_PRICE_BY_COLOR_SQL = """
SELECT color, AVG(price)::DOUBLE AS avg_price FROM diamonds GROUP BY color
"""


def price_stats_by_cut_color(diamonds: DataFrame) -> DataFrame:
    """Listings and price statistics per cut and normalised colour (trimmed, upper-case)."""
    return (diamonds.groupBy("cut", normalised_grade("color").alias("color"))
            .agg(F.count("*").alias("listings"), F.count("price").alias("priced"),
                 F.avg("price").alias("avg_price"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price")))


DIAMOND_PRICE_STATS_BY_CUT_COLOR_SQL = """
SELECT cut, upper(trim(color)) AS color, COUNT(*)::BIGINT AS listings, COUNT(price)::BIGINT AS priced,
  AVG(price) AS avg_price, MIN(price) AS min_price, MAX(price) AS max_price
FROM diamonds GROUP BY 1, 2
"""


def price_per_carat_by_clarity(diamonds: DataFrame) -> DataFrame:
    """Stones and mean price per carat per clarity grade (priced stones with carat > 0)."""
    return (diamonds.where(F.col("price").isNotNull() & (F.col("carat") > 0))
            .groupBy("clarity").agg(F.count("*").alias("stones"),
                                    F.avg(F.col("price") / F.col("carat")).alias("avg_price_per_carat")))


DIAMOND_PRICE_PER_CARAT_BY_CLARITY_SQL = """
SELECT clarity, COUNT(*)::BIGINT AS stones, AVG(price / carat) AS avg_price_per_carat
FROM diamonds WHERE price IS NOT NULL AND carat > 0 GROUP BY 1
"""


def relisted_stones(diamonds: DataFrame) -> DataFrame:
    """Listings whose every attribute equals another listing's (NULL matches NULL).

    Groups are counted by an aggregation and joined back on NULL-safe attribute
    equality; a group holding many copies is split by adaptive skew-join handling
    instead of being gathered in one window partition.
    """
    groups = (diamonds.groupBy(*ATTRIBUTES)
              .agg(F.min("listing_id").alias("first_listing_id"), F.count("*").alias("copies"))
              .where(F.col("copies") > 1))
    d, g = diamonds.alias("d"), groups.alias("g")
    cond = [F.col(f"d.{a}").eqNullSafe(F.col(f"g.{a}")) for a in ATTRIBUTES]
    return d.join(g, on=cond).select("d.listing_id", "g.first_listing_id", "g.copies")


DIAMOND_RELISTED_STONES_SQL = f"""
WITH g AS (SELECT {', '.join(ATTRIBUTES)}, MIN(listing_id) AS first_listing_id, COUNT(*)::BIGINT AS copies
           FROM diamonds GROUP BY ALL HAVING COUNT(*) > 1)
SELECT d.listing_id, g.first_listing_id, g.copies FROM diamonds d JOIN g ON
  {' AND '.join(f'd.{a} IS NOT DISTINCT FROM g.{a}' for a in ATTRIBUTES)}
"""


def price_quantiles_approx(diamonds: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cut: priced stones and approximate quartiles of price (values from the data)."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (diamonds.where(F.col("price").isNotNull()).groupBy("cut")
            .agg(F.count("*").alias("priced"), q.alias("q"))
            .select("cut", "priced", F.col("q")[0].cast("int").alias("p25"),
                    F.col("q")[1].cast("int").alias("p50"), F.col("q")[2].cast("int").alias("p75")))


def appraisal(diamonds: DataFrame) -> DataFrame:
    """Each priced listing's price against the mean price of comparable stones.

    Comparable are the other priced listings with the same cut, clarity and colour grade and a
    weight at most 0.05 carat away. Weights are whole hundredths, so each weight's total goes to
    the eleven weights it counts for; no pair of listings is ever formed.
    """
    priced = diamonds.where("price is not null").select(
        "listing_id", "price", "cut", "clarity", normalised_grade("color").alias("grade"),
        F.round(F.round("carat", 2) * 100).cast("int").alias("weight"))
    kind = ["cut", "clarity", "grade", "weight"]
    totals = priced.groupBy(*kind).agg(F.count("*").alias("n"), F.sum("price").alias("total"))
    around = (totals.withColumn("weight", F.explode(F.sequence(F.col("weight") - 5, F.col("weight") + 5)))
              .groupBy(*kind).agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    others = F.coalesce(F.col("n") - 1, F.lit(0))  # the listing itself does not count
    mean = F.when(others > 0, (F.col("total") - F.col("price")) / others)
    return priced.join(around, kind, "left").select(
        "listing_id", "price", others.alias("comparables"), mean.alias("avg_comparable_price"),
        (F.col("price") / mean).alias("price_ratio"))


DIAMOND_APPRAISAL_SQL = """
WITH p AS (SELECT listing_id, price, cut, clarity, upper(trim(color)) AS grade,
             CAST(round(carat * 100) AS INTEGER) AS w FROM diamonds WHERE price IS NOT NULL)
SELECT a.listing_id, a.price, COUNT(b.listing_id)::BIGINT AS comparables, AVG(b.price) AS avg_comparable_price,
  a.price / AVG(b.price) AS price_ratio
FROM p a LEFT JOIN p b ON a.cut = b.cut AND a.clarity = b.clarity AND a.grade = b.grade
  AND b.w BETWEEN a.w - 5 AND a.w + 5 AND a.listing_id <> b.listing_id
GROUP BY a.listing_id, a.price
"""
