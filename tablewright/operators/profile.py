"""Column profiles: rows, NULLs, distinct values and text lengths of every column."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns whose values one task counts together.
COLUMNS_AT_ONCE = 4


def column_profile(df: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, row_count, null_count, distinct_count,
    min_length, max_length`` over the text form of each value.

    The frame is unpivoted into (column, value) pairs and counted per pair first, so
    repeated values collapse map-side; a second aggregation per column then yields all
    five figures in one pass, instead of one distinct-count plan per column. A task holds the
    distinct values of ``COLUMNS_AT_ONCE`` columns of its part of the frame, not of all; each
    such group of columns is a scan of its own.
    """
    cols = df.columns
    labels = list(labels or cols)

    def pairs(positions: Iterable[int]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("pos"), F.lit(labels[i]).alias("column_name"),
                     F.col(f"`{cols[i]}`").cast("string").alias("value"))
            for i in positions
        ])).alias("p")).select("p.*")

    groups = -(-len(cols) // COLUMNS_AT_ONCE)
    per_value = (reduce(DataFrame.unionByName, [pairs(range(g, len(cols), groups)) for g in range(groups)])
                 .groupBy("pos", "column_name", "value").agg(F.count("*").alias("n")))
    found = per_value.groupBy("pos", "column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    # A table without rows has columns all the same.
    every = df.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, labels))).alias("pos", "column_name"))
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("row_count", "null_count", "distinct_count")}
    return every.join(found, ["pos", "column_name"], "left").withColumns(zero).orderBy("pos").drop("pos")
