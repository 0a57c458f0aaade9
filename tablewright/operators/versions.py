"""Versioned rows: keep the newest version per key, drop exact repeats, diff versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: Sequence[Column], whole_rows: bool = True) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple. Several key columns need ``whole_rows``.

    ``order`` must rank the distinct versions of a key totally (rows that tie on it are
    identical copies). Planned as an aggregation with ``max_by``: partial aggregation
    collapses a key's versions before the shuffle, and a busy key is never held in one
    window partition.

    ``whole_rows``: one ``max_by`` over a struct of the row, the cheapest plan when every
    column is kept. Otherwise each column is its own ``max_by`` over the same ordering
    (so all come from one version) and Catalyst drops from the shuffle every column a
    later step does not read.
    """
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    staged = df.withColumn("_order", ordering)
    if whole_rows:
        row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
        best = staged.groupBy(key).agg(F.max_by(row, F.col("_order")).alias("_row"))
        return best.select(*[F.col("_row").getField(c).alias(c) for c in df.columns])
    picks = [F.max_by(F.col(f"`{c}`"), F.col("_order")).alias(c) for c in df.columns if c != key]
    best = staged.groupBy(key).agg(*picks)
    return best.select(*df.columns)


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct whole row; NULL matches NULL, text compares exactly."""
    return df.distinct()


def changed_fields(current: Sequence[Column], previous: Sequence[Column],
                   labels: Sequence[str]) -> Column:
    """Array of the labels whose current and previous values differ (NULL-safe)."""
    flags = [F.when(~c.eqNullSafe(p), F.lit(label)) for c, p, label in zip(current, previous, labels)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def consecutive_changes(df: DataFrame, key: str, order: Column, order_text: str,
                        compare: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """One row per pair of consecutive versions of ``key``, naming the columns that changed.

    ``order`` ranks versions (rows with NULL order are left out); ``order_text`` is the
    column reported as ``from_as_of`` / ``to_as_of``. Windows are per key, so each
    window partition holds one key's versions only.
    """
    w = Window.partitionBy(key).orderBy(order.asc(), F.col(order_text).asc())
    ranked = df.where(order.isNotNull())
    prev = [F.lag(F.col(f"`{c}`")).over(w) for c in compare]
    with_prev = ranked.select(
        F.col(key), F.lag(F.col(order_text)).over(w).alias("from_as_of"),
        F.col(order_text).alias("to_as_of"),
        F.row_number().over(w).alias("_version"),
        changed_fields([F.col(f"`{c}`") for c in compare], prev, labels).alias("changed_columns"),
    )
    return with_prev.where(F.col("_version") > 1).drop("_version")
