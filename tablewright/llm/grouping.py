"""Streaming over sorted groups inside ``mapInPandas`` tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def by_group(rows: DataFrame, key: str) -> DataFrame:
    """Bring the rows of each ``key`` together, sorted, so that ``group_runs`` can read them."""
    return rows.repartition(key).sortWithinPartitions(key)


def group_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Yield one frame per run of equal ``key`` values; a run may span several batches.

    Only the current group and batch are in memory, and a small group costs microseconds,
    where one pandas call per group would cost a millisecond.
    """
    rest = None
    for pdf in batches:
        if rest is not None:
            pdf = pd.concat([rest, pdf], ignore_index=True)
        keys = pdf[key].to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
        for a, b in zip(starts, starts[1:]):
            yield pdf.iloc[a:b]
        rest = pdf.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield rest
