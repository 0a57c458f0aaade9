"""Small batches for tasks, and giving memory back between them."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

Batch = TypeVar("Batch")

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python four megabytes at a time, unless the session names a size.

    By default a batch is ten thousand rows, however long, and both the JVM and the worker
    hold it, the worker as strings too.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


_kept: list[Callable] = []


def kept_for_next_task(function: Callable) -> Callable:
    """Remember what ``function`` made last, until a worker begins a task that does not name it to ``tidied``."""
    _kept.append(lru_cache(maxsize=1)(function))
    return _kept[-1]


def tidied(batches: Iterable[Batch], keeps: Callable | None = None) -> Iterator[Batch]:
    """Pass batches on and return freed memory to the system after each.

    A worker process outlives its tasks. What one batch took would otherwise stay with it,
    and be missing in the executor that it shares with the JVM and other workers. So would
    what tasks of another kind kept for their next ones: only that of ``keeps`` stays.
    """
    for made in _kept:
        if made is not keeps and made.cache_info().currsize:
            made.cache_clear()
            gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc alone has it
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        if trim:
            trim(0)
