"""Datasets as tables of their files and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Every non-empty data file under ``path`` (recursively) as ``path, length``.

    Names starting with ``_`` or ``.`` (commit markers, checksums) are skipped by the
    file index. Only file metadata is read: the binary content column is never selected.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length"))
    name = F.element_at(F.split("path", "/"), -1)
    return files.where((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith("."))
