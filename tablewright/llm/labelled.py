"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(divisor: int) -> Column:
    """CRC-32 of ``doc_id`` as text, modulo ``divisor``: splits documents the same way everywhere."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows: int) -> DataFrame:
    """Documents with a non-null label ``target``, renamed ``label``, as a random sample of about ``rows``.

    The draw hashes ``doc_id``, so it is the same in every run; with fewer labels all are taken.
    """
    known = labels.select("doc_id", F.col(target).cast("double").alias("label")).dropna()
    share = min(1.0, rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is bounded by ``rows``, so every task can hold its ids.
    return docs.drop("label").join(F.broadcast(drawn), "doc_id")
