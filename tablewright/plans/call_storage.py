"""Writing the cleaned calls as a dataset partitioned by call year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.catalog import write_partitioned


def write_by_call_month(calls: DataFrame, path: str, publish_as: str | None = None) -> DataFrame:
    """Write cleaned calls under ``path`` partitioned by ``call_year``/``call_month``.

    Rows without a call date go to the NULL partition. ``path`` must be new, and readers of the
    catalog view ``publish_as`` (if given) move to it in one step once it is complete. Returns
    the dataset read back.
    """
    dated = calls.withColumn("call_year", F.year("call_date")).withColumn("call_month", F.month("call_date"))
    back = write_partitioned(dated, path, ["call_year", "call_month"], publish_as)
    return back.select("row_id", "data_as_of", "call_date", "received_ts",
                       F.col("call_year").cast("int"), F.col("call_month").cast("int"))


def read_call_month(spark, path: str, year: int, month: int) -> DataFrame:
    """One partition of the dataset: partition pruning reads only its folder."""
    return spark.read.parquet(path).where((F.col("call_year") == year) & (F.col("call_month") == month))


def _sql():
    from tablewright.plans.oracle_text import date_sql, time_sql
    d = date_sql("call_date")
    return (f"SELECT row_id, data_as_of, {d} AS call_date, {time_sql('received_dttm')} AS received_ts, "
            f"CAST(year({d}) AS INTEGER) AS call_year, CAST(month({d}) AS INTEGER) AS call_month FROM fire_calls")


CALLS_PARTITIONED_WRITE_SQL = _sql()
