"""Catalog objects: namespaces, typed Parquet tables, views and inserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.session import run_dir


def quote(name: str) -> str:
    """Quote an identifier for SQL text (backticks; embedded backticks doubled)."""
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a namespace if absent, optionally at an explicit location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{loc}")


def create_parquet_table(spark: SparkSession, table: str, schema: StructType,
                         location: str | None = None) -> None:
    """Create an empty typed Parquet table if absent.

    With a ``location`` the table's files live there; leftover files of an earlier
    table at a managed location would otherwise block creation.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING PARQUET{loc}")


def publish_global_view(df: DataFrame, name: str) -> str:
    """Publish ``df`` to SQL in every session of the application, replacing an old view."""
    df.createOrReplaceGlobalTempView(name)
    return f"global_temp.{name}"


def publish_dataset(spark: SparkSession, path: str, name: str) -> None:
    """Let the view ``name`` show the Parquet dataset at ``path``, and no longer an earlier one, in one step.

    The view belongs to the catalog: other sessions find it, and later applications too where
    the catalog is a lasting one.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], publish_as: str | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path``, partitioned by the columns ``by``, and read it back.

    Rows are rebalanced by these columns first: adaptive execution splits busy partitions over
    several tasks and merges quiet ones, so each folder gets few, full-sized files. Only when
    all is written does the view ``publish_as`` turn to it; until then, and if the run stops,
    it shows the earlier output.
    """
    df.hint("rebalance", *by).write.mode("errorifexists").partitionBy(*by).parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    if back.isEmpty():  # a dataset needs one file that tells its columns
        df.drop(*by).limit(0).write.parquet("/".join([path, *(f"{c}=__HIVE_DEFAULT_PARTITION__" for c in by)]))
    if publish_as:
        publish_dataset(df.sparkSession, path, publish_as)
    return back


def append_rows(df: DataFrame, table: str) -> None:
    """Add ``df``'s rows to the table, matched by column position; a stopped run adds none."""
    df.write.insertInto(table)


def replace_rows(df: DataFrame, table: str) -> None:
    """Replace the table's rows by ``df``'s, matched by column position.

    The new rows are written to a folder of their own, and the table is pointed there once
    they are complete. Until then, and if the run stops, it keeps its old rows.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "tables")
    df.toDF(*spark.table(table).columns).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def drop_database(spark: SparkSession, database: str, cascade: bool = False) -> None:
    """Drop a namespace; its tables must be dropped first unless ``cascade``."""
    spark.sql(f"DROP DATABASE IF EXISTS {quote(database)}{' CASCADE' if cascade else ''}")
