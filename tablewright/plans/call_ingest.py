"""Ingest of the service-call feed into a typed Parquet table, and the question run.

The ingest publishes the raw rows as a global view, creates the namespace and the typed
37-column table when absent, and inserts the rows in table column order with the two date
columns parsed. The question run ingests, cleans and caches the calls once, then saves
every question's answer as a table named after the question.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.temporal import CALL_DATE_FORMAT, parse_date
from tablewright.plans import call_columns as cc
from tablewright.plans import service_calls as sc
from tablewright.sources import catalog
from tablewright.sources.csv import read_csv_text


def typed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows matched by name, in table column order, with the table's types.

    Dates parse strictly as MM/dd/yyyy (impossible dates become NULL); times and the
    version stamps stay the exact input text. A missing or duplicated source column is
    an error naming it.
    """
    source, types = cc.resolve_columns(raw), dict(raw.dtypes)
    cols = []
    for field in cc.table_schema().fields:
        c = F.col(catalog.quote(source[field.name]))
        if field.name in cc.DATE_COLUMNS and types[source[field.name]] != "date":
            c = parse_date(c, CALL_DATE_FORMAT)
        cols.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def ingest_calls(spark: SparkSession, raw: DataFrame, database: str, table: str = "fire_calls",
                 view: str = "fire_calls_raw", overwrite: bool = False,
                 location: str | None = None) -> DataFrame:
    """Load raw feed rows into ``database.table`` and return the table's rows.

    Steps: publish the raw rows as a global view (replacing an earlier one), create the
    namespace and the typed Parquet table if absent, then insert the view's rows in table
    column order: appended, or replacing the table's rows when ``overwrite``. Without
    overwrite, running twice doubles every row.
    """
    typed_rows(raw.limit(0))  # fail fast, naming missing or duplicated columns
    qualified = f"global_temp.{view}"
    catalog.publish_global_view(raw, view)
    catalog.create_database(spark, database)
    name = f"{catalog.quote(database)}.{catalog.quote(table)}"
    catalog.create_parquet_table(spark, name, cc.table_schema(), location)
    rows = typed_rows(spark.table(qualified))
    if overwrite:
        catalog.replace_rows(rows, name)
    else:
        catalog.append_rows(rows, name)
    return spark.table(name)


def ingest_csv(spark: SparkSession, folder: str, database: str, **options) -> DataFrame:
    """Load a folder of headed CSV exports into ``database.fire_calls`` and return the table's rows.

    Columns are matched by caption; a missing or repeated caption is an error that names it.
    Codes keep their leading zeros. ``options`` are those of ``ingest_calls``.
    """
    rows = read_csv_text(spark, folder)
    missing = [h for h in cc.HEADERS if h not in rows.columns]
    if missing:
        raise ValueError("missing captions: " + ", ".join(missing))
    return ingest_calls(spark, rows.select([catalog.quote(h) for h in cc.HEADERS]), database, **options)


#: The column of an answer that holds its figure.
_FIGURES = {"distinct_call_type_count", "call_type_count", "total_alarm_sum", "call_count",
            "response_time_in_minutes", "max_delay_minutes"}


def ask_table(calls: DataFrame) -> DataFrame:
    """All eleven questions asked of the typed table, their answers in one frame.

    One row per row of each answer: ``question``, ``keys`` (its columns as text, without times
    and the figure) and ``value`` (the figure, NULL where the answer has none).
    """
    answers = []
    for question, ask in sc.QUESTIONS.items():
        answer = ask(sc.clean_calls(calls))
        keys = [F.col(c).cast("string") for c, t in answer.dtypes if c not in _FIGURES and t != "timestamp"]
        figure = next((F.col(c) for c in answer.columns if c in _FIGURES), F.lit(None))
        answers.append(answer.select(F.lit(question).alias("question"), F.array(*keys).cast("array<string>").alias("keys"),
                                     figure.cast("double").alias("value")))
    return reduce(DataFrame.unionByName, answers)


def reset_calls(spark: SparkSession, database: str, table: str = "fire_calls") -> None:
    """Drop the calls table, then its namespace (tables before their database)."""
    catalog.drop_table(spark, f"{catalog.quote(database)}.{catalog.quote(table)}")
    for t in spark.catalog.listTables(database):
        catalog.drop_table(spark, f"{catalog.quote(database)}.{catalog.quote(t.name)}")
    catalog.drop_database(spark, database)


def run_questions(spark: SparkSession, raw: DataFrame, database: str,
                  location: str | None = None, threads: int = 4) -> DataFrame:
    """Ingest, clean and cache the calls once; save each question's answer as a table.

    Each answer replaces the table ``database.<question>``. Returns one row per question
    with the number of rows its saved table holds. The cleaned rows are released after.
    """
    ingest_calls(spark, raw, database, overwrite=True, location=location)
    calls = sc.clean_calls(raw).cache()

    def save(question: str) -> tuple[str, int]:
        name = f"{catalog.quote(database)}.{catalog.quote(question)}"
        sc.QUESTIONS[question](calls).write.mode("overwrite").format("parquet").saveAsTable(name)
        return question, spark.table(name).count()

    try:
        calls.count()  # fill the cache once, before the questions read it concurrently
        # The answers are independent small jobs: submitting them from several threads
        # lets the scheduler run them side by side on the cached rows.
        with ThreadPoolExecutor(max_workers=threads) as pool:
            written = list(pool.map(save, sc.QUESTIONS))
    finally:
        calls.unpersist()
    return spark.createDataFrame(written, "question string, rows_written bigint")


def _ingest_sql() -> str:
    from tablewright.plans.oracle_text import date_sql
    cols = [date_sql(n) + f" AS {n}" if n in cc.DATE_COLUMNS else n for n in cc.TABLE_NAMES]
    return "SELECT " + ", ".join(cols) + " FROM fire_calls"


FIRE_CALLS_INGEST_SQL = _ingest_sql()

FIRE_CALLS_QUESTION_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{q}' AS question, COUNT(*)::BIGINT AS rows_written FROM ({getattr(sc, q.upper() + '_SQL')})"
    for q in sc.QUESTIONS)


def _table_questions_sql() -> str:
    keys = {
        "distinct_call_types": "distinct_call_types", "calls_by_priority": "call_number::VARCHAR, original_priority",
        "call_type_counts": "call_type", "calls_by_type_and_zip": "call_type, zip_code_of_incident",
        "zip_neighbourhoods": "zip_code, neighbourhood", "distinct_call_years": "distinct_years::VARCHAR",
        "calls_per_week": "week_number::VARCHAR", "longest_dispatch_delays": "call_number::VARCHAR",
        "neighbourhood_max_delays": "neighbourhood",
    }
    figures = {
        "call_type_cardinality": "distinct_call_type_count", "call_type_counts": "call_type_count",
        "calls_by_type_and_zip": "call_type_count", "total_alarms": "total_alarm_sum", "calls_per_week": "call_count",
        "longest_dispatch_delays": "response_time_in_minutes", "neighbourhood_max_delays": "max_delay_minutes",
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{q}' AS question, [{keys.get(q, '')}]::VARCHAR[] AS keys, {figures.get(q, 'NULL')}::DOUBLE AS value "
        f"FROM ({getattr(sc, q.upper() + '_SQL')})" for q in sc.QUESTIONS)


LOADED_TABLE_QUESTIONS_SQL = _table_questions_sql()
