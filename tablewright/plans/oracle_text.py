"""DuckDB expressions that restate the parsing rules, for SQL statements of expected results.

The analyses compute with Spark; these fragments let a second engine state the same
results independently, with strict shapes spelled out (DuckDB's ``%m`` also accepts one
digit, so each parse is guarded by the exact shape first).
"""

from __future__ import annotations


def date_sql(c: str) -> str:
    """Strict MM/dd/yyyy text -> DATE, NULL otherwise."""
    return (f"(CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
            f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END)")


def time_sql(c: str) -> str:
    """Strict MM/dd/yyyy hh:mm:ss a text -> TIMESTAMP, NULL otherwise."""
    return (f"(CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} [AP]M') "
            f"THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END)")


def version_time_sql(c: str) -> str:
    """Strict yyyy/MM/dd hh:mm:ss a text -> TIMESTAMP, NULL otherwise."""
    return (f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} [AP]M') "
            f"THEN try_strptime({c}, '%Y/%m/%d %I:%M:%S %p') END)")


def epoch_sql(ts: str) -> str:
    """Whole epoch seconds of a TIMESTAMP."""
    return f"epoch({ts})::BIGINT"
