"""Raw CSV export lines of the service-call feed: parse good lines, quarantine bad ones.

Each export file starts with a header of the 37 captions. Empty lines and repeated
headers are skipped. A data line is good when it is well quoted, has exactly 37 fields,
and every non-empty field fits its column type; good lines become typed rows under the
table's column names, other lines go to quarantine with the first problem found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.csvline import WELL_QUOTED, split_fields, unquote, without_trailing_cr
from tablewright.plans import call_columns as cc

HEADER_LINE = ",".join(cc.HEADERS)

_INT_TEXT = r"^[+-]?\d+$"


def _field_problem(field, typ, name):
    """Label of a non-empty field that does not fit its column type, else NULL."""
    bad_int = ~field.rlike(_INT_TEXT) | (
        F.when(typ == "bigint", field.try_cast("bigint").isNull())
        .otherwise(field.try_cast("int").isNull()))
    bad = (F.when(typ.isin("bigint", "int"), bad_int)
           .when(typ == "boolean", ~F.lower(field).isin("true", "false"))
           .otherwise(F.lit(False)))
    return F.when((field != "") & bad, F.concat(F.lit("bad "), name, F.lit(" value")))


def _typed(typ: str, value):
    if typ == "boolean":
        return F.lower(value) == F.lit("true")
    if typ in ("bigint", "int"):
        return value.try_cast(typ)
    return value


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every line with its verdict: ``kind`` is skipped, good or bad; bad lines get a
    ``reason``; good lines carry their unquoted ``fields``.

    The per-field type check runs as one higher-order function over the field array,
    so the split appears only a few times even where a filter on the verdict is
    pushed below the projection.
    """
    text = without_trailing_cr(F.col("line"))
    raw_fields = split_fields(text)
    fields = F.transform(raw_fields, unquote)
    spec = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(n).alias("n")) for _, n, _, t in cc.CALL_COLUMNS])
    problems = F.zip_with(fields, spec, lambda v, c: _field_problem(v, c["t"], c["n"]))
    type_problem = F.try_element_at(F.filter(problems, lambda x: x.isNotNull()), F.lit(1))
    reason = (F.when(~text.rlike(WELL_QUOTED), F.lit("unbalanced quotes"))
              .when(F.size(raw_fields) != len(cc.CALL_COLUMNS),
                    F.concat(F.lit("wrong field count: "), F.size(raw_fields).cast("string")))
              .otherwise(type_problem))
    verdict = (F.when((F.col("_text") == "") | (F.col("_text") == HEADER_LINE), F.lit("skipped"))
               .when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad")))
    judged = lines.select("file_name", "line_number", "line", text.alias("_text"),
                          fields.alias("fields"), reason.alias("reason"))
    return judged.select("file_name", "line_number", "line",
                         verdict.alias("kind"), "reason", "fields")


def good_rows(judged: DataFrame) -> DataFrame:
    """Typed service-call rows of the good lines, plus their file and line number."""
    good = judged.where(F.col("kind") == "good")
    cols = []
    for i, (_, table, _, typ) in enumerate(cc.CALL_COLUMNS):
        v = F.try_element_at(F.col("fields"), F.lit(i + 1))
        cols.append(F.when(v != "", _typed(typ, v)).cast(typ).alias(table))
    return good.select("file_name", "line_number", *cols)


def rejected_lines(judged: DataFrame) -> DataFrame:
    """The bad lines exactly as stored, with the first problem found."""
    return judged.where(F.col("kind") == "bad").select("file_name", "line_number", "line", "reason")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed rows, rejected lines) of raw export lines, as two lazy frames."""
    judged = judge_lines(lines)
    return good_rows(judged), rejected_lines(judged)


def parse_lines_to(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse once and write every judged line to ``path``, split by verdict; return the
    good rows and the rejected lines read back from it.

    One pass over the input serves both outputs, and each is a plain Parquet read of
    its own folder afterwards. ``path`` must be new.
    """
    judged = judge_lines(lines)
    cols = []
    for i, (_, table, _, typ) in enumerate(cc.CALL_COLUMNS):
        v = F.try_element_at(F.col("fields"), F.lit(i + 1))
        cols.append(F.when((F.col("kind") == "good") & (v != ""), _typed(typ, v)).cast(typ).alias(table))
    # Only bad lines are read again as text.
    kept = (judged.where(F.col("kind") != "skipped")
            .select("kind", "file_name", "line_number", F.when(F.col("kind") == "bad", F.col("line")).alias("line"), "reason", *cols))
    kept.write.mode("errorifexists").partitionBy("kind").parquet(path)
    written = lines.sparkSession.read.schema(kept.schema).parquet(path)
    # The filters on the partition column read only that verdict's folder.
    good = written.where(F.col("kind") == "good").select("file_name", "line_number", *cc.TABLE_NAMES)
    bad = written.where(F.col("kind") == "bad").select("file_name", "line_number", "line", "reason")
    return good, bad


def file_head(lines: DataFrame, file_name: str | None = None, n: int = 10) -> DataFrame:
    """The first ``n`` lines of one export file by line number (default: the first file)."""
    if file_name is None:
        chosen = F.col("file_name") == lines.agg(F.min("file_name")).scalar()
    else:
        chosen = F.col("file_name") == F.lit(file_name)
    return lines.where(chosen).orderBy("line_number").select("line_number", "line").limit(n)


EXPORT_FILE_HEAD_SQL = """
SELECT line_number, line FROM fire_call_lines
WHERE file_name = (SELECT MIN(file_name) FROM fire_call_lines) ORDER BY line_number LIMIT 10
"""


def _parse_sql(want_good: bool) -> str:
    header = HEADER_LINE.replace("'", "''")
    field = '(?:"(?:[^"]|"")*"|[^,"]*)'
    checks, cols = [], []
    for i, (_, name, _, typ) in enumerate(cc.CALL_COLUMNS, start=1):
        v = f"fl[{i}]"
        if typ in ("bigint", "int"):
            sql_type = "BIGINT" if typ == "bigint" else "INTEGER"
            checks.append(f"({v} = '' OR (regexp_full_match({v}, '[+-]?[0-9]+') "
                          f"AND TRY_CAST({v} AS {sql_type}) IS NOT NULL))")
            cols.append(f"TRY_CAST(NULLIF({v}, '') AS {sql_type}) AS {name}")
        elif typ == "boolean":
            checks.append(f"({v} = '' OR lower({v}) IN ('true', 'false'))")
            cols.append(f"(lower(NULLIF({v}, '')) = 'true') AS {name}")
        else:
            cols.append(f"NULLIF({v}, '') AS {name}")
    fits = " AND ".join(checks)
    base = f"""
WITH l AS (SELECT file_name, line_number, line, regexp_replace(line, '\\r$', '') AS t FROM fire_call_lines),
j AS (SELECT *, regexp_full_match(t, '{field}(?:,{field})*') AS wq,
             regexp_extract_all(t || ',', '({field}),', 1) AS raw FROM l WHERE t <> '' AND t <> '{header}'),
f AS (SELECT *, list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                                   ELSE x END) AS fl FROM j),
g AS (SELECT *, wq AND len(raw) = {len(cc.CALL_COLUMNS)} AND {fits} AS good FROM f)"""
    if want_good:
        return base + f"\nSELECT file_name, line_number, {', '.join(cols)} FROM g WHERE good"
    return base + "\nSELECT file_name, line_number, line FROM g WHERE NOT good"


FIRE_CALL_LINES_PARSE_SQL = _parse_sql(True)
# Rejected lines, without the reason (its wording is free).
FIRE_CALL_LINES_REJECT_KEYS_SQL = _parse_sql(False)
STREAM_EXPORT_LINES_INGEST_SQL = (
    f"WITH p AS ({FIRE_CALL_LINES_PARSE_SQL}) "
    "SELECT file_name, line_number, call_number, row_id, call_type, received_dttm, data_as_of FROM p")
