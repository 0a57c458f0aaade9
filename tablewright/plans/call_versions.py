"""Versions of unit responses in the service-call feed.

A unit response (``row_id``) can arrive several times: exact repeats, and newer versions
with a later ``data_as_of`` and changed fields. These functions keep the newest version,
drop exact repeats, list what changed between versions, and merge daily loads into a
restartable current-state table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.functions.temporal import parse_version_time
from tablewright.operators.versions import consecutive_changes, exact_dedup, latest_per_key
from tablewright.plans import call_columns as cc
from tablewright.plans.oracle_text import version_time_sql
from tablewright.streaming.ledger import BatchLedger

_RAW = ", ".join(cc.TABLE_NAMES)


def latest_versions(raw: DataFrame, whole_rows: bool = True) -> DataFrame:
    """One row per row_id: its version with the latest ``data_as_of`` time.

    Times are compared, not text; an unparseable ``data_as_of`` ranks below any parsed
    one, and the text breaks remaining ties so the result is deterministic. Pass
    ``whole_rows=False`` when a later step reads only some columns (see
    ``latest_per_key``).
    """
    as_of = parse_version_time("data_as_of")
    return latest_per_key(raw, "row_id", [as_of, F.col("data_as_of")], whole_rows)


FIRE_CALLS_LATEST_VERSIONS_SQL = f"""
WITH t AS (SELECT *, {version_time_sql('data_as_of')} AS _ts FROM fire_calls),
r AS (SELECT *, row_number() OVER (PARTITION BY row_id
        ORDER BY _ts DESC NULLS LAST, data_as_of DESC) AS _rn FROM t)
SELECT {_RAW} FROM r WHERE _rn = 1
"""


def dedup(raw: DataFrame) -> DataFrame:
    """Drop exact repeated rows (all 37 columns equal), keeping every distinct version."""
    return exact_dedup(raw)


FIRE_CALLS_DEDUP_SQL = f"SELECT DISTINCT {_RAW} FROM fire_calls"

# Columns compared between versions: all but the two version stamps.
_COMPARED = [c for c in cc.TABLE_NAMES if c not in cc.VERSION_COLUMNS]


def version_changes(raw: DataFrame) -> DataFrame:
    """Per pair of consecutive versions of a row_id, the header names of changed columns.

    Exact repeats are dropped first; versions are ordered by their parsed ``data_as_of``
    and unparseable ones left out. The version stamps themselves are not compared.
    """
    versions = dedup(raw.repartition("row_id"))  # one shuffle serves both steps
    return consecutive_changes(
        versions, key="row_id", order=parse_version_time("data_as_of"), order_text="data_as_of",
        compare=_COMPARED, labels=[cc.HEADER_OF[c] for c in _COMPARED])


def _changed_sql() -> str:
    parts = [f"CASE WHEN {c} IS DISTINCT FROM _p_{c} THEN '{cc.HEADER_OF[c]}' END" for c in _COMPARED]
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


VERSION_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT {_RAW} FROM fire_calls),
t AS (SELECT *, {version_time_sql('data_as_of')} AS _ts FROM d WHERE {version_time_sql('data_as_of')} IS NOT NULL),
p AS (SELECT *, {", ".join(f"lag({c}) OVER w AS _p_{c}" for c in _COMPARED)},
             lag(data_as_of) OVER w AS from_as_of, row_number() OVER w AS _rn
      FROM t WINDOW w AS (PARTITION BY row_id ORDER BY _ts, data_as_of))
SELECT row_id, from_as_of, data_as_of AS to_as_of, {_changed_sql()} AS changed_columns
FROM p WHERE _rn > 1
"""


def version_history(raw: DataFrame) -> DataFrame:
    """Every version of a row_id with the time span in which it was valid.

    Adds ``valid_from`` (its ``data_as_of`` time), ``valid_to`` (that of the next later version,
    NULL for the newest) and ``is_current`` to the feed's columns. Repeats count once; versions
    without a readable time are left out. The order of delivery does not matter.
    """
    dated = raw.withColumn("valid_from", parse_version_time("data_as_of")).where("valid_from is not null")
    versions = dated.repartition("row_id").dropDuplicates(["row_id", "valid_from"])  # one shuffle serves both steps
    following = F.lead("valid_from").over(Window.partitionBy("row_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull())


FIRE_CALLS_VERSION_HISTORY_SQL = f"""
WITH t AS (SELECT DISTINCT row_id, {version_time_sql('data_as_of')} AS valid_from, call_type,
             call_final_disposition, priority, available_dttm FROM fire_calls),
s AS (SELECT *, lead(valid_from) OVER (PARTITION BY row_id ORDER BY valid_from) AS valid_to
      FROM t WHERE valid_from IS NOT NULL)
SELECT row_id, valid_from, valid_to, valid_to IS NULL AS is_current, call_type,
  call_final_disposition, priority, available_dttm FROM s
"""


# ---- restartable merge of daily loads -------------------------------------------------

def load_key(raw: DataFrame):
    """The load a row belongs to: the calendar date of ``data_loaded_at`` as yyyy-MM-dd.

    Rows whose load time does not parse form one extra load, ``unparsed``, applied last.
    """
    loaded = F.to_date(parse_version_time("data_loaded_at"))
    return F.coalesce(F.date_format(loaded, "yyyy-MM-dd"), F.lit("unparsed"))


def pending_loads(ledger: BatchLedger, raw: DataFrame, max_loads: int | None = None) -> list[str]:
    """The feed's loads that the ledger does not list as applied yet, oldest first."""
    applied = ledger.read_all("loads", StructType([StructField("load", StringType())]))
    pending = raw.select(load_key(raw).alias("load")).distinct().join(applied, "load", "left_anti").orderBy("load")
    # One short key for each day of the feed; "unparsed" sorts after every date.
    return [r["load"] for r in (pending if max_loads is None else pending.limit(max_loads)).collect()]


def load_names(spark: SparkSession, loads: list[str]) -> DataFrame:
    """The names of applied loads, as the ledger keeps them."""
    return spark.createDataFrame([(load,) for load in loads], "load string").coalesce(1)


def merge_loads(spark: SparkSession, raw: DataFrame, root: str, max_loads: int | None = None) -> DataFrame:
    """Apply the feed's loads, oldest first, to a current-state table under ``root``.

    A row replaces the stored one of its row_id only when its ``data_as_of`` is later. The
    loads not applied yet, or the first ``max_loads`` of them, are written in one commit
    together with their names. So a daily run reads and writes one day's rows, a backfill
    passes over the feed once, and a run that stops resumes after the last recorded load.
    Returns the state table as read back from storage.
    """
    ledger = BatchLedger(spark, root)
    loads = pending_loads(ledger, raw, max_loads)
    if loads:
        rows = raw.where(load_key(raw).isin(loads))
        ledger.commit(ledger.next_batch(), {**ledger.upsert("state", rows, raw.schema, latest_versions), "loads": load_names(spark, loads)})
    return ledger.read_upserted("state", raw.schema, latest_versions)


def merge_load_by_load(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Like ``merge_loads``, but with a commit of its own for every load.

    So the state table is current after each load, and a run that stops midway keeps all loads
    up to there. The pending rows are first split into one folder for each load, which holds the
    newest versions within it; one shuffle serves both. A commit then takes in its load's folder
    and reads no others. The folders are folded once, after the last load.
    """
    ledger = BatchLedger(spark, root)
    loads = pending_loads(ledger, raw)
    if loads:
        split = f"{ledger.root}/split-{uuid.uuid4().hex[:8]}"
        rows = raw.withColumn("_load", load_key(raw)).where(F.col("_load").isin(loads)).repartition("_load")
        newest = latest_per_key(rows, ["_load", "row_id"], [parse_version_time("data_as_of"), F.col("data_as_of")])
        newest.withColumn("load", F.col("_load")).write.partitionBy("_load").parquet(split)
        for load in loads:
            folder = f"{split}/_load={load}"  # its rows name their load, so it also records that the load is applied
            ledger.commit(ledger.next_batch(), {**ledger.add_part("state", folder), "loads": folder})
        if folded := ledger.fold("state", raw.schema, latest_versions):
            ledger.commit(ledger.next_batch(), folded)
    return ledger.read_upserted("state", raw.schema, latest_versions)
