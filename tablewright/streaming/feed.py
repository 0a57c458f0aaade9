"""Streaming jobs over the service-call feed.

The feed arrives as Parquet files of raw rows (table names, text times), in load order.
Each job reads it with ``readStream`` (``max_files`` files per micro-batch), keeps its
progress in a checkpoint folder, and writes its results either to an exactly-once file
sink or, for upserts and running totals, through ``foreachBatch`` and a ``BatchLedger``.
Run with ``available_now=True`` a job processes everything present and stops; run again
with the same checkpoint, it resumes where it stopped without losing or repeating rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.temporal import parse_timestamp, parse_version_time, seconds_between
from tablewright.plans import call_columns as cc
from tablewright.plans import export_lines
from tablewright.plans.call_versions import latest_versions
from tablewright.streaming.ledger import BatchLedger


def read_feed(spark: SparkSession, source: str, max_files: int = 1) -> DataFrame:
    """The raw feed as a stream of micro-batches of at most ``max_files`` files each."""
    return (spark.readStream.schema(cc.raw_schema()).option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", "true").parquet(source).select(*cc.TABLE_NAMES))


def _batches_with_input(query) -> int:
    done = 0
    for p in query.recentProgress:
        rows = p["numInputRows"] if isinstance(p, dict) else p.numInputRows
        done += 1 if rows else 0
    return done


def _run(writer, checkpoint: str, available_now: bool = True, stop_after_batches: int | None = None):
    """Start the query with its checkpoint and drive it.

    ``available_now``: process what is present, then stop. Otherwise the query runs
    until ``stop_after_batches`` micro-batches with input have run (a stop part-way, as
    when a job is interrupted), or until everything present is processed.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if stop_after_batches is None and available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    query = writer.start()
    try:
        if stop_after_batches is None:
            query.processAllAvailable()
        else:
            deadline = time.monotonic() + 300
            while (query.isActive and _batches_with_input(query) < stop_after_batches
                   and time.monotonic() < deadline):
                query.awaitTermination(0.2)
            if query.isActive and _batches_with_input(query) < stop_after_batches:
                raise TimeoutError(f"fewer than {stop_after_batches} batches had input within 300 seconds")
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


# ---- upserted current state --------------------------------------------------------------------

def latest_state(spark: SparkSession, source: str, root: str, max_files: int = 1,
                 available_now: bool = True, stop_after_batches: int | None = None) -> DataFrame:
    """Upsert every micro-batch into a state table keyed by row_id; return the state.

    A row replaces the stored one only when its ``data_as_of`` time is later, so late
    and repeated deliveries change nothing, whatever the batch boundaries.
    """
    ledger = BatchLedger(spark, f"{root}/sink")
    schema = cc.raw_schema()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if ledger.committed(batch_id):
            return
        ledger.commit(batch_id, ledger.upsert("state", batch, schema, latest_versions))

    _run(read_feed(spark, source, max_files).writeStream.foreachBatch(upsert), f"{root}/checkpoint",
         available_now, stop_after_batches)
    return ledger.read_upserted("state", schema, latest_versions)


def call_type_counts(spark: SparkSession, source: str, root: str, max_files: int = 1,
                     available_now: bool = True, stop_after_batches: int | None = None) -> DataFrame:
    """Live responses per call type over the current state of the feed.

    Each micro-batch upserts the newest version and type of its responses, then adjusts the
    counts: -1 for the stored type of each response in the batch, +1 for its type now.
    The counts table is published after every micro-batch.
    """
    ledger = BatchLedger(spark, f"{root}/sink")
    state_schema = T.StructType([f for f in cc.raw_schema() if f.name in ("row_id", "data_as_of", "call_type")])
    counts_schema = T.StructType([T.StructField("call_type", T.StringType()),
                                  T.StructField("responses", T.LongType())])

    def update(batch: DataFrame, batch_id: int) -> None:
        if ledger.committed(batch_id):
            return
        versions = batch.select(*state_schema.names)
        ids = batch.select(F.col("row_id").alias("arrived")).distinct()
        before = (ledger.read_upserted("state", state_schema, latest_versions)
                  .join(ids, F.col("row_id").eqNullSafe(F.col("arrived")), "left_semi"))
        after = latest_versions(before.unionByName(versions))
        counts = ledger.read_latest("counts", counts_schema)
        updated = (counts.unionByName(after.select("call_type", F.lit(1).cast("bigint").alias("responses")))
                   .unionByName(before.select("call_type", F.lit(-1).cast("bigint").alias("responses")))
                   .groupBy("call_type").agg(F.sum("responses").cast("bigint").alias("responses"))
                   .where(F.col("responses") != 0))
        ledger.commit(batch_id, {**ledger.upsert("state", versions, state_schema, latest_versions), "counts": updated})

    _run(read_feed(spark, source, max_files).writeStream.foreachBatch(update), f"{root}/checkpoint",
         available_now, stop_after_batches)
    return ledger.read_latest("counts", counts_schema)


# ---- repeats and alerts ----------------------------------------------------------------------------

def dedup_versions(spark: SparkSession, source: str, root: str, max_files: int = 1,
                   available_now: bool = True, stop_after_batches: int | None = None) -> DataFrame:
    """Pass each distinct (row_id, data_as_of) once; seen keys live in checkpointed state.

    The Parquet file sink commits each micro-batch exactly once, so a restart never
    duplicates output.
    """
    out = f"{root}/out"
    stream = read_feed(spark, source, max_files).dropDuplicates(["row_id", "data_as_of"])
    _run(stream.writeStream.format("parquet").option("path", out).outputMode("append"),
         f"{root}/checkpoint", available_now, stop_after_batches)
    return spark.read.schema(cc.raw_schema()).parquet(out)


def long_dispatch_alerts(spark: SparkSession, source: str, root: str, threshold_seconds: int = 900,
                         max_files: int = 1, available_now: bool = True,
                         stop_after_batches: int | None = None) -> DataFrame:
    """One alert per response version whose reception-to-dispatch delay exceeds the threshold."""
    out = f"{root}/out"
    delay = seconds_between(parse_timestamp("received_dttm"), parse_timestamp("dispatch_dttm"))
    alerts = (read_feed(spark, source, max_files)
              .select("row_id", "data_as_of", "call_number", delay.alias("delay_seconds"))
              .where(F.col("delay_seconds") > threshold_seconds)
              .dropDuplicates(["row_id", "data_as_of"]))
    _run(alerts.writeStream.format("parquet").option("path", out).outputMode("append"),
         f"{root}/checkpoint", available_now, stop_after_batches)
    return spark.read.parquet(out)


# ---- windows and running totals ---------------------------------------------------------------------

def hourly_calls(spark: SparkSession, source: str, root: str, lateness: str = "2 days",
                 max_files: int = 1, available_now: bool = True,
                 stop_after_batches: int | None = None) -> DataFrame:
    """Distinct calls per hour of reception, each hour closed once the watermark passes it.

    The watermark trails the latest reception time seen by ``lateness``; a row whose hour
    is already closed is dropped. A call is counted in the first hour it is seen in.
    """
    out = f"{root}/out"
    events = (read_feed(spark, source, max_files)
              .select("call_number", parse_timestamp("received_dttm").alias("received_ts"))
              .where(F.col("received_ts").isNotNull())
              .withWatermark("received_ts", lateness)
              .dropDuplicatesWithinWatermark(["call_number"]))
    hourly = (events.groupBy(F.window("received_ts", "1 hour").alias("w"))
              .agg(F.count("*").alias("calls"))
              .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "calls"))
    _run(hourly.writeStream.format("parquet").option("path", out).outputMode("append"),
         f"{root}/checkpoint", available_now, stop_after_batches)
    return spark.read.parquet(out)


def load_totals(spark: SparkSession, source: str, root: str, max_files: int = 1,
                available_now: bool = True, stop_after_batches: int | None = None) -> DataFrame:
    """Running rows and distinct calls per load date, updated after every micro-batch.

    Distinct calls are counted by keeping the (load date, call) pairs already seen: a
    batch adds only pairs not seen before.
    """
    ledger = BatchLedger(spark, f"{root}/sink")
    pair_schema = T.StructType([T.StructField("load_date", T.DateType()),
                                T.StructField("call_number", T.LongType())])
    totals_schema = T.StructType([T.StructField("load_date", T.DateType()),
                                  T.StructField("rows", T.LongType()), T.StructField("calls", T.LongType())])

    def update(batch: DataFrame, batch_id: int) -> None:
        if ledger.committed(batch_id):
            return
        dated = (batch.select(F.to_date(parse_version_time("data_loaded_at")).alias("load_date"), "call_number")
                 .where(F.col("load_date").isNotNull()))
        pairs = dated.select("load_date", "call_number").distinct()
        # Only pairs of the load dates in this batch can collide; the literal list (one
        # entry per day in the batch) lets Parquet skip the row groups of other days.
        days = [r["load_date"] for r in pairs.select("load_date").distinct().collect()]
        seen = ledger.read_all("seen", pair_schema).where(F.col("load_date").isin(days))
        new_pairs = pairs.join(seen, on=["load_date", "call_number"], how="left_anti")
        step = (dated.groupBy("load_date").agg(F.count("*").alias("rows"), F.lit(0).cast("bigint").alias("calls"))
                .unionByName(new_pairs.groupBy("load_date").agg(F.lit(0).cast("bigint").alias("rows"),
                                                                F.count("*").alias("calls"))))
        totals = (ledger.read_latest("totals", totals_schema).unionByName(step)
                  .groupBy("load_date").agg(F.sum("rows").cast("bigint").alias("rows"),
                                            F.sum("calls").cast("bigint").alias("calls")))
        ledger.commit(batch_id, {"seen": new_pairs, "totals": totals})

    _run(read_feed(spark, source, max_files).writeStream.foreachBatch(update), f"{root}/checkpoint",
         available_now, stop_after_batches)
    return ledger.read_latest("totals", totals_schema)


# ---- raw export files ---------------------------------------------------------------------------------

def export_lines_ingest(spark: SparkSession, source: str, root: str, max_files: int = 1,
                        available_now: bool = True, stop_after_batches: int | None = None):
    """Ingest export files as they arrive: good rows to a table, bad lines to quarantine.

    Each file is read whole (``wholetext``) and split into numbered lines; the file
    source's checkpoint remembers processed files, so each is read once. Returns
    (good rows, quarantined lines) as committed so far.
    """
    ledger = BatchLedger(spark, f"{root}/sink")
    files = (spark.readStream.format("text").option("wholetext", "true")
             .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", max_files).load(source))
    # A file keeps its own name, or has that of its partition folder.
    in_folder = F.regexp_extract(F.col("_metadata.file_path"), r"file_name=([^/]+)/", 1)
    name = F.when(in_folder != "", in_folder).otherwise(F.col("_metadata.file_name"))
    lines = (files.select(name.alias("file_name"), F.posexplode(F.split("value", "\n")).alias("pos", "line"))
             .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_number"), "line"))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        if ledger.committed(batch_id):
            return
        judged = export_lines.judge_lines(batch).persist()  # for both outputs
        ledger.commit(batch_id, {"good": export_lines.good_rows(judged), "bad": export_lines.rejected_lines(judged)})
        judged.unpersist()

    _run(lines.writeStream.foreachBatch(ingest), f"{root}/checkpoint", available_now, stop_after_batches)
    good_schema = T.StructType([T.StructField("file_name", T.StringType()),
                                T.StructField("line_number", T.LongType())] + list(cc.raw_schema().fields))
    bad_schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType()),
                               T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])
    return ledger.read_all("good", good_schema), ledger.read_all("bad", bad_schema)


# Statements of the final results in DuckDB SQL over the raw ``fire_calls`` table: each
# streaming job, once the whole table has streamed in, equals its batch counterpart.
def _final_sql():
    from tablewright.plans.call_versions import FIRE_CALLS_DEDUP_SQL, FIRE_CALLS_LATEST_VERSIONS_SQL
    from tablewright.plans.oracle_text import epoch_sql, time_sql, version_time_sql
    delay = f"{epoch_sql(time_sql('dispatch_dttm'))} - {epoch_sql(time_sql('received_dttm'))}"
    return {
        "latest": FIRE_CALLS_LATEST_VERSIONS_SQL,
        "dedup": FIRE_CALLS_DEDUP_SQL,
        "counts": f"WITH latest AS ({FIRE_CALLS_LATEST_VERSIONS_SQL}) "
                  "SELECT call_type, COUNT(*)::BIGINT AS responses FROM latest GROUP BY 1",
        "alerts": f"SELECT DISTINCT row_id, data_as_of, call_number, ({delay})::BIGINT AS delay_seconds "
                  f"FROM fire_calls WHERE {delay} > 900",
        "totals": f"WITH t AS (SELECT CAST({version_time_sql('data_loaded_at')} AS DATE) AS load_date, call_number "
                  "FROM fire_calls) SELECT load_date, COUNT(*)::BIGINT AS rows, "
                  "COUNT(DISTINCT call_number)::BIGINT AS calls FROM t WHERE load_date IS NOT NULL GROUP BY 1",
    }


STREAM_LATEST_STATE_SQL = _final_sql()["latest"]
STREAM_DEDUP_VERSIONS_SQL = _final_sql()["dedup"]
STREAM_CALL_TYPE_COUNTS_SQL = _final_sql()["counts"]
STREAM_LONG_DISPATCH_ALERTS_SQL = _final_sql()["alerts"]
STREAM_LOAD_TOTALS_SQL = _final_sql()["totals"]
