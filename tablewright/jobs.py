"""Every analysis as a job over a data folder: ``job(spark, data_dir) -> DataFrame``.

A job reads the tables it needs from ``data_dir`` (one ``<table>.parquet`` per table),
runs the analysis and returns the result frame, lazily where possible. Jobs interpret
the zone-less feed times as UTC wall-clock times (see ``tablewright.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import call_analytics as ca
from tablewright.plans import (airport_reach as reach, battalion_days, battalion_load, call_ingest, call_storage, call_summaries, call_versions, diamonds,
                               event_dates, export_lines, flights, models, unit_shifts as shifts)
from tablewright.plans import service_calls as sc
from tablewright.session import run_dir, unique_name, use_wall_clock_utc
from tablewright.sources import catalog
from tablewright.sources.tables import load_table


def _calls_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_wall_clock_utc(spark)
    return load_table(spark, data_dir, "fire_calls")


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.clean_calls(_calls_raw(spark, data_dir))


# ---- the eleven questions -------------------------------------------------------------

def call_type_cardinality(spark, data_dir):
    """How many distinct call types were made: one number."""
    return sc.call_type_cardinality(_calls(spark, data_dir))


def distinct_call_types(spark, data_dir):
    """The distinct call types, ascending."""
    return sc.distinct_call_types(_calls(spark, data_dir))


def calls_by_priority(spark, data_dir):
    """Responses whose original priority, read as a whole number, is at most 2."""
    return sc.calls_by_priority(_calls(spark, data_dir))


def call_type_counts(spark, data_dir):
    """Rows per call type, most common first."""
    return sc.call_type_counts(_calls(spark, data_dir))


def calls_by_type_and_zip(spark, data_dir):
    """Rows per call type and ZIP code."""
    return sc.calls_by_type_and_zip(_calls(spark, data_dir))


def zip_neighbourhoods(spark, data_dir):
    """Neighbourhoods seen in ZIP codes 94102 and 94103."""
    return sc.zip_neighbourhoods(_calls(spark, data_dir))


def total_alarms(spark, data_dir):
    """Total alarms over all response rows."""
    return sc.total_alarms(_calls(spark, data_dir))


def distinct_call_years(spark, data_dir):
    """Calendar years of call dates present."""
    return sc.distinct_call_years(_calls(spark, data_dir))


def calls_per_week(spark, data_dir):
    """Rows per ISO week for calls dated in 2022."""
    return sc.calls_per_week(_calls(spark, data_dir))


def longest_dispatch_delays(spark, data_dir):
    """The 50 responses with the largest reception-to-dispatch delay."""
    return sc.longest_dispatch_delays(_calls(spark, data_dir))


def neighbourhood_max_delays(spark, data_dir):
    """Largest delay per neighbourhood among 2018 calls."""
    return sc.neighbourhood_max_delays(_calls(spark, data_dir))


def calls_row_count(spark, data_dir):
    """Number of rows in the raw feed."""
    return sc.row_count(_calls_raw(spark, data_dir))


def calls_preview(spark, data_dir):
    """The first 20 rows by row_id, then data_as_of."""
    return sc.preview(_calls_raw(spark, data_dir))


def fire_calls_clean(spark, data_dir):
    """The cleaned frame: frame names, parsed dates and times, every row kept.

    It stays cached once it has been read, and the questions asked of the same folder use it.
    """
    return _calls(spark, data_dir).persist()


# ---- versions -------------------------------------------------------------------------

def _latest(spark, data_dir):
    return call_versions.latest_versions(_calls_raw(spark, data_dir))


def _latest_clean(spark, data_dir):
    return ca.latest_clean(_calls_raw(spark, data_dir))


def fire_calls_latest_versions(spark, data_dir):
    """The newest version of every unit response."""
    return _latest(spark, data_dir)


def fire_calls_dedup(spark, data_dir):
    """The feed without exact repeated rows."""
    return call_versions.dedup(_calls_raw(spark, data_dir))


def version_changes(spark, data_dir):
    """Columns changed between consecutive versions of each unit response."""
    return call_versions.version_changes(_calls_raw(spark, data_dir))


def fire_calls_incremental_merge(spark, data_dir):
    """Daily loads merged oldest first, a commit for each, into a restartable current-state table."""
    return call_versions.merge_load_by_load(spark, _calls_raw(spark, data_dir), run_dir(spark, "fire_calls_incremental_merge"))


def fire_calls_version_history(spark, data_dir):
    """Every version of each unit response with its span of validity, kept as a table with all columns."""
    name = f"{catalog.quote(_new_database(spark, 'versions'))}.fire_calls_history"
    call_versions.version_history(_calls_raw(spark, data_dir)).write.format("parquet").saveAsTable(name)
    return spark.table(name).select("row_id", "valid_from", "valid_to", "is_current", "call_type",
                                    "call_final_disposition", "priority", "available_dttm")


def battalion_day_summary_refresh(spark, data_dir):
    """The daily summary per battalion after taking in all loads not seen yet."""
    return battalion_days.refresh_battalion_days(spark, _calls_raw(spark, data_dir), run_dir(spark, "battalion_days"))


# ---- audits and profiles ----------------------------------------------------------------

def fire_calls_conversion_audit(spark, data_dir):
    """NULL, parsed and failed counts of the ten converted date and time columns."""
    return ca.conversion_audit(_calls_raw(spark, data_dir))


def calls_validation_quarantine(spark, data_dir):
    """Rows whose date or time text does not parse, with the bad columns.

    The bad rows are kept as ``calls_quarantine`` in the catalog and returned; the good ones
    are cleaned and kept as ``calls_valid``.
    """
    bad, good = quarantine_and_clean(spark, data_dir)
    path = run_dir(spark, "calls_valid")
    good.write.parquet(path)
    catalog.publish_dataset(spark, path, "calls_valid")
    return bad


def quarantine_and_clean(spark, data_dir):
    good, bad = ca.split_valid(_calls_raw(spark, data_dir))
    path = run_dir(spark, "calls_quarantine")
    bad.write.mode("errorifexists").parquet(path)
    catalog.publish_dataset(spark, path, "calls_quarantine")
    return spark.read.parquet(path), sc.clean_calls(good)


def calls_column_profile(spark, data_dir):
    """Rows, NULLs, distinct values and text lengths of every raw column."""
    return ca.column_profile_of_calls(_calls_raw(spark, data_dir))


def late_arrivals_by_load(spark, data_dir):
    """Per load date, rows that arrived more than a week after reception."""
    return ca.late_arrivals_by_load(_calls_raw(spark, data_dir))


# ---- calendar patterns ------------------------------------------------------------------

def calls_by_hour_and_weekday(spark, data_dir):
    """Distinct calls by weekday and hour of reception."""
    return ca.calls_by_hour_and_weekday(_calls(spark, data_dir))


def monthly_calls_by_group(spark, data_dir):
    """Distinct calls per month and call type group."""
    return ca.monthly_calls_by_group(_calls(spark, data_dir))


def daily_call_counts_filled(spark, data_dir):
    """Distinct calls on every day of the span, zero-filled."""
    return ca.daily_call_counts_filled(_calls(spark, data_dir))


def rolling_7day_calls_by_battalion(spark, data_dir):
    """Daily distinct calls per battalion with a trailing 7-day total."""
    return ca.rolling_7day_calls_by_battalion(_calls(spark, data_dir))


def neighbourhood_yearly_rank(spark, data_dir):
    """Calls per neighbourhood and year, ranked within the year."""
    return ca.neighbourhood_yearly_rank(_calls(spark, data_dir))


def top_addresses(spark, data_dir):
    """The 20 addresses with the most distinct calls."""
    return ca.top_addresses(_calls_raw(spark, data_dir))


# ---- approximate summaries ----------------------------------------------------------------

def approx_distinct_incidents_by_neighbourhood(spark, data_dir):
    """Estimated distinct incidents per neighbourhood."""
    return ca.approx_distinct_incidents_by_neighbourhood(_calls_raw(spark, data_dir))


def approx_frequent_addresses(spark, data_dir):
    """Addresses with at least 1% of rows, from one bounded-memory pass."""
    return ca.approx_frequent_addresses(_calls_raw(spark, data_dir))


def dispatch_delay_percentiles_approx(spark, data_dir):
    """Approximate delay percentiles per battalion."""
    return ca.dispatch_delay_percentiles_approx(_latest_clean(spark, data_dir))


def dispatch_delay_median_by_battalion(spark, data_dir):
    """Exact median delay per battalion and year."""
    return ca.dispatch_delay_median_by_battalion(_latest_clean(spark, data_dir))


def dispatch_delay_outliers(spark, data_dir):
    """Responses more than three standard deviations slower than their call type."""
    return ca.dispatch_delay_outliers(_latest_clean(spark, data_dir))


# ---- stages, transports and units ----------------------------------------------------------

def response_stage_durations(spark, data_dir):
    """Mean minutes of each response stage per call type."""
    return ca.response_stage_durations(_latest_clean(spark, data_dir))


def transport_rate_by_call_type(spark, data_dir):
    """Share of responses with a patient transport, per call type."""
    return ca.transport_rate_by_call_type(_latest_clean(spark, data_dir))


def unit_response_funnel(spark, data_dir):
    """Share of responses that reach each stage, per call type."""
    return ca.unit_response_funnel(_latest_clean(spark, data_dir))


def neighbourhood_backfill(spark, data_dir):
    """Neighbourhood of every unit response, missing ones taken from the same address."""
    return ca.neighbourhood_backfill(_latest_clean(spark, data_dir))


def hospital_turnaround_by_neighbourhood(spark, data_dir):
    """Minutes from transport to hospital arrival, per neighbourhood."""
    return ca.hospital_turnaround_by_neighbourhood(_latest_clean(spark, data_dir))


def first_unit_on_scene(spark, data_dir):
    """First unit on scene per call and minutes from reception."""
    return ca.first_unit_on_scene(_latest_clean(spark, data_dir))


def priority_change_counts(spark, data_dir):
    """Responses per pair of original and final priority."""
    return ca.priority_change_counts(call_versions.latest_versions(_calls_raw(spark, data_dir), whole_rows=False))


def units_per_incident(spark, data_dir):
    """Calls, units and first reception per incident."""
    return ca.units_per_incident(_latest_clean(spark, data_dir))


def unit_monthly_workload(spark, data_dir):
    """Responses and busy minutes per unit and month."""
    return ca.unit_monthly_workload(_latest_clean(spark, data_dir))


def unit_concurrency_peak(spark, data_dir):
    """Peak of distinct busy units per battalion and day."""
    return ca.unit_concurrency_peak(_latest_clean(spark, data_dir))


def unit_shifts(spark, data_dir):
    """Each unit's shifts, with responses and time at work."""
    return shifts.unit_shifts(_latest_clean(spark, data_dir))


def battalion_load_at_call(spark, data_dir):
    """For each call its battalion's busy units and last arrival at that moment."""
    return battalion_load.battalion_load(_latest_clean(spark, data_dir))


def call_subtotals(spark, data_dir):
    """Calls and responses by year, battalion and call type group, with all subtotals."""
    return call_summaries.call_subtotals(_latest_clean(spark, data_dir))


def addresses_served_by_period(spark, data_dir):
    """Approximate distinct addresses in any span of months, from saved daily sketches."""
    sketches = call_summaries.save_address_sketches(_calls(spark, data_dir), f"{run_dir(spark, 'address-sketches')}/days")
    return call_summaries.addresses_by_span(sketches)


def related_call_groups(spark, data_dir):
    """Connected groups of calls sharing an incident or a nearby reception at one address."""
    return ca.related_call_groups(_calls_raw(spark, data_dir))


# ---- ingest, question run, partitioned write ----------------------------------------------

def _new_database(spark, prefix):
    """A new namespace whose tables live under this run's folder on shared storage."""
    database = unique_name(prefix)
    catalog.create_database(spark, database, run_dir(spark, database))
    return database


def fire_calls_ingest(spark, data_dir):
    """The raw feed loaded into a new typed Parquet table, read back."""
    raw = _calls_raw(spark, data_dir)
    return call_ingest.ingest_calls(spark, raw, _new_database(spark, "calls"), view=unique_name("fire_calls_raw"))


def fire_calls_question_run(spark, data_dir):
    """Ingest, clean, cache; save the eleven answers as tables; rows written per question."""
    raw = _calls_raw(spark, data_dir)
    return call_ingest.run_questions(spark, raw, _new_database(spark, "questions"))


def loaded_table_questions(spark, data_dir):
    """The eleven questions asked of the loaded table by its name, all answers in one frame."""
    database = _new_database(spark, "calls")
    call_ingest.ingest_calls(spark, _calls_raw(spark, data_dir), database, view=unique_name("fire_calls_raw"))
    return call_ingest.ask_table(spark.table(f"{catalog.quote(database)}.fire_calls"))


def ingest_csv_folder(spark, folder):
    """A folder of headed CSV exports loaded into a new typed Parquet table, read back."""
    use_wall_clock_utc(spark)
    return call_ingest.ingest_csv(spark, folder, _new_database(spark, "calls"), view=unique_name("fire_calls_raw"))


def calls_partitioned_write(spark, data_dir):
    """The cleaned calls written partitioned by call year and month, read back."""
    return call_storage.write_by_call_month(_calls(spark, data_dir), run_dir(spark, "calls_by_month"),
                                            publish_as="calls_by_month")


# ---- export lines ---------------------------------------------------------------------------

def _lines(spark, data_dir):
    return load_table(spark, data_dir, "fire_call_lines")


def fire_call_lines_parse(spark, data_dir):
    """Typed rows of the good export lines; bad lines go to the rejects folder beside them."""
    good, _ = export_lines.parse_lines_to(_lines(spark, data_dir), run_dir(spark, "fire_call_lines"))
    return good


def fire_call_lines_rejects(spark, data_dir):
    """The malformed export lines with a reason."""
    return export_lines.parse_lines(_lines(spark, data_dir))[1]


def export_file_head(spark, data_dir):
    """The first 10 lines of the first export file."""
    return export_lines.file_head(_lines(spark, data_dir))


# ---- diamonds --------------------------------------------------------------------------------

def _diamonds(spark, data_dir):
    return load_table(spark, data_dir, "diamonds")


def diamond_price_by_color(spark, data_dir):
    """Average price per colour value."""
    return diamonds.price_by_color(_diamonds(spark, data_dir))


def diamond_price_stats_by_cut_color(spark, data_dir):
    """Price statistics per cut and normalised colour."""
    return diamonds.price_stats_by_cut_color(_diamonds(spark, data_dir))


def diamond_price_per_carat_by_clarity(spark, data_dir):
    """Average price per carat per clarity grade."""
    return diamonds.price_per_carat_by_clarity(_diamonds(spark, data_dir))


def diamond_relisted_stones(spark, data_dir):
    """Listings repeated under other ids with identical attributes."""
    return diamonds.relisted_stones(_diamonds(spark, data_dir))


def diamond_price_quantiles_approx(spark, data_dir):
    """Approximate price quartiles per cut."""
    return diamonds.price_quantiles_approx(_diamonds(spark, data_dir))


def diamond_appraisal(spark, data_dir):
    """Each listing's price against the average of comparable stones."""
    return diamonds.appraisal(_diamonds(spark, data_dir))


# ---- flights -----------------------------------------------------------------------------------

def _flights(spark, data_dir):
    return load_table(spark, data_dir, "flights")


def flight_dates(spark, data_dir):
    """Route, distance and true flight date of every flight."""
    return flights.flight_dates(_flights(spark, data_dir))


def flight_dates_unpadded(spark, data_dir):
    """Route, distance and the date read from unpadded parts."""
    return flights.flight_dates_unpadded(_flights(spark, data_dir))


def flight_route_counts(spark, data_dir):
    """Flights, cancellations and usual distance per route."""
    return flights.route_counts(_flights(spark, data_dir))


def flights_per_day(spark, data_dir):
    """Flights and cancellations per flight date."""
    return flights.flights_per_day(_flights(spark, data_dir))


def carrier_monthly_delays(spark, data_dir):
    """Arrival delay and late share per carrier and month."""
    return flights.carrier_monthly_delays(_flights(spark, data_dir))


def cancellation_reasons_by_carrier(spark, data_dir):
    """Cancellation rate and reasons per carrier."""
    return flights.cancellation_reasons_by_carrier(_flights(spark, data_dir))


def top_departure_airports(spark, data_dir):
    """The ten busiest departure airports."""
    return flights.top_departure_airports(_flights(spark, data_dir))


def flights_partitioned_write(spark, data_dir):
    """Flights with their true date written by year and month, read back."""
    return flights.write_by_month(_flights(spark, data_dir), run_dir(spark, "flights_by_month"),
                                  publish_as="flights_by_month")


# ---- event dates ----------------------------------------------------------------------------

def event_date_conversion(spark, data_dir):
    """Event dates converted in place with M/d/y."""
    return event_dates.convert_event_dates(load_table(spark, data_dir, "event_dates"))


def event_dates_rejects(spark, data_dir):
    """Event rows whose date text does not convert."""
    return event_dates.event_date_rejects(load_table(spark, data_dir, "event_dates"))


# ---- models and forecasts ------------------------------------------------------------------

def diamond_price_model(spark, data_dir):
    """Predicted prices of held-out listings."""
    return models.diamond_price_model(_diamonds(spark, data_dir))


def transport_likelihood_model(spark, data_dir):
    """Transport probability of held-out unit responses."""
    return models.transport_likelihood_model(call_versions.latest_versions(_calls_raw(spark, data_dir), whole_rows=False))


def flight_delay_model(spark, data_dir):
    """Late-arrival probability of held-out flights."""
    return models.flight_delay_model(load_table(spark, data_dir, "flight_punctuality"))


def call_location_clusters(spark, data_dir):
    """Eight geographic hot spots of the newest call versions."""
    return models.call_location_clusters(_latest_clean(spark, data_dir))


def call_volume_forecast(spark, data_dir):
    """Four weeks of daily call forecasts per battalion."""
    return models.call_volume_forecast(_calls(spark, data_dir))


def view_call_type_counts(spark, data_dir):
    """Call type counts in SQL over a global view of the raw export rows (NULL type kept, count 0)."""
    return sc.view_call_type_counts(spark, _calls_raw(spark, data_dir), unique_name("fd_service_calls"))


def airport_reach(spark, data_dir):
    """Fewest flights and shortest distance to every airport from the busiest one."""
    return reach.airport_reach(load_table(spark, data_dir, "flights"))
