"""Every query with a SQL statement of its result agrees with DuckDB on the same tables."""

import pytest

from tablewright import jobs
from tablewright.plans import call_ingest as ci
from tablewright.plans import export_lines as el
from tablewright.plans.oracle_text import date_sql

from .helpers import assert_same_rows, duck


def test_question_run_counts_match(spark, small_dir):
    got = jobs.fire_calls_question_run(spark, small_dir).toPandas()
    want = duck(small_dir).execute(ci.FIRE_CALLS_QUESTION_RUN_SQL).df()
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rejected_lines_match_sql(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    got = jobs.fire_call_lines_rejects(spark, data_dir).drop("reason").toPandas()
    want = duck(data_dir).execute(el.FIRE_CALL_LINES_REJECT_KEYS_SQL).df()
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_address_sketches_are_close(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    got = {(r.first_month, r.last_month): r.approx_addresses for r in jobs.addresses_served_by_period(spark, data_dir).collect()}
    days = duck(data_dir).execute(f"SELECT DISTINCT {date_sql('call_date')} AS day, address FROM fire_calls WHERE address IS NOT NULL").fetchall()
    served = {}
    for day, address in days:
        if day is not None:
            served.setdefault(day.replace(day=1), set()).add(address)
    spans = {(a, b): set().union(*(v for m, v in served.items() if a <= m <= b)) for a in served for b in served if a <= b and a.year == b.year}
    assert got.keys() == spans.keys()
    assert all(abs(got[s] - len(v)) <= 0.05 * len(v) for s, v in spans.items())
