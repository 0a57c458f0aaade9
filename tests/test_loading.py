"""Exports loaded from CSV files, and summaries kept current load by load."""

import csv

import pytest
from pyspark.sql import functions as F

from tablewright import jobs
from tablewright.plans import battalion_days
from tablewright.plans import call_columns as cc
from tablewright.plans.call_versions import load_key
from tablewright.session import run_dir
from tablewright.sources.tables import load_table


def _export(folder, captions, rows):
    folder.mkdir()
    with open(folder / "export.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerow(captions)
        for row in rows:  # an empty text is quoted, a missing one is not
            file.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + "\n")
    return str(folder)


def test_csv_text_comes_back_exactly(spark, tmp_path):
    # Made-up addresses for the test, with everything that a CSV reader may trip over.
    odd = [" padded ", 'a "quoted" word', '"', "back\\slash", 'end\\"', "two\nlines", "two\r\nlines", "a,b", "", None, "Ærø Å", "'"]
    given = {"Call Number": "5000000519", "Station Area": "01", "Call Date": "02/30/2022", "ALS Unit": "true"}
    captions = cc.HEADERS[::-1]  # matched by caption, not by position
    rows = [[text if h == "Address" else given.get(h) for h in captions] for text in odd]
    got = jobs.ingest_csv_folder(spark, _export(tmp_path / "good", captions, rows)).collect()
    assert sorted(map(repr, (r["address"] for r in got))) == sorted(map(repr, odd))
    assert {(r["call_number"], r["station_area"], r["call_date"], r["als_unit"], r["city"]) for r in got} == {(5000000519, "01", None, True, None)}


def test_missing_and_repeated_captions_are_named(spark, tmp_path):
    with pytest.raises(ValueError, match="missing captions: Unit ID"):
        jobs.ingest_csv_folder(spark, _export(tmp_path / "missing", [h for h in cc.HEADERS if h != "Unit ID"], []))
    with pytest.raises(ValueError, match="repeated captions: Box"):
        jobs.ingest_csv_folder(spark, _export(tmp_path / "repeated", [*cc.HEADERS, "Box"], []))


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_battalion_days_do_not_depend_on_the_runs(spark, small_dir):
    calls = load_table(spark, small_dir, "fire_calls").where(F.substring("call_date", 7, 4) == "2019")
    # One late version moves a response to another day and battalion, and so empties its first day.
    moved = calls.where("call_date is not null").orderBy("row_id").limit(1).withColumns({
        "call_date": F.lit("01/01/2035"), "data_as_of": F.lit("2036/01/01 01:00:00 AM"), "data_loaded_at": F.lit("2036/01/02 01:00:00 AM")})
    calls = calls.unionByName(moved)
    spread = run_dir(spark, "days")
    loads = sorted(r[0] for r in calls.select(load_key(calls)).distinct().collect())
    for last in (loads[len(loads) // 2], loads[-2]):  # the feed grows between runs
        battalion_days.refresh_battalion_days(spark, calls.where(load_key(calls) <= last), spread)
    battalion_days.refresh_battalion_days(spark, calls, spread, max_loads=1)
    got = battalion_days.refresh_battalion_days(spark, calls, spread)  # nothing is left to do
    want = battalion_days.refresh_battalion_days(spark, calls, run_dir(spark, "days"))
    assert _rows(got.drop("avg_dispatch_minutes")) == _rows(want.drop("avg_dispatch_minutes"))
    assert got.where("call_date = '2035-01-01'").count() == 1
