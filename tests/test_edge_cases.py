"""Rules of parsing, ordering and grouping on small rows built here, odd ones included."""

import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.functions import csvline, temporal
from tablewright.operators.intervals import peak_concurrency
from tablewright.plans import call_columns as cc
from tablewright.plans import battalion_load, call_ingest, call_versions, diamonds, export_lines
from tablewright.plans import service_calls as sc
from tablewright.sources.tables import load_table


def calls_frame(spark, rows):
    """Raw feed rows: every column NULL unless given; row_id and data_as_of defaulted."""
    filled = []
    for i, r in enumerate(rows):
        base = {n: None for n in cc.TABLE_NAMES}
        base.update({"call_number": 1000 + i, "unit_id": "E01", "incident_number": 5000 + i,
                     "row_id": f"{1000 + i}-E01", "data_as_of": "2020/01/01 01:00:00 PM",
                     "data_loaded_at": "2020/01/02 02:00:00 AM"})
        base.update(r)
        filled.append(tuple(base[n] for n in cc.TABLE_NAMES))
    return spark.createDataFrame(filled, cc.raw_schema())


def test_priority_codes(spark):
    codes = ["1", "2", "3", "10", "A", "1.5", None, " 2 ", "+1", "-5", "", "E"]
    raw = calls_frame(spark, [{"original_priority": c} for c in codes])
    got = sorted(r["original_priority"] for r in sc.calls_by_priority(sc.clean_calls(raw)).collect())
    assert got == sorted(["1", "2", " 2 ", "+1", "-5"])
    strict = sc.calls_by_priority(sc.clean_calls(raw), inclusive=False).collect()
    assert sorted(r["original_priority"] for r in strict) == sorted(["1", "+1", "-5"])


def test_strict_dates_and_times(spark):
    df = spark.createDataFrame([("03/07/1999", "12:00:01 AM"), ("3/7/1999", "12:00:01 PM"),
                                ("02/30/1999", "13:00:01 PM"), ("junk", "unknown"), (None, None), ("", "")],
                               "d string, t string")
    rows = df.select(temporal.parse_date("d").alias("d"),
                     temporal.parse_timestamp(F.concat(F.lit("01/02/2020 "), F.col("t"))).alias("t")).collect()
    assert [r["d"] for r in rows] == [datetime.date(1999, 3, 7), None, None, None, None, None]
    assert [r["t"] for r in rows][:3] == [datetime.datetime(2020, 1, 2, 0, 0, 1),
                                          datetime.datetime(2020, 1, 2, 12, 0, 1), None]
    with pytest.raises(Exception, match="cannot parse"):
        df.select(temporal.parse_date("d", on_error="raise")).collect()


def test_flexible_dates(spark):
    df = spark.createDataFrame([("1", "09/08/2031"), ("2", "9/8/2031"), ("3", "11/6/2031"), ("4", "11/06/2031"),
                                ("5", "3/7/99"), ("6", "2020-04-05"), ("7", " 4/5/2020"), ("8", "02/30/2020"),
                                ("9", None), ("10", ""), ("11", "1/1/99999999")], "id string, event_date string")
    got = {r["id"]: r["event_date"] for r in temporal.convert_date_column(df, "M/d/y", "event_date").collect()}
    assert got["1"] == got["2"] == datetime.date(2031, 9, 8)
    assert got["3"] == got["4"] == datetime.date(2031, 11, 6)
    assert got["5"] == datetime.date(99, 3, 7)
    assert all(got[k] is None for k in ("6", "7", "8", "9", "10", "11"))


def test_date_parts(spark):
    df = spark.createDataFrame([(1999, 1, 11), (1999, 11, 1), (1999, 11, 12), (1999, 2, 30), (None, 1, 1)],
                               "Year int, Month int, DayOfMonth int")
    rows = df.select(temporal.date_from_parts("Year", "Month", "DayOfMonth").alias("a"),
                     temporal.unpadded_date_from_parts("Year", "Month", "DayOfMonth").alias("b")).collect()
    assert [r["a"] for r in rows] == [datetime.date(1999, 1, 11), datetime.date(1999, 11, 1),
                                      datetime.date(1999, 11, 12), None, None]
    assert [r["b"] for r in rows] == [None, None, datetime.date(1999, 11, 12), None, None]


def test_iso_week_of_new_year(spark):
    raw = calls_frame(spark, [{"call_date": "01/01/2022"}, {"call_date": "12/31/2022"}, {"call_date": "01/03/2022"},
                              {"call_date": "02/30/2022"}])
    got = {r["week_number"]: r["call_count"] for r in sc.calls_per_week(sc.clean_calls(raw)).collect()}
    assert got == {52: 2, 1: 1}


def test_dispatch_delays_and_ties(spark):
    t = "01/05/2018 10:00:00 AM"
    raw = calls_frame(spark, [
        {"call_number": 3, "received_dttm": t, "dispatch_dttm": "01/05/2018 10:01:40 AM", "call_date": "01/05/2018",
         "neighborhood": "North"},
        {"call_number": 2, "received_dttm": t, "dispatch_dttm": "01/05/2018 09:59:30 AM", "call_date": "01/05/2018",
         "neighborhood": "North"},
        {"call_number": 1, "received_dttm": t, "dispatch_dttm": None},
        {"call_number": 9, "received_dttm": t, "dispatch_dttm": "01/05/2018 10:01:40 AM"},
        {"call_number": 4, "received_dttm": "01/05/2019 10:00:00 AM", "dispatch_dttm": "01/05/2019 10:10:00 AM",
         "call_date": "01/05/2019", "neighborhood": "North"},
    ])
    calls = sc.clean_calls(raw)
    top = sc.longest_dispatch_delays(calls, k=3).collect()
    assert [(r["call_number"], r["response_time_in_minutes"]) for r in top] == [(4, 10.0), (3, 1.67), (9, 1.67)]
    everything = {r["call_number"]: r["response_time_in_minutes"] for r in sc.longest_dispatch_delays(calls).collect()}
    assert everything[2] == -0.5 and 1 not in everything
    assert sc.neighbourhood_max_delays(calls).collect()[0]["max_delay_minutes"] == 1.67


def test_null_call_type_group(spark):
    raw = calls_frame(spark, [{"call_type": "Fire"}, {"call_type": "Fire"}, {"call_type": None},
                              {"call_type": "Fire "}, {"call_type": "FIRE"}])
    counts = {r["call_type"]: r["call_type_count"] for r in sc.call_type_counts(sc.clean_calls(raw)).collect()}
    assert counts == {"Fire": 2, "Fire ": 1, "FIRE": 1}
    view = {r["Call Type"]: r["Call Type Count"] for r in sc.view_call_type_counts(spark, raw, "edge_view").collect()}
    assert view == {"Fire": 2, "Fire ": 1, "FIRE": 1, None: 0}
    assert sc.call_type_cardinality(sc.clean_calls(raw)).first()[0] == 3


def test_empty_input(spark):
    calls = sc.clean_calls(calls_frame(spark, []))
    assert sc.call_type_cardinality(calls).first()[0] == 0
    assert sc.total_alarms(calls).first()[0] is None
    assert sc.row_count(calls).first()[0] == 0
    assert sc.call_type_counts(calls).count() == 0


def test_missing_and_doubled_columns_are_named(spark):
    raw = calls_frame(spark, [{}])
    with pytest.raises(ValueError, match="missing columns: call_type"):
        sc.clean_calls(raw.drop("call_type"))
    with pytest.raises(ValueError, match="duplicated columns: call_type"):
        sc.clean_calls(raw.withColumn("Call Type", F.col("call_type")))


def test_ingest_appends_and_overwrites(spark, tmp_path):
    raw = calls_frame(spark, [{"call_date": "03/07/1999", "zipcode_of_incident": "00123"}, {"call_date": "13/01/2021"}])
    db = "edge_ingest_db"
    from tablewright.sources import catalog
    catalog.create_database(spark, db, str(tmp_path / "db"))
    call_ingest.ingest_calls(spark, raw, db, view="edge_raw", location=str(tmp_path / "t"))
    twice = call_ingest.ingest_calls(spark, raw, db, view="edge_raw", location=str(tmp_path / "t"))
    assert twice.count() == 4
    once = call_ingest.ingest_calls(spark, raw, db, view="edge_raw", overwrite=True, location=str(tmp_path / "t"))
    rows = sorted(once.collect(), key=lambda r: r["call_number"])
    assert len(rows) == 2 and rows[0]["call_date"] == datetime.date(1999, 3, 7) and rows[1]["call_date"] is None
    assert rows[0]["zipcode_of_incident"] == "00123"
    call_ingest.reset_calls(spark, db)


def test_latest_version_compares_times_not_text(spark):
    same = {"call_number": 1, "incident_number": 1}
    raw = calls_frame(spark, [
        {"row_id": "r1", "data_as_of": "2020/01/02 01:00:00 PM", "priority": "late", **same},
        {"row_id": "r1", "data_as_of": "2020/01/02 02:00:00 AM", "priority": "early", **same},
        {"row_id": "r1", "data_as_of": "garbage", "priority": "bad", **same},
        {"row_id": "r2", "data_as_of": "garbage", "priority": "only", **same},
        {"row_id": "r2", "data_as_of": "garbage", "priority": "only", **same},
    ])
    got = {r["row_id"]: r["priority"] for r in call_versions.latest_versions(raw).collect()}
    assert got == {"r1": "late", "r2": "only"}
    changes = call_versions.version_changes(raw).collect()
    assert len(changes) == 1 and changes[0]["changed_columns"] == ["Priority"]
    assert changes[0]["from_as_of"] == "2020/01/02 02:00:00 AM"


def test_peak_concurrency_half_open_and_units_once(spark):
    def ts(h):
        return datetime.datetime(2020, 1, 1, h)

    df = spark.createDataFrame([
        ("B1", "u1", ts(1), ts(3)), ("B1", "u1", ts(2), ts(4)),   # one unit, overlapping
        ("B1", "u2", ts(4), ts(5)), ("B1", "u3", ts(3), ts(4)),   # touches but does not overlap
        ("B2", "u1", ts(1), ts(2)), ("B2", "u2", ts(1), ts(2)),
    ], "battalion string, unit_id string, s timestamp, e timestamp")
    got = {r["battalion"]: (r["intervals"], r["peak_units"])
           for r in peak_concurrency(df, ["battalion"], "unit_id", "s", "e").collect()}
    assert got == {"B1": (4, 2), "B2": (2, 2)}


def test_relisted_stones_null_matches_null(spark):
    rows = [(1, 0.5, "Ideal", "G", "VS1", None, 55.0, 1000, 5.0, 5.0, 3.0),
            (2, 0.5, "Ideal", "G", "VS1", None, 55.0, 1000, 5.0, 5.0, 3.0),
            (3, 0.5, "Ideal", "g", "VS1", None, 55.0, 1000, 5.0, 5.0, 3.0),
            (4, 0.7, "Good", "H", "SI1", 61.0, 57.0, None, 5.5, 5.5, 3.3)]
    df = spark.createDataFrame(rows, "listing_id long, carat double, cut string, color string, clarity string, "
                                     "depth double, table_pct double, price int, x double, y double, z double")
    got = sorted(tuple(r) for r in diamonds.relisted_stones(df).collect())
    assert got == [(1, 1, 2), (2, 1, 2)]


def test_export_line_rules(spark):
    header = export_lines.HEADER_LINE
    good = ",".join(["1", "E1", "2", '"Fire, Structure"', "", "", "", "", "", "", "", "", "", '"say ""hi"""', "",
                     "addr", "SF", "94102", "B01", "01", "0001", "2", "2", "2", "true", "", "1", "ENGINE", "1",
                     "", "", "", "1-E1", "", "", "", "7"])
    # Made-up export lines for the test, each broken in one way.
    lines = [header, good, good + "\r", "", header + "\r", good.replace("true", "maybe"), good + ",extra",
             '1,"E1,2', good.replace("1,E1,2", "x,E1,2", 1)]
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, line_number long, line string")
    parsed, rejected = export_lines.parse_lines(df)
    rows = {r["line_number"]: r for r in parsed.collect()}
    assert set(rows) == {2, 3}
    assert rows[2]["call_type"] == "Fire, Structure" and rows[2]["call_final_disposition"] == 'say "hi"'
    assert rows[2]["station_area"] == "01" and rows[2]["als_unit"] is True and rows[2]["call_date"] is None
    reasons = {r["line_number"]: r["reason"] for r in rejected.collect()}
    assert set(reasons) == {6, 7, 8, 9}
    assert reasons[8] == "unbalanced quotes" and reasons[7].startswith("wrong field count")
    assert "als_unit" in reasons[6] and "call_number" in reasons[9]


@pytest.mark.parametrize("line, fields", [('a,"' + "x" * 200_000 + '",b', 3), ('a,"' + "x" * 200_000, None)])
def test_fields_of_any_length(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(F.col("line").rlike(csvline.WELL_QUOTED).alias("ok"), F.size(csvline.split_fields(F.col("line"))).alias("n")).first()
    assert row["ok"] == (fields is not None)
    assert fields is None or row["n"] == fields


def test_questions_agree_on_typed_cleaned_and_cached_rows(spark, small_dir):
    from tablewright.plans import call_ingest
    from tablewright.session import unique_name
    raw = load_table(spark, small_dir, "fire_calls")
    loaded = call_ingest.ingest_calls(spark, raw, unique_name("typed"), overwrite=True)
    cleaned = sc.clean_calls(raw)
    cached = cleaned.cache()
    for name, question in sc.QUESTIONS.items():
        want = sorted(map(str, question(cleaned).collect()))
        assert want, name
        for rows in (loaded, cleaned, cached):
            assert sorted(map(str, question(sc.clean_calls(rows)).collect())) == want, name
    cached.unpersist()


def test_command_line_lists_and_runs_jobs(spark, small_dir, capsys):
    from tablewright.__main__ import job_names, main
    assert "call_type_counts" in job_names() and "related_call_groups" in job_names()
    assert main(["total_alarms", small_dir, "--show", "1"]) == 0
    assert "total_alarm_sum" in capsys.readouterr().out


def test_battalion_load_reads_the_newest_versions_once(spark):
    times = ["received", "dispatch", "available", "on_scene"]
    rows = [(1, "B01", "E01", 1000, 1010, 2000, 1100), (2, "B01", "E02", 1500, 1510, 1800, None)]
    latest = spark.createDataFrame(rows, "call_number long, battalion string, unit_id string, " + ", ".join(f"{t} long" for t in times))
    got = battalion_load.battalion_load(latest.withColumns({f"{t}_ts": F.timestamp_seconds(t) for t in times}))
    assert "LogicalRDD" not in got._jdf.queryExecution().optimizedPlan().toString()
    told = got.select("call_number", "busy_units", F.unix_timestamp("last_arrival_ts")).collect()
    assert sorted(map(tuple, told)) == [(1, 0, None), (2, 1, 1100)]
