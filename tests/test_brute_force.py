"""Queries without a SQL statement, checked against plain-Python brute force on the same rows."""

import collections
import csv
import datetime
import io

import pytest
from pyspark.sql import functions as F

from tablewright import jobs
from tablewright.functions.temporal import parse_timestamp
from tablewright.plans import call_columns as cc
from tablewright.plans import call_analytics as ca
from tablewright.plans import export_lines
from tablewright.sources.tables import load_table


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _union(parent, a, b):
    ra, rb = _find(parent, a), _find(parent, b)
    if ra != rb:
        parent[max(ra, rb)] = min(ra, rb)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_related_call_groups_match_union_find(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    raw = load_table(spark, data_dir, "fire_calls")
    rows = raw.select("call_number", "incident_number", "address",
                      F.unix_timestamp(parse_timestamp("received_dttm")).alias("t")).collect()
    parent = {r["call_number"]: r["call_number"] for r in rows}
    by_incident = collections.defaultdict(set)
    by_address = collections.defaultdict(set)
    for r in rows:
        by_incident[r["incident_number"]].add(r["call_number"])
        if r["address"] is not None and r["t"] is not None:
            by_address[r["address"]].add((r["t"], r["call_number"]))
    for calls in by_incident.values():
        calls = sorted(calls)
        for c in calls[1:]:
            _union(parent, calls[0], c)
    for stamps in by_address.values():
        stamps = sorted(stamps)
        for i, (t1, c1) in enumerate(stamps):
            for t2, c2 in stamps[i + 1:]:
                if t2 - t1 > 600:
                    break
                _union(parent, c1, c2)
    want = {c: _find(parent, c) for c in parent}
    sizes = collections.Counter(want.values())
    got = {r["call_number"]: (r["group_id"], r["group_size"])
           for r in ca.related_call_groups(raw).collect()}
    assert got == {c: (g, sizes[g]) for c, g in want.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_unit_concurrency_peak_matches_sweep(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    got = {(r["battalion"], r["dispatch_date"]): (r["intervals"], r["peak_units"])
           for r in jobs.unit_concurrency_peak(spark, data_dir).collect()}
    latest = jobs._latest_clean(spark, data_dir).select(
        "battalion", "unit_id", "dispatch_ts", "available_ts").collect()
    groups = collections.defaultdict(list)
    for r in latest:
        if r["battalion"] is None or r["dispatch_ts"] is None or r["available_ts"] is None:
            continue
        if r["available_ts"] > r["dispatch_ts"]:
            groups[(r["battalion"], r["dispatch_ts"].date())].append(
                (r["unit_id"], r["dispatch_ts"], r["available_ts"]))
    want = {}
    for key, intervals in groups.items():
        instants = sorted({s for _, s, _ in intervals})
        peak = max(len({u for u, s, e in intervals if s <= t < e}) for t in instants)
        want[key] = (len(intervals), peak)
    assert got == want


def _python_csv_judgement(line: str):
    text = line[:-1] if line.endswith("\r") else line
    if text == "" or text == ",".join(cc.HEADERS):
        return "skipped", None
    try:
        fields = next(csv.reader(io.StringIO(text), strict=True))
    except csv.Error:
        return "bad", None
    # The csv module accepts a quote opening mid-field; standard quoting does not.
    for raw in _raw_fields(text):
        if '"' in raw and not (raw.startswith('"') and raw.endswith('"') and len(raw) >= 2):
            return "bad", None
    if len(fields) != len(cc.CALL_COLUMNS):
        return "bad", None
    values = []
    for v, (_, name, _, typ) in zip(fields, cc.CALL_COLUMNS):
        if v == "":
            values.append(None)
            continue
        if typ in ("bigint", "int"):
            limit = 2 ** 63 if typ == "bigint" else 2 ** 31
            s = v[1:] if v[:1] in "+-" else v
            if not s.isdigit() or not -limit <= int(v) < limit:
                return "bad", None
            values.append(int(v))
        elif typ == "boolean":
            if v.lower() not in ("true", "false"):
                return "bad", None
            values.append(v.lower() == "true")
        else:
            values.append(v)
    return "good", values


def _raw_fields(text):
    out, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_export_lines_match_python_csv(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    lines = load_table(spark, data_dir, "fire_call_lines")
    good, bad = export_lines.parse_lines(lines)
    want_good, want_bad, skipped = {}, set(), 0
    all_lines = lines.collect()
    for r in all_lines:
        kind, values = _python_csv_judgement(r["line"])
        key = (r["file_name"], r["line_number"])
        if kind == "good":
            want_good[key] = tuple(values)
        elif kind == "bad":
            want_bad.add(key)
        else:
            skipped += 1
    got_good = {(r["file_name"], r["line_number"]): tuple(r[n] for n in cc.TABLE_NAMES) for r in good.collect()}
    got_bad = {(r["file_name"], r["line_number"]) for r in bad.collect()}
    assert got_good == want_good
    assert got_bad == want_bad
    assert len(got_good) + len(got_bad) + skipped == len(all_lines)


def test_frequent_addresses_bounds(spark, medium_dir):
    raw = load_table(spark, medium_dir, "fire_calls")
    n = raw.count()
    exact = {r["address"]: r["count"] for r in raw.where(F.col("address").isNotNull()).groupBy("address").count().collect()}
    got = {r["address"]: r["approx_rows"] for r in ca.approx_frequent_addresses(raw).collect()}
    for address, count in exact.items():
        if count >= 0.01 * n:
            assert address in got
        if count < 0.009 * n:
            assert address not in got
    for address, approx in got.items():
        assert abs(approx - exact[address]) <= 0.001 * n


def test_frequent_items_on_a_skewed_column(spark):
    # One value holds a third of the rows, a few others are frequent, the rest are unique.
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(5) for _ in range(200)] + \
           [(f"cold{i}",) for i in range(5000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "address string").repartition(7)
    got = {r["address"]: r["approx_rows"] for r in ca.approx_frequent_addresses(df).collect()}
    n = len(rows)
    assert set(got) == {"hot"} | {f"warm{i}" for i in range(5)}
    assert abs(got["hot"] - 3000) <= 0.001 * n


def test_approximate_summaries_within_bounds(spark, medium_dir):
    raw = load_table(spark, medium_dir, "fire_calls")
    exact = {r["neighborhood"]: r["n"] for r in raw.where(F.col("neighborhood").isNotNull())
             .groupBy("neighborhood").agg(F.count_distinct("incident_number").alias("n")).collect()}
    approx = {r["neighbourhood"]: r["approx_incidents"]
              for r in jobs.approx_distinct_incidents_by_neighbourhood(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v

    delays = jobs._latest_clean(spark, medium_dir).where(
        F.col("battalion").isNotNull() & F.col("received_ts").isNotNull() & F.col("dispatch_ts").isNotNull()
    ).select("battalion", (F.unix_timestamp("dispatch_ts") - F.unix_timestamp("received_ts")).alias("d")).collect()
    by_battalion = collections.defaultdict(list)
    for r in delays:
        by_battalion[r["battalion"]].append(r["d"])
    for r in jobs.dispatch_delay_percentiles_approx(spark, medium_dir).collect():
        values = sorted(by_battalion[r["battalion"]])
        n = len(values)
        assert r["responses"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_diamond_quartiles_within_rank_bound(spark, medium_dir):
    diamonds = load_table(spark, medium_dir, "diamonds")
    prices = collections.defaultdict(list)
    for r in diamonds.where(F.col("price").isNotNull()).select("cut", "price").collect():
        prices[r["cut"]].append(r["price"])
    for r in jobs.diamond_price_quantiles_approx(spark, medium_dir).collect():
        values = sorted(prices[r["cut"]])
        n = len(values)
        assert r["priced"] == n
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_incremental_merge_equals_latest_versions_and_resumes(spark, small_dir, tmp_path):
    from tablewright.plans import call_versions
    raw = load_table(spark, small_dir, "fire_calls")
    root = str(tmp_path / "merge")
    by_load = raw.withColumn("load", call_versions.load_key(raw))
    days = [r["load"] for r in by_load.select("load").distinct().orderBy("load").collect()]
    for done in (1, 2):  # each run stops after one load
        state = call_versions.merge_loads(spark, raw, root, max_loads=1)
        want = call_versions.latest_versions(by_load.where(F.col("load").isin(days[:done])).drop("load"))
        assert state.exceptAll(want).count() == 0 and want.exceptAll(state).count() == 0
    # The second commit wrote its own load's rows, not the state again.
    parts = spark.read.parquet(f"{root}/_ledger").where("output = 'state-level0' and batch_id = 1").first()["folder"]
    assert spark.read.parquet(parts).count() == by_load.where(F.col("load") == days[1]).select("row_id").distinct().count()
    final, want = call_versions.merge_loads(spark, raw, root), call_versions.latest_versions(raw)
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    again = call_versions.merge_loads(spark, raw, root)
    assert again.count() == want.count() and spark.read.parquet(f"{root}/_ledger").agg(F.max("batch_id")).first()[0] == 2


def test_merge_job_commits_every_load_and_resumes_midway(spark, small_dir, tmp_path, monkeypatch):
    from tablewright.plans import call_versions
    from tablewright.streaming import ledger as ledgers
    raw = load_table(spark, small_dir, "fire_calls")
    raw = raw.withColumn("load", call_versions.load_key(raw))
    days = [r["load"] for r in raw.select("load").distinct().orderBy("load").limit(40).collect()]
    feed, root = raw.where(F.col("load").isin(days)).drop("load"), str(tmp_path / "merge")
    monkeypatch.setattr(jobs, "_calls_raw", lambda *_: feed)
    monkeypatch.setattr(jobs, "run_dir", lambda *_: root)
    commit = ledgers.BatchLedger.commit

    def stops(self, batch_id, outputs):
        if batch_id == 35:
            raise InterruptedError
        commit(self, batch_id, outputs)

    monkeypatch.setattr(ledgers.BatchLedger, "commit", stops)
    with pytest.raises(InterruptedError):
        jobs.fire_calls_incremental_merge(spark, small_dir)
    monkeypatch.setattr(ledgers.BatchLedger, "commit", commit)
    stored = ledgers.BatchLedger(spark, root).read_upserted("state", feed.schema, call_versions.latest_versions)
    want = call_versions.latest_versions(raw.where(F.col("load").isin(days[:35])).drop("load"))
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
    final, want = jobs.fire_calls_incremental_merge(spark, small_dir), call_versions.latest_versions(feed)
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    # Every load was recorded once, in a commit of its own.
    assert spark.read.parquet(f"{root}/_ledger").where("output = 'loads'").select("batch_id").distinct().count() == 40


def test_merged_loads_are_folded_once_after_the_last(spark, small_dir, tmp_path, monkeypatch):
    from tablewright.plans import call_versions
    from tablewright.streaming import ledger as ledgers
    monkeypatch.setattr(ledgers, "FOLD_PARTS", 3)
    raw, root = load_table(spark, small_dir, "fire_calls"), str(tmp_path / "merge")
    days = [r[0] for r in raw.select(call_versions.load_key(raw).alias("d")).distinct().orderBy("d").limit(9).collect()]
    feed = raw.where(call_versions.load_key(raw).isin(days))
    final, want = call_versions.merge_load_by_load(spark, feed, root), call_versions.latest_versions(feed)
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    folds = spark.read.parquet(f"{root}/_ledger").where("output like 'state-level%' and output != 'state-level0'").collect()
    assert [(f["batch_id"], f["output"]) for f in folds] == [(9, "state-level1")]


def test_upserted_table_folds_its_parts(spark, small_dir, tmp_path, monkeypatch):
    from tablewright.plans import call_versions
    from tablewright.streaming import ledger as ledgers
    monkeypatch.setattr(ledgers, "FOLD_PARTS", 2)
    raw, root = load_table(spark, small_dir, "fire_calls"), str(tmp_path / "folded")
    for loads in (*[40] * 8, None):
        final = call_versions.merge_loads(spark, raw, root, max_loads=loads)
    want = call_versions.latest_versions(raw)
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    assert [r["output"] for r in spark.read.parquet(f"{root}/_ledger").where("output != 'loads'").orderBy("batch_id").collect()] == [
        f"state-level{level}" for level in (0, 0, 1, 0, 0, 1, 0, 0, 2)]


def test_file_inventory_lists_data_files(spark, small_dir, tmp_path):
    from tablewright.sources.files import file_inventory
    out = str(tmp_path / "calls")
    load_table(spark, small_dir, "fire_calls").repartition(3).write.parquet(out)
    got = file_inventory(spark, out).collect()
    import os
    want = {f: os.path.getsize(os.path.join(out, f)) for f in os.listdir(out)
            if not f.startswith(("_", ".")) and os.path.getsize(os.path.join(out, f)) > 0}
    assert {r["path"].split("/")[-1]: r["length"] for r in got} == want
    assert sum(r["length"] for r in got) == sum(want.values())


def test_partitioned_write_partition_holds_its_month(spark, small_dir, tmp_path):
    from tablewright.plans import call_storage
    from tablewright.plans.service_calls import clean_calls
    calls = clean_calls(load_table(spark, small_dir, "fire_calls"))
    out = str(tmp_path / "by_month")
    back = call_storage.write_by_call_month(calls, out)
    assert back.count() == calls.count()
    one = call_storage.read_call_month(spark, out, 2018, 3)
    expected = calls.where((F.year("call_date") == 2018) & (F.month("call_date") == 3)).count()
    assert one.count() == expected


def test_daily_counts_cover_every_day(spark, small_dir):
    got = jobs.daily_call_counts_filled(spark, small_dir).orderBy("call_date").collect()
    days = [r["call_date"] for r in got]
    assert days == [days[0] + datetime.timedelta(d) for d in range(len(days))]


def test_parse_once_equals_lazy_parse(spark, small_dir, tmp_path):
    lines = load_table(spark, small_dir, "fire_call_lines")
    good, bad = export_lines.parse_lines(lines)
    good2, bad2 = export_lines.parse_lines_to(lines, str(tmp_path / "judged"))
    for a, b in ((good, good2), (bad, bad2)):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
