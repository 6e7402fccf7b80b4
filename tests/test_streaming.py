"""Streaming jobs: files arrive in offset order in two steps with a restart between.

The table is cut into several files that land in a folder in two steps;
each round processes what is there and stops. Final results must equal
the batch jobs over the whole table.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from millrace.plans import weblogs
from millrace.sources import SCHEMAS, read_table
from millrace.streaming import logs, sinks
from tests.conftest import data_root, duck, normalized_rows

PARTS = 6


def _land(table: str, key: str, folder: str, parts: range, landing: str) -> None:
    con = duck(os.path.join(data_root(), folder))
    lo, hi = con.execute(f"SELECT min({key}), max({key}) FROM {table}").fetchall()[0]
    step = (hi - lo) // PARTS + 1
    for i in parts:
        a, b = lo + i * step, lo + (i + 1) * step
        con.execute(
            f"COPY (SELECT * FROM {table} WHERE {key} >= {a} AND {key} < {b} ORDER BY {key}) "
            f"TO '{landing}/part-{i:04d}.parquet' (FORMAT parquet)"
        )


def _land_in_two_steps(start, table, key, folder="sf0.01"):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    _land(table, key, folder, range(0, 3), landing)
    start(landing, work)
    _land(table, key, folder, range(3, PARTS), landing)
    start(landing, work)
    return work


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_survives_restart(spark, folder):
    work = _land_in_two_steps(lambda src, w: logs.start_ingest(spark, src, w, max_files_per_trigger=1), "access_log", "offset_id", folder)
    got = logs.read_ingested(spark, work)
    want = weblogs.hits(read_table(spark, os.path.join(data_root(), folder), "access_log")).select(*weblogs.HIT_COLUMNS)
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())


def test_replayed_batch_does_not_duplicate(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-work-")
    merge = logs.ingest_batch(spark, f"{work}/hits", f"{work}/quarantine")
    raw = read_table(spark, sf001, "access_log")
    merge(raw, 0)
    merge(raw, 0)
    merge(raw, 1)
    assert logs.read_ingested(spark, work).count() == weblogs.hits(raw).count()
    rejected = spark.read.parquet(f"{work}/quarantine").where("batch = 0")
    assert rejected.count() == weblogs.quarantine(raw).count() > 0


def test_ingest_reads_a_batch_once_and_keeps_every_rejected_delivery(spark, tmp_path):
    # Log lines made up for the test, some of them malformed on purpose.
    good = '10.0.0.1 - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "-"'
    lines = [good, good, None, None, "", good + " more", good.replace("02/Mar", "31/Feb"), good.replace("02/Mar", "31/Feb")]
    at = dt.datetime(2026, 3, 2, 10)
    rows = [(i, "web1", None if i == 2 else at, line) for i, line in enumerate(lines)]
    rows += rows[3:]  # the same deliveries, offsets included, a second time
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    raw = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), SCHEMAS["access_log"])
    logs.ingest_batch(spark, f"{tmp_path}/hits", f"{tmp_path}/quarantine")(raw, 0)
    assert read.value == len(rows)
    rejected = spark.read.parquet(f"{tmp_path}/quarantine").drop("batch")
    want = weblogs.quarantine(spark.createDataFrame(rows, SCHEMAS["access_log"]))
    assert normalized_rows(rejected.collect()) == normalized_rows(want.collect())
    assert rejected.count() == 11
    assert [(r.offset_id, r.status) for r in logs.read_ingested(spark, str(tmp_path)).collect()] == [(0, 200)]


def test_dedup_counts_deliveries(spark):
    work = _land_in_two_steps(lambda src, w: logs.start_dedup(spark, src, w, max_files_per_trigger=2), "access_log", "offset_id")
    got = logs.read_deliveries(spark, work)
    want = duck(os.path.join(data_root(), "sf0.01")).execute(
        "SELECT min(offset_id), server, line, min(received_at), count(*) FROM access_log "
        "WHERE line IS NOT NULL GROUP BY server, line"
    ).fetchall()
    assert normalized_rows(got.collect()) == normalized_rows(want)
    first = spark.read.parquet(f"{work}/first")
    assert first.count() == len(want)


def test_update_log_reads_few_batches(spark):
    work = tempfile.mkdtemp(prefix="stream-work-")
    sink = sinks.upsert_log(f"{work}/log", ["word"])
    want = {}
    for batch in range(23):
        rows = [(f"w{batch % 7}", batch), (f"only{batch}", 1)]
        want |= dict(rows)
        for _ in range(2 if batch in (9, 19, 20) else 1):  # a replay changes nothing
            sink(spark.createDataFrame(rows, "word string, n long").coalesce(1), batch)
    assert sinks.batches_to_read(22) == [22, 21, 20, 19, 9]
    assert len(sinks.batches_to_read(123_456)) < 30
    assert sinks.batches_to_read(999) == [999]
    rows = sinks.read_latest(spark, f"{work}/log", ["word"]).collect()
    assert {r.word: r.n for r in rows} == want and len(rows) == len(want)


def test_geo_enrich_matches_batch(spark, sf001):
    blocks = read_table(spark, sf001, "ip_blocks")
    work = _land_in_two_steps(
        lambda src, w: logs.start_geo_enrich(spark, src, blocks, w, max_files_per_trigger=2), "access_log", "offset_id"
    )
    got = logs.country_counts(spark.read.parquet(f"{work}/enriched"))
    want = weblogs.traffic_by_country(spark, sf001)
    assert normalized_rows(got.collect()) == normalized_rows(want.select("country_code", "hits", "clients").collect())


def test_geo_enrich_shuffles_lines_without_their_fields(spark, tmp_path):
    # Log lines made up for the test, some of them malformed on purpose.
    good = '10.0.0.1 - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "-"'
    outside = good.replace("10.0.0.1", "somewhere")
    bad = [None, "", good + " more", good.replace("02/Mar", "31/Feb")]
    rows = [(i, server, None, line) for i, line in enumerate([good, good, outside, *bad, *bad]) for server in ("a", "b")]
    spark.createDataFrame(rows, SCHEMAS["access_log"]).write.parquet(f"{tmp_path}/log")
    blocks = spark.createDataFrame([("10.0.0.0/8", "NL")], SCHEMAS["ip_blocks"])
    query = logs.start_geo_enrich(spark, f"{tmp_path}/log", blocks, f"{tmp_path}/work")
    enriched = spark.read.parquet(f"{tmp_path}/work/enriched")
    assert enriched.columns == ["server", "line", "client", "event_time", "country_code"]
    assert sorted((r.server, r.line, r.country_code) for r in enriched.collect()) == [
        ("a", good, "NL"), ("a", outside, None), ("b", good, "NL"), ("b", outside, None)
    ]
    optimized = query._jsq.explainInternal(True).split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "client" not in optimized.split("Deduplicate")[1]


def _safe_and_all(spark, data_dir, minutes_key):
    """Per key: (safe hits, all hits), safe meaning within 10 minutes of the max earlier event time."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = read_table(spark, data_dir, "access_log")
    d = weblogs.well_formed_deliveries(raw)
    w = Window.orderBy("offset_id").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("m", F.max("event_time").over(w))
    d = d.withColumn("safe", F.col("m").isNull() | (F.col("event_time") >= F.col("m") - F.expr("INTERVAL 10 MINUTES")))
    first = d.groupBy("server", "line").agg(F.min_by("safe", "offset_id").alias("safe"), F.first("event_time").alias("event_time"), F.first("status").alias("status"))
    return minutes_key(first)


def test_status_windows_within_bounds(spark, sf001):
    from pyspark.sql import functions as F

    work = _land_in_two_steps(lambda src, w: logs.start_status_windows(spark, src, w, max_files_per_trigger=1), "access_log", "offset_id")
    rows = logs.read_status_windows(spark, work).collect()
    got = {(r.window_start, r.status): r.hits for r in rows}
    assert len(got) == len(rows) > spark.read.parquet(f"{work}/counts").count() > 0
    bounds = _safe_and_all(
        spark, sf001,
        lambda h: h.groupBy(F.window("event_time", "5 minutes").start.alias("ws"), "status").agg(
            F.count_if("safe").alias("safe"), F.count("*").alias("all")),
    )
    for r in bounds.collect():
        n = got.get((r.ws, r.status), 0)
        assert r.safe <= n <= r["all"]
        if r.safe:
            assert (r.ws, r.status) in got


def test_error_alerts_within_bounds(spark, sf001):
    from pyspark.sql import functions as F

    work = _land_in_two_steps(lambda src, w: logs.start_error_alerts(spark, src, w, max_files_per_trigger=1), "access_log", "offset_id")
    rows = logs.read_error_alerts(spark, work).collect()
    got = {(r.server, r.window_start) for r in rows}
    assert len(got) == len(rows)
    bounds = _safe_and_all(
        spark, sf001,
        lambda h: h.where(F.col("status").between(500, 599)).groupBy("server", F.window("event_time", "1 minute").start.alias("ws")).agg(
            F.count_if("safe").alias("safe"), F.count("*").alias("all")),
    )
    for r in bounds.collect():
        if r.safe >= 5:
            assert (r.server, r.ws) in got
        if r["all"] < 5:
            assert (r.server, r.ws) not in got


def test_a_log_without_errors_raises_no_alert(spark):
    # Made-up log lines.
    line = '10.0.0.1 - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "-"'
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-work-")
    spark.createDataFrame([(1, "a", None, line)], "offset_id long, server string, received_at timestamp, line string").write.mode(
        "append"
    ).parquet(landing)
    logs.start_error_alerts(spark, landing, work)
    assert logs.read_error_alerts(spark, work).count() == 0


def test_closed_stream_sessions_match_batch_sessions(spark, sf001):
    work = _land_in_two_steps(lambda src, w: logs.start_sessions(spark, src, w, max_files_per_trigger=2), "access_log", "offset_id")
    streamed = spark.read.parquet(f"{work}/sessions").collect()
    batch = {
        (r.client, r.session_start): r
        for r in weblogs.sessionize_clients(spark, sf001).collect()
    }
    assert streamed
    matched = 0
    for r in streamed:
        b = batch.get((r.client, r.session_start))
        if b is not None and (b.session_end, b.hits, b.bytes) == (r.session_end, r.hits, r.bytes):
            matched += 1
    # Lines later than the allowed delay are dropped by the stream, so a few sessions may differ.
    assert matched >= 0.95 * len(streamed)


def test_short_sessions_keep_little_state(spark, tmp_path):
    # Log lines made up for the test: 400 clients with one hit each.
    at = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    line = '10.0.{}.{} - - [02/Mar/2026:10:00:00 +0000] "GET /p{} HTTP/1.1" 200 5 "-" "test"'
    rows = [(i, "web1", at, line.format(i // 200, i % 200, i)) for i in range(400)]
    spark.createDataFrame(rows, SCHEMAS["access_log"]).coalesce(1).write.parquet(f"{tmp_path}/log")
    query = logs.start_sessions(spark, f"{tmp_path}/log", f"{tmp_path}/work")
    sessions = next(op for op in query.recentProgress[0]["stateOperators"] if "session" in op["operatorName"].lower())
    assert sessions["numRowsTotal"] == 400
    assert sessions["memoryUsedBytes"] < 400 * 4000
