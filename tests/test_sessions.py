"""Sessions against a plain walk through each key's events. All events are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from millrace.operators import sessions

START = dt.datetime(2026, 3, 1)
EVENTS = "client string, at timestamp, note string"


@pytest.mark.parametrize("gap", [0, 60, 1800])
def test_sessions_equal_a_plain_walk(spark, gap):
    rng = random.Random(gap)
    rows = []
    for client in "abc":
        at = START
        for _ in range(60):
            # Pauses just as long as the gap keep a session going; equal events come more than once.
            at += dt.timedelta(seconds=rng.choice([0, 1, gap // 2, gap, gap, gap + 1, 5 * gap]))
            rows.append((client, at, f"note {len(rows) // 2}"))
    want, last = [], {}
    for client, at, note in rows:
        before, start = last.get(client, (None, None))
        start = at if before is None or (at - before).total_seconds() > gap else start
        last[client] = at, start
        want.append((client, at, note, start))
    rng.shuffle(rows)
    found = sessions.assign_sessions(spark.createDataFrame(rows, EVENTS), "client", "at", gap)
    assert sorted(map(tuple, found.select("client", "at", "note", "session_start").collect())) == sorted(want)


def test_events_without_a_key_or_time_stay_without_a_session(spark):
    rows = [(None, START, "no client"), ("a", None, "no time"), ("a", START, None)]
    found = sessions.assign_sessions(spark.createDataFrame(rows, EVENTS), "client", "at", 1800)
    assert {(r.client, r.at, r.note, r.session_start) for r in found.collect()} == {
        (None, START, "no client", None), ("a", None, "no time", None), ("a", START, None, START)
    }
    assert sessions.assign_sessions(found.select("client", "at", "note").limit(0), "client", "at", 1800).count() == 0


def test_some_events_keep_the_sessions_of_all(spark):
    rows = [("a", START + dt.timedelta(minutes=20 * i), f"{i}") for i in range(5)]
    events = spark.createDataFrame(rows, EVENTS)
    starts = sessions.session_starts(events, "client", "at", 1800)
    some = sessions.assign_sessions(events.where(F.col("note").isin("0", "4")), "client", "at", 1800, starts=starts)
    assert [r.session_start for r in some.collect()] == [START, START]


def test_an_event_is_shuffled_once(spark, monkeypatch):
    frames, cut = [], sessions.cut
    monkeypatch.setattr(sessions, "cut", lambda df: cut(frames.append(df) or df))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frames.append(sessions.assign_sessions(spark.createDataFrame([("a", START, "x")], EVENTS), "client", "at", 1800))
        formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        nodes = [node for df in frames for node in df._jdf.queryExecution().explainString(formatted).split("\n\n")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(") Exchange" in node and "note#" in node for node in nodes) == 1
