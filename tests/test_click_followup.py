"""Clicks followed up as events arrive, in one go and file by file with restarts. All events are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

from millrace.functions.time import MICROS_PER_DAY
from millrace.session import fresh_dir
from millrace.sources import SCHEMAS, read_table
from millrace.streaming.events import read_click_followup, start_click_followup, stream_click_followup
from tests.conftest import data_root

COLUMNS = ["event_id", "user_id", "clicked_at", "purchase_id", "purchased_at"]


def first_purchases(rows):
    usable = [r for r in rows if r["user_id"] is not None and r["ts"] is not None]
    purchases = {}
    for r in usable:
        if r["event_type"] == "purchase":
            purchases.setdefault(r["user_id"], []).append((r["ts"], r["event_id"]))
    found = []
    for r in usable:
        if r["event_type"] == "click":
            after = [p for p in purchases.get(r["user_id"], []) if r["ts"] <= p[0] <= r["ts"] + dt.timedelta(microseconds=MICROS_PER_DAY)]
            ts, purchase_id = min(after, default=(None, None))
            found.append((r["event_id"], r["user_id"], r["ts"], purchase_id, ts))
    return sorted(found, key=repr)


def rows_of(df):
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()), key=repr)


def test_files_that_arrive_in_turn(spark):
    rng = random.Random(8)
    start, rows = dt.datetime(2026, 1, 1), []
    for i in range(400):
        at = start + dt.timedelta(minutes=15 * i - rng.randrange(9), microseconds=rng.randrange(10))
        kind = rng.choice(["click", "click", "purchase", "view", None])
        rows.append((i, rng.choice([at, at, at, None]), rng.choice([1, 2, 3, 4, None]), kind, 1.0, None))
    rows += [(900, start + dt.timedelta(days=9), 5, "click", None, None)] * 2 + [(901, start + dt.timedelta(days=10), 5, "purchase", None, None)]
    source, work = fresh_dir(spark, "events-in"), fresh_dir(spark, "events-work")
    for part in range(0, len(rows), 101):
        spark.createDataFrame(rows[part : part + 101], SCHEMAS["events"]).coalesce(1).write.mode("append").parquet(source)
        # Each start goes on from the checkpoint of the last.
        start_click_followup(spark, source, work, max_files_per_trigger=1)
    want = first_purchases(spark.createDataFrame(rows, SCHEMAS["events"]).collect())
    assert rows_of(read_click_followup(spark, work)) == want
    passed_on = spark.read.parquet(f"{work}/clicks")
    assert 0 < passed_on.where("purchase_id IS NULL").count() and passed_on.count() < len(want)


def test_all_clicks_of_a_folder(spark):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root(), folder)
        want = first_purchases(read_table(spark, data_dir, "events").collect())
        assert rows_of(stream_click_followup(spark, data_dir)) == want
