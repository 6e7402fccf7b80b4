"""Following up clicks while the events of a site arrive.

Each click waits for the same user's first purchase within a day. The state of a
user holds the clicks still waiting and the purchases that may answer them or a
click yet to arrive, so it never spans more than a day and the allowed delay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from millrace.functions.time import MICROS_PER_DAY, clock_micros
from millrace.session import fresh_dir
from millrace.sources import stream_table, table_path
from millrace.streaming.sinks import run_to_completion

ALLOWED_DELAY = "10 minutes"
WITHIN_MICROS = MICROS_PER_DAY
FOUND = "event_id long, user_id long, clicked long, purchase_id long, purchased long"
WAITING = "click_times array<long>, click_ids array<long>, purchase_times array<long>, purchase_ids array<long>"


def first_purchases(click_times: np.ndarray, purchase_times: np.ndarray, within: int) -> np.ndarray:
    """Place of the first purchase from each click to ``within`` later; -1 without one. Purchases are in order."""
    place = np.searchsorted(purchase_times, click_times, side="left")
    times = np.append(purchase_times, np.iinfo(np.int64).max)[place]
    return np.where((place < len(purchase_times)) & (times - click_times <= within), place, -1)


def follow_up(within: int):
    """State function of one user: passes on the clicks whose answer can't change any more."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        clicks, purchases = np.zeros((2, 0), dtype=np.int64), np.zeros((2, 0), dtype=np.int64)
        if state.exists:
            held = [np.array(values, dtype=np.int64) for values in state.get]
            clicks, purchases = np.stack(held[:2]), np.stack(held[2:])
        for rows in batches:
            new = np.stack([rows["at"].to_numpy(dtype=np.int64), rows["event_id"].to_numpy(dtype=np.int64)])
            is_click = rows["is_click"].to_numpy(dtype=bool)
            clicks, purchases = np.hstack([clicks, new[:, is_click]]), np.hstack([purchases, new[:, ~is_click]])
        purchases = purchases[:, np.lexsort((purchases[1], purchases[0]))]
        # No event before this time will arrive any more.
        passed = state.getCurrentWatermarkMs() * 1000
        place = first_purchases(clicks[0], purchases[0], within)
        answered = np.append(purchases[0], 0)[place]
        decided = np.where(place >= 0, answered, clicks[0] + within) < passed
        found = place[decided]
        if decided.any():
            yield pd.DataFrame(
                {
                    "event_id": clicks[1][decided],
                    "user_id": key[0],
                    "clicked": clicks[0][decided],
                    "purchase_id": pd.arrays.IntegerArray(np.append(purchases[1], 0)[found], found < 0),
                    "purchased": pd.arrays.IntegerArray(answered[decided], found < 0),
                }
            )
        open_until = np.where(place >= 0, answered, clicks[0] + within)[~decided]
        clicks = clicks[:, ~decided]
        purchases = purchases[:, purchases[0] >= min(passed, clicks[0].min(initial=passed))]
        if clicks.size or purchases.size:
            state.update((clicks[0].tolist(), clicks[1].tolist(), purchases[0].tolist(), purchases[1].tolist()))
            # Purchases alone can go once no click of their time can arrive.
            least = open_until.min() if clicks.size else purchases[0].max()
            state.setTimeoutTimestamp(max(int(least) // 1000, state.getCurrentWatermarkMs()) + 1)
        elif state.exists:
            state.remove()

    return update


def followed_clicks(events: DataFrame, within: int = WITHIN_MICROS) -> DataFrame:
    """One row per click, once its first purchase is certain or its day has passed without one.

    Events without a user or a time are left out, and so may be those that come later than allowed.
    """
    usable = F.col("event_type").isin("click", "purchase") & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    at = clock_micros(F.col("ts"))
    timed = events.where(usable).select(
        "event_id", "user_id", (F.col("event_type") == "click").alias("is_click"), at.alias("at"), F.timestamp_micros(at).alias("event_time")
    )
    return (
        timed.withWatermark("event_time", ALLOWED_DELAY)
        .groupBy("user_id")
        .applyInPandasWithState(follow_up(within), FOUND, WAITING, "append", GroupStateTimeout.EventTimeTimeout)
    )


def start_click_followup(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None):
    found = followed_clicks(stream_table(spark, source, "events", max_files_per_trigger))
    writer = found.writeStream.outputMode("append").format("parquet").option("path", f"{work}/clicks")
    return run_to_completion(writer, f"{work}/checkpoint")


def read_click_followup(spark: SparkSession, work: str, within: int = WITHIN_MICROS) -> DataFrame:
    """Clicks that were passed on, and those still waiting in the query's state with what is known of them."""
    passed_on = spark.read.schema(FOUND).parquet(f"{work}/clicks")
    state = spark.read.format("statestore").load(f"{work}/checkpoint").select(F.col("key.*"), F.col("value.groupState.*"))
    waiting = state.select(
        "user_id",
        F.arrays_zip(F.col("purchase_times").alias("at"), F.col("purchase_ids").alias("id")).alias("purchases"),
        F.inline(F.arrays_zip(F.col("click_ids").alias("event_id"), F.col("click_times").alias("clicked"))),
    )
    # Purchases are kept in order.
    first = F.get(F.filter("purchases", lambda p: p["at"].between(F.col("clicked"), F.col("clicked") + within)), F.lit(0))
    open_clicks = waiting.withColumn("first", first).select(
        "event_id", "user_id", "clicked", F.col("first.id").alias("purchase_id"), F.col("first.at").alias("purchased")
    )
    return passed_on.unionByName(open_clicks).select(
        "event_id",
        "user_id",
        F.timestamp_micros("clicked").alias("clicked_at"),
        "purchase_id",
        F.timestamp_micros("purchased").alias("purchased_at"),
    )


def stream_click_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the user's first purchase within a day of it."""
    work = fresh_dir(spark, "stream-clicks")
    start_click_followup(spark, table_path(data_dir, "events"), work)
    return read_click_followup(spark, work)
