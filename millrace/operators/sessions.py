"""Gap-based sessionization that stays balanced when one key is huge.

A session of a key is a maximal run of its events in time order where no two
consecutive events are more than ``gap`` apart. The textbook plan is one
window per key, which puts every event of a hot key (a crawler, a bot) into a
single task. Here time is cut into slots no longer than the gap. Events of a
key that share a slot are never more than the gap apart, so they always belong
to one session, and sessions can be found from slots instead of events:

1. The events are reduced to the first and last event time of every (key, slot).
2. A window per key over these few rows finds the slots that start a session,
   and carries the start forward to the slots that continue it.
3. Events look up the session of their slot.

The only per-key window runs over slots, whose number is bounded by the time
span divided by the gap, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.lineage import cut

_MICROS = 1_000_000


def _slot(ts: str, gap_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(gap_seconds * _MICROS + 1))


def session_starts(
    events: DataFrame, key: str, ts: str, gap_seconds: int, out_col: str = "session_start"
) -> DataFrame:
    """(key, slot, ``out_col``) of every slot in which a key has events."""
    slots = events.groupBy(key, _slot(ts, gap_seconds).alias("slot")).agg(
        F.min(F.unix_micros(F.col(ts))).alias("_first"), F.max(F.unix_micros(F.col(ts))).alias("_last")
    )
    by_key = Window.partitionBy(key).orderBy("slot")
    pause = F.col("_first") - F.lag("_last").over(by_key)
    opened = slots.withColumn(
        "_opened", F.when(pause.isNull() | (pause > gap_seconds * _MICROS), F.col("_first"))
    )
    start = F.last("_opened", ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return opened.select(key, "slot", F.timestamp_micros(start).alias(out_col))


def assign_sessions(
    events: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    out_col: str = "session_start",
    starts: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``, the timestamp of the first event of the event's session, and its ``slot``.

    ``starts`` are the ``session_starts`` of all events, for when they are known already or
    when ``events`` are only some of them.
    """
    if starts is None:
        # Both the slots and the final join read the events; store them
        # so the input (and its dedup shuffle) is computed once.
        events = cut(events)
        starts = session_starts(events, key, ts, gap_seconds, out_col)
    return events.withColumn("slot", _slot(ts, gap_seconds)).join(starts, [key, "slot"], "left")
