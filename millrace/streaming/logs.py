"""Streaming jobs over web server log lines arriving in ``offset_id`` order.

The source is a folder of Parquet files with the ``access_log`` schema
(files land in offset order; a single file also works). Every job keeps its
progress in a checkpoint folder, so stopping and restarting continues where
it left off. Event times come from the line (its time minus its UTC
offset); watermarks allow 10 minutes of disorder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.time import utc_date
from millrace.functions.weblog import matches_combined_format, parse_combined_fields
from millrace.plans.weblogs import HIT_COLUMNS, _with_fields, country_of_clients, hits, quarantine
from millrace.session import fresh_dir
from millrace.sources import SCHEMAS, read_table, stored_table, stream_table, table_path
from millrace.streaming.sinks import open_groups, read_latest, run_to_completion, upsert_log, write_batch

ALLOWED_DELAY = "10 minutes"


def _well_formed(stream: DataFrame, once: Callable[[DataFrame], DataFrame] = lambda lines: lines) -> DataFrame:
    """Lines in the combined format with their fields, which are parsed after ``once`` has removed repeated lines."""
    return _with_fields(once(stream.where(matches_combined_format(F.col("line")))))


# ---------------------------------------------------------------- ingest with redelivery removal

def ingest_batch(spark: SparkSession, table: str, rejected: str):
    """foreachBatch function merging one batch of raw lines into the hits table.

    Null and malformed lines go to the table ``rejected`` with a reason.

    The batch is read and checked once. Its good lines are reduced to distinct
    (server, line) with the earliest delivery, while every rejected delivery
    stays a row of its own. Good lines are then anti-joined with rows already
    written by earlier batches for the same event dates (partition pruning
    keeps that lookup to the dates in the batch). Rows land in (event_date,
    batch) partitions that a replay of the same batch overwrites.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        line, is_rejected = F.col("line"), F.col("reject_id").isNotNull()
        # The time comes first: where Spark always evaluates it, it splits a line once, not for each part of the time.
        bad = parse_combined_fields(line).event_time.isNull() | ~matches_combined_format(line)
        lines = (
            batch.withColumn("reject_id", F.when(bad, F.monotonically_increasing_id()))
            .groupBy("server", "line", "reject_id")
            .agg(F.min("received_at").alias("received_at"), F.min("offset_id").alias("offset_id"))
        )
        hit = [*HIT_COLUMNS, "line_digest", "event_date"]
        checked = (
            _with_fields(lines, keep=is_rejected)
            .withColumns({"line_digest": F.sha2("line", 256), "event_date": utc_date("event_time")})
            # Only rejected lines are still needed as they came.
            .select(*hit, "reject_id", F.when(is_rejected, line).alias("line"))
            .persist()
        )
        write_batch(quarantine(checked.where(is_rejected)), batch_id, rejected)
        found = checked.where(~is_rejected).select(*hit)
        dates = [r[0] for r in found.select("event_date").distinct().collect()]
        if dates:
            schema = T.StructType([*found.schema.fields, T.StructField("batch", T.LongType())])
            # Nothing comes before the first batch, so its lines need no shuffle to look for it.
            before = F.lit(batch_id > 0) & F.col("event_date").isin(dates) & (F.col("batch") < batch_id)
            earlier = stored_table(spark, table, schema).where(before)
            new = found.join(earlier.select("server", "line_digest"), ["server", "line_digest"], "left_anti")
            write_batch(new.select(*found.columns), batch_id, table, ["event_date"])
        checked.unpersist()

    return merge


def start_ingest(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None):
    raw = stream_table(spark, source, "access_log", max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(ingest_batch(spark, f"{work}/hits", f"{work}/quarantine"))
    return run_to_completion(writer, f"{work}/checkpoint")


def read_ingested(spark: SparkSession, work: str) -> DataFrame:
    no_lines = spark.createDataFrame([], SCHEMAS["access_log"])
    return stored_table(spark, f"{work}/hits", hits(no_lines).select(*HIT_COLUMNS).schema)


# ---------------------------------------------------------------- windowed counts and alerts

def _with_digest(stream: DataFrame) -> DataFrame:
    """State holds 32 bytes for a line, however long it is."""
    return stream.withColumn("digest", F.unhex(F.sha2("line", 256)))


def _hits_once(stream: DataFrame) -> DataFrame:
    hits = _with_digest(_well_formed(stream)).drop("line")
    return hits.withWatermark("event_time", ALLOWED_DELAY).dropDuplicatesWithinWatermark(["server", "digest"])


def status_windows(stream: DataFrame) -> DataFrame:
    """Hits per 5-minute event-time window and status, deduplicated within the watermark."""
    return _hits_once(stream).groupBy(F.window("event_time", "5 minutes").alias("window"), "status").agg(
        F.count(F.lit(1)).alias("hits")
    )


def error_windows(stream: DataFrame) -> DataFrame:
    """Server errors per server and 1-minute event-time window."""
    errors = _hits_once(stream).where(F.col("status").between(500, 599))
    return errors.groupBy("server", F.window("event_time", "1 minute").alias("window")).agg(
        F.count(F.lit(1)).alias("errors")
    )


STATUS_WINDOW = "window_start timestamp, status int, hits long"
ALERT = "server string, window_start timestamp, errors long"


def _write_closed(windows: DataFrame, columns: list[str], path: str, work: str):
    """Append mode: a window is written once, when the watermark passes its end."""
    closed = windows.withColumn("window_start", F.col("window.start")).select(*columns)
    return run_to_completion(
        closed.writeStream.outputMode("append").format("parquet").option("path", path), f"{work}/checkpoint"
    )


def start_status_windows(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None):
    counts = status_windows(stream_table(spark, source, "access_log", max_files_per_trigger))
    return _write_closed(counts, ["window_start", "status", "hits"], f"{work}/counts", work)


def start_error_alerts(
    spark: SparkSession, source: str, work: str, threshold: int = 5, max_files_per_trigger: int | None = None
):
    errors = error_windows(stream_table(spark, source, "access_log", max_files_per_trigger))
    alerts = errors.where(F.col("errors") >= threshold)
    return _write_closed(alerts, ["server", "window_start", "errors"], f"{work}/alerts", work)


def read_status_windows(spark: SparkSession, work: str) -> DataFrame:
    """Closed windows from the sink and those still open from the query's state."""
    closed = spark.read.schema(STATUS_WINDOW).parquet(f"{work}/counts")
    still_open = open_groups(spark, f"{work}/checkpoint").select(
        F.col("key.window.start").alias("window_start"), "key.status", F.col("value.count").alias("hits")
    )
    return closed.unionByName(still_open)


def read_error_alerts(spark: SparkSession, work: str, threshold: int = 5) -> DataFrame:
    """Alerts of closed windows from the sink, and of windows still open from the query's state."""
    closed = spark.read.schema(ALERT).parquet(f"{work}/alerts")
    still_open = open_groups(spark, f"{work}/checkpoint").select(
        "key.server", F.col("key.window.start").alias("window_start"), F.col("value.count").alias("errors")
    )
    return closed.unionByName(still_open.where(F.col("errors") >= threshold))


# ---------------------------------------------------------------- sessions

def session_windows(stream: DataFrame, gap: str = "30 minutes") -> DataFrame:
    s = _hits_once(stream).groupBy("client", F.session_window("event_time", gap).alias("session")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(F.coalesce("bytes", F.lit(0).cast("long"))).cast("long").alias("bytes"),
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        # Every hit starts as a session of its own, so the sketch has to be small while it has few paths.
        F.hll_sketch_estimate(F.hll_sketch_agg("path", F.lit(14))).alias("paths"),
    )
    return s.select("client", "session_start", "session_end", "hits", "bytes", "paths")


def start_sessions(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None):
    """Append mode: a session is written once the watermark passes its end plus the gap."""
    sessions = session_windows(stream_table(spark, source, "access_log", max_files_per_trigger))
    writer = sessions.writeStream.outputMode("append").format("parquet").option("path", f"{work}/sessions")
    return run_to_completion(writer, f"{work}/checkpoint")


# ---------------------------------------------------------------- redelivery removal

def start_dedup(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None):
    """Two queries over the same source.

    ``first``: first deliveries, passed on as they arrive (state keyed by
    server and the line's digest, kept without time bound since a redelivery may come
    days later; a RocksDB state store keeps it on disk).
    ``counts``: delivery counts per server and digest in update mode.
    """
    raw = _with_digest(stream_table(spark, source, "access_log", max_files_per_trigger).where(F.col("line").isNotNull()))
    first = raw.dropDuplicates(["server", "digest"]).select("offset_id", "server", "line", "received_at", "digest")
    run_to_completion(
        first.writeStream.outputMode("append").format("parquet").option("path", f"{work}/first"),
        f"{work}/checkpoint-first",
    )
    counts = raw.groupBy("server", "digest").agg(
        F.min("offset_id").alias("offset_id"), F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("deliveries")
    )
    return run_to_completion(
        counts.writeStream.outputMode("update").foreachBatch(upsert_log(f"{work}/counts", ["server", "digest"])),
        f"{work}/checkpoint-counts",
    )


def read_deliveries(spark: SparkSession, work: str) -> DataFrame:
    """Every distinct line of a server once, with its first delivery and the number of deliveries."""
    lines = spark.read.parquet(f"{work}/first").select("server", "digest", "line")
    counts = read_latest(spark, f"{work}/counts", ["server", "digest"])
    return counts.join(lines, ["server", "digest"]).select("offset_id", "server", "line", "received_at", "deliveries")


# ---------------------------------------------------------------- enrichment

def start_geo_enrich(spark: SparkSession, source: str, blocks: DataFrame, work: str, max_files_per_trigger: int | None = None):
    """Distinct hits tagged with the client's country, appended to ``work/enriched``.

    The block table is static; the stream-static join looks each hit up
    without holding stream state for it. No watermark: late hits are kept.
    Lines are parsed once repeated ones are gone, so that only the line and
    its digest are shuffled.
    """
    raw = stream_table(spark, source, "access_log", max_files_per_trigger).select("server", "line")
    hits = _well_formed(raw, once=lambda lines: _with_digest(lines).dropDuplicates(["server", "digest"]))
    enriched = country_of_clients(hits.select("server", "line", "client", "event_time"), blocks)
    writer = enriched.writeStream.outputMode("append").format("parquet").option("path", f"{work}/enriched")
    return run_to_completion(writer, f"{work}/checkpoint")


def country_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("client").alias("clients")
    )


# ---------------------------------------------------------------- jobs over a data folder

def _source(data_dir: str) -> str:
    return table_path(data_dir, "access_log")


def stream_ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-ingest")
    start_ingest(spark, _source(data_dir), work)
    return read_ingested(spark, work)


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-status")
    start_status_windows(spark, _source(data_dir), work)
    return read_status_windows(spark, work)


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-alerts")
    start_error_alerts(spark, _source(data_dir), work)
    return read_error_alerts(spark, work)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-sessions")
    start_sessions(spark, _source(data_dir), work)
    return spark.read.parquet(f"{work}/sessions")


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-dedup")
    start_dedup(spark, _source(data_dir), work)
    return read_deliveries(spark, work)


def stream_geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_dir(spark, "stream-geo")
    start_geo_enrich(spark, _source(data_dir), read_table(spark, data_dir, "ip_blocks"), work)
    return country_counts(spark.read.parquet(f"{work}/enriched"))
