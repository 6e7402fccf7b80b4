"""Web server log analytics over raw combined-format log lines.

Input is ``access_log``: one row per delivered line (``offset_id``, ``server``,
``received_at``, ``line``). A *hit* is a distinct (server, line) pair whose
line is well-formed (see ``millrace.functions.weblog``); a line delivered
twice counts once, with its earliest ``received_at`` and smallest
``offset_id``. Event times are the line's local time minus its UTC offset.

The dedup is one shuffle of (server, line) with partial aggregation; lines
are parsed after it, so parsed fields never travel through the shuffle.
Reports group on day, hour, path or client; partial aggregation absorbs the
heavily skewed keys (one crawler sends a tenth of the traffic, paths are
Zipf distributed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.ipv4 import cidr_range, ipv4_to_long
from millrace.functions.time import seconds_between, utc_date, utc_hour
from millrace.functions.urls import url_host
from millrace.functions.weblog import (
    HIT_FIELDS,
    matches_combined_format,
    parse_combined_fields,
    status_class,
)
from millrace.operators import ordered
from millrace.operators.lineage import cut
from millrace.operators.lookup import join_reference
from millrace.operators.sessions import assign_sessions
from millrace.operators.sketches import heavy_hitters
from millrace.operators.topk import top_k
from millrace.session import fresh_dir
from millrace.sources import read_table, stored_table


# ---------------------------------------------------------------- building blocks

def _with_fields(df: DataFrame, keep: Column | None = None) -> DataFrame:
    """Add the parsed fields and drop lines without a real date, except rows where ``keep`` holds."""
    dated = F.col("_f.event_time").isNotNull()
    parsed = df.withColumn("_f", parse_combined_fields(F.col("line"))).where(dated if keep is None else dated | keep)
    return parsed.select(*df.columns, *[F.col(f"_f.{n}").alias(n) for n in HIT_FIELDS])


def well_formed_deliveries(access_log: DataFrame) -> DataFrame:
    """Every delivery of a well-formed line, redeliveries included, with parsed fields."""
    return _with_fields(access_log.where(matches_combined_format(F.col("line"))))


def hits(access_log: DataFrame) -> DataFrame:
    """One row per distinct (server, line) with a well-formed line.

    Columns: server, line, received_at, offset_id (earliest over deliveries)
    and the parsed fields.
    """
    distinct_lines = (
        access_log.where(matches_combined_format(F.col("line")))
        .groupBy("server", "line")
        .agg(F.min("received_at").alias("received_at"), F.min("offset_id").alias("offset_id"))
    )
    return _with_fields(distinct_lines)


def _bytes_or_zero() -> Column:
    return F.coalesce(F.col("bytes"), F.lit(0).cast("long"))


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits(read_table(spark, data_dir, "access_log"))


HIT_COLUMNS = [
    "server", "client", "user", "event_time", "method", "target", "path", "protocol",
    "status", "bytes", "referer", "agent", "received_at", "offset_id",
]


# ---------------------------------------------------------------- reports over hits

def hits_by_day_and_status(h: DataFrame) -> DataFrame:
    return h.groupBy(utc_date("event_time").alias("day"), "status").agg(F.count(F.lit(1)).alias("hits"))


def most_requested_paths(h: DataFrame, k: int = 20) -> DataFrame:
    per_path = h.groupBy("path").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("client").alias("clients")
    )
    ranked = top_k(per_path, [F.col("hits").desc(), F.col("path").asc()], k)
    return ranked.select("rank", "path", "hits", "clients")


def clients_by_bytes(h: DataFrame, k: int = 20) -> DataFrame:
    per_client = h.groupBy("client").agg(
        F.count(F.lit(1)).alias("hits"), F.sum(_bytes_or_zero()).cast("long").alias("bytes")
    )
    ranked = top_k(per_client, [F.col("bytes").desc(), F.col("client").asc()], k)
    return ranked.select("rank", "client", "hits", "bytes")


def traffic_per_hour(h: DataFrame) -> DataFrame:
    return h.groupBy(utc_hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(_bytes_or_zero()).cast("long").alias("bytes"),
        F.count_distinct("client").alias("clients"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
    )


def error_rates(h: DataFrame) -> DataFrame:
    per_path = h.groupBy("path").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
    )
    return per_path.withColumn(
        "error_rate", ((F.col("client_errors") + F.col("server_errors")) / F.col("hits")).cast("double")
    )


def unique_clients_per_day(h: DataFrame) -> DataFrame:
    return h.groupBy(utc_date("event_time").alias("day")).agg(
        F.count_distinct("client").alias("clients"), F.count(F.lit(1)).alias("hits")
    )


def retention_by_cohort(deliveries: DataFrame) -> DataFrame:
    """Share of the clients first seen on a day that have hits again so many days later.

    Takes deliveries rather than hits: a repeated line adds no client and no day. Each
    client is reduced to its distinct days before its first day is sought.
    """
    days = deliveries.select("client", utc_date("event_time").alias("day")).distinct()
    cohorts = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("client")))
    counts = cohorts.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_after")).agg(
        F.count(F.lit(1)).alias("clients")
    )
    size = F.max(F.when(F.col("days_after") == 0, F.col("clients"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("clients") / F.col("cohort_size"))


def approx_unique_clients_per_day(h: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per day; mergeable, so partial per task."""
    return h.groupBy(utc_date("event_time").alias("day")).agg(
        F.approx_count_distinct("client", rsd=relative_error).cast("double").alias("clients")
    )


def client_sessions(h: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per client: runs of hits with no pause longer than the gap.

    Distinct paths per session are counted in two levels (session, path) then
    session, so a long crawler session never needs its path set in memory.
    """
    with_sessions = assign_sessions(
        h.select("client", "event_time", "bytes", "path"),
        "client",
        "event_time",
        gap_seconds=gap_minutes * 60,
    )
    per_path = with_sessions.groupBy("client", "session_start", "path").agg(
        F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("hits"),
        F.sum(_bytes_or_zero()).alias("bytes"),
    )
    return per_path.groupBy("client", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("hits").cast("long").alias("hits"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.count(F.lit(1)).alias("paths"),
    )


def ip_block_ranges(ip_blocks: DataFrame) -> DataFrame:
    """Blocks as numeric ranges, one row per /16 bucket they touch.

    Splitting into /16 buckets turns the range lookup into an equi-join on the
    bucket followed by a range filter.
    """
    first, last = cidr_range(F.col("network"))
    ranges = ip_blocks.select(first.alias("first"), last.alias("last"), "country_code").where(
        F.col("first").isNotNull() & F.col("last").isNotNull()
    )
    return ranges.withColumn(
        "bucket", F.explode(F.sequence(F.shiftright("first", 16), F.shiftright("last", 16)))
    )


def country_of_clients(clients: DataFrame, ip_blocks: DataFrame, client_col: str = "client") -> DataFrame:
    """Add ``country_code`` to a table of client addresses (null when unknown).

    Blocks do not overlap, so the bucket join plus range condition matches at
    most one block per address and never duplicates a row.
    """
    addr = clients.withColumn("_ip", ipv4_to_long(F.col(client_col))).withColumn(
        "_bucket", F.shiftright("_ip", 16)
    )
    blocks = ip_block_ranges(ip_blocks)
    cond = (F.col("_bucket") == F.col("bucket")) & F.col("_ip").between(F.col("first"), F.col("last"))
    matched = join_reference(addr, blocks, cond, "left")
    return matched.select(*clients.columns, "country_code")


def traffic_per_country(h: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Hits and distinct clients per country; clients are looked up once each."""
    per_client = h.groupBy("client").agg(F.count(F.lit(1)).alias("hits"))
    located = country_of_clients(per_client, ip_blocks)
    return located.groupBy("country_code").agg(
        F.sum("hits").cast("long").alias("hits"), F.count(F.lit(1)).alias("clients")
    )


def referrer_hosts(h: DataFrame, k: int = 20) -> DataFrame:
    host = url_host(F.col("referer"))
    per_host = (
        h.select(host.alias("referrer_host"))
        .where(F.col("referrer_host").isNotNull())
        .groupBy("referrer_host")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    ranked = top_k(per_host, [F.col("hits").desc(), F.col("referrer_host").asc()], k)
    return ranked.select("rank", "referrer_host", "hits")


def size_quantiles(h: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 response sizes per status class.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its
    rank error is at most n / accuracy and it returns observed values.
    """
    sized = h.where(F.col("bytes").isNotNull()).withColumn("status_class", status_class(F.col("status")))
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    agg = sized.groupBy("status_class").agg(F.count(F.lit(1)).alias("sized_hits"), q.alias("_q"))
    return agg.select(
        "status_class",
        "sized_hits",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def day_status_rollup(h: DataFrame) -> DataFrame:
    """Hits and bytes per (day, status class), per day and overall, in one pass."""
    keyed = h.select(
        utc_date("event_time").alias("day"), status_class(F.col("status")).alias("status_class"), _bytes_or_zero().alias("b")
    )
    rolled = keyed.rollup("day", "status_class").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("b").cast("long").alias("bytes"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "day_class").when(F.col("_g") == 1, "day").otherwise("all")
    return rolled.select(level.alias("level"), "day", "status_class", "hits", "bytes")


def frequent_paths(h: DataFrame, support: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Paths holding at least ``support`` of all hits, from per-task summaries."""
    found = heavy_hitters(h.select("path"), "path", support=support, error=error)
    return found.select(F.col("item").alias("path"), F.col("est_count").alias("est_hits"))


def click_sequences(h: DataFrame) -> DataFrame:
    """Paths per client and day in event-time order (secondary sort).

    Each (client, day, hour) is sorted on its own, then the hourly runs are
    concatenated in hour order, so sorting work is spread even for a client
    with a very large day.
    """
    keyed = h.select(
        "client",
        utc_date("event_time").alias("day"),
        utc_hour("event_time").alias("hour"),
        F.struct("event_time", "server", "line", "path").alias("hit"),
    )
    hourly = keyed.groupBy("client", "day", "hour").agg(
        F.array_sort(F.collect_list("hit")).alias("run"), F.count(F.lit(1)).alias("n")
    )
    daily = hourly.groupBy("client", "day").agg(
        F.array_sort(F.collect_list(F.struct("hour", F.col("run.path").alias("paths")))).alias("runs"),
        F.sum("n").cast("long").alias("hits"),
    )
    return daily.select("client", "day", "hits", F.flatten(F.col("runs.paths")).alias("paths"))


# Keep probability per status class: rare classes are kept more often.
SAMPLE_RATES = {"1xx": 0.01, "2xx": 0.01, "3xx": 0.05, "4xx": 0.2, "5xx": 1.0}


def stratified_sample(h: DataFrame, seed: int = 42, rates: dict[str, float] | None = None) -> DataFrame:
    """Keep each hit independently with its class's probability.

    The coin is a hash of (seed, server, line), so the sample depends only on
    the seed and the rows, never on partitioning or task order.
    """
    rates = rates or SAMPLE_RATES
    cls = status_class(F.col("status"))
    rate = F.lit(0.0)
    for name, p in rates.items():
        rate = F.when(cls == name, F.lit(p)).otherwise(rate)
    coin = F.pmod(F.xxhash64(F.lit(seed), F.col("server"), F.col("line")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return h.where(coin < rate).select("server", "line", "status")


def arrival_delays(deliveries: DataFrame) -> DataFrame:
    """Per event day: deliveries and how many arrived more than an hour or a day late."""
    delay = seconds_between(F.col("received_at"), F.col("event_time"))
    return (
        deliveries.select(utc_date("event_time").alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(F.col("delay") > 3600).alias("late_1h"),
            F.count_if(F.col("delay") > 86400).alias("late_1d"),
            F.floor(F.max("delay")).cast("long").alias("max_delay_s"),
        )
    )


# ---------------------------------------------------------------- ingest job

def quarantine(access_log: DataFrame) -> DataFrame:
    """Null and malformed deliveries with their offset and a reason."""
    parsed = access_log.withColumn(
        "_ok_shape", matches_combined_format(F.col("line"))
    ).withColumn("_time", F.when(F.col("_ok_shape"), parse_combined_fields(F.col("line")).getField("event_time")))
    reason = (
        F.when(F.col("line").isNull(), F.lit("null_line"))
        .when(~F.col("_ok_shape"), F.lit("bad_format"))
        .when(F.col("_time").isNull(), F.lit("bad_date"))
    )
    return parsed.select("offset_id", "server", "received_at", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def ingest_access_log(spark: SparkSession, source: str, output: str) -> dict[str, int]:
    """Merge the raw log lines at ``source`` into the hits table at ``output``.

    Writes ``output/hits``, partitioned by UTC event date, and
    ``output/quarantine`` with every null or malformed line. The days that the
    lines touch are read, merged and replaced; other days stay as they are. So
    a log may come in several deliveries, in any order, and a repeated one
    changes nothing. Returns counts over this delivery: distinct hits,
    malformed lines and redeliveries.
    """
    from millrace.sources.tables import SCHEMAS

    raw = spark.read.schema(SCHEMAS["access_log"]).parquet(source)
    fresh = cut(
        hits(raw).select(*HIT_COLUMNS, F.sha2("line", 256).alias("line_digest"), utc_date("event_time").alias("event_date"))
    )
    bad = cut(quarantine(raw))
    days = [r[0] for r in fresh.select("event_date").distinct().collect()]
    stored = stored_table(spark, f"{output}/hits", fresh.schema).where(F.col("event_date").isin(days))
    fields = [c for c in fresh.columns if c not in ("server", "line_digest", "received_at", "offset_id")]
    merged = (
        fresh.unionByName(stored)
        .groupBy("server", "line_digest")
        .agg(
            F.min("received_at").alias("received_at"),
            F.min("offset_id").alias("offset_id"),
            F.first(F.struct(*fields)).alias("_f"),
        )
        .select("server", "line_digest", "received_at", "offset_id", "_f.*")
    )
    # The merged days are complete in the shared folder before any stored day is replaced.
    (
        cut(merged.select(*fresh.columns))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(f"{output}/hits")
    )
    known = stored_table(spark, f"{output}/quarantine", bad.schema)
    same = [bad[c].eqNullSafe(known[c]) for c in ("offset_id", "server", "line")]
    bad.join(known, same[0] & same[1] & same[2], "left_anti").write.mode("append").parquet(f"{output}/quarantine")
    n_hits, n_bad = fresh.count(), bad.count()
    return {"hits": n_hits, "malformed": n_bad, "redeliveries": raw.count() - n_bad - n_hits}


# ---------------------------------------------------------------- jobs over a data folder

def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest into a fresh folder and return the written hits table."""
    out = fresh_dir(spark, "access-log-ingest")
    ingest_access_log(spark, f"{data_dir.rstrip('/')}/access_log.parquet", out)
    schema = hits(read_table(spark, data_dir, "access_log")).select(*HIT_COLUMNS).schema
    return stored_table(spark, f"{out}/hits", schema)


def status_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits_by_day_and_status(_hits(spark, data_dir))


def top_paths(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return most_requested_paths(_hits(spark, data_dir), k)


def top_clients_by_bytes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return clients_by_bytes(_hits(spark, data_dir), k)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_per_hour(_hits(spark, data_dir))


def error_rate_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_rates(_hits(spark, data_dir))


def daily_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_clients_per_day(_hits(spark, data_dir))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_by_cohort(well_formed_deliveries(read_table(spark, data_dir, "access_log")))


def daily_unique_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_unique_clients_per_day(_hits(spark, data_dir))


def sessionize_clients(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    return client_sessions(_hits(spark, data_dir), gap_minutes).select(
        "client", "session_start", "session_end", "hits", "bytes", "paths"
    )


def traffic_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_per_country(_hits(spark, data_dir), read_table(spark, data_dir, "ip_blocks"))


def top_referrer_hosts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return referrer_hosts(_hits(spark, data_dir), k)


def response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return size_quantiles(_hits(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_status_rollup(_hits(spark, data_dir))


def heavy_hitter_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_paths(_hits(spark, data_dir))


def client_click_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_sequences(_hits(spark, data_dir))


def sample_log_by_status(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return stratified_sample(_hits(spark, data_dir), seed)


def total_order_sort_log(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Sort hits by (event_time, server, line) into range-split files; number them."""
    out = fresh_dir(spark, "sorted-hits")
    order = ["event_time", "server", "line"]
    ordered.write_sorted(_hits(spark, data_dir).select(*order), order, out, partitions)
    bad = ordered.order_violations(spark, out, order)
    if bad:
        raise RuntimeError(f"sorted output at {out} has {bad} out-of-order neighbours")
    return ordered.read_numbered(spark, out).select("seq", *order)


def late_arrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_delays(well_formed_deliveries(read_table(spark, data_dir, "access_log")))
