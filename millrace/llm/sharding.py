"""Shards of nearly equal bytes by sampled splitters.

Records are ordered by a hash of their text, so equal texts are neighbours. Keys
sampled in proportion to size give quantile boundaries, and the records between
two of them are one range. The sizes of all ranges are then measured; in a range
that is too large, every large text gets a range of its own. Ranges are dealt to
shards, largest first, each to the emptiest. Where a range has few bytes but many
rows, as with empty texts, its rows are numbered in lanes side by side. Equal texts share a shard unless they
are more than one shard can hold; only such a text is spread by its ids.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.storage import saved, table

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
RECORD_BYTES = 8


def splitters(records: DataFrame, total: int, ranges: int) -> list[int]:
    """At most ``ranges`` - 1 keys that cut the records into ranges of about equal size.

    About ``SAMPLES_PER_RANGE`` keys a range are drawn, whatever the number of
    records; a record's chance is in proportion to its size.
    """
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / max(1, total))
    draw = F.pmod(F.xxhash64("id", "key", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    keys = sorted(row[0] for row in records.where(draw < chance).groupBy("key").count().collect() for _ in range(row[1]))
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def large_texts(ranged: DataFrame, total: int, shards: int) -> dict[int, int]:
    """Bytes of every key that fills a range by itself, from the ranges over half a shard.

    There are at most as many as there should be ranges.
    """
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
    full = [r["range"] for r in sizes.where(F.col("bytes") > total / (2 * shards)).collect()]
    if not full:
        return {}
    keys = ranged.where(F.col("range").isin(full)).groupBy("key").agg(F.sum("size").alias("bytes"))
    return {r["key"]: r["bytes"] for r in keys.where(F.col("bytes") >= total / (shards * RANGES_PER_SHARD)).collect()}


def range_of(bounds: list[int]) -> Column:
    """Number of bounds up to the key, found in a coarse and then a fine list."""
    if not bounds:
        return F.lit(0)
    step = max(1, int(len(bounds) ** 0.5))
    # A list in one string is one constant of the plan, not one for each bound.
    longs = lambda values: F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
    upto = lambda values: F.size(F.filter(values, lambda v: v <= F.col("key")))
    coarse = upto(longs(bounds[::step]))
    fine = F.slice(longs(bounds), (coarse - 1) * step + 1, F.lit(step))
    return F.when(coarse == 0, 0).otherwise((coarse - 1) * step + upto(fine))


def deal(lanes: list[tuple[int, int, int, int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(range, part, lane, shard, first slot) for (range, part, lane, bytes, rows). All lanes of a part share its shard."""
    parts: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for name, part, lane, size, rows in sorted(lanes):
        parts.setdefault((name, part), []).append((lane, size, rows))
    bytes_of = {key: sum(size for _, size, _ in found) for key, found in parts.items()}
    loads = [(0, s) for s in range(shards)]
    slots, out = [0] * shards, []
    for key in sorted(parts, key=lambda k: (-bytes_of[k], k)):
        load, shard = heapq.heappop(loads)
        for lane, _, rows in parts[key]:
            out.append((*key, lane, shard, slots[shard]))
            slots[shard] += rows
        heapq.heappush(loads, (load + bytes_of[key], shard))
    return out


def sharded(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot): a place for every record, shards being nearly equal in bytes.

    A record's size is its text's UTF-8 bytes plus 8; null and empty texts have no
    bytes. Slots count from 0 without gaps in every shard. Rows that repeat an id
    are records of their own. An empty table gives an empty result. Other columns are
    not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    records = saved(
        documents.select(
            F.col(id_col).cast("long").alias("id"), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
        ),
        "shard-records",
    )
    total = records.agg(F.sum("size")).first()[0] or 0
    bounds = splitters(records, total, shards * RANGES_PER_SHARD)
    large = large_texts(records.withColumn("range", range_of(bounds)), total, shards)
    bounds = sorted({*bounds, *large, *(key + 1 for key in large)})
    ranged = records.withColumn("range", range_of(bounds))
    # Parts of half a shard still leave room to level out the others.
    parts = {key: -(-2 * size * shards // total) for key, size in large.items() if size * shards > total}
    count = F.lit(1)
    for key, n in parts.items():
        count = F.when(F.col("key") == key, n).otherwise(count)
    placed = ranged.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), count).cast("int"))
    # Many short texts may share a range of few bytes. Their rows are numbered in lanes.
    rows = placed.groupBy("range", "part").agg(F.count(F.lit(1)).alias("rows")).collect()
    usual = max(1, sum(r["rows"] for r in rows) // (shards * RANGES_PER_SHARD))
    spark = documents.sparkSession
    # One row a range, part and lane: their number depends on the number of shards alone.
    widths = spark.createDataFrame([(r["range"], r["part"], -(-r["rows"] // (2 * usual))) for r in rows], "range int, part int, lanes long")
    laned = placed.join(F.broadcast(widths), ["range", "part"]).withColumn("lane", F.pmod(F.xxhash64("id", F.lit("lane")), "lanes"))
    sizes = laned.groupBy("range", "part", "lane").agg(F.sum("size"), F.count(F.lit(1))).collect()
    plan = spark.createDataFrame(deal([tuple(r) for r in sizes], shards), "range int, part int, lane long, shard int, first long")
    order = Window.partitionBy("range", "part", "lane").orderBy("key", "id", "size")
    return laned.withColumn("nth", F.row_number().over(order) - 1).join(F.broadcast(plan), ["range", "part", "lane"]).select(
        "id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """A shard and slot for every document, by the law that shards have nearly equal bytes."""
    found = sharded(table(spark, data_dir, "documents"), shards)
    return found.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
