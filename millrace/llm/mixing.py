"""Mixing sources to target weights by pivotal dependent rounding.

A source's documents are each wanted ``target / size`` times. The whole part is
certain; the fraction is a probability. Documents are taken in pairs, and words
move at random from one to the other until one of the two is surely in or out,
so the words expected from a source stay equal all along. Each group of
documents leaves one undecided; these meet in groups again, up a tree, until a
source has one, which is rounded. A source thus misses its target by less than
one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.bytescan import scans, word_spans
from millrace.llm.storage import saved, table

GROUP = 10_000
FAN_IN = 1_000
MOST_COPIES = 3


def word_counts(documents: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """(id, source, size): words of every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(word_spans(texts)[2]) for texts in scans(batch.column(2))]
            size = np.concatenate(sizes) if sizes else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(size, pa.int64())], names=["id", "source", "size"])

    columns = [F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string")]
    return documents.select(*columns).mapInArrow(count, "id long, source string, size long")


def share_out(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): shares of all sizes by weight, at most ``most`` times a source's size.

    What a full source can't take is shared by weight among the others, until none is above its limit.
    """
    limit = most * F.col("source_size")
    full, before = F.lit(False), -1
    while True:
        sums = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        share = ((sums[0] or 0) - (sums[1] or 0)) / sums[2] if sums[2] else 0.0
        if sums[3] == before:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * F.lit(float(share))).cast("double"))
        # A larger share only fills more sources, so the full ones stay full.
        full, before = F.col("weight") * F.lit(float(share)) >= limit, sums[3]


def settle(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> int:
    """Round ``chance`` in place to 0 or 1, but for one place, which is returned; -1 if none is left."""
    held = -1
    for i in np.flatnonzero((chance > 0) & (chance < 1)):
        if held < 0:
            held = i
            continue
        a, b = chance[held] * size[held], chance[i] * size[i]
        give, take = min(a, size[i] - b), min(b, size[held] - a)
        moved = -give if rng.random() * (give + take) < take else take
        a, b = a + moved, b - moved
        # One of the two is now at an end; rounding off keeps it there exactly.
        chance[held], chance[i] = round(a / size[held], 12), round(b / size[i], 12)
        if 0 < chance[i] < 1:
            held = i
        elif not 0 < chance[held] < 1:
            held = -1
    return int(held)


ROUNDED = "row long, source_no long, place long, size long, chance double, open boolean"


def round_groups(rows: DataFrame, last: bool = False) -> DataFrame:
    """Settle all documents of a (source, place) but one; with ``last`` that one is rounded to its nearer end."""

    def group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "ascending"), ("row", "ascending")])
        size, chance = rows["size"].to_numpy(), rows["chance"].to_numpy().copy()
        rng = np.random.default_rng([int(rows["source_no"][0].as_py()), int(rows["place"][0].as_py()), len(size)])
        held = settle(size, chance, rng)
        if last and held >= 0:
            chance[held], held = round(chance[held]), -1
        return rows.set_column(4, "chance", pa.array(chance)).set_column(5, "open", pa.array(np.arange(len(size)) == held))

    return rows.groupBy("source_no", "place").applyInArrow(group, ROUNDED)


def copies(sized: DataFrame) -> DataFrame:
    """Add ``copies`` to (row, source_no, size, source_size, target): how often each document is taken."""
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sized.withColumn("whole", F.floor(wanted + 1e-12)).withColumn("chance", F.greatest(F.lit(0.0), F.round(wanted - F.col("whole"), 12)))
    unsure = rated.where("chance > 0 AND size > 0")
    groups = -(-sized.count() // GROUP) or 1
    start = unsure.select(
        "row", "source_no", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("place"), "size", "chance", F.lit(True).alias("open")
    )
    settled = []
    while groups > 1:
        done = saved(round_groups(start), "mix-round")
        settled.append(done.where("NOT open"))
        groups = -(-groups // FAN_IN)
        start = done.where("open").withColumn("place", F.pmod(F.xxhash64("place"), F.lit(groups)))
    settled.append(round_groups(start.withColumn("place", F.lit(0).cast("long")), last=True))
    rounded = settled[0]
    for more in settled[1:]:
        rounded = rounded.unionByName(more)
    return rated.join(rounded.select("row", F.col("chance").alias("extra")), "row", "left").withColumn(
        "copies", (F.col("whole") + F.coalesce("extra", F.lit(0.0))).cast("int")
    )


def mixed_sources(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3)
) -> DataFrame:
    """(id, source, size, source_size, target, copies): how often the mix takes each document.

    Sources in order of their names, null last, have the ``weights`` in turn. Null
    and empty texts have no words and are never taken; nor is anything of a source
    without words. Rows that repeat an id are documents of their own. A rerun over
    equal rows takes equal copies. An empty table gives an empty result.
    """
    sizes = word_counts(documents, id_col, text_col, source_col)
    # Rows are told apart by id; repeated ids get numbers of their own.
    twin = F.row_number().over(Window.partitionBy("id", "source", "size").orderBy(F.lit(0)))
    counted = saved(sizes.withColumn("row", F.xxhash64("id", "source", "size", twin)), "mix-sizes")
    sources = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    ranked = saved(sources.withColumn("source_no", place.cast("long")).withColumn("weight", turn), "mix-sources")
    targets = share_out(ranked)
    return copies(counted.join(targets, counted["source"].eqNullSafe(targets["source"])).drop(targets["source"]))


def mixed_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: every row of ``documents`` as often as it is taken, with all its columns.

    Rows that share an id are each taken as often as the one taken most.
    """
    taken = mixed_sources(documents, id_col, text_col, source_col).groupBy("id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = documents.select(F.col(id_col).cast("long").alias("row_id"), F.struct("*").alias("row"))
    joined = rows.join(taken, F.col("row_id").eqNullSafe(F.col("id")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    found = mixed_sources(table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
