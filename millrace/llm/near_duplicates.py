"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``percent`` in a hundred. Candidates share a table key.
Keys are formed by combining every entry of one small collection of minhash
bands with every entry of another: 12 + 12 bands of 4 minhashes give 144 tables of
8 minhashes for 96 minhashes in place of 1,152. A pair at a similarity of 0.85
shares no table with a probability of 3 in 10,000, and a more similar pair
with a far smaller one; one at 0.2 shares a table with a probability of 4 in
10,000. Texts that share a key but hardly any band besides are told apart by their
bands. All candidates left are then compared on their full sets.

Documents with equal sets are folded into one before any of this, so thousands
of exact copies cost one comparison. Candidates are compared in families (all
that hang together through shared keys), cut into blocks of bounded size; no
table of pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bytescan import U64, mixed, scans, shingle_sets
from millrace.llm.storage import saved, table
from millrace.operators.graph import connected_components

BANDS = 12
ROWS = 4
#: Equal bands, of 24, that candidates need; a pair at 0.85 has fewer with a probability of 1 in 10,000.
LIKE_BANDS = 4
MULTIPLIERS = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=U64) * U64(0x9E3779B97F4A7C15)) | U64(1)
BLOCK_DOCUMENTS = 256
BLOCK_BYTES = 8 << 20


def bands_of(shingles: np.ndarray) -> np.ndarray:
    """The 2 * BANDS band codes of a set that isn't empty."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max, dtype=U64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * MULTIPLIERS).min(axis=0), out=least)
    parts = least.reshape(2 * BANDS, ROWS)
    code = parts[:, 0]
    for k in range(1, ROWS):
        code = mixed(code) + parts[:, k]
    return code


def sketches(documents: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, bands): a 128-bit digest of the shingle set and its minhash bands."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands = [], [], []
            for texts in scans(batch.column(1)):
                for shingles in shingle_sets(texts, width):
                    counts.append(len(shingles))
                    digests.append((shingles.sum(dtype=U64), mixed(shingles).sum(dtype=U64)))
                    bands.append(bands_of(shingles) if len(shingles) else np.zeros(2 * BANDS, dtype=U64))
            digest = np.array(digests, dtype=U64).reshape(-1, 2).view(np.int64)
            flat = np.array(bands, dtype=U64).reshape(-1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(digest[:, 0]),
                    pa.array(digest[:, 1]),
                    pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, 2 * BANDS, dtype=np.int32), pa.array(flat)),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        scan, "id long, n_shingles long, set_a long, set_b long, bands array<long>"
    )


def stars(members: DataFrame) -> DataFrame:
    """(key, src, dst) over (key, id): links everything under a key to the smallest id there."""
    centres = members.groupBy("key").agg(F.min("id").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return members.join(centres, "key").where("id != dst").select("key", F.col("id").alias("src"), "dst")


def candidate_edges(distinct_sets: DataFrame) -> DataFrame:
    """(src, dst): links that hold together all sets that share a table entry and look alike.

    Under each key the sets are linked to the smallest id. Those that are unlike it by
    their bands are linked among themselves instead, so none is lost that has a like one.
    """
    left = distinct_sets.select("id", "bands", F.posexplode(F.slice("bands", 1, BANDS)).alias("i", "l"))
    shared = left.groupBy("i", "l").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    keys = left.join(shared, ["i", "l"]).select(
        "id", "i", "l", F.posexplode(F.slice("bands", BANDS + 1, BANDS)).alias("j", "r")
    ).select("id", F.xxhash64("i", "l", "j", "r").alias("key"))
    linked = saved(stars(keys), "band-keys")
    pairs = linked.select("src", "dst").distinct()
    of_src = distinct_sets.select(F.col("id").alias("src"), F.col("bands").alias("a"))
    of_dst = distinct_sets.select(F.col("id").alias("dst"), F.col("bands").alias("b"))
    equal = F.size(F.filter(F.zip_with("a", "b", lambda x, y: x == y), lambda same: same))
    judged = saved(pairs.join(of_src, "src").join(of_dst, "dst").select("src", "dst", (equal >= LIKE_BANDS).alias("alike")), "band-pairs")
    others = linked.join(judged.where("NOT alike").drop("alike"), ["src", "dst"]).select("key", F.col("src").alias("id"))
    return judged.where("alike").select("src", "dst").unionByName(stars(others).select("src", "dst")).distinct()


def similar_rows(texts: pa.Array, ids: np.ndarray, side: np.ndarray, width: int, percent: int) -> list[tuple[int, int]]:
    """Links that join what is similar in a block: (larger id, smaller id), no more than there are documents.

    ``side`` tells the blocks apart; with two of them only pairs across are compared.
    """
    sets = [s for run in scans(texts) for s in shingle_sets(run, width)]
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], flat[1:] != flat[:-1])))
    length = np.diff(np.append(first, len(flat)))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.repeat(np.arange(len(first)), length)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    two = side.min() != side.max()
    group = np.arange(len(sets))
    links = []
    for a in range(len(sets)):
        rest = group != group[a]
        if two:
            if side[a] != side.min():
                continue
            rest &= side != side[a]
        if not rest.any():
            continue
        common = np.zeros(len(sets), dtype=np.int64)
        own = place[bounds[a] : bounds[a + 1]]
        own = own[length[own] > 1]
        for part in np.array_split(own, 1 + len(own) // 4096):
            n = length[part]
            at = np.repeat(first[part] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
            common += np.bincount(owner[at], minlength=len(sets))
        near = rest & (100 * common >= percent * (sizes[a] + sizes - common))
        for b in np.flatnonzero(near):
            if group[b] != group[a]:
                links.append((max(ids[a], ids[b]), min(ids[a], ids[b])))
                group[group == group[b]] = group[a]
    return links


def confirmed_links(documents: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """(src, dst) over (id, text) and (id, family): links that keep each set of similar documents together."""
    # Membership grows with the documents, so it is never broadcast.
    members = saved(documents.join(families.hint("merge"), "id"), "similar-texts")
    blocks = members.groupBy("family").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES), F.lit(1)
        ).cast("int").alias("blocks")
    )
    placed = members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # Block b meets every other block once, and all of its own rows in the pair (b, b).
    meetings = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "text"
    )

    def compare(rows: pa.Table) -> pa.Table:
        ids, side = rows["id"].to_numpy(), rows["block"].to_numpy()
        links = similar_rows(rows["text"], ids, side, width, percent) if len(ids) > 1 else []
        src, dst = zip(*links) if links else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return meetings.groupBy("family", "low", "high").applyInArrow(compare, "src long, dst long")


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id): groups of documents linked by similar word shingles.

    ``component_id`` is the smallest id that can be reached over links, itself
    included. Null and empty texts have no shingles and link with nothing; a
    text with fewer than ``width`` words has its word sequence as one shingle.
    Rows with a null id are left out; of rows that repeat an id each is returned,
    and the texts of one id count as linked. An empty table gives an empty
    result. Other columns are not read.
    """
    known = documents.where(F.col(id_col).isNotNull())
    sketch = saved(sketches(known, id_col, text_col, width), "shingle-sketches")
    sets = saved(
        sketch.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.first("bands").alias("bands")),
        "shingle-sets",
    )
    edges = saved(candidate_edges(sets.select("id", "bands")), "candidates")
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    families = saved(connected_components(ends, edges).withColumnRenamed("component", "family"), "families")
    texts = known.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    links = saved(confirmed_links(texts, families, width, percent), "links")
    linked = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id"))).distinct()
    groups = connected_components(linked, links)
    of_set = sets.join(groups, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    return sketch.join(of_set, ["set_a", "set_b"], "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and which one of each group stays."""
    found = near_duplicates(table(spark, data_dir, "documents"), width=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
