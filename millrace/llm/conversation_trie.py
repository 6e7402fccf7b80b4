"""Prefix trie of conversations: which of them start with the same turns.

Conversations become rows of turn ids. Spark range-partitions the rows by their
turns, so each shard holds a stretch of the trie. Within a shard numpy sorts the
rows by turn columns, from the last one to the first. A node of the trie then is a
run of rows, which starts where a turn or any turn before it changes, and all depths
are summed over these runs.

The matrix of turn ids is padded in thought only: a column holds the rows that
reach it, so one very long conversation doesn't widen it for all others.

A node at the edge of a shard may continue in the next one. Such nodes, one path at
either end of a shard, are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.storage import saved

SHARD_TURNS = 250_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = pa.schema(
    [
        ("shard", pa.int64()),
        ("key", pa.binary()),
        ("parent_key", pa.binary()),
        ("on_first", pa.bool_()),
        ("on_last", pa.bool_()),
        ("last_length", pa.int64()),
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("turn_bytes", pa.int64()),
        ("said_bytes", pa.int64()),
        ("kept_bytes", pa.int64()),
        ("ends_sha256", pa.string()),
        ("ends", pa.list_(pa.int64())),
    ]
)
NODES_DDL = (
    "shard long, key binary, parent_key binary, on_first boolean, on_last boolean, last_length long, conv_id long, depth long, "
    "parent_conv_id long, n_convs long, n_children long, n_leaves long, turn_bytes long, said_bytes long, kept_bytes long, "
    "ends_sha256 string, ends array<long>"
)


def turn_rows(conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv_id, turns, sizes): 128-bit ids and text bytes of each conversation's turns, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(
        F.col(turn_col).cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("size"),
    )
    rows = conversations.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("conv_id"))
    return rows.agg(F.sort_array(F.collect_list(turn)).alias("found")).select(
        "conv_id", F.transform("found", lambda t: F.struct(t.a, t.b)).alias("turns"), F.col("found.size").alias("sizes")
    )


def sorted_rows(turn: np.ndarray, start: np.ndarray, length: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Order of the rows by their turns, shorter ones first, then by id."""
    by_length = np.lexsort((ids, length))
    bounds = np.searchsorted(length[by_length], np.arange(length.max() + 2))
    order = np.zeros(0, dtype=np.int64)
    for d in range(length.max(), 0, -1):
        # Rows that end with this column have padding, the least value, in all later ones.
        order = np.concatenate([by_length[bounds[d] : bounds[d + 1]], order])
        order = order[np.argsort(turn[start[order] + d - 1], kind="stable")]
    return np.concatenate([by_length[: bounds[1]], order])


def path_keys(a: np.ndarray, b: np.ndarray) -> list[bytes]:
    """A digest of each prefix of a row of turns, the empty one included."""
    keys = [bytes(16)]
    for turn in np.stack([a, b], axis=1):
        keys.append(hashlib.blake2b(keys[-1] + turn.tobytes(), digest_size=16).digest())
    return keys


def digest_of(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest() if len(ids) else NO_ENDS


def shard_nodes(rows: pa.Table, shard: int) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard, deepest first; those on its first or last row's path have a key.

    ``said_bytes`` sums the last text of each node below and of the node itself over
    all members, ``kept_bytes`` once a node.
    """
    ids = rows["conv_id"].to_numpy()
    turns = rows["turns"].combine_chunks()
    length = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    a, b = (column.to_numpy(zero_copy_only=False) for column in turns.flatten().flatten())
    size = rows["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    start = np.cumsum(length) - length
    # Turn numbers in the order by which Spark parts the ranges.
    order = np.lexsort((b, a))
    turn = np.zeros(len(a), dtype=np.int64)
    turn[order[1:]] = np.cumsum((a[order[1:]] != a[order[:-1]]) | (b[order[1:]] != b[order[:-1]]))
    order = sorted_rows(turn, start, length, ids)
    ids, start, length = ids[order], start[order], length[order]
    first_keys, last_keys = (path_keys(a[start[r] : start[r] + length[r]], b[start[r] : start[r] + length[r]]) for r in (0, -1))

    levels = []
    reach, node = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
    begins, parent, bytes_of = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    depth = 0
    while True:
        members = np.diff(np.append(begins, len(reach)))
        ending = length[reach] == depth
        ends = np.add.reduceat(ending, begins, dtype=np.int64)
        levels.append((parent, members, np.minimum.reduceat(ids[reach], begins), bytes_of, reach[begins], ends))
        reach, above = reach[~ending], node[~ending]
        if not len(reach):
            break
        said = turn[start[reach] + depth]
        change = np.concatenate(([True], above[1:] != above[:-1]))
        change[1:] |= said[1:] != said[:-1]
        begins = np.flatnonzero(change)
        node, parent, bytes_of = np.cumsum(change) - 1, above[begins], size[start[reach[begins]] + depth]
        depth += 1

    children = leaves_below = said_below = kept_below = np.zeros(0, dtype=np.int64)
    below = np.zeros(0, dtype=np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        parent, members, least, bytes_of, row, ends = levels[depth]
        children = np.bincount(below, minlength=len(members)).astype(np.int64)
        leaves, said, kept = (children == 0).astype(np.int64), members * bytes_of, bytes_of.copy()
        for total, part in ((leaves, leaves_below), (said, said_below), (kept, kept_below)):
            np.add.at(total, below, part)
        key, parent_key, on_first, on_last = ([None] * len(members), [None] * len(members), *np.zeros((2, len(members)), dtype=bool))
        # A parent on the last path has the last nodes of this depth below it, one on the first path the first.
        if depth:
            for keys, edge in ((first_keys, 0), (last_keys, len(levels[depth - 1][1]) - 1)):
                if len(keys) >= depth:
                    for k in range(*np.searchsorted(parent, [edge, edge + 1])):
                        parent_key[k] = keys[depth - 1]
        for keys, edge, flag in ((first_keys, 0, on_first), (last_keys, -1, on_last)):
            if len(keys) > depth:
                key[edge], flag[edge] = keys[depth], True
        lists = [None if k is None else ids[r : r + n] for k, r, n in zip(key, row.tolist(), ends.tolist())]
        digests = [digest_of(ids[r : r + n]) if k is None else None for k, r, n in zip(key, row.tolist(), ends.tolist())]
        above = levels[depth - 1][2][parent] if depth else np.zeros(1, dtype=np.int64)
        n = len(members)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(n, shard)), pa.array(key, pa.binary()), pa.array(parent_key, pa.binary()), pa.array(on_first),
                pa.array(on_last), pa.array(np.full(n, length[-1])), pa.array(least), pa.array(np.full(n, depth)),
                pa.array(above, mask=np.full(n, depth == 0)), pa.array(members), pa.array(children), pa.array(leaves),
                pa.array(bytes_of), pa.array(said), pa.array(kept), pa.array(digests, pa.string()), pa.array(lists, pa.list_(pa.int64())),
            ],
            schema=NODES,
        )
        below, leaves_below, said_below, kept_below = parent, leaves, said, kept


def end_digests(nodes: DataFrame) -> DataFrame:
    """(key, ends_sha256) of the conversations that end in each edge node, read in order and never held together."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [state.hexdigest()]})

        for batch in batches:
            for new, end in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if new != key:
                    if state:
                        yield done()
                    key, state = new, hashlib.sha256(str(end).encode())
                else:
                    state.update(b",%d" % end)
        if state:
            yield done()

    ends = nodes.where("key IS NOT NULL").select("key", F.explode("ends").alias("end"))
    return ends.repartition("key").sortWithinPartitions("key", "end").mapInArrow(digest, "key binary, ends_sha256 string")


def edge_nodes(nodes: DataFrame) -> DataFrame:
    """Nodes at the edges of shards, each put together from all shards that it stands in."""
    edges = nodes.where("key IS NOT NULL")
    # One row a shard, so this order is short.
    following = edges.where("depth = 0").select("shard", F.lead("shard").over(Window.orderBy("shard")).alias("next"))
    left = edges.where("on_last").join(following, "shard").select("shard", "next", "key", "last_length")
    right = edges.where("on_first").select(F.col("shard").alias("next"), "key", "depth", "turn_bytes")
    # What the last row of a shard shares with the first of the next was counted in both.
    shared = left.join(right, ["next", "key"])
    border = Window.partitionBy("shard")
    lower = border.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    deepest = F.max("depth").over(border)
    twice = shared.select(
        "key",
        F.when(F.col("depth") < deepest, -1).otherwise(0).cast("long").alias("n_children"),
        F.when(F.col("last_length") == deepest, -1).otherwise(0).cast("long").alias("n_leaves"),
        (-F.sum("turn_bytes").over(lower)).alias("kept_bytes"),
    )
    parts = edges.select("key", "parent_key", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "said_bytes", "kept_bytes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "said_bytes", "kept_bytes")]
    whole = parts.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums
    )
    return whole.join(end_digests(nodes), "key", "left").fillna({"ends_sha256": NO_ENDS})


def prefix_trie(
    conversations: DataFrame,
    turnless: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    shard_turns: int = SHARD_TURNS,
) -> DataFrame:
    """One row for each distinct start of conversations, the empty one included.

    A node is named by its smallest member ``conv_id`` and its ``depth``;
    ``parent_conv_id`` names the node one turn shorter. ``n_convs`` members start
    this way, ``n_children`` nodes continue it, and ``n_leaves`` nodes below it, or
    itself, aren't continued. ``saved_tokens`` are the text bytes that needn't be
    read again if members share all turns from here on as far as they are equal.
    ``ends_sha256`` is a digest of the ids that end here, in order.

    Rows are ordered by turn, null first; turns that share a number have a fixed
    order. Null roles and texts are read as empty. Repeated rows are turns of their
    own. Rows without an id are left out. ``turnless`` may list, in ``id_col``,
    conversations without turns, which only the root counts. Without any
    conversation there is no node. Other columns are not read.
    """
    rows = turn_rows(conversations, id_col, turn_col, role_col, text_col)
    if turnless is not None:
        none = turnless.select(F.col(id_col).cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        rows = rows.unionByName(none.join(rows.select("conv_id"), "conv_id", "left_anti"), allowMissingColumns=True).select(
            "conv_id", *(F.coalesce(F.col(c), F.array().cast(rows.schema[c].dataType)).alias(c) for c in ("turns", "sizes"))
        )
    rows = saved(rows, "conversation-turns")
    turns = rows.agg(F.sum(F.size("turns") + 1)).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield from shard_nodes(pa.Table.from_batches(held), TaskContext.get().partitionId())

    ranges = rows.repartitionByRange(-(-turns // shard_turns) or 1, "turns", "conv_id")
    nodes = saved(ranges.mapInArrow(build, NODES_DDL), "conversation-nodes")
    edges = saved(edge_nodes(nodes), "conversation-edges")
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("edge_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("said_bytes") - F.col("kept_bytes")).alias("saved_tokens"), "ends_sha256"]
    inner = nodes.where("key IS NULL")
    below_edge = inner.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("edge_conv_id"))
    at_edge = edges.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.col("edge_conv_id"))
    return inner.where("parent_key IS NULL").select(*columns).unionByName(below_edge.select(*columns)).unionByName(at_edge.select(*columns))
