"""Exact top-k search by inner product with cover trees on both sides.

Vectors are grouped around centres, and each group keeps its covering radius; groups
hold groups, which makes a tree. Queries are grouped in the same way. For a query
group with centre ``q`` and radius ``r`` and a node with centre ``c`` and radius ``s``
no score is above ``q.c + r|c| + s|q| + rs``. Both trees are descended together from
their roots. A pair of nodes is passed over if its bound is below the worst k-th score
that any query of the group has so far.

The top level of the candidates' tree is spread over the cluster: each vector goes to
the block of its nearest centre. A query first searches its most promising block, and
then only those whose bound reaches the k-th score found there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.storage import saved, table

LEAF = 256
FAN_OUT = 16
QUERY_LEAF = 64
#: Rows a block holds, and queries that meet it at a time.
CANDIDATE_ROWS = 8_192
QUERY_ROWS = 2_048
#: Centres of blocks come from a sample of at most so many components; a block beyond its rows is cut by id.
MOST_CENTRES = 1_024
SAMPLE_COMPONENTS = 2_000_000
#: Up to here sums of products are exact in double precision.
EXACT = float(1 << 53)
LARGEST = np.iinfo(np.int64).max
NO_SCORE = -LARGEST


@dataclass
class Node:
    """A group of rows within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray, leaf: int = LEAF) -> Node:
    """Group ``rows`` of ``points`` around centres far from each other, down to ``leaf`` rows."""
    own = points[rows]
    centre = own.mean(axis=0)
    away = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(rows, centre, float(away.max()))
    if len(rows) <= leaf or node.radius == 0:
        return node
    nearest, group = np.full(len(rows), np.inf), np.zeros(len(rows), dtype=np.int64)
    pick = int(away.argmax())
    for k in range(FAN_OUT):
        distance = ((own - own[pick]) ** 2).sum(axis=1)
        closer = distance < nearest
        nearest[closer], group[closer] = distance[closer], k
        pick = int(nearest.argmax())
        if nearest[pick] == 0:
            break
    node.children = [cover_tree(points, rows[group == k], leaf) for k in np.unique(group)]
    return node


def leaves(node: Node) -> Iterator[Node]:
    if node.children:
        for child in node.children:
            yield from leaves(child)
    else:
        yield node


class Best:
    """The k best (score, id) of every query, and of equal scores the smaller ids."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.score = np.full((queries, k), NO_SCORE)
        self.id = np.full((queries, k), LARGEST)

    def offer(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Merge ``score[i, j]`` of ``query[i]`` with ``ids[j]``."""
        scores = np.concatenate((self.score[query], score), axis=1)
        both = np.concatenate((self.id[query], np.broadcast_to(ids, score.shape)), axis=1)
        order = np.lexsort((both, -scores), axis=1)[:, : self.k]
        self.score[query] = np.take_along_axis(scores, order, axis=1)
        self.id[query] = np.take_along_axis(both, order, axis=1)


def length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors**2).sum(axis=-1))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole vectors, exact as far as 64 bits hold them; larger ones become the largest number."""
    x, y = a.astype(float), b.astype(float)
    about = x @ y.T
    if length(x).max() * length(y).max() < EXACT:
        return about.astype(np.int64)
    # Sums that fit 64 bits are right even if parts of them overflow.
    return np.where(np.abs(about) < LARGEST * (1 - 1e-9), a @ b.T, np.where(about > 0, LARGEST, NO_SCORE + 1))


def highest(middle: np.ndarray, q: np.ndarray, r: np.ndarray, c: np.ndarray, s: np.ndarray) -> np.ndarray:
    """Bound on scores between groups whose centres have the product ``middle``, the lengths ``q`` and ``c`` and the radii ``r`` and ``s``."""
    top = middle + r * c + s * q + r * s
    # A little slack covers rounding in centres and radii.
    return top + 1e-9 * ((q + r) * (c + s) + 1)


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray) -> Best:
    """The ``k`` best points for every query with a score from ``least`` on, never the query's own id."""
    best = Best(len(queries), k)
    asked, offered = queries.astype(float), points.astype(float)

    def bound(group: Node, node: Node) -> float:
        return float(highest(group.centre @ node.centre, length(group.centre), group.radius, length(node.centre), node.radius))

    start = cover_tree(asked, np.arange(len(asked)), QUERY_LEAF), cover_tree(offered, np.arange(len(offered)))
    waiting = [(bound(*start), *start)]
    while waiting:
        top, group, node = waiting.pop()
        if top < np.maximum(best.score[group.rows, -1], least[group.rows]).min():
            continue
        if node.children and (node.radius >= group.radius or not group.children):
            waiting += sorted(((bound(group, c), group, c) for c in node.children), key=lambda pair: pair[0])
        elif group.children:
            waiting += [(bound(g, node), g, node) for g in group.children]
        else:
            score = products(queries[group.rows], points[node.rows])
            score[query_ids[group.rows][:, None] == ids[node.rows]] = NO_SCORE
            best.offer(group.rows, score, ids[node.rows])
    return best


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v): components as floor(scale * x), without vectors that are null or hold null or non-finite ones."""
    x = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), x.alias("x")).where(
        F.col("id").isNotNull() & F.col("x").isNotNull() & finite
    ).select("id", F.transform("x", lambda c: F.floor(c * scale)).alias("v"))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; missing components count as zero."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def centres_of(vectors: DataFrame, rows: int, width: int) -> np.ndarray:
    """Centres of about one block each, from a bounded sample of the vectors."""
    size = max(1, SAMPLE_COMPONENTS // width)
    share = F.pmod(F.xxhash64("id"), F.lit(max(1, rows // size))) == 0
    sample = matrix(vectors.where(share).select("v").limit(size).toArrow()["v"], width).astype(float)
    if not len(sample):
        return np.zeros((1, width))
    blocks = min(MOST_CENTRES, -(-rows // CANDIDATE_ROWS))
    return np.stack([leaf.centre for leaf in leaves(cover_tree(sample, np.arange(len(sample)), -(-len(sample) // blocks)))][:MOST_CENTRES])


def placed(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre, ``place``, and how far ``away`` it is."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1_000):
                rows = batch.slice(i, 1_000)
                v = matrix(rows.column(1), centres.shape[1]).astype(float)
                place = ((centres**2).sum(axis=1) - 2 * v @ centres.T).argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(place), pa.array(length(v - centres[place]))], names=["id", "v", "place", "away"]
                )

    return vectors.mapInArrow(nearest, "id long, v array<long>, place long, away double")


def visits(queries: DataFrame, centres: np.ndarray, radius: np.ndarray, parts: np.ndarray, first: bool) -> DataFrame:
    """One row for each block that a query of (id, v, least) must search: with ``first`` the most promising, later the others that can reach ``least``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                rows = batch.slice(i, 500)
                v = matrix(rows.column(1), centres.shape[1]).astype(float)
                top = highest(v @ centres.T, length(v)[:, None], 0.0, length(centres), radius)
                top[:, parts == 0] = -np.inf
                promising = top.argmax(axis=1)
                chosen = np.zeros(top.shape, dtype=bool)
                if not first:
                    chosen = top >= np.array(rows.column(2), dtype=float)[:, None]
                chosen[np.arange(len(v)), promising] = first or parts[promising] > 1
                query, place = np.nonzero(chosen)
                # The first search takes one part of the block, the second all others.
                part = np.zeros(len(place), dtype=np.int64)
                if not first:
                    query, place, part = (np.repeat(x, parts[place]) for x in (query, place, part))
                    run = np.flatnonzero(np.diff(query * len(centres) + place, prepend=-1))
                    part = np.arange(len(place)) - np.repeat(run, np.diff(np.append(run, len(place))))
                    left = (place != promising[query]) | (part > 0)
                    query, place, part = query[left], place[left], part[left]
                yield pa.RecordBatch.from_arrays(
                    [*rows.take(pa.array(query)).columns, pa.array(place), pa.array(part)], names=["id", "v", "least", "place", "part"]
                )

    return queries.mapInArrow(choose, "id long, v array<long>, least long, place long, part long")


def met(asked: DataFrame, candidates: DataFrame, width: int, k: int, chunks: int) -> DataFrame:
    """(query_id, id, score): the best of each block that a query visits."""
    keys = ["place", "part", "chunk"]
    asked = saved(asked.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks))), "query-visits")
    needed = asked.select(*(F.col(key).alias(f"of_{key}") for key in keys)).distinct()
    offered = candidates.join(needed, (F.col("place") == F.col("of_place")) & (F.col("part") == F.col("of_part")))

    def meet(asked: pa.Table, offered: pa.Table) -> pa.Table:
        if not len(asked) or not len(offered):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "id", "score")})
        query_ids = asked["id"].to_numpy()
        # Repeated ids may take several places each, so room is left for all of them.
        ids, repeats = offered["id"].to_numpy(), np.unique(offered["id"].to_numpy(), return_counts=True)[1].max()
        best = search(matrix(asked["v"], width), query_ids, matrix(offered["v"], width), ids, int(k * repeats), asked["least"].to_numpy())
        found = best.score > NO_SCORE
        return pa.table({"query_id": np.broadcast_to(query_ids[:, None], found.shape)[found], "id": best.id[found], "score": best.score[found]})

    return asked.groupBy(*keys).cogroup(offered.groupBy(*(f"of_{key}" for key in keys))).applyInArrow(meet, "query_id long, id long, score long")


def top_products(
    vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` largest inner products of each query with all other rows.

    Components are scaled and rounded down to whole numbers first, so scores are
    exact; ``is_query`` is a condition on ``id``. Ties go to the smaller id. Scores
    beyond 64 bits count as the largest number. Vectors that are null or hold null or
    non-finite components take no part; missing components of shorter vectors count as
    zero. Rows that repeat an id are one candidate and one query, with the best of their
    scores. An empty table gives an empty result.
    """
    usable = saved(whole_vectors(vectors, id_col, vector_col, scale).distinct(), "vectors")
    rows, asked, width = usable.agg(F.count(F.lit(1)), F.count_if(F.expr(is_query)), F.max(F.size("v"))).first()
    width = width or 1
    centres = centres_of(usable, rows, width)
    near = saved(placed(usable, centres), "vector-blocks")
    # One row a centre.
    blocks = near.groupBy("place").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).toArrow().to_pydict()
    radius, parts = np.zeros(len(centres)), np.zeros(len(centres), dtype=np.int64)
    radius[blocks["place"]], parts[blocks["place"]] = blocks["radius"], -(-np.array(blocks["n"], dtype=np.int64) // CANDIDATE_ROWS)
    part = F.pmod(F.xxhash64("id"), F.get(F.lit(parts.tolist()), F.col("place").cast("int")))
    candidates = near.select("id", "v", "place", part.alias("part"))
    chunks = -(-asked // QUERY_ROWS) or 1
    queries = usable.where(is_query).withColumn("least", F.lit(NO_SCORE))
    first = saved(met(visits(queries, centres, radius, parts, first=True), candidates, width, k, chunks), "first-scores")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def ranked(found: DataFrame) -> DataFrame:
        scores = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    worst = ranked(first).where(F.col("rank") == k).select(F.col("query_id").alias("id"), "score")
    known = queries.join(worst, "id", "left").select("id", "v", F.coalesce("score", "least").alias("least"))
    others = met(visits(known, centres, radius, parts, first=False), candidates, width, k, chunks)
    return ranked(first.unionByName(others)).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the largest inner product for every hundredth one."""
    found = top_products(table(spark, data_dir, "embeddings"), "id % 100 = 0")
    return found.withColumnRenamed("id", "vec_id")
