"""Iterative graph algorithms on edge DataFrames.

Each round is a join of the current node state with the edge list followed
by an aggregation on the receiving node; only scalars (changed-node counts,
dangling mass, largest change) come back to Spark's driver. Each round's state is written to
the shared checkpoint folder, so the plan does not grow with the number of
rounds and no cached table is left behind.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.lineage import cut


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, deduplicated, without self-loops."""
    both = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).unionByName(
        edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"))
    )
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest node id reachable through undirected edges.

    Alternates two contractions until the edge set stays the same: every node
    passes its smallest neighbour on to its larger neighbours, then to its
    smaller ones. Each component ends as a star around its smallest node, after
    a number of rounds that grows with the logarithm of its size, not with its
    diameter. Nodes without an edge are components of their own.
    """
    both = undirected(edges)
    pairs = cut(both.where(F.col("src") > F.col("dst")))
    state = _fingerprint(pairs)
    while state[0]:
        pairs = cut(_pull_smaller(_pull_larger(pairs)))
        before, state = state, _fingerprint(pairs)
        if before == state:
            break
    centres = pairs.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return nodes.select("id").join(centres, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _fingerprint(pairs: DataFrame) -> tuple:
    """Count and order-free digests of a set of edges."""
    code = F.xxhash64("src", "dst")
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(code), F.sum(F.shiftright(code, 24))).first())


def _pull_larger(pairs: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the node's smallest neighbour, or to the node if that is smaller."""
    least = pairs.groupBy("src").agg(F.min("dst").alias("least")).select(F.col("src").alias("node"), "least")
    # A pair's smaller end takes the least of its own smaller neighbours; without any it stays the centre.
    return pairs.join(least, F.col("dst") == F.col("node"), "left").select(
        "src", F.coalesce("least", "dst").alias("dst")
    ).distinct()


def _pull_smaller(pairs: DataFrame) -> DataFrame:
    """Join a node and all its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("src").agg(F.min("dst").alias("least"))
    others = pairs.join(least, "src").where(F.col("dst") != F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return others.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()


def _dealt(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles both sides: sent through Spark's driver round after round, even small tables add up."""
    return df.hint("merge")


def reached(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """(id): the nodes of ``sources`` and all that can be reached from them along directed edges (src, dst)."""
    frontier = found = cut(sources.select("id").distinct())
    while not frontier.isEmpty():
        ahead = frontier.join(_dealt(edges), F.col("id") == F.col("src")).select(F.col("dst").alias("id")).distinct()
        frontier = cut(ahead.join(_dealt(found), "id", "left_anti"))
        found = cut(found.unionByName(frontier))
    return found


def _strong_parts(edges: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield strongly connected components (id, component), some each round, with the edges among all other nodes.

    Each round every node takes the smallest id that reaches it as its colour. What
    reaches that smallest node within the colour is a component. It leaves the
    graph, as do edges between colours and nodes without a way in or out. Those
    nodes are components of their own and aren't yielded.
    """
    rest = cut(edges.select("src", "dst").where("src != dst").distinct())
    while True:
        ends = cut(rest.select(F.col("src").alias("id")).intersect(rest.select(F.col("dst").alias("id"))))
        rest = cut(
            rest.join(_dealt(ends.select(F.col("id").alias("src"))), "src", "left_semi")
            .join(_dealt(ends.select(F.col("id").alias("dst"))), "dst", "left_semi")
        )
        if rest.isEmpty():
            return
        changed = colours = ends.withColumn("colour", F.col("id"))
        while not changed.isEmpty():
            offers = changed.join(_dealt(rest), F.col("id") == F.col("src")).groupBy(F.col("dst").alias("id")).agg(F.min("colour").alias("offer"))
            changed = cut(colours.join(_dealt(offers), "id").where("offer < colour").select("id", F.col("offer").alias("colour")))
            colours = cut(colours.unionByName(changed).groupBy("id").agg(F.min("colour").alias("colour")))
        within = cut(
            rest.join(_dealt(colours.select(F.col("id").alias("src"), "colour")), "src")
            .join(_dealt(colours.select(F.col("id").alias("dst"), F.col("colour").alias("other"))), "dst")
            .where("colour = other")
            .select("src", "dst")
        )
        back = within.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        members = reached(back, colours.where("id = colour"))
        # What leads into a component within its colour belongs to it, so only edges out of it are left to drop.
        rest = cut(within.join(_dealt(members.select(F.col("id").alias("src"))), "src", "left_anti"))
        yield cut(members.join(_dealt(colours), "id").select("id", F.col("colour").alias("component"))), rest


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): nodes that all reach each other along directed edges, named by the smallest of them."""
    found = nodes.select("id", F.lit(None).cast(nodes.schema["id"].dataType).alias("component"))
    for part, _ in _strong_parts(edges):
        found = found.unionByName(part)
    return found.groupBy("id").agg(F.min("component").alias("component")).select("id", F.coalesce("component", "id").alias("component"))


def largest_strong_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id): the largest set of nodes that all reach each other; of equal ones that with the smallest id.

    Stops as soon as too few nodes are left to form a larger one.
    """
    best = best_size = None
    for part, rest in _strong_parts(edges):
        sizes = part.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
        if best is not None:
            sizes = sizes.unionByName(best.groupBy("component").agg(F.count(F.lit(1)).alias("n")))
            part = part.unionByName(best)
        name, best_size = sizes.orderBy(F.desc("n"), "component").first()
        best = part.where(F.col("component") == F.lit(name))
        if rest.select("src").unionByName(rest.select(F.col("dst").alias("src"))).distinct().count() < best_size:
            break
    if best is None or best_size == 1:
        return nodes.select("id").orderBy("id").limit(1)
    return best.select("id")


def core_numbers(edges: DataFrame) -> DataFrame:
    """(id, core): the largest c for which some set of nodes around ``id`` gives each member c neighbours within it.

    Starts from the number of neighbours. Each round a node takes the largest c for
    which c of its neighbours have an estimate of at least c, until none changes.
    Neighbours are counted by estimate first, so a hub's are never gathered.
    """
    both = cut(undirected(edges))
    state = cut(both.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("core")))
    higher = Window.partitionBy("id").orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, 0)
    changed = True
    while changed:
        counts = both.join(state, F.col("src") == F.col("id")).groupBy(F.col("dst").alias("id"), "core").agg(F.count(F.lit(1)).alias("n"))
        found = counts.withColumn("n", F.sum("n").over(higher)).groupBy("id").agg(F.max(F.least("core", "n")).alias("new"))
        lower = cut(state.join(found, "id").select("id", F.least("core", "new").alias("core"), (F.col("new") < F.col("core")).alias("_changed")))
        changed = not lower.where("_changed").isEmpty()
        state = lower.drop("_changed")
    return state


def bfs_hops(
    nodes: DataFrame, edges: DataFrame, source, checkpoint_every: int = 3
) -> DataFrame:
    """(id, hops): least number of directed edges from ``source`` to every reachable node."""
    spark = edges.sparkSession
    adj = cut(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    frontier = spark.createDataFrame([(source,)], "id long")
    visited = cut(frontier.select("id", F.lit(0).alias("hops")))
    for depth in itertools.count(1):
        ahead = frontier.join(adj, F.col("id") == F.col("src")).select(F.col("dst").alias("id")).distinct()
        new = cut(ahead.join(visited, "id", "left_anti"))
        if new.isEmpty():
            break
        visited = visited.unionByName(new.select("id", F.lit(depth).alias("hops")))
        visited = cut(visited) if depth % checkpoint_every == 0 else visited
        frontier = new
    return visited


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    broadcast_nodes: int = 20_000,
) -> DataFrame:
    """(id, rank) solving r = (1-d)/N + d * (in-flow + D/N), D the dangling mass.

    Edges must be distinct and free of self-loops. Iterates until no rank
    changes by more than ``tolerance`` of its value.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weighted = cut(edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w")))
    state = cut(
        nodes.join(out_deg.select(F.col("src").alias("id"), F.lit(False).alias("_has_out")), "id", "left").select(
            "id", F.col("_has_out").isNull().alias("dangling"), F.lit(1.0 / n).alias("rank")
        )
    )
    dangling_mass = state.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    # Only a small node table is shipped to the edges, as it passes through Spark's driver twice a round.
    sent = F.broadcast if n <= broadcast_nodes else _dealt
    while True:
        inflow = (
            weighted.join(sent(state), F.col("id") == F.col("src"))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        new = state.join(sent(inflow), "id", "left").select(
            "id",
            "dangling",
            (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        new = cut(new)
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("dmass"),
        ).first()
        state = new.drop("_old")
        dangling_mass = stats["dmass"] or 0.0
        if stats["change"] is None or stats["change"] <= tolerance:
            break
    return state.select("id", "rank")


def label_propagation(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label): synchronous label propagation on the undirected graph.

    Every round each node takes the label most frequent among its
    neighbours and itself, ties to the smallest label. Its own vote keeps two
    nodes joined only to each other from swapping labels for ever.
    Stops when no label changes or an earlier state returns, as larger groups may swap too.
    """
    adj = cut(undirected(edges).unionByName(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"))))
    labels = cut(nodes.select("id", F.col("id").alias("label")))
    seen = set()
    while True:
        votes = (
            adj.join(labels, F.col("src") == F.col("id"))
            .groupBy(F.col("dst").alias("id"), F.col("label"))
            .agg(F.count(F.lit(1)).alias("votes"))
        )
        best = votes.groupBy("id").agg(
            F.max(F.struct(F.col("votes").alias("v"), (-F.col("label")).alias("neg"))).alias("_b")
        ).select("id", (-F.col("_b.neg")).alias("new"))
        joined = labels.join(best, "id", "left").select(
            "id", F.coalesce("new", "label").alias("label"), (F.col("new").isNotNull() & (F.col("new") != F.col("label"))).alias("_chg")
        )
        joined = cut(joined)
        changed = not joined.where("_chg").isEmpty()
        labels = joined.drop("_chg")
        state = _fingerprint(labels.select(F.col("id").alias("src"), F.col("label").alias("dst")))
        if not changed or state in seen:
            return labels
        seen.add(state)
