"""Follower graph analysis over ``follows`` (follower_id follows followee_id).

Edges are distinct (follower_id, followee_id) pairs without self-follows.
One account can hold a large share of all followers, so per-account counts
use partial aggregation, pair queries key on both ids, and the triangle and
common-friend counts orient edges from lower to higher degree so that no
account's full neighbour list is paired with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import graph
from millrace.operators.lineage import cut
from millrace.operators.topk import top_k_per_group
from millrace.sources import read_table


def _follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follows")


def distinct_edges(follows: DataFrame) -> DataFrame:
    """(src, dst, first_at): distinct edges with their earliest non-null follow time."""
    return (
        follows.where(F.col("follower_id") != F.col("followee_id"))
        .groupBy(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
        .agg(F.min("followed_at").alias("first_at"))
    )


def degree_counts(edges: DataFrame) -> DataFrame:
    """(user_id, followers, following) for every account in an edge."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("user_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("src").alias("user_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.user_id").alias("user_id")).agg(
        F.sum("e.i").cast("long").alias("followers"), F.sum("e.o").cast("long").alias("following")
    )


def follower_histogram(edges: DataFrame) -> DataFrame:
    return degree_counts(edges).groupBy("followers").agg(F.count(F.lit(1)).alias("accounts"))


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Pairs following each other, found with one aggregation on the unordered pair."""
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    forward = F.col("src") < F.col("dst")
    pairs = edges.groupBy(lo.alias("user_a"), hi.alias("user_b")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.when(forward, F.col("first_at"))).alias("_t1"),
        F.min(F.when(~forward, F.col("first_at"))).alias("_t2"),
        F.count_if(forward & F.col("first_at").isNull()).alias("_null1"),
        F.count_if(~forward & F.col("first_at").isNull()).alias("_null2"),
    )
    since = F.when(F.col("_t1").isNull() | F.col("_t2").isNull(), F.lit(None)).otherwise(F.greatest("_t1", "_t2"))
    return pairs.where(F.col("_n") == 2).select("user_a", "user_b", since.alias("since"))


def _oriented(adjacency: DataFrame) -> DataFrame:
    """Undirected simple edges (a, b) oriented from lower to higher (degree, id)."""
    deg = adjacency.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("d"))
    a = adjacency.join(deg.withColumnRenamed("v", "src").withColumnRenamed("d", "ds"), "src").join(
        deg.withColumnRenamed("v", "dst").withColumnRenamed("d", "dd"), "dst"
    )
    lower = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    return a.where(lower).select(F.col("src").alias("a"), F.col("dst").alias("b"))


def triangles(adjacency: DataFrame) -> DataFrame:
    """(x, y, z) once per triangle, from degree-oriented wedges closed by an edge.

    Every wedge a->b, a->c starts at the lowest-ranked vertex, whose
    out-degree in the orientation is at most sqrt(2m), which bounds the
    wedge count by O(m^1.5) even when one vertex has a huge degree.
    """
    o = cut(_oriented(adjacency))
    wedges = o.alias("p").join(o.alias("q"), F.col("p.a") == F.col("q.a")).where(F.col("p.b") != F.col("q.b"))
    wedges = wedges.select(F.col("p.a").alias("x"), F.col("p.b").alias("y"), F.col("q.b").alias("z"))
    closed = wedges.join(o.alias("r"), (F.col("y") == F.col("r.a")) & (F.col("z") == F.col("r.b")))
    return closed.select("x", "y", "z")


def triangles_per_node(edges: DataFrame) -> DataFrame:
    adj = graph.undirected(edges.select("src", "dst"))
    t = triangles(adj)
    per = t.select(F.explode(F.array("x", "y", "z")).alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    nodes = adj.select(F.col("src").alias("user_id")).distinct()
    return nodes.join(per, "user_id", "left").select(
        "user_id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def friend_pairs_with_common(edges: DataFrame) -> DataFrame:
    """Mutual-follow pairs with the number of friends they share (triangles on the pair)."""
    friends = reciprocal_pairs(edges).select(F.col("user_a").alias("src"), F.col("user_b").alias("dst"))
    adj = friends.unionByName(friends.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    t = triangles(adj)
    sides = t.select(
        F.explode(
            F.array(
                F.struct(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")),
                F.struct(F.least("x", "z").alias("u"), F.greatest("x", "z").alias("v")),
                F.struct(F.least("y", "z").alias("u"), F.greatest("y", "z").alias("v")),
            )
        ).alias("s")
    )
    common = sides.groupBy(F.col("s.u").alias("user_a"), F.col("s.v").alias("user_b")).agg(
        F.count(F.lit(1)).alias("common")
    )
    pairs = friends.select(F.col("src").alias("user_a"), F.col("dst").alias("user_b"))
    return pairs.join(common, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", F.coalesce("common", F.lit(0)).cast("long").alias("common")
    )


#: Paths of two steps that one task lists or counts, about.
PATHS_AT_ONCE = 2_000_000


def recommendations(edges: DataFrame, k: int = 5, paths_at_once: int = PATHS_AT_ONCE) -> DataFrame:
    """Accounts followed by the accounts u follows, ranked by how many of them do.

    There are far more paths of two steps than edges, so the paths are counted first and
    tasks are made to fit them. Followers of an account with very many paths are dealt over several tasks.
    """
    e = cut(edges.select("src", "dst"))
    ways = e.groupBy(F.col("dst").alias("via")).agg(F.count(F.lit(1)).alias("_in")).join(
        e.groupBy(F.col("src").alias("via")).agg(F.count(F.lit(1)).alias("_out")), "via"
    ).select("via", (F.col("_in") * F.col("_out")).alias("paths"))
    ways = cut(ways.withColumn("parts", F.ceil(F.col("paths") / paths_at_once).cast("int")))
    paths = ways.agg(F.sum("paths")).first()[0] or 0
    tasks = max(int(e.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-paths // paths_at_once))

    first = e.select(F.col("src").alias("user_id"), F.col("dst").alias("via")).join(ways, "via").select(
        "user_id", "via", F.pmod(F.xxhash64("user_id"), F.col("parts")).cast("int").alias("part")
    )
    second = e.select(F.col("src").alias("via"), F.col("dst").alias("candidate_id")).join(ways, "via").select(
        "via", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "candidate_id"
    )
    two_hop = first.repartition(tasks, "via", "part").join(second.repartition(tasks, "via", "part").hint("merge"), ["via", "part"])
    found = two_hop.where(F.col("user_id") != F.col("candidate_id")).select("user_id", "candidate_id", F.lit(1).alias("path"))
    # Accounts that are followed already come along without a path, so one shuffle by user serves all that follows.
    already = e.select(F.col("src").alias("user_id"), F.col("dst").alias("candidate_id"), F.lit(None).cast("int").alias("path"))
    counts = found.unionByName(already).repartition(tasks, "user_id").groupBy("user_id", "candidate_id").agg(
        F.count("path").alias("paths"), F.count(F.lit(1)).alias("_rows")
    )
    fresh = counts.where(F.col("paths") == F.col("_rows"))
    ranked = top_k_per_group(fresh, ["user_id"], [F.col("paths").desc(), F.col("candidate_id").asc()], k)
    return ranked.select("user_id", "rank", "candidate_id", "paths")


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()


# ---------------------------------------------------------------- jobs over a data folder

def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return degree_counts(distinct_edges(_follows(spark, data_dir)))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return follower_histogram(distinct_edges(_follows(spark, data_dir)))


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reciprocal_pairs(distinct_edges(_follows(spark, data_dir)))


def common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return friend_pairs_with_common(distinct_edges(_follows(spark, data_dir)))


def follow_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return recommendations(distinct_edges(_follows(spark, data_dir)), k)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    e = distinct_edges(_follows(spark, data_dir)).select("src", "dst")
    cc = graph.connected_components(_nodes(e), e)
    return cc.select(F.col("id").alias("user_id"), F.col("component").alias("component_id"))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return triangles_per_node(distinct_edges(_follows(spark, data_dir)))


def follow_hops_from_source(spark: SparkSession, data_dir: str, source: int = 5) -> DataFrame:
    e = distinct_edges(_follows(spark, data_dir)).select("src", "dst")
    hops = graph.bfs_hops(_nodes(e), e, source)
    return hops.select(F.col("id").alias("user_id"), F.col("hops").cast("int").alias("hops"))


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities by synchronous label propagation: (user_id, community, size)."""
    e = distinct_edges(_follows(spark, data_dir)).select("src", "dst")
    labels = graph.label_propagation(_nodes(e), e)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("user_id"), F.col("label").alias("community"), F.col("size").alias("community_size")
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each account sits in the densely connected core of the graph."""
    return graph.core_numbers(_follows(spark, data_dir).select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))).select(
        F.col("id").alias("user_id"), F.col("core").alias("core_number")
    )


def forum_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circles of forum members who all reach each other by following: (user_id, circle_id, members)."""
    follows = read_table(spark, data_dir, "forum_follows")
    edges = cut(follows.select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")))
    circles = cut(graph.strongly_connected_components(_nodes(edges), edges))
    sizes = circles.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return circles.join(sizes, "component").select(F.col("id").alias("user_id"), F.col("component").alias("circle_id"), "members")
