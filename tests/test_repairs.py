"""Graph shapes, line ends and empty inputs that once gave wrong results."""

from __future__ import annotations

from pyspark.sql import functions as F

from millrace.functions.weather import RECORD_PATTERN
from millrace.functions.weblog import matches_combined_format
from millrace.operators.graph import connected_components, label_propagation, pagerank
from millrace.plans import baskets, follows, learning, weblogs


def edges_of(spark, pairs):
    edges = spark.createDataFrame(pairs, "src long, dst long")
    nodes = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    return nodes, edges


def test_long_chain_is_one_component(spark):
    nodes, edges = edges_of(spark, [(i, i + 1) for i in range(5000)] + [(9001, 9000)])
    sizes = {r["component"]: r["count"] for r in connected_components(nodes, edges).groupBy("component").count().collect()}
    assert sizes == {0: 5001, 9000: 2}


def test_a_pair_is_one_community(spark):
    nodes, edges = edges_of(spark, [(1, 2), (2, 1)])
    assert {r["label"] for r in label_propagation(nodes, edges).collect()} == {1}


def test_labels_spread_to_the_end(spark):
    # A chain needs a round for each node; the other graph swaps labels for ever.
    swapping = [(1, 3), (1, 5), (2, 3), (2, 5), (2, 6), (2, 7), (3, 6), (3, 7), (4, 5), (4, 7), (5, 6), (5, 7)]
    nodes, edges = edges_of(spark, [(i, i + 1) for i in range(100, 112)] + swapping)
    found = {r["id"]: r["label"] for r in label_propagation(nodes, edges).collect()}
    assert {found[i] for i in range(100, 113)} == {100} and len(found) == 20


def test_pagerank_of_nothing_is_empty(spark):
    nodes, edges = edges_of(spark, [(1, 2)])
    assert pagerank(nodes.limit(0), edges.limit(0)).count() == 0


def test_a_line_break_at_the_end_is_malformed(spark):
    # An invented log line and an invented weather record.
    line = '10.0.0.1 - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "-"'
    record = "123456202601011200+12345+123456+0010+0123010132"
    ends = ["", "\n", "\r", "\r\n"]
    rows = spark.createDataFrame([(i, line + e, record + e) for i, e in enumerate(ends)], "i int, line string, record string")
    found = rows.select(matches_combined_format(F.col("line")), F.col("record").rlike(RECORD_PATTERN)).collect()
    assert [tuple(r) for r in found] == [(True, True)] + [(False, False)] * 3


def test_iterative_jobs_leave_no_cached_table(spark, sf0001):
    spark.catalog.clearCache()
    nodes, edges = edges_of(spark, [(1, 2), (2, 3), (3, 1), (4, 1)])
    for result in (pagerank(nodes, edges), connected_components(nodes, edges), label_propagation(nodes, edges), weblogs.sessionize_clients(spark, sf0001)):
        assert result.count() > 0
    for job in (baskets.frequent_itemsets, baskets.association_rules, follows.triangle_count, learning.kmeans_clusters, learning.knn_classify):
        job(spark, sf0001)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
