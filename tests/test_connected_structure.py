"""Cores, circles and the bow tie of a web against plain graph searches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from millrace.operators import graph, lineage
from millrace.plans import crawl, follows


def reach(start, edges):
    seen, ahead = {start}, [start]
    while ahead:
        new = {b for a, b in edges if a in ahead} - seen
        seen |= new
        ahead = list(new)
    return seen


def circles(nodes, edges):
    ahead = {n: reach(n, edges) for n in nodes}
    return {n: min(m for m in ahead[n] if n in ahead[m]) for n in nodes}


def cores(edges):
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    core, c = {}, 0
    while near:
        n = min(near, key=lambda v: len(near[v]))
        c = max(c, len(near[n]))
        core[n] = c
        for m in near.pop(n):
            near[m].discard(n)
    return core


def random_edges(seed, nodes, n):
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(n)]


@pytest.mark.parametrize("n", [25, 60])
def test_strong_components_and_cores(spark, n):
    edges = random_edges(n, 40, n) + [(100 + i, 101 + i) for i in range(9)] + [(109, 105), (7, 7)]
    table = cut_table(spark, edges)
    nodes = table.selectExpr("explode(array(src, dst)) AS id").distinct()
    want = circles({v for e in edges for v in e}, edges)
    assert {r["id"]: r["component"] for r in graph.strongly_connected_components(nodes, table).collect()} == want
    sizes = {c: sum(v == c for v in want.values()) for c in want.values()}
    largest = min(sizes, key=lambda c: (-sizes[c], c))
    assert {r["id"] for r in graph.largest_strong_component(nodes, table).collect()} == {v for v, c in want.items() if c == largest}
    assert {r["id"]: r["core"] for r in graph.core_numbers(table).collect()} == cores(edges)


def cut_table(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


def test_graphs_without_a_circle(spark):
    table = cut_table(spark, [(3, 2), (2, 5)])
    nodes = table.selectExpr("explode(array(src, dst)) AS id").distinct()
    assert [r["id"] for r in graph.largest_strong_component(nodes, table).collect()] == [2]
    assert graph.core_numbers(table.limit(0)).count() == 0


def test_bow_tie_parts(spark):
    names = {0: "http://b/", 1: "http://a/", 2: "http://c/"}
    edges = [("in", "http://b/"), ("http://b/", "http://a/"), ("http://a/", "http://b/"), ("http://a/", "out"), ("in", "aside"), ("x", "y")]
    crawled = spark.createDataFrame([(u,) for u in [*names.values(), "in", "x"]], "url string")
    found = {r["url"]: r["part"] for r in crawl.bow_tie(spark.createDataFrame(edges, "src_url string, dst_url string"), crawled).collect()}
    assert found == {"http://a/": "core", "http://b/": "core", "http://c/": "other", "in": "in", "out": "out", "aside": "other", "x": "other", "y": "other"}


def test_jobs_on_a_data_folder(spark, sf0001):
    parts = crawl.web_bow_tie(spark, sf0001).groupBy("part").count().collect()
    assert "core" in {r["part"] for r in parts}
    deep = follows.core_numbers(spark, sf0001)
    assert deep.columns == ["user_id", "core_number"] and deep.where("core_number < 1").isEmpty()
    members = follows.forum_circles(spark, sf0001)
    assert members.columns == ["user_id", "circle_id", "members"] and members.where(F.col("circle_id") > F.col("user_id")).isEmpty()


def test_link_reports_read_no_titles(spark, sf0001):
    for report in (crawl.broken_links, crawl.crawl_frontier, crawl.host_crawl_summary, crawl.orphan_pages, crawl.link_edges):
        assert "title" not in report(spark, sf0001)._jdf.queryExecution().executedPlan().toString(), report.__name__


def _plans_of_rounds(monkeypatch) -> list[str]:
    plans = []

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return lineage.cut(df)

    monkeypatch.setattr(graph, "cut", watched)
    return plans


def test_circles_send_no_table_through_the_driver(spark, monkeypatch):
    plans = _plans_of_rounds(monkeypatch)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    found = graph.strongly_connected_components(spark.range(1, 5), edges).collect()
    assert {tuple(r) for r in found} == {(1, 1), (2, 1), (3, 1), (4, 4)}
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_ranks_of_many_nodes_stay_off_the_driver(spark, monkeypatch):
    plans = _plans_of_rounds(monkeypatch)
    n = 25_000
    ring = spark.range(n).selectExpr("id AS src", f"(id + 1) % {n} AS dst")
    low, high = graph.pagerank(spark.range(n), ring).selectExpr("min(rank)", "max(rank)").first()
    assert abs(low - 1 / n) < 1e-12 and abs(high - 1 / n) < 1e-12
    rounds = [plan for plan in plans if "inflow" in plan]
    assert rounds and not any("Broadcast" in plan for plan in rounds)
