"""Crawl and follower-graph reports against DuckDB SQL and brute force."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from millrace.plans import crawl, follows
from millrace.plans import crawl_sql, follows_sql
from tests.conftest import assert_same_rows, data_root, duck

CRAWL_CASES = [
    ("latest_crawl_per_url", crawl_sql.LATEST_CRAWL_PER_URL_SQL),
    ("url_status_history", crawl_sql.URL_STATUS_HISTORY_SQL),
    ("link_edges", crawl_sql.LINK_EDGES_SQL),
    ("reverse_links", crawl_sql.REVERSE_LINKS_SQL),
    ("top_linked_pages", crawl_sql.TOP_LINKED_PAGES_SQL),
    ("broken_links", crawl_sql.BROKEN_LINKS_SQL),
    ("crawl_frontier", crawl_sql.CRAWL_FRONTIER_SQL),
    ("host_link_graph", crawl_sql.HOST_LINK_GRAPH_SQL),
    ("host_crawl_summary", crawl_sql.HOST_CRAWL_SUMMARY_SQL),
    ("orphan_pages", crawl_sql.ORPHAN_PAGES_SQL),
]

FOLLOW_CASES = [
    ("follower_counts", follows_sql.FOLLOWER_COUNTS_SQL),
    ("degree_distribution", follows_sql.DEGREE_DISTRIBUTION_SQL),
    ("mutual_follows", follows_sql.MUTUAL_FOLLOWS_SQL),
    ("common_friends", follows_sql.COMMON_FRIENDS_SQL),
    ("follow_recommendations", follows_sql.FOLLOW_RECOMMENDATIONS_SQL),
    ("triangle_count", follows_sql.TRIANGLE_COUNT_SQL),
]


@pytest.mark.parametrize("name,query", CRAWL_CASES, ids=[c[0] for c in CRAWL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_report_matches_sql(spark, name, query, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(getattr(crawl, name)(spark, data_dir), duck(data_dir).execute(query).fetchall())


@pytest.mark.parametrize("name,query", FOLLOW_CASES, ids=[c[0] for c in FOLLOW_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follow_report_matches_sql(spark, name, query, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(getattr(follows, name)(spark, data_dir), duck(data_dir).execute(query).fetchall())


def _edge_list(folder):
    con = duck(os.path.join(data_root(), folder))
    return con.execute("SELECT DISTINCT follower_id, followee_id FROM follows WHERE follower_id <> followee_id").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    edges = _edge_list(folder)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in groups.values() for v in members}
    got = {r[0]: r[1] for r in follows.connected_components(spark, os.path.join(data_root(), folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bfs_matches_python(spark, folder):
    edges = _edge_list(folder)
    adj = {}
    for a, b in edges:
        adj.setdefault(a, []).append(b)
    want, frontier = {5: 0}, [5]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj.get(u, []):
                if v not in want:
                    want[v] = want[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r[0]: r[1] for r in follows.follow_hops_from_source(spark, os.path.join(data_root(), folder)).collect()}
    assert got == want


def test_pagerank_matches_dense_solution(spark, sf001):
    con = duck(sf001)
    edges = con.execute(crawl_sql.LINK_EDGES_SQL).fetchall()
    urls = sorted({r[0] for r in con.execute("SELECT url FROM crawl_pages").fetchall()} | {e[1] for e in edges})
    idx = {u: i for i, u in enumerate(urls)}
    n = len(urls)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    m = np.zeros((n, n))
    for s, d in edges:
        m[idx[d], idx[s]] += 1.0 / out[idx[s]]
    dangling = out == 0
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.max(np.abs(new - r) / new) <= 1e-12:
            r = new
            break
        r = new
    got = {u: v for u, v in crawl.pagerank(spark, sf001).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for u, v in got.items():
        assert abs(v - r[idx[u]]) <= 1e-7 * r[idx[u]]


def test_paths_through_a_hub_are_dealt_over_tasks(spark):
    # Made up for the test: everybody follows account 0, which follows a few.
    edges = {(i, 0) for i in range(1, 60)} | {(0, i) for i in range(1, 9)} | {(i, i + 1) for i in range(1, 59)}
    want = set()
    for user in range(60):
        paths = Counter(c for u, via in edges if u == user for v, c in edges if v == via and c != user and (user, c) not in edges)
        best = sorted(paths.items(), key=lambda p: (-p[1], p[0]))[:5]
        want |= {(user, rank, c, n) for rank, (c, n) in enumerate(best, 1)}
    table = spark.createDataFrame(sorted(edges), "src long, dst long")
    assert {tuple(r) for r in follows.recommendations(table, paths_at_once=50).collect()} == want
