"""Estimates and samples of the web log keep their stated bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from millrace.plans import weblogs
from millrace.sources import read_table


@pytest.fixture(scope="module")
def hits(spark, sf001):
    return weblogs.hits(read_table(spark, sf001, "access_log")).select("server", "line", "client", "path", "status", "bytes", "event_time").collect()


def test_estimated_daily_clients_are_within_three_percent(spark, sf001, hits):
    exact = {r.day: r.clients for r in weblogs.daily_unique_clients(spark, sf001).collect()}
    got = {r.day: r.clients for r in weblogs.daily_unique_clients_approx(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - n) <= 0.03 * n for d, n in exact.items())


def test_size_quantiles_are_within_one_percent_in_rank(spark, sf001, hits):
    sizes = defaultdict(list)
    for h in hits:
        if h.bytes is not None:
            sizes[f"{h.status // 100}xx"].append(h.bytes)
    rows = weblogs.response_size_quantiles(spark, sf001).collect()
    assert {r.status_class: r.sized_hits for r in rows} == {c: len(v) for c, v in sizes.items()}
    for r in rows:
        v = sorted(sizes[r.status_class])
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first, last = bisect_left(v, x) + 1, bisect_right(v, x)
            assert first <= last
            assert first - 0.01 * len(v) - 1 <= q * len(v) <= last + 0.01 * len(v) + 1


def test_frequent_paths_are_complete_and_close(spark, sf001, hits):
    exact = Counter(h.path for h in hits)
    got = {r.path: r.est_hits for r in weblogs.heavy_hitter_paths(spark, sf001).collect()}
    assert {p for p, n in exact.items() if n >= 0.01 * len(hits)} <= got.keys()
    assert all(exact[p] >= 0.005 * len(hits) and abs(n - exact[p]) <= 0.005 * len(hits) for p, n in got.items())


def test_sample_follows_its_rates(spark, sf001, hits):
    kept = [tuple(r) for r in weblogs.sample_log_by_status(spark, sf001).select("server", "line", "status").collect()]
    assert set(kept) <= {(h.server, h.line, h.status) for h in hits} and len(set(kept)) == len(kept)
    total = Counter(h.status // 100 for h in hits)
    got = Counter(status // 100 for _, _, status in kept)
    for c, n in total.items():
        rate = weblogs.SAMPLE_RATES[f"{c}xx"]
        assert abs(got[c] - n * rate) <= 4 * (n * rate * (1 - rate)) ** 0.5
