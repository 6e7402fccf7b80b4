"""Largest inner products against all products. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from millrace.llm import inner_product_search as search
from millrace.llm.inner_product_search import nearest_embeddings, top_products

SCHEMA = "vec_id long, embedding array<double>, rank int"


def plain(rows, queries, k=10):
    whole = {i: [int(np.floor(x * 1024)) for x in v] for i, v in rows}
    found = set()
    for q in queries:
        scores = sorted((-min(sum(a * b for a, b in zip(whole[q], v)), 2**63 - 1), i) for i, v in whole.items() if i != q)
        found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(search, "CANDIDATE_ROWS", 60)
    monkeypatch.setattr(search, "QUERY_ROWS", 3)


def test_many_blocks_and_a_common_vector(spark, small_blocks):
    rng = np.random.default_rng(1)
    vectors = [*(rng.normal(size=(700, 6)) + 3 * rng.normal(size=(7, 1, 6)).repeat(100, axis=1).reshape(700, 6)), *np.ones((300, 6))]
    rows = [(i, v.round(2).tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    assert {tuple(r) for r in top_products(table, "id % 100 = 0").collect()} == plain(rows, range(0, 1000, 100))


def test_long_vectors_have_exact_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(300)] + [(400, [100_000.25, 0.5, 1.0, -3.0]), (500, [3e12, 1.0, 1.0, 1.0]), (501, [-2e6, 3.0, 1.0, 1.0])]
    found = {tuple(r) for r in top_products(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA), "id % 100 = 0").collect()}
    assert found == plain(rows, [0, 100, 200, 400, 500])


def test_far_blocks_are_not_searched(spark, small_blocks):
    rng = np.random.default_rng(3)
    away = np.eye(8) * 50
    vectors = np.concatenate([centre + rng.normal(size=(100, 8)) for centre in away])
    usable = search.whole_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], SCHEMA), "vec_id", "embedding", 1024)
    centres = search.centres_of(usable, 800, 8)
    near = search.placed(usable, centres).toPandas()
    radius, parts = np.zeros(len(centres)), np.ones(len(centres), dtype=np.int64)
    radius[near.groupby("place").away.max().index] = near.groupby("place").away.max()
    # Each vector has a hundred others with about this score.
    asked = usable.selectExpr("id", "v", f"{40 * 40 * 1024 * 1024}L AS least")
    searched = search.visits(asked, centres, radius, parts, first=False).count()
    assert len(centres) >= 8 and searched < 0.3 * 800 * len(centres)


def test_fewer_rows_than_places(spark):
    rows = [(0, [1.0]), (1, [2.0, 5.0]), (2, [-1.0])]
    found = top_products(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA), "id = 0").collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 1, 2 * 1024**2), (0, 2, 2, -(1024**2))]


def test_job_ranks_ten_for_every_query(spark, sf0001):
    found = nearest_embeddings(spark, sf0001)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {10}
