"""Sample checks and models against numpy computations on the same rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from millrace.plans import learning
from tests.conftest import data_root, duck


def _rows(folder):
    con = duck(os.path.join(data_root(), folder))
    return con.execute("SELECT sample_id, features, label FROM samples").fetchall()


def _is_valid(f):
    return f is not None and len(f) == 12 and all(x is not None and math.isfinite(x) for x in f)


def _valid_matrix(folder):
    rows = [r for r in _rows(folder) if _is_valid(r[1])]
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], dtype=float)
    labels = [r[2] for r in rows]
    return ids, x, labels


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_reasons(spark, folder):
    got = {r.sample_id: (r.valid, r.reason, r.labelled) for r in learning.validate_samples(spark, os.path.join(data_root(), folder)).collect()}
    for sid, f, label in _rows(folder):
        if f is None:
            reason = "null_features"
        elif len(f) != 12:
            reason = "wrong_length"
        elif not all(x is not None and math.isfinite(x) for x in f):
            reason = "bad_value"
        elif label is not None and label not in (0, 1):
            reason = "bad_label"
        else:
            reason = None
        assert got[sid] == (reason is None, reason, label is not None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_and_standardization(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    ids, x, _ = _valid_matrix(folder)
    mean, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    summary = {r.dim: r for r in learning.feature_summary(spark, data_dir).collect()}
    for d in range(12):
        assert summary[d]["count"] == len(x)
        assert summary[d]["mean"] == pytest.approx(mean[d], rel=1e-9, abs=1e-9)
        assert summary[d]["stddev"] == pytest.approx(sd[d], rel=1e-9)
        assert summary[d]["min"] == x[:, d].min() and summary[d]["max"] == x[:, d].max()
    scaled = {r.sample_id: r.scaled for r in learning.standardize_features(spark, data_dir).collect()}
    want = (x - mean) / sd
    for i, sid in enumerate(ids):
        assert np.allclose(scaled[int(sid)], want[i], atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pca_matches_numpy(spark, folder):
    ids, x, _ = _valid_matrix(folder)
    c = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(c, rowvar=False))
    comps = []
    for idx in np.argsort(vals)[::-1][:2]:
        v = vecs[:, idx]
        comps.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    want = c @ np.array(comps).T
    got = {r.sample_id: (r.pc1, r.pc2) for r in learning.pca_projection(spark, os.path.join(data_root(), folder)).collect()}
    for i, sid in enumerate(ids):
        assert np.allclose(got[int(sid)], want[i], atol=1e-6)


def _sse(x, assign, k):
    return sum(((x[assign == j] - x[assign == j].mean(axis=0)) ** 2).sum() for j in range(k) if (assign == j).any())


def test_kmeans_is_converged_and_good(spark, sf001):
    ids, x, _ = _valid_matrix("sf0.01")
    got = {r.sample_id: r.cluster for r in learning.kmeans_clusters(spark, sf001).collect()}
    assign = np.array([got[int(s)] for s in ids])
    k = 6
    assert set(assign) == set(range(k))
    centers = np.array([x[assign == j].mean(axis=0) for j in range(k)])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), assign]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)
    rng = np.random.default_rng(0)
    best = math.inf
    for _ in range(10):
        c = x[rng.choice(len(x), k, replace=False)]
        for _ in range(300):
            a = ((x[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
            nc = np.array([x[a == j].mean(axis=0) if (a == j).any() else c[j] for j in range(k)])
            if np.allclose(nc, c):
                break
            c = nc
        best = min(best, _sse(x, a, k))
    assert _sse(x, assign, k) <= 1.05 * best


def test_logistic_regression_quality(spark, sf001):
    from millrace.sources import read_table

    scores, train_acc, cv_acc = learning.logistic_scores(read_table(spark, sf001, "samples"))
    assert train_acc >= 0.9 and cv_acc >= 0.88
    ids, _, labels = _valid_matrix("sf0.01")
    rows = {r.sample_id: r for r in scores.collect()}
    assert set(rows) == {int(s) for s in ids}
    for r in rows.values():
        assert 0.0 <= r.probability <= 1.0 and r.prediction == (1 if r.probability >= 0.5 else 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_knn_matches_brute_force(spark, folder):
    ids, x, labels = _valid_matrix(folder)
    lab = [i for i, l in enumerate(labels) if l in (0, 1)]
    que = [i for i, l in enumerate(labels) if l is None]
    got = {r.sample_id: (r.votes, r.prediction) for r in learning.knn_classify(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == {int(ids[i]) for i in que}
    for i in que:
        d = ((x[lab] - x[i]) ** 2).sum(axis=1)
        order = sorted(range(len(lab)), key=lambda j: (d[j], ids[lab[j]]))[:5]
        votes = sum(labels[lab[j]] for j in order)
        assert got[int(ids[i])] == (votes, 1 if votes > 2.5 else 0)


def test_knn_with_few_labelled_points(spark):
    # Made-up points: two labelled, so every query sees both.
    lab = spark.createDataFrame([(1, [0.0] * 12, 1), (2, [1.0] * 12, 1)], "sample_id long, features array<double>, label int")
    q = spark.createDataFrame([(3, [0.5] * 12)], "sample_id long, features array<double>")
    rows = learning.knn_vote(lab, q, k=5).collect()
    assert [(r.sample_id, r.votes, r.prediction) for r in rows] == [(3, 2, 0)]


def test_components_of_values_far_from_zero(spark):
    rng = np.random.default_rng(2)
    near = rng.normal(size=(300, learning.DIMS)) * np.arange(1, learning.DIMS + 1)
    table = lambda x: spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(x)], "sample_id long, features array<double>, label int")
    _, want = learning.principal_components(table(near))
    _, found = learning.principal_components(table(near + 1e8))
    assert np.allclose(found, want, atol=1e-5)
