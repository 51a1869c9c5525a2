"""Segmentation: k-means laws, elbow, silhouette, components, lasso and column clusters."""

import numpy as np
import pandas as pd
import pytest

from stocktake.operators import segments as seg


def _blobs(spark, n=40, seed=3):
    rng = np.random.default_rng(seed)
    centers = [(0, 0), (10, 0), (0, 10), (10, 10)]
    rows = [(f"s{i}", float(cx + rng.normal(0, 0.5)), float(cy + rng.normal(0, 0.5)))
            for i in range(n) for cx, cy in [centers[i % 4]]]
    return spark.createDataFrame(rows, "address1 string, x double, y double")


def test_kmeans_recovers_planted_blobs_and_laws(spark):
    df = _blobs(spark)
    res = seg.kmeans_segments(df, ["x", "y"], k=4, seed=1)
    rows = res.labelled.collect()
    truth = {}
    for r in rows:
        truth.setdefault(int(r["address1"][1:]) % 4, set()).add(r["cluster"])
    assert all(len(v) == 1 for v in truth.values()) and len({min(v) for v in truth.values()}) == 4
    for r in rows:
        d = [(r["x"] - c[0]) ** 2 + (r["y"] - c[1]) ** 2 for c in res.centers]
        assert d[r["cluster"]] <= min(d) + 1e-6
    assert res.centers == sorted(res.centers)
    again = seg.kmeans_segments(df, ["x", "y"], k=4, seed=1).labelled.collect()
    assert sorted((r["address1"], r["cluster"]) for r in rows) == sorted((r["address1"], r["cluster"]) for r in again)


def test_sweep_and_silhouette_hand_case(spark):
    df = spark.createDataFrame([("a", 0.0, 0), ("b", 2.0, 0), ("c", 10.0, 1), ("d", 12.0, 1)],
                               "address1 string, x double, cluster int")
    sweep = {r["k"]: r["wcss"] for r in seg.kmeans_sweep(spark, df, ["x"], range(1, 6)).collect()}
    assert sweep[1] == pytest.approx(104.0) and sweep[2] == pytest.approx(4.0) and 5 not in sweep
    n, k, m, value = seg.silhouette(df, ["x"])
    assert (n, k, m) == (4, 2, 4) and value == pytest.approx(0.79798, abs=1e-5)
    n, k, m, sampled = seg.silhouette(df, ["x"], anchors=2, seed=5)
    assert m == 2


def test_distances_are_summed_up_once_a_task():
    """Points in two batches of one task give one row per anchor and cluster."""
    points = pd.DataFrame({"cluster": [0, 1, 0, 1], "x": [0.0, 3.0, 6.0, 3.0], "y": [0.0, 4.0, 8.0, 4.0]})
    parts = pd.concat(seg._anchor_partials(np.array([[0.0, 0.0], [3.0, 4.0]]), ["x", "y"])(iter([points[:2], points[2:]])))
    found = sorted(parts[["anchor", "cluster", "dist_sum", "n"]].itertuples(index=False, name=None))
    assert found == [(0, 0, 10.0, 2), (0, 1, 10.0, 2), (1, 0, 10.0, 2), (1, 1, 0.0, 2)]


def test_principal_components_against_numpy(spark):
    df = _blobs(spark, 60)
    mean, comps = seg.principal_components(df, ["x", "y"], 2)
    arr = np.array([[r["x"], r["y"]] for r in df.collect()])
    cov = np.cov(arr.T, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argmax(vals)]
    assert abs(abs(float(np.dot(top, comps[0]))) - 1) < 1e-9
    proj = seg.project(df, ["x", "y"], mean, comps).collect()
    p1 = np.array([r["pc1"] for r in proj])
    p2 = np.array([r["pc2"] for r in proj])
    assert abs(p1.mean()) < 1e-9 and abs(np.corrcoef(p1, p2)[0, 1]) < 1e-6 and p1.var() >= p2.var()


def test_lasso_zero_above_alpha_max(spark):
    rng = np.random.default_rng(0)
    rows = [(float(a), float(b), float(2 * a + rng.normal(0, 0.1))) for a, b in rng.normal(size=(200, 2))]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    from stocktake.operators.features import standardize
    z = standardize(df, ["a", "b"])
    data = [(r["a"], r["b"], r["y"]) for r in z.collect()]
    ys = np.array([d[2] for d in data])
    alpha_max = max(abs(np.dot([d[i] for d in data], ys - ys.mean())) / len(data) for i in range(2))
    _, beta = seg.lasso_coefficients(z, ["a", "b"], "y", alpha_max * 1.0001)
    assert beta == [0.0, 0.0]
    _, beta = seg.lasso_coefficients(z, ["a", "b"], "y", 1e-9)
    assert beta[0] > 1.5 and abs(beta[1]) < 0.1


def test_column_distances_and_groups(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.0, 0.0), (2.0, 4.0, 0.0, 1.0), (0.0, 0.0, 0.0, 3.0)],
                               "a double, b double, z double, c double")
    d = {(r["feature_a"], r["feature_b"]): r["distance"] for r in seg.column_distances(spark, df, ["b", "a", "z", "c"]).collect()}
    assert d[("a", "b")] == pytest.approx(0.0, abs=1e-12) and d[("a", "z")] is None
    groups = seg.agglomerate(["a", "b", "c", "z"], d, 0.5, "single")
    assert groups["a"] == groups["b"] == 1 and groups["c"] != 1 and groups["z"] not in (groups["a"], groups["c"])
