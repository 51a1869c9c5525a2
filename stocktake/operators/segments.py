"""Store segmentation and its diagnostics.

K-means starts from centres found on a small sample and moves them with exact Lloyd steps, each
one aggregate over the store table for all numbers of clusters asked for, so every store ends
nearest its own centroid and every centroid is the mean of its members. Diagnostics that need only small matrices (principal
components, column distances, lasso) compute sufficient statistics in one aggregate and
solve the d x d problem on the driver. Silhouettes compare anchor stores with all stores
inside tasks, a bounded block of anchors at a time, so no pair of stores is ever a row.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators.features import standardize
from stocktake.operators.profiles import STORE_MEANS

SEGMENT_FEATURES = STORE_MEANS


def zscored_store_features(stores: DataFrame, features=SEGMENT_FEATURES,
                           key: str = "address1") -> DataFrame:
    """Stores with complete features, each feature z-scored with the population deviation."""
    complete = stores.select(key, *features).dropna(subset=list(features))
    return standardize(complete, list(features))


def _sq_dist(features, center) -> Column:
    total = None
    for f, c in zip(features, center):
        d = F.col(f) - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total


def assign_nearest(df: DataFrame, features, centers, out_col: str = "cluster") -> DataFrame:
    """Label each row with the index of its nearest center (first on ties)."""
    dists = [_sq_dist(features, c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    label = None
    for i, d in reversed(list(enumerate(dists))):
        label = F.when(d == best, F.lit(i)) if label is None else F.when(d == best, F.lit(i)).otherwise(label)
    return df.withColumn(out_col, label.cast("int"))


class KMeansSegmentation:
    """Result of :func:`kmeans_segments`: centers (in label order), labelled rows, and their sum of squared distances."""

    def __init__(self, features, centers, labelled: DataFrame, wcss: float):
        self.features = list(features)
        self.centers = centers
        self.labelled = labelled
        self.wcss = wcss


#: Starting centres are chosen among so many rows; every later step uses all rows.
START_ROWS = 2000


def _few_tasks(stores: DataFrame) -> DataFrame:
    """The same rows in one task per core: many passes over small rows cost more for starting tasks than for work."""
    return stores.coalesce(stores.sparkSession.sparkContext.defaultParallelism)


def _own_centers(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest center, and the squared distance to it."""
    distances = np.stack([((x - c) ** 2).sum(axis=1) for c in centers], axis=1)
    own = distances.argmin(axis=1)
    return own, distances[np.arange(len(x)), own]


def starting_centers(sample: np.ndarray, k: int, seed: int, tries: int = 5, rounds: int = 50) -> np.ndarray:
    """The best of some k-means runs over a small sample, each begun by k-means++ (Arthur and Vassilvitskii, 2007)."""
    draw, best = np.random.default_rng(seed), (np.inf, sample[:0])
    for _ in range(tries):
        centers = sample[[draw.integers(len(sample))]]
        while len(centers) < k:
            _, apart = _own_centers(sample, centers)
            if not apart.any():
                break
            centers = np.vstack([centers, sample[draw.choice(len(sample), p=apart / apart.sum())]])
        centers = np.vstack([centers, np.repeat(centers[:1], k - len(centers), axis=0)])  # they move to far rows later
        for _ in range(rounds):
            own, apart = _own_centers(sample, centers)
            moved = np.array([sample[own == c].mean(axis=0) if (own == c).any() else centers[c] for c in range(len(centers))])
            if np.array_equal(moved, centers):
                break
            centers = moved
        best = min(best, (apart.sum(), centers), key=lambda found: found[0])
    return best[1]


def _moved_centers(data: DataFrame, features, centers: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, float]]:
    """One round for every k at once: the means of the rows nearest to each center, and the rows' squared distances.

    A center without rows moves to the row that lies farthest from its own center.
    """
    def add(batches):
        for pdf in batches:
            x, parts = pdf[features].to_numpy(dtype=float), []
            for k, places in centers.items():
                own, apart = _own_centers(x, places)
                for c in np.unique(own):
                    rows = own == c
                    far = np.flatnonzero(rows)[apart[rows].argmax()]
                    parts.append((k, int(c), int(rows.sum()), float(apart[rows].sum()), float(apart[far]), x[far].tolist(),
                                  *x[rows].sum(axis=0).tolist()))
            yield pd.DataFrame(parts, columns=["k", "c", "n", "cost", "apart", "far", *sums])

    sums = [f"s{i}" for i in range(len(features))]
    found = data.mapInPandas(add, "k int, c int, n long, cost double, apart double, far array<double>, "
                             + ", ".join(f"{x} double" for x in sums)).groupBy("k", "c").agg(
        *[F.sum(x).alias(x) for x in ("n", "cost", *sums)], F.max(F.struct("apart", "far")).alias("far")).collect()
    out = {}
    for k, places in centers.items():
        own, moved = [r for r in found if r["k"] == k], places.copy()
        for r in own:
            moved[r["c"]] = [r[x] / r["n"] for x in sums]
        farthest = sorted((tuple(r["far"]) for r in own), reverse=True)
        for c, (apart, row) in zip(sorted(set(range(len(places))) - {r["c"] for r in own}), farthest):
            moved[c] = row if apart > 0 else moved[c]
        out[k] = moved, sum(r["cost"] for r in own)
    return out


def fit_centers(data: DataFrame, features, ks, seed: int = 42, max_iter: int = 10000,
                tol: float = 1e-9) -> dict[int, tuple[np.ndarray, float]]:
    """Centers and within-cluster sum of squares for each of ``ks``; every round is one pass for all of them.

    A k is done when no center moves by more than ``tol``. That is small enough for rows to lie nearest to the
    mean of their own cluster, and large enough for sums to be added up in any order.
    """
    features, data = list(features), _few_tasks(data.select(*features))
    sample = data.select(*features).orderBy(F.xxhash64(F.lit(seed), *features), *features).limit(START_ROWS).toPandas()
    if sample.empty:
        return {}
    moving = {k: starting_centers(sample.to_numpy(dtype=float), k, seed) for k in ks}
    done = {}
    for _ in range(max_iter):
        moved = _moved_centers(data.select(*features), features, moving)
        for k, (centers, cost) in moved.items():
            if np.abs(centers - moving[k]).max() <= tol:
                done[k] = centers, cost
        moving = {k: centers for k, (centers, _) in moved.items() if k not in done}
        if not moving:
            return done
    return done | {k: moved[k] for k in moving}


def kmeans_segments(df: DataFrame, features, k: int = 4, seed: int = 42, max_iter: int = 10000) -> KMeansSegmentation:
    """K-means clusters, numbered by ascending centroid (first feature, ties by the next).

    The same seed gives the same labels.
    """
    data = df.cache()
    found, cost = fit_centers(data, features, [k], seed, max_iter).get(k, (np.empty((0, len(features))), 0.0))
    centers = sorted(found.tolist())
    labelled = assign_nearest(data, features, centers) if centers else data.withColumn("cluster", F.lit(None).cast("int"))
    return KMeansSegmentation(features, centers, labelled, cost)


def kmeans_sweep(spark: SparkSession, df: DataFrame, features, ks=range(1, 13), seed: int = 42,
                 max_iter: int = 10000) -> DataFrame:
    """Within-cluster sum of squares for each k (omitted when k exceeds the distinct points)."""
    data = df.select(*features).cache()
    distinct = data.distinct().limit(max(ks) + 1).count()
    found = fit_centers(data, features, [k for k in ks if k <= distinct], seed, max_iter)
    return spark.createDataFrame([(k, float(cost)) for k, (_, cost) in sorted(found.items())], "k int, wcss double")


def _distance_sums(anchors: np.ndarray, x: np.ndarray, width: int = 16) -> np.ndarray:
    """For each anchor, the sum of its Euclidean distances to the rows of ``x``, taken ``width`` rows at a time.

    So few distances stay in the processor's cache while they are added up feature by feature.
    """
    total, columns = np.zeros(len(anchors)), np.ascontiguousarray(anchors.T)
    for lo in range(0, len(x), width):
        rows = x[lo:lo + width]
        squares, apart = np.zeros((len(rows), len(anchors))), np.empty((len(rows), len(anchors)))
        for place, column in enumerate(columns):
            np.subtract(rows[:, place, None], column, out=apart)
            apart *= apart
            squares += apart
        total += np.sqrt(squares, out=squares).sum(axis=0)
    return total


def _anchor_partials(anchors: np.ndarray, features):
    """mapInPandas function: per task, distance sums and counts from each anchor per cluster."""
    def run(batches):
        found: dict = {}
        for pdf in batches:
            x, labels = pdf[features].to_numpy(dtype=float), pdf["cluster"].to_numpy()
            for c in np.unique(labels):
                own = x[labels == c]
                total, n = found.get(c, (0.0, 0))
                found[c] = total + _distance_sums(anchors, own), n + len(own)
        for c, (total, n) in found.items():
            yield pd.DataFrame({"anchor": np.arange(len(anchors), dtype=np.int64), "cluster": np.int32(c),
                                "dist_sum": total, "n": np.int64(n)})
    return run


def _silhouette_of_anchors(points: DataFrame, anchors_pdf: pd.DataFrame, features,
                           block: int) -> list[float]:
    values, points = [], _few_tasks(points)
    for start in range(0, len(anchors_pdf), block):
        chunk = anchors_pdf.iloc[start:start + block]
        arr = chunk[features].to_numpy(dtype=float)
        parts = (points.select("cluster", *features)
                 .mapInPandas(_anchor_partials(arr, features),
                              "anchor long, cluster int, dist_sum double, n long")
                 .groupBy("anchor", "cluster").agg(F.sum("dist_sum").alias("s"), F.sum("n").alias("n"))
                 .collect())
        sums: dict[int, dict[int, tuple[float, int]]] = {}
        for r in parts:
            sums.setdefault(r["anchor"], {})[r["cluster"]] = (r["s"], r["n"])
        own_labels = chunk["cluster"].to_numpy()
        for i in range(len(chunk)):
            per = sums.get(i, {})
            own = int(own_labels[i])
            s_own, n_own = per.get(own, (0.0, 1))
            if n_own <= 1:
                values.append(0.0)
                continue
            a = s_own / (n_own - 1)
            others = [s / n for c, (s, n) in per.items() if c != own and n > 0]
            if not others:
                values.append(0.0)
                continue
            b = min(others)
            m = max(a, b)
            values.append(0.0 if m == 0 else (b - a) / m)
    return values


def silhouette(points: DataFrame, features, anchors: int | None = None, seed: int = 42,
               block: int = 8192, key: str = "address1"):
    """Mean Euclidean silhouette; exact, or over a seeded sample of ``anchors`` stores.

    Anchors are the stores with the smallest seeded hash of the key: a uniform sample
    without replacement, fixed by the seed. Each anchor's value is exact, measured against
    every store. Returns (n_stores, n_clusters, n_anchors, silhouette).
    """
    features = list(features)
    data = points.where(F.col("cluster").isNotNull()).select(key, "cluster", *features).cache()
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("cluster").alias("k")).first()
    n, k = int(stats["n"]), int(stats["k"])
    if k < 2:
        return n, k, 0, None
    m = n if anchors is None else min(anchors, n)
    ordered = data.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key)))
    if anchors is None:
        chunks = max(1, math.ceil(n / block))
        values = []
        for c in range(chunks):
            part = ordered.where(F.pmod(F.col("__h"), F.lit(chunks)) == c) \
                .select("cluster", *features).toPandas()
            values += _silhouette_of_anchors(data, part, features, block)
    else:
        part = ordered.orderBy("__h", key).limit(m).select("cluster", *features).toPandas()
        values = _silhouette_of_anchors(data, part, features, block)
    return n, k, len(values), float(np.mean(values)) if values else None


def principal_components(df: DataFrame, features, n_components: int = 2):
    """Unit eigenvectors of the feature covariance with the largest eigenvalues.

    Each is signed so that its largest-magnitude loading is positive (first such feature on a
    tie). Returns (mean, components) with components as rows.
    """
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(f).alias(f"s{i}") for i, f in enumerate(features)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(F.col(features[i]) * F.col(features[j])).alias(f"p{i}_{j}"))
    row = df.agg(*aggs).first()
    n = row["n"]
    mean = np.array([row[f"s{i}"] / n for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")[:n_components]
    comps = []
    for idx in order:
        v = vecs[:, idx]
        mags = np.abs(v)
        top = int(np.flatnonzero(np.isclose(mags, mags.max(), rtol=0, atol=1e-12))[0])
        comps.append(v if v[top] > 0 else -v)
    return mean, comps


def project(df: DataFrame, features, mean, components, names=("pc1", "pc2"), keep=("address1",)) -> DataFrame:
    cols = []
    for name, comp in zip(names, components):
        expr = None
        for f, m, w in zip(features, mean, comp):
            t = (F.col(f) - F.lit(float(m))) * F.lit(float(w))
            expr = t if expr is None else expr + t
        cols.append(expr.alias(name))
    return df.select(*keep, *cols)


def _partial_gram(columns):
    """mapInPandas function: each task emits the sum of x x^T over its rows (d x d, flattened)."""
    def run(batches):
        total = None
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float)
            g = x.T @ x
            total = g if total is None else total + g
        if total is not None:
            yield pd.DataFrame({"gram": [total.ravel().tolist()]})
    return run


def gram_matrix(df: DataFrame, columns) -> np.ndarray:
    """Sum over all rows of x x^T for the listed columns (nulls count as 0).

    Every task reduces its rows to one d x d matrix inside Python workers. Executors add the
    matrices, so one matrix reaches the driver however many tasks there are.
    """
    cols = list(columns)
    data = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    parts = data.mapInPandas(_partial_gram(cols), "gram array<double>")
    cells = parts.select(F.posexplode("gram").alias("cell", "value")).groupBy("cell").agg(F.sum("value").alias("value"))
    d = len(cols)
    total = np.zeros(d * d)
    for cell, value in cells.collect():
        total[cell] = value
    return total.reshape(d, d)


def column_distances(spark: SparkSession, df: DataFrame, columns) -> DataFrame:
    """Cosine distance between every pair of columns over all rows.

    distance = 1 - sum(a*b) / (|a| |b|); null when either column is all zero. Pairs are
    listed once, first name before second in code-point order.
    """
    cols = sorted(columns, key=lambda c: c.encode("utf-8"))
    d = len(cols)
    gram = gram_matrix(df, cols)
    out = []
    for i in range(d):
        for j in range(i + 1, d):
            na, nb = gram[i, i], gram[j, j]
            if na == 0 or nb == 0:
                dist = None
            else:
                dist = float(1.0 - gram[i, j] / (math.sqrt(na) * math.sqrt(nb)))
            out.append((cols[i], cols[j], dist))
    return spark.createDataFrame(out, "feature_a string, feature_b string, distance double")


def agglomerate(names, distance: dict, thresh: float, method: str) -> dict[str, int]:
    """Agglomerative grouping of names cut at ``thresh``; groups numbered by smallest name.

    ``distance`` maps (a, b) with a < b to a distance or None (never merged). Group distance is
    the least (single), greatest (complete) or mean (average) pairwise distance; a group pair
    with any null distance never merges under complete or average linkage, and single linkage
    ignores null pairs. Ties merge the pair whose smallest names come first.
    """
    if method not in ("single", "complete", "average"):
        raise ValueError("method must be single, complete or average")
    key = lambda n: n.encode("utf-8")
    groups = [[n] for n in sorted(names, key=key)]

    def pair(a, b):
        return distance.get((a, b) if key(a) < key(b) else (b, a))

    def link(g1, g2):
        ds = [pair(a, b) for a in g1 for b in g2]
        known = [x for x in ds if x is not None]
        if method == "single":
            return min(known) if known else None
        if len(known) < len(ds):
            return None
        return max(known) if method == "complete" else sum(known) / len(known)

    while len(groups) > 1:
        best = None
        for i in range(len(groups)):
            for j in range(i + 1, len(groups)):
                dist = link(groups[i], groups[j])
                if dist is None or dist > thresh:
                    continue
                tie = sorted([min(groups[i], key=key), min(groups[j], key=key)], key=key)
                cand = (dist, [key(t) for t in tie], i, j)
                if best is None or cand[:2] < best[:2]:
                    best = cand
        if best is None:
            break
        _, _, i, j = best
        groups[i] = groups[i] + groups[j]
        del groups[j]
    groups.sort(key=lambda g: key(min(g, key=key)))
    return {n: gi + 1 for gi, g in enumerate(groups) for n in g}


def lasso_coefficients(df: DataFrame, features, target: str, alpha: float,
                       max_iter: int = 100000, tol: float = 1e-12):
    """Lasso with free intercept on already-standardised features, by coordinate descent.

    One aggregate pass collects the Gram matrix and cross-products; the d x d problem
    minimising (1/2n) * RSS + alpha * sum |b| is solved on the driver.
    """
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(target).alias("sy")]
    for i, f in enumerate(features):
        aggs += [F.sum(f).alias(f"s{i}"), F.sum(F.col(f) * F.col(target)).alias(f"xy{i}")]
        for j in range(i, d):
            aggs.append(F.sum(F.col(f) * F.col(features[j])).alias(f"p{i}_{j}"))
    row = df.agg(*aggs).first()
    n = row["n"]
    mx = np.array([row[f"s{i}"] / n for i in range(d)])
    my = row["sy"] / n
    gram = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            gram[i, j] = gram[j, i] = row[f"p{i}_{j}"] / n - mx[i] * mx[j]
    xy = np.array([row[f"xy{i}"] / n - mx[i] * my for i in range(d)])
    beta = np.zeros(d)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(d):
            if gram[j, j] <= 0:
                continue
            rho = xy[j] - gram[j] @ beta + gram[j, j] * beta[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / gram[j, j]
            delta = max(delta, abs(new - beta[j]))
            beta[j] = new
        if delta < tol:
            break
    intercept = my - mx @ beta
    return float(intercept), [float(b) for b in beta]


# Task code of this module travels with the job, so workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
