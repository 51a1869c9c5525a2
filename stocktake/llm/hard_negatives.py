"""Hard negatives for contrastive training, mined with cover trees.

A hard negative of an anchor and a positive (a near row of the same label) has another label and a score
close to the positive's, but no greater. Scores are inner products. An extra component gives all
candidates of a block the same norm, so that the inner product with a query follows from the distance: a
tree for distances then answers windows of inner products.

The root of a tree covers all candidates. The children of a node are centres more than half its radius
apart, which together cover its candidates at half the radius. How far a node's candidates lie from its
centre at most bounds their scores. Searches open the most promising node first, skip nodes that lie
outside every window or below what has been found, and compute the scores of the rest exactly.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.vectors import (STEP_ROWS, Best, best_of_all, candidate_blocks, exact_type, matrix, query_waves,
                                   whole_vectors, widened)
from stocktake.session import shared_folder
from stocktake.sources.tables import read_table

#: Nodes of fewer candidates are not divided, and a cover's centre with fewer gets no node of its own.
LEAF_ROWS, NODE_ROWS = 64, 8

#: Components are multiplied by this and rounded down.
SCALE = 256

#: Positives per anchor, negatives per positive, and the least score of a negative in percent of the positive's.
POSITIVES, NEGATIVES, LEAST_PERCENT = 5, 5, 80


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def cover(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres (indexes of points) more than ``radius`` apart, and the number of each point's nearest centre."""
    centres = np.array([0])
    for at in range(0, len(points), STEP_ROWS):
        part = points[at:at + STEP_ROWS]
        far = np.flatnonzero(distances(part, points[centres]).min(axis=1) > radius)
        near, waiting = distances(part[far], part[far]) <= radius, np.ones(len(far), dtype=bool)
        for k in range(len(far)):
            if waiting[k]:
                waiting[k + 1:] &= ~near[k, k + 1:]
        centres = np.append(centres, at + far[waiting])
    nearest = [distances(points[at:at + STEP_ROWS], points[centres]).argmin(axis=1)
               for at in range(0, len(points), STEP_ROWS)]
    return centres, np.concatenate(nearest)


def cover_tree(table: pa.Table) -> dict[str, np.ndarray]:
    """A cover tree over the rows of a block.

    ``vectors``, ``ids`` and ``labels`` are ordered so that the candidates that node k holds itself are
    those from ``first[k]`` to ``last[k]``. Its children are the nodes from ``child[k]`` to ``child[k + 1]``.
    """
    vectors = matrix(table["vector"])
    squares = (vectors * vectors).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
    nodes, order, centre, radius, first, last, child = [np.arange(len(points))], [], [], [], [], [], [1]
    centre.append(0)
    for k, members in enumerate(nodes):  # grows while children are appended
        reach = distances(points[members], points[centre[k]][None]).ravel()
        radius.append(reach.max())
        if len(members) > LEAF_ROWS and radius[k] > 1:
            centres, nearest = cover(points[members], radius[k] / 2)
            groups = np.split(np.argsort(nearest, kind="stable"), np.cumsum(np.bincount(nearest))[:-1])
            large = [len(group) >= NODE_ROWS for group in groups]
            nodes.extend(members[group] for group, divided in zip(groups, large) if divided)
            centre.extend(members[centres[large]])
            members = members[np.concatenate([np.empty(0, dtype=int), *(g for g, divided in zip(groups, large) if not divided)])]
        first.append(len(order))
        order.extend(members)
        last.append(len(order))
        child.append(len(nodes))
    return {"vectors": vectors[order], "ids": table["vec_id"].to_numpy()[order], "labels": table["label"].to_numpy()[order],
            "centres": vectors[centre], "radius": np.array(radius), "norm": np.sqrt(squares.max()),
            "first": np.array(first), "last": np.array(last), "child": np.array(child)}


def score_bounds(scores: np.ndarray, norms: np.ndarray, norm: float, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score within ``radius`` of centres, given a row of the centres' scores per query.

    Candidates and centres have equal norms, so all lie within an angle around the centre.
    """
    size = np.maximum(norms * norm, 1e-9)[:, None]
    angle = np.arccos(np.clip(scores / size, -1, 1))
    width = 2 * np.arcsin(np.clip(radius / max(2 * norm, 1e-9), 0, 1))
    slack = 1e-6 * size + 0.5  # scores are whole numbers
    return (size * np.cos(np.minimum(angle + width, np.pi)) - slack, size * np.cos(np.maximum(angle - width, 0)) + slack)


def search_tree(tree: dict[str, np.ndarray], anchors: dict[str, np.ndarray], asked: dict[str, np.ndarray], same: bool,
                best: Best) -> None:
    """Offer to ``best`` a tree's candidates of the anchor's label (``same``) or of other labels.

    ``asked`` has one entry per query: the number of its ``anchor``, and the ``low`` and ``high`` end of
    its window of scores.
    """
    anchor, low, high = asked["anchor"], asked["low"], asked["high"]
    vectors = widened(anchors["vectors"], tree["vectors"].shape[1])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    kind = exact_type(norms.max(initial=0) * tree["norm"])
    vectors, members, centres = vectors.astype(kind), tree["vectors"].astype(kind), tree["centres"].astype(kind)
    waiting = [(-np.inf, 0, np.arange(len(anchor)), np.full(len(anchor), np.inf))]
    while waiting:
        _, node, queries, most = heapq.heappop(waiting)
        queries = queries[most >= best.least[queries]]
        if not len(queries):
            continue
        own, row = np.unique(anchor[queries], return_inverse=True)
        for at in range(tree["first"][node], tree["last"][node], STEP_ROWS):
            part = slice(at, min(at + STEP_ROWS, tree["last"][node]))
            scores = vectors[own] @ members[part].T
            wanted = (anchors["labels"][own][:, None] == tree["labels"][part]) == same
            scores[~wanted | (anchors["ids"][own][:, None] == tree["ids"][part])] = -np.inf
            scores = scores[row]
            scores[(scores < low[queries, None]) | (scores > high[queries, None])] = -np.inf
            best.offer(queries, scores, tree["ids"][part])
        children = np.arange(tree["child"][node], tree["child"][node + 1])
        if len(children):
            least, most = score_bounds(vectors[own] @ centres[children].T, norms[own], tree["norm"], tree["radius"][children])
            least, most = least[row], most[row]
            inside = (least <= high[queries, None]) & (most >= np.maximum(low, best.least)[queries, None])
            for k in np.flatnonzero(inside.any(axis=0)):
                among = inside[:, k]
                heapq.heappush(waiting, (-most[among, k].max(), int(children[k]), queries[among], most[among, k]))


def mine(candidates: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
         least_percent: int = LEAST_PERCENT, scale: int = SCALE) -> DataFrame:
    """Hard negatives of every anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Both tables have vec_id, label and embedding. The positives of an anchor are its ``positives`` best
    other rows of the same label. For each, the ``negatives`` best rows of other labels follow whose score is
    at least ``least_percent`` percent of the positive's and not above it. Ties go to the smaller vec_id.
    Components count as floor(scale * x). Rows without vec_id or label, or whose embedding is null or has
    null or non-finite components, take no part. Rows that repeat a vec_id count as often as they occur;
    none is an anchor's own positive. Of vectors of different lengths, the shorter one counts as ending in
    zeros. Positives without such negatives, also those with a negative score, have no rows.
    """
    spark = candidates.sparkSession
    trees, asked = (whole_vectors(table, scale).where("label IS NOT NULL").select("vec_id", F.col("label").cast("long"), "vector")
                    for table in (candidates, anchors))
    trees, folder = candidate_blocks(trees, cover_tree), shared_folder(spark, "negatives")

    def search(wave, names, pairs, same, k):
        sent = spark.sparkContext.broadcast((wave, pairs))
        return best_of_all(trees, names, k, lambda tree, best: search_tree(tree, *sent.value, same, best))

    for wave in query_waves(asked, lambda table: {"ids": table["vec_id"].to_numpy(), "labels": table["label"].to_numpy(),
                                                  "vectors": matrix(table["vector"])}):
        number, none = np.arange(len(wave["ids"])), np.full(len(wave["ids"]), np.inf)
        found = search(wave, {"anchor": number}, {"anchor": number, "low": -none, "high": none}, True, positives).toPandas()
        anchor, score = found["anchor"].to_numpy(), found["score"].to_numpy()
        names = {"anchor_id": wave["ids"][anchor], "positive_id": found["vec_id"].to_numpy(), "positive_score": score}
        pairs = {"anchor": anchor, "low": -(-least_percent * score // 100), "high": score}
        search(wave, names, pairs, False, negatives).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(folder)
    return spark.read.schema("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                             "negative_score long").parquet(folder)


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Every seventh row first moves to the next of ten labels, which plants wrong labels among near rows.
    """
    rows = read_table(spark, base_dir, "embeddings").withColumn(
        "label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return mine(rows, rows.where("vec_id % 100 = 0"))
