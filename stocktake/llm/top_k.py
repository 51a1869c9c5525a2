"""Exact search for the greatest inner products by reading sorted lists without random access.

Every component of the candidates in a block is a list in ascending order. A query reads the lists of its
positive components from the upper end and those of its negative ones from the lower end, all equally far.
What a candidate's unread entries can add lies between the value reached in their list and the list's last
value, which gives a lower and an upper bound of its score. Candidates whose upper bound is below the k-th
best lower bound drop out; the lists are read on for the others, whose scores are then exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stocktake.llm.vectors import (STEP_ROWS, Best, best_of_all, candidate_blocks, exact_type, matrix, query_waves,
                                   whole_vectors, widened)
from stocktake.session import shared_folder
from stocktake.sources.tables import read_table

#: Parts of the lists after which bounds are compared, and the share of open pairs that are finished singly.
DEPTHS, FEW = (0.5, 0.75), 1 / 64

#: Components are multiplied by this and rounded down; neighbours per query.
SCALE, NEIGHBOURS = 1024, 10


def sorted_lists(table: pa.Table) -> dict[str, np.ndarray]:
    """For each component, the candidates in ascending order of its value, and those values."""
    vectors = matrix(table["vector"])
    order = np.argsort(vectors, axis=0, kind="stable")
    return {"ids": table["vec_id"].to_numpy(), "order": order.astype(np.uint16),
            "values": np.take_along_axis(vectors, order, axis=0)}


class ListReader:
    """Reads the lists of a block from both ends and keeps what is known of each candidate."""

    def __init__(self, order: np.ndarray, values: np.ndarray, kind: type):
        self.order, self.values, self.depth = order.astype(np.int64), values.astype(kind), 0
        # Entries read from the upper end (0) and from the lower end (1).
        self.known = [np.zeros_like(self.values), np.zeros_like(self.values)]
        self.seen = [np.zeros(order.shape, dtype=bool), np.zeros(order.shape, dtype=bool)]

    def read(self, depth: int) -> None:
        """Read every list on to ``depth`` entries from either end, and bound the entries beyond."""
        n, values = len(self.order), self.values
        for side, part in enumerate((slice(n - depth, n - self.depth), slice(self.depth, depth))):
            np.put_along_axis(self.known[side], self.order[part], values[part], axis=0)
            np.put_along_axis(self.seen[side], self.order[part], True, axis=0)
        self.depth = depth
        self.least = [np.where(*x) for x in zip(self.seen, self.known, (values[0], values[depth - 1]))]
        self.most = [np.where(*x) for x in zip(self.seen, self.known, (values[n - depth], values[-1]))]

    def bounds(self, up: np.ndarray, down: np.ndarray, part: slice) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the scores, given the positive and the negative components of queries."""
        return (up @ self.least[0][part].T + down @ self.most[1][part].T,
                up @ self.most[0][part].T + down @ self.least[1][part].T)


def search_lists(block: dict[str, np.ndarray], vectors: np.ndarray, own: np.ndarray, best: Best) -> None:
    """Offer to ``best`` the candidates of a block that can be among the k best of the queries ``vectors``.

    ``own`` holds the ids of the queries, which are not their own neighbours.
    """
    ids, values = block["ids"], block["values"]
    vectors = widened(vectors, values.shape[1])
    reach = np.abs(values).max(axis=0, initial=0)
    kind = exact_type((np.abs(vectors) @ reach).max(initial=0))
    whole = vectors.astype(kind)
    up, down = np.maximum(whole, 0), np.minimum(whole, 0)
    reader, n = ListReader(block["order"], values, kind), len(ids)
    everyone, parts = np.arange(len(vectors)), [slice(at, at + STEP_ROWS) for at in range(0, n, STEP_ROWS)]
    for depth in (int(n * share) for share in DEPTHS):
        if not depth or not np.isfinite(best.least).all():
            continue  # nothing can drop out before k candidates are known
        reader.read(depth)
        found, room = [], FEW * n * len(vectors)
        for part in parts:
            lower, upper = reader.bounds(up, down, part)
            least = best.least
            if lower.shape[1] >= best.k:
                lower[own[:, None] == ids[part]] = -np.inf
                least = np.maximum(least, np.partition(lower, -best.k, axis=1)[:, -best.k])
            query, candidate = np.nonzero(upper >= least.astype(kind)[:, None])
            found.append((query, candidate + part.start))
            room -= len(query)
            if room < 0:
                break
        else:
            reader.read(n)
            for query, candidate in found:
                other = own[query] != ids[candidate]
                query, candidate = query[other], candidate[other]
                best.add(query, np.einsum("ij,ij->i", whole[query], reader.known[0][candidate]), ids[candidate])
            return
    reader.read(n)
    for part in parts:
        scores, _ = reader.bounds(up, down, part)
        scores[own[:, None] == ids[part]] = -np.inf
        best.offer(everyone, scores, ids[part])


def nearest(candidates: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """The ``k`` candidates with the greatest inner product for every query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. Components count as floor(scale * x). Ties go to the smaller
    vec_id; a query has fewer rows if there are fewer candidates. Candidates with the query's vec_id are
    left out; other rows that repeat a vec_id count as often as they occur, as candidates and as queries.
    Rows without vec_id, or whose embedding is null or has null or non-finite components, take no part. Of
    vectors of different lengths, the shorter one counts as ending in zeros.
    """
    spark = candidates.sparkSession
    blocks = candidate_blocks(whole_vectors(candidates, scale).select("vec_id", "vector"), sorted_lists)
    asked = whole_vectors(queries, scale).select("vec_id", "vector")
    folder = shared_folder(spark, "nearest")
    for wave in query_waves(asked, lambda table: {"ids": table["vec_id"].to_numpy(), "vectors": matrix(table["vector"])}):
        sent = spark.sparkContext.broadcast(wave)
        best_of_all(blocks, {"query_id": wave["ids"]}, k, lambda block, best, sent=sent: search_lists(
            block, sent.value["vectors"], sent.value["ids"], best)).select(
            "query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(folder)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest other embeddings of every hundredth one."""
    rows = read_table(spark, base_dir, "embeddings")
    return nearest(rows, rows.where("vec_id % 100 = 0"))
