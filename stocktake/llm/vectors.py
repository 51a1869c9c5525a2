"""Embeddings as whole numbers, searched by waves of queries over blocks of candidates.

Candidates are packed into blocks, which lie in as many shares as the session has cores. Queries come in
waves of bounded size. Every share answers a whole wave and returns its best candidates for each query
only, so what the shares exchange does not grow with the candidates.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.session import cut_lineage

#: Candidates of a block, queries of a wave, and candidates that are scored at a time.
BLOCK_ROWS, WAVE_ROWS, STEP_ROWS = 4096, 4096, 512


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``rows`` with ``vector``, each component x of ``embedding`` as floor(scale * x).

    Rows without vec_id, without embedding, or with a component that is null, NaN or infinite are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    vector = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return rows.where(F.col("vec_id").isNotNull() & finite).withColumn("vector", vector)


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def widened(rows: np.ndarray, width: int) -> np.ndarray:
    """``rows`` with ``width`` columns: cut, or filled with zeros."""
    return np.pad(rows[:, :width], ((0, 0), (0, max(0, width - rows.shape[1]))))


def exact_type(bound: float) -> type:
    """A fast type in which sums of whole numbers stay exact while their sizes add up to ``bound`` at most."""
    if bound >= 2**53:
        raise ValueError("inner products of 2**53 or more cannot be compared exactly")
    return np.float32 if bound < 2**24 else np.float64


def in_blocks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``rows`` rows; the last one may be shorter."""
    waiting = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        waiting = new if waiting is None else pa.concat_tables([waiting, new])
        while waiting.num_rows >= rows:
            yield waiting.slice(0, rows)
            waiting = waiting.slice(rows)
    if waiting is not None and waiting.num_rows:
        yield waiting


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpack(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def packed_blocks(rows: DataFrame, build: Callable[[pa.Table], dict[str, np.ndarray]], size: int) -> DataFrame:
    """``build`` of every block of at most ``size`` rows, as one binary value each."""
    def make(batches):
        for table in in_blocks(batches, size):
            yield pa.RecordBatch.from_pydict({"block": pa.array([pack(build(table))], pa.binary())})

    return rows.mapInArrow(make, "block binary")


def candidate_blocks(rows: DataFrame, build: Callable[[pa.Table], dict[str, np.ndarray]]) -> DataFrame:
    """Blocks of all ``rows``, computed once and dealt evenly to one share per core."""
    return cut_lineage(packed_blocks(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism), build, BLOCK_ROWS))


def query_waves(rows: DataFrame, build: Callable[[pa.Table], dict[str, np.ndarray]]) -> Iterator[dict[str, np.ndarray]]:
    """``build`` of waves of at most WAVE_ROWS rows; the driver holds one wave at a time."""
    parts = max(1, math.ceil(rows.count() / WAVE_ROWS))
    for row in cut_lineage(packed_blocks(rows.repartition(parts), build, WAVE_ROWS)).toLocalIterator():
        yield unpack(row["block"])


class Best:
    """The ``k`` best candidates found for each query: higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.zeros((queries, k), dtype=np.int64)

    @property
    def least(self) -> np.ndarray:
        """The score that a further candidate of each query has to reach."""
        return self.scores[:, -1]

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Consider candidates ``ids`` with a row of ``scores`` per query; -inf excludes a pair."""
        least = self.least[queries].astype(scores.dtype)
        near = (scores >= least[:, None]) & (scores > -np.inf)
        if scores.shape[1] > self.k and np.count_nonzero(near) > 4 * self.k * len(queries):
            near &= scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        row, column = np.nonzero(near)
        self.add(queries[row], scores[row, column], ids[column])

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Consider one candidate per entry."""
        met = np.unique(queries)
        queries = np.concatenate([np.repeat(met, self.k), queries])
        scores = np.concatenate([self.scores[met].ravel(), scores])
        ids = np.concatenate([self.ids[met].ravel(), ids])
        order = np.lexsort((ids, -scores, queries))
        place = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        order = order[place < self.k]
        self.scores[met], self.ids[met] = scores[order].reshape(-1, self.k), ids[order].reshape(-1, self.k)


def best_of_all(blocks: DataFrame, names: dict[str, np.ndarray], k: int,
                search: Callable[[dict[str, np.ndarray], Best], None]) -> DataFrame:
    """The ``k`` best candidates of all blocks for each query of a wave.

    Returns the columns of ``names``, which hold one whole number per query, and rank, vec_id and score.
    ``search`` offers a block's candidates. What a share has found so far helps it to skip later ones.
    """
    def answer(batches):
        best = Best(len(next(iter(names.values()))), k)
        for batch in batches:
            for block in batch["block"]:
                search(unpack(block.as_py()), best)
        query, place = np.nonzero(best.scores > -np.inf)
        yield pa.RecordBatch.from_pydict({
            "query": query.astype(np.int32), **{name: values[query] for name, values in names.items()},
            "vec_id": best.ids[query, place], "score": best.scores[query, place].astype(np.int64)})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = blocks.mapInArrow(answer, ", ".join(["query int", *(f"{name} long" for name in names), "vec_id long, score long"]))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("query")
