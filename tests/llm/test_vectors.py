"""Searches over embeddings equal plain ones that score every pair."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktake.llm import hard_negatives, top_k, vectors

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rank string"


def whole(rows, scale):
    """(vec_id, label, vector) of the rows that take part; vectors are filled up with zeros."""
    kept = [(r["vec_id"], r["label"], [math.floor(scale * x) for x in r["embedding"]]) for r in rows
            if r["vec_id"] is not None and r["embedding"] is not None
            and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    width = max((len(v) for _, _, v in kept), default=0)
    return [(i, label, np.array(v + [0] * (width - len(v)), dtype=int)) for i, label, v in kept]


def plain_nearest(rows, chosen, k, scale):
    out = []
    for own, _, x in [r for r in whole(rows, scale) if chosen(r[0])]:
        scored = sorted((-int(x @ y), i) for i, _, y in whole(rows, scale) if i != own)
        out += [(own, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def plain_negatives(rows, chosen, scale=256):
    out, kept = [], [r for r in whole(rows, scale) if r[1] is not None]
    for own, label, x in [r for r in kept if chosen(r[0])]:
        scored = sorted((-int(x @ y), i, other) for i, other, y in kept)
        for best, positive, _ in [s for s in scored if s[2] == label and s[1] != own][:5]:
            hard = [(i, -s) for s, i, other in scored if other != label and 80 * -best <= 100 * -s <= 100 * -best]
            out += [(own, positive, rank, i, -best, s) for rank, (i, s) in enumerate(hard[:5], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows(spark):
    """Copies, ties, near copies, and vectors that are missing, empty, short or broken."""
    draw = np.random.default_rng(3)
    base = draw.normal(size=(6, 5))
    made = [(k, k % 3, (base[k % 6] + (k % 4) * draw.normal(size=5) / 8).tolist(), "s", "r") for k in range(300)]
    made += [(300 + k, k % 2, base[0].tolist(), "s", "r") for k in range(150)]
    odd = [None, [], [1.0], [None] * 5, [math.nan] * 5, [math.inf] + [0.0] * 4, [0.0] * 5]
    made += [(500 + k, 1, vector, None, None) for k, vector in enumerate(odd)]
    made += [(None, 1, [1.0] * 5, None, None), (600, None, [1.0] * 5, None, None), (0, 0, [1.0] * 5, None, None)]
    return spark.createDataFrame(made, SCHEMA)


def found(df):
    return sorted(map(tuple, df.collect()))


def test_neighbours_equal_those_of_all_pairs(rows, monkeypatch):
    monkeypatch.setattr(vectors, "WAVE_ROWS", 16)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 50)
    want = plain_nearest(rows.collect(), lambda i: i % 20 == 0, 10, 1024)
    assert found(top_k.nearest(rows, rows.where("vec_id % 20 = 0"))) == want
    assert found(top_k.nearest(rows.limit(0), rows)) == found(top_k.nearest(rows, rows.limit(0))) == []
    few = rows.where("vec_id < 4 AND vec_id > 0")
    assert found(top_k.nearest(few, few)) == plain_nearest(few.collect(), lambda i: True, 10, 1024)


def test_negatives_equal_those_of_all_pairs(rows, monkeypatch):
    monkeypatch.setattr(vectors, "WAVE_ROWS", 16)
    want = plain_negatives(rows.collect(), lambda i: i % 20 == 0)
    assert want and found(hard_negatives.mine(rows, rows.where("vec_id % 20 = 0"))) == want
    assert found(hard_negatives.mine(rows.limit(0), rows)) == found(hard_negatives.mine(rows, rows.limit(0))) == []


def test_jobs_on_stored_embeddings(spark, odd_dir):
    stored = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet"))
    assert found(top_k.nearest_vectors(spark, odd_dir)) == plain_nearest(stored.collect(), lambda i: i % 100 == 0, 10, 1024)
    moved = stored.withColumn("label", F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)")).collect()
    assert found(hard_negatives.mined_negatives(spark, odd_dir)) == plain_negatives(moved, lambda i: i % 100 == 0)


def test_lists_are_not_read_to_the_end_when_outsiders_cannot_qualify(monkeypatch):
    draw, depths = np.random.default_rng(0), []
    rows = draw.integers(-99, 99, (2000, 4)).astype(float)
    order = np.argsort(rows, axis=0)
    block = {"ids": np.arange(2000), "order": order, "values": np.take_along_axis(rows, order, axis=0)}
    read = top_k.ListReader.read
    monkeypatch.setattr(top_k.ListReader, "read", lambda self, depth: depths.append(depth) or read(self, depth))
    best = vectors.Best(1, 3)
    best.add(np.zeros(3, dtype=int), np.full(3, 30_000.0), np.array([-3, -2, -1]))
    top_k.search_lists(block, np.full((1, 4), 99.0), np.array([-9]), best)
    scores = rows.sum(axis=1) * 99
    assert depths[0] == 1000 and best.scores[0].tolist() == sorted([*scores, *[30_000.0] * 3])[:-4:-1]


def test_trees_cover_every_row_within_the_radius():
    import pyarrow as pa

    draw = np.random.default_rng(1)
    rows = np.rint(100 * draw.normal(size=(12, 6))).repeat(60, axis=0) + draw.integers(-5, 5, (720, 6))
    tree = hard_negatives.cover_tree(pa.table({"vector": rows.tolist(), "vec_id": np.arange(720), "label": np.zeros(720)}))
    assert sorted(tree["ids"]) == list(range(720)) and len(tree["radius"]) > 12

    def members(node):
        below = [members(k) for k in range(tree["child"][node], tree["child"][node + 1])]
        return np.concatenate([np.arange(tree["first"][node], tree["last"][node]), *below]).astype(int)

    for node, (centre, radius) in enumerate(zip(tree["centres"], tree["radius"])):
        apart = tree["vectors"][members(node)] - centre
        assert np.sqrt((apart * apart).sum(axis=1)).max(initial=0) <= radius + 1e-6
