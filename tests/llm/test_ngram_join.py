import random
import re

import numpy as np

from stocktake.llm import ngram_join
from stocktake.llm.components import connected_components


def gram_set(text):
    fold = {c: c + 32 for c in range(65, 91)}
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute(texts):
    sets = [gram_set(text) for text in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return {k: (len(s), r) for k, (s, r) in enumerate(zip(sets, root))}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        words[at:at + draw.randint(0, 2)] = draw.choices("abcdefghij", k=draw.randint(0, 2))
    return " ".join(words)


def corpus():
    draw = random.Random(4)
    common = draw.choices("klmnopqrst", k=40)
    texts = [None, "", " \n", "one two", "One\ttwo", "two one", "a b c d e", "a b c d E", "é É", "É É"]
    for size in (8, 30, 90, 300):
        for _ in range(4):
            base = [f"{draw.choice('uvwxyz')}{draw.randint(0, 400)}" for _ in range(size)] + common
            texts += [edited(draw, base, draw.randint(0, size // 10)) for _ in range(9)]
    return texts


def test_components_equal_a_comparison_of_all_pairs(made, documents, monkeypatch):
    texts = corpus()
    expected = brute(texts)
    assert 20 < len({root for _, root in expected.values()}) < len(texts) - 60
    for part in (4096, 5):
        monkeypatch.setattr(ngram_join, "PART_ENTRIES", part)
        rows = ngram_join.near_duplicates(made(texts).repartition(3)).collect()
        assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows} == expected
    rows = sorted(documents.select("doc_id", "text").limit(400).collect())
    found = ngram_join.near_duplicates(documents.where(documents["doc_id"].isin([row["doc_id"] for row in rows])))
    plain = brute([row["text"] for row in rows])
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found.collect()} == {
        rows[k]["doc_id"]: (n, rows[root]["doc_id"]) for k, (n, root) in plain.items()}


def test_texts_of_shared_passages_do_not_all_meet(made, monkeypatch):
    """Texts are dealt passages of a common pool, so nearly all are chained; groups stay small and links whole."""
    draw, groups = random.Random(6), []
    place = ngram_join.tree_links
    monkeypatch.setattr(ngram_join, "tree_links", lambda placed, sets: groups.append(placed.count()) or place(placed, sets))
    for n in (200, 800):
        pool = [" ".join(f"{draw.choice('abcdef')}{draw.randint(0, 999)}" for _ in range(12)) for _ in range(n)]
        texts = [" ".join(draw.choices(pool, k=8)) for _ in range(n)]
        texts += [text + " more" for text in texts[:40]]
        rows = ngram_join.near_duplicates(made(texts)).collect()
        assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in rows} == brute(texts)
    assert groups[1] < 6 * groups[0]


def test_groups_within_a_wider_group_go(spark):
    pairs = [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 3), (3, 4), (4, 4), (4, 5), (5, 5), (5, 4)]
    left = ngram_join.without_covered(spark.createDataFrame(pairs, "hub long, entry long"))
    assert {tuple(row) for row in left.collect()} == {(1, 1), (1, 2), (1, 3), (3, 3), (3, 4), (4, 4), (4, 5)}


def test_one_row_of_each_component_stays(made):
    docs = made(["a b c", "A B C", "x", None, "", "x y"], entry=["e"] * 6, size=["s"] * 6)
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {row["doc_id"] for row in kept.collect()} == {0, 2, 3, 4, 5}
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_other_texts_with_the_id_of_a_near_duplicate_stay(spark):
    docs = spark.createDataFrame([(3, "a b c"), (5, "A B C"), (5, "x y"), (None, "z")], "doc_id long, text string")
    kept = ngram_join.drop_near_duplicates(docs)
    assert {tuple(row) for row in kept.collect()} == {(3, "a b c"), (5, "x y"), (None, "z")}


def test_prefix_tree_finds_all_links():
    draw = np.random.default_rng(7)
    sets = [np.unique(draw.choice(60, size=draw.integers(1, 40))) for _ in range(150)]
    sets += [np.unique(np.append(s[1:], 99)) for s in sets[:50]]
    sizes = np.array([len(s) + (k % 3 == 0) for k, s in enumerate(sets)])
    root = ngram_join.linked_roots(sets, sizes, np.arange(200), np.arange(200))
    links = np.arange(200)
    for a in range(200):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 175 * both >= 75 * (sizes[a] + sizes[b]):
                links[links == max(links[a], links[b])] = min(links[a], links[b])
    assert (root == links).all()


def test_components_of_long_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100)] + [(500, k) for k in range(300, 400)] + [(7, 7), (900, 901), (901, 900)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {k: 0 for k in range(101)} | {k: 300 for k in [*range(300, 400), 500]} | {900: 900, 901: 900}
    assert len(found) == len(expected) and {row["node"]: row["root"] for row in found} == expected
