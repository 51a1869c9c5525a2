import numpy as np

from stocktake.llm import packing


def check(rows, counts, capacities):
    by_document, by_sequence = {}, {}
    for row in rows:
        by_document.setdefault(row["doc_id"], []).append((row["start"], row["length"]))
        if row["length"]:
            by_sequence.setdefault((row["sequence_id"], row["capacity"]), []).append((row["offset"], row["length"]))
        else:
            assert row["sequence_id"] is None
    assert by_document.keys() == counts.keys()
    for doc_id, pieces in by_document.items():
        assert sum(n for _, n in pieces) == counts[doc_id]
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:]))
    assert len(by_sequence) == len({sequence for sequence, _ in by_sequence})
    for (_, capacity), pieces in by_sequence.items():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [start for start, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert capacity == min(c for c in capacities if c >= ends[-1])
    return by_sequence


def test_every_token_has_one_place(spark):
    counts = {k: int(n) for k, n in enumerate(np.random.default_rng(3).lognormal(6, 1.5, 3000))} | {3000: 0, 3001: 16384}
    docs = spark.createDataFrame(list(counts.items()), "doc_id long, n_tokens long")
    for size in (50_000, 500):
        rows = packing.pack_documents(docs, group_pieces=size).collect()
        sequences = check(rows, counts, packing.CAPACITIES)
        assert sum(counts.values()) > 0.97 * sum(capacity for _, capacity in sequences)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_sizes_are_chosen_together():
    bins, offsets, capacity = packing.pack(np.array([500, 500, 500, 20, 12]), (512, 1024))
    assert sorted(dict(zip(bins, capacity)).values()) == [512, 1024]
    assert (offsets + np.array([500, 500, 500, 20, 12]) <= capacity).all()
    assert packing.pack(np.array([], dtype=np.int64))[0].size == 0


def test_texts_that_fill_a_small_sequence_badly_share_a_larger_one():
    for lengths, most_padding in ((np.full(3000, 300), 0.125), (np.repeat([300, 512], 1500), 0.05)):
        bins, offsets, capacity = packing.pack(lengths)
        assert (offsets + lengths <= capacity).all()
        _, first = np.unique(bins, return_index=True)
        assert lengths.sum() >= (1 - most_padding) * capacity[first].sum()
        assert (capacity[lengths == 512] == 512).all() and (capacity[lengths == 300] > 512).all()
