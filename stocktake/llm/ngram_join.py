"""Near-duplicate texts: a Jaccard join of their sets of word n-grams through prefix trees.

1. Texts with equal sets are one entry from here on, known by a signature of the set.
2. N-grams are dealt to buckets by hash. What only one entry holds cannot overlap with anything, so an
   entry whose own n-grams exceed what the threshold lets two sets differ by has no partner. Most
   texts end here.
3. Two sets that are similar enough share one of their rarest n-grams. The least entry that holds such an
   n-gram is its hub, and the entries that meet at a hub form a group. All links lie within groups, and texts
   that are only chained through others do not meet.
4. Small groups are joined with themselves through a prefix tree (:func:`linked_roots`). In large ones, every
   entry is first compared with the hub. Those that are linked to it are one component already, so only the
   others are joined with the group, part by part.
5. Links are merged to components.

Sets and signatures hold 64-bit hashes. No step drops or samples entries, n-grams or links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.components import connected_components
from stocktake.llm.rows import drop_rows, text_key
from stocktake.llm.words import mix, shingle_set
from stocktake.session import cut_lineage
from stocktake.sources.tables import read_table

#: Words of an n-gram, and the least Jaccard similarity of linked sets in percent.
WORDS, PERCENT = 5, 75

#: Entries that one task joins with each other; rows whose n-grams are packed together.
PART_ENTRIES, PACKED_ROWS = 4096, 4096

#: N-grams that one task sorts to find those that several entries hold.
BUCKET_GRAMS = 4_000_000


def signature(grams: np.ndarray) -> int:
    """A 64-bit name for a set of hashes, as a signed number."""
    total = int(mix(grams ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) + len(grams) * 0x9E3779B97F4A7C15
    return int(mix(np.array([total % 2**64], dtype=np.uint64)).view(np.int64)[0])


def _gram_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [shingle_set((text or b"").lower(), WORDS) for text in batch["text"].to_pylist()]


def set_signatures(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Per row: doc_id, n_shingles, entry, the signature of its n-gram set (null if empty), and ``key`` if given."""
    carried, keys = ([], []) if key is None else (["key"], [key.alias("key")])

    def sign(batches):
        for batch in batches:
            sets = _gram_sets(batch)
            entries = [signature(grams) if len(grams) else None for grams in sets]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, sets), pa.int64()),
                                              pa.array(entries, pa.int64()), *(batch[name] for name in carried)],
                                             ["doc_id", "n_shingles", "entry", *carried])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), *keys).mapInArrow(
        sign, ", ".join(["doc_id long, n_shingles long, entry long", *(f"{name} string" for name in carried)]))


def shared_grams(docs: DataFrame, buckets: int) -> DataFrame:
    """The n-grams of each entry that other entries hold too, the rarest first: entry, grams.

    N-grams travel to their buckets and back to their entries as packed arrays, so the exchanges have few
    rows and the first is about as large as the texts. Entries that share nothing are left out.
    """
    def deal(batches):
        sent: set[int] = set()
        for whole in batches:
            for at in range(0, whole.num_rows, PACKED_ROWS):
                entries, sets = [], []
                for grams in _gram_sets(whole.slice(at, PACKED_ROWS)):
                    if len(grams) and (entry := signature(grams)) not in sent:
                        sent.add(entry)
                        entries.append(entry)
                        sets.append(grams)
                if len(sent) > 1_000_000:
                    sent.clear()
                if not sets:
                    continue
                grams = np.concatenate(sets)
                owner = np.repeat(np.arange(len(sets), dtype=np.uint16), list(map(len, sets)))
                bucket = (grams >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                rows = []
                for k in np.flatnonzero(np.diff(cuts)):
                    own = order[cuts[k]:cuts[k + 1]]
                    held, index = np.unique(owner[own], return_inverse=True)
                    rows.append((int(k), np.array(entries, dtype=np.int64)[held].tobytes(),
                                 index.astype(np.uint16).tobytes(), grams[own].tobytes()))
                for k in range(0, len(rows), 64):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(
                            zip(*rows[k:k + 64]), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                        ["bucket", "entries", "owner", "grams"])

    def meet(table: pa.Table) -> pa.Table:
        entries, grams = [], []
        for row in zip(*(table[name].to_pylist() for name in ("entries", "owner", "grams"))):
            entries.append(np.frombuffer(row[0], np.int64)[np.frombuffer(row[1], np.uint16)])
            grams.append(np.frombuffer(row[2], np.int64))
        entry, gram = np.concatenate(entries), np.concatenate(grams)
        order = np.lexsort((entry, gram))
        entry, gram = entry[order], gram[order]
        first = np.ones(len(gram), dtype=bool)
        first[1:] = (gram[1:] != gram[:-1]) | (entry[1:] != entry[:-1])
        entry, gram = entry[first], gram[first]
        starts = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        sizes = np.diff(np.append(starts, len(gram)))
        holders = np.repeat(sizes, sizes)
        entry, gram, holders = entry[holders > 1], gram[holders > 1], holders[holders > 1]
        target = entry.view(np.uint64) % np.uint64(buckets)
        order = np.lexsort((entry, target))
        cuts = np.searchsorted(target[order], np.arange(buckets + 1, dtype=np.uint64))
        rows = []
        for k in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[k]:cuts[k + 1]]
            held, counts = np.unique(entry[own], return_counts=True)
            rows.append((int(k), held.tobytes(), counts.astype(np.uint32).tobytes(), gram[own].tobytes(),
                         holders[own].astype(np.uint32).tobytes()))
        kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
        columns = zip(*rows) if rows else [[]] * 5
        return pa.table(dict(zip(("target", "entries", "counts", "grams", "holders"), map(pa.array, columns, kinds))))

    def gather(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)

        entry = np.repeat(joined("entries", np.int64), joined("counts", np.uint32))
        gram, holders = joined("grams", np.int64), joined("holders", np.uint32)
        order = np.lexsort((gram, holders, entry))
        entry, gram = entry[order], gram[order]
        starts = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
        offsets = pa.array(np.append(starts, len(entry)), pa.int32())
        return pa.table({"entry": entry[starts], "grams": pa.ListArray.from_arrays(offsets, pa.array(gram))})

    packed = docs.select(F.col("text").cast("binary")).mapInArrow(
        deal, "bucket int, entries binary, owner binary, grams binary")
    shared = packed.groupBy("bucket").applyInArrow(
        meet, "target int, entries binary, counts binary, grams binary, holders binary")
    return shared.groupBy("target").applyInArrow(gather, "entry long, grams array<long>")


def linked_roots(sets: list[np.ndarray], sizes: np.ndarray, queries: np.ndarray, members: np.ndarray,
                 percent: int = PERCENT) -> np.ndarray:
    """Join ``queries`` with ``members`` (indexes into ``sets``); return the least index linked to each set.

    ``sets`` may leave out n-grams that no other set holds; ``sizes`` counts those too. The members'
    n-grams, the most frequent first, form a prefix tree. A walk down the tree adds up how many n-grams
    every query shares with the path, so members with a common beginning share that work. A query drops
    out of a subtree once what remains of it, or of the longest member below, cannot reach the threshold.
    """
    grams, rank, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(grams), dtype=np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    ranks = [np.sort(part) for part in np.split(place[rank], np.cumsum(list(map(len, sets)))[:-1])]
    members = np.array(sorted(members, key=lambda k: ranks[k].astype(">u4").tobytes()))
    paths = [ranks[k] for k in members]
    lengths = np.array(list(map(len, paths)))
    common = np.zeros(len(paths) + 1, dtype=np.int64)  # of each path with the one before it
    for k in range(1, len(paths)):
        n = min(lengths[k - 1], lengths[k])
        differ = np.flatnonzero(paths[k - 1][:n] != paths[k][:n])
        common[k] = differ[0] if len(differ) else n

    own = [ranks[k] for k in queries]
    held, flat = np.array(list(map(len, own))), np.concatenate(own)
    asker = np.repeat(np.arange(len(own)), held)
    keys, first = asker * len(grams) + flat, np.cumsum(held) - held
    order = np.argsort(flat, kind="stable")
    postings, bounds = asker[order], np.searchsorted(flat[order], np.arange(len(grams) + 1))

    def shared(tokens: np.ndarray) -> np.ndarray:
        begin, n = bounds[tokens], bounds[tokens + 1] - bounds[tokens]
        at = np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)
        return np.bincount(postings[at], minlength=len(own))

    root = np.arange(len(sets))
    nodes = [(0, len(paths), 0, np.zeros(len(own), dtype=np.int64))]
    while nodes:
        low, high, depth, overlap = nodes.pop()
        below = int(common[low + 1:high].min()) if high - low > 1 else int(lengths[low])
        if below > depth:
            overlap = overlap + shared(paths[low][depth:below])
        least = sizes[members[low:high]].min()
        needed = percent * (sizes[queries] + least)
        best = overlap + lengths[low:high].max() - below
        if high - low > 8 and below:
            passed = np.searchsorted(keys, np.arange(len(own)) * len(grams) + paths[low][below - 1] + 1) - first
            best = np.minimum(best, overlap + held - passed)
        alive = (100 + percent) * best >= needed
        if not alive.any():
            continue
        overlap = np.where(alive, overlap, -len(grams) - 1)
        for k in range(low, high):  # members that end here come first
            if lengths[k] > below:
                break
            close = (100 + percent) * overlap >= percent * (sizes[queries] + sizes[members[k]])
            met = np.unique(root[np.append(queries[close], members[k])])
            if len(met) > 1:
                root[np.isin(root, met)] = met[0]
            low = k + 1
        if low < high:
            starts = [low, *(low + 1 + np.flatnonzero(common[low + 1:high] == below))]
            nodes.extend((a, b, below, overlap) for a, b in zip(starts, [*starts[1:], high]))
    return root


def _parts(rows: str) -> Column:
    """How many parts ``rows`` entries make."""
    return F.ceil(F.col(rows) / PART_ENTRIES).cast("int")


def _each(parts: Column) -> Column:
    """One row for each of ``parts``."""
    return F.explode(F.sequence(F.lit(0), parts - 1))


def tree_links(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) found by one prefix tree for each ``block``, ``i`` and ``j`` of ``placed``.

    ``asks`` and ``answers`` say whether an entry is compared with others, and others with it.
    """
    def join(group: pd.DataFrame) -> pd.DataFrame:
        entry = group["entry"].to_numpy()
        queries, members = np.flatnonzero(group["asks"]), np.flatnonzero(group["answers"])
        if not len(queries) or not len(members):
            return pd.DataFrame({"a": entry[:0], "b": entry[:0]})
        root = linked_roots(list(group["grams"]), group["size"].to_numpy(), queries, members)
        return pd.DataFrame({"a": entry, "b": entry[root]})[root != np.arange(len(root))]

    return placed.join(sets, "entry").groupBy("block", "i", "j").applyInPandas(join, "a long, b long")


def large_group_links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within groups (hub, entry, n) of more entries than one task joins.

    Comparing all entries with their hub takes time in proportion to the group. What is linked to the hub
    need not be compared with each other, so groups of near copies are done after this step.
    """
    def meet_hub(group: pd.DataFrame) -> pd.DataFrame:
        entry, sizes = group["entry"].to_numpy(), group["size"].to_numpy()
        own = np.flatnonzero(entry == group["hub"].iloc[0])[0]
        lengths = group["grams"].map(len).to_numpy()
        held = np.isin(np.concatenate(list(group["grams"])), group["grams"].iloc[own])
        common = np.bincount(np.repeat(np.arange(len(entry)), lengths)[held], minlength=len(entry))
        linked = (100 + PERCENT) * common >= PERCENT * (sizes + sizes[own])
        return group[["hub", "entry", "n"]].assign(linked=linked)

    part = F.when(F.col("entry") == F.col("hub"), F.sequence(F.lit(0), _parts("n") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("entry"), _parts("n")).cast("int")))
    met = cut_lineage(groups.withColumn("part", F.explode(part)).join(sets, "entry").groupBy("hub", "part").applyInPandas(
        meet_hub, "hub long, entry long, n long, linked boolean").distinct())

    left = met.where("NOT linked").groupBy("hub").agg(F.count("*").alias("asking"))
    rest = met.join(left, "hub").withColumn("block", F.col("hub"))
    place = lambda rows: F.pmod(F.xxhash64("entry"), _parts(rows)).cast("int")
    asking = rest.where("NOT linked").select(
        "entry", "block", place("asking").alias("i"), _each(_parts("n")).alias("j"),
        F.lit(True).alias("asks"), F.lit(False).alias("answers"))
    answering = rest.select(
        "entry", "block", _each(_parts("asking")).alias("i"), place("n").alias("j"),
        F.lit(False).alias("asks"), F.lit(True).alias("answers"))
    to_hub = met.where("linked AND entry != hub").select(F.col("entry").alias("a"), F.col("hub").alias("b"))
    return to_hub.unionAll(tree_links(asking.unionAll(answering), sets))


def without_covered(pairs: DataFrame) -> DataFrame:
    """``pairs`` (hub, entry) without the groups whose entries all meet at the least hub of their own hub too."""
    wider = pairs.groupBy("entry").agg(F.min("hub").alias("wider")).where("wider < entry").withColumnRenamed("entry", "hub")
    there = pairs.select(F.col("hub").alias("wider"), "entry", F.lit(1).alias("there"))
    covered = pairs.join(wider, "hub").join(there, ["wider", "entry"], "left").groupBy("hub").agg(
        F.count("*").alias("n"), F.count("there").alias("both")).where("n = both")
    return pairs.join(covered, "hub", "left_anti")


def similar_entries(alike: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar sets of ``alike`` (entry, size, grams, needed) to their components."""
    rare = F.slice("grams", 1, F.size("grams") - F.col("needed") + 1)
    keys = alike.select("entry", F.explode(rare).alias("gram"))
    hubs = keys.groupBy("gram").agg(F.min("entry").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = cut_lineage(without_covered(cut_lineage(keys.join(hubs, "gram").select("hub", "entry").distinct())))
    groups = pairs.join(pairs.groupBy("hub").agg(F.count("*").alias("n")), "hub")
    total, most = groups.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()

    sets, both = alike.select("entry", "size", "grams"), F.lit(True)
    block = F.pmod(F.xxhash64("hub"), F.lit(max(1, total // PART_ENTRIES)))
    small = groups.where(F.col("n") <= PART_ENTRIES).select("entry", block.alias("block")).distinct()
    links = tree_links(small.select("entry", "block", F.lit(0).alias("i"), F.lit(0).alias("j"), both.alias("asks"),
                                    both.alias("answers")), sets)
    if most > PART_ENTRIES:
        links = links.unionAll(large_group_links(groups.where(F.col("n") > PART_ENTRIES), sets))
    return links


def near_duplicates(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the least doc_id that it is linked with.

    Words are runs without white space, A-Z in lower case; a text of fewer words than an n-gram is one
    n-gram. Null and empty texts are linked with nothing. Rows that repeat a doc_id are each returned;
    a row without doc_id takes the component of its group, or null if no row of the group has an id.
    ``key``, a string column of ``docs``, comes along if given.
    """
    spark = docs.sparkSession
    signed = cut_lineage(set_signatures(docs, key))
    entries = signed.where("entry IS NOT NULL").groupBy("entry").agg(
        F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("size"))
    grams = signed.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), grams // BUCKET_GRAMS)
    needed = F.ceil(F.col("size") * PERCENT / 100)
    alike = cut_lineage(shared_grams(docs, buckets).join(entries, "entry").where(F.size("grams") >= needed).select(
        "entry", "size", "grams", needed.cast("int").alias("needed")))
    merged = connected_components(similar_entries(alike)).withColumnRenamed("node", "entry")
    named = merged.join(entries, "entry").groupBy("root").agg(F.min("least_id").alias("component"))
    linked = merged.join(named, "root").select("entry", "component")
    labels = entries.join(linked, "entry", "left").select("entry", F.coalesce("component", "least_id").alias("component"))
    return signed.join(labels, "entry", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), *signed.columns[3:])


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The row with the least doc_id of each component; rows without doc_id stay."""
    dropped = near_duplicates(docs, text_key()).where("doc_id != component_id").select("doc_id", "key")
    return drop_rows(docs, dropped, text_key())


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
