"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.token_counts import VOCABULARY_FILE, count_tokens
from stocktake.session import cut_lineage
from stocktake.sources.tables import read_table

CAPACITIES = (512, 1024, 2048, 4096, 8192)

#: A sequence's cost per token doubles at this length, as attention grows with the square.
DOUBLE_COST_AT = 16384

#: Pieces packed together in one group; groups fill their own sequences.
GROUP_PIECES = 50_000


def sequence_cost(capacity: int | np.ndarray) -> float | np.ndarray:
    return capacity * (1 + capacity / DOUBLE_COST_AT)


def size_chooser(ordered: list[int], sizes: list[int]) -> Callable[[int], int]:
    """Returns a function that gives the size of a bin to open for piece k of ``ordered`` (descending).

    For each size it looks up what the shorter pieces still to come would fill it with, the longest that
    fit first, and takes the size that costs least per filled token. These pieces are promised to the bin
    and don't count for later ones.
    """
    ends = {length: k + 1 for k, length in enumerate(ordered)}
    free = Counter(ordered)
    present = sum(1 << length for length in free)  # bit n is set if pieces of length n are free

    def choose(k: int) -> int:
        nonlocal present
        length, best = ordered[k], None
        free[length] = max(0, min(free[length], ends[length] - k) - 1)
        if not free[length]:
            present &= ~(1 << length)
        for size in sizes[bisect_left(sizes, length):]:
            room, taken = size - length, []
            fitting = present & ((2 << min(room, length)) - 1)
            while fitting:
                longest = fitting.bit_length() - 1
                number = min(free[longest], room // longest)
                taken.append((longest, number))
                room -= number * longest
                fitting &= (1 << min(longest, room + 1)) - 1
            price = sequence_cost(size) / (size - room)
            if best is None or price < best[0]:
                best = price, size, taken
        for filling, number in best[2]:
            free[filling] -= number
            if not free[filling]:
                present ^= 1 << filling
        return best[1]

    return choose


def best_fit(ordered: list[int], largest: int, choose: Callable[[int], int]) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each piece of ``ordered`` (descending), and the filling of each bin.

    Each piece goes to the open bin that it leaves fullest. If none has room, a bin of size ``choose(k)`` opens.
    """
    bins, offsets, used = [], [], []
    by_room: list[list[int]] = [[] for _ in range(largest + 1)]
    rooms = 0  # bit r is set if some bin has r tokens of room
    for k, length in enumerate(ordered):
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = choose(k), len(used)
            used.append(0)
        bins.append(chosen)
        offsets.append(used[chosen])
        used[chosen] += length
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets, used


def pack(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, offset and final capacity of each piece; no piece may exceed the largest capacity.

    Pieces are packed by best fit in descending length, once with the size of each new bin chosen by its
    expected filling (:func:`size_chooser`) and once for each permitted size as the least that opens. Bins
    then shrink to the least permitted size that holds their contents, and the cheapest packing is taken.
    """
    sizes = np.array(sorted(capacities), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    ordered, choices = lengths[order].tolist(), sizes.tolist()
    openers = [size_chooser(ordered, choices)]
    openers += [lambda k, least=least: max(least, choices[bisect_left(choices, ordered[k])]) for least in choices]
    best = None
    for opener in openers:
        placed, starts, used = best_fit(ordered, choices[-1], opener)
        final = sizes[np.searchsorted(sizes, np.array(used, dtype=np.int64))]
        cost = sequence_cost(final).sum()
        if best is None or cost < best[0]:
            best = cost, placed, starts, final
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    bins[order], offsets[order] = best[1], best[2]
    return bins, offsets, best[3][bins] if len(lengths) else bins


def pack_documents(counted: DataFrame, capacities: tuple[int, ...] = CAPACITIES,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every token of every row of ``counted`` (doc_id, n_tokens) in a sequence.

    A document longer than the largest capacity is cut into pieces of that length and a rest. Returns
    one row per piece: doc_id, piece, start (in the document), length, sequence_id, offset (in the
    sequence) and capacity. A document without tokens gives one row of length 0 without a sequence.
    Pieces are dealt to groups by hash, so a task packs about ``group_pieces`` whatever the input.
    """
    largest = max(capacities)
    counted = cut_lineage(counted.select(F.col("doc_id").cast("long"), F.coalesce("n_tokens", F.lit(0)).alias("n")))
    pieces = counted.select("doc_id", "n", F.explode(F.expr(
        f"sequence(0, greatest(0, cast((n - 1) div {largest} as int)))")).alias("piece"))
    pieces = pieces.select("doc_id", "piece", (F.col("piece").cast("long") * largest).alias("start"),
                           F.least(F.lit(largest), F.col("n") - F.col("piece") * largest).alias("length"))
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = ("doc_id long, piece int, start long, length long, sequence_id long, offset long, capacity long")

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], kind="stable")
        bins, offsets, final = pack(group["length"].to_numpy(), capacities)
        return group.drop(columns="dealt").assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets, capacity=final)

    dealt = pieces.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    packed = dealt.where("length > 0").groupBy("dealt").applyInPandas(place, schema)
    empty = pieces.where("length = 0").select("*", *(F.lit(None).cast("long").alias(name)
                                                     for name in ("sequence_id", "offset", "capacity")))
    return packed.unionAll(empty)


def packed_documents(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Training sequences of all documents, by their token counts."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return pack_documents(count_tokens(read_table(spark, base_dir, "documents"), path))
