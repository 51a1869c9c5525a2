"""Texts as chunks that tokenizers encode independently, and a bounded cache of results.

Natural text repeats its words, so encoding each distinct chunk once per Python worker is much
faster than encoding every text, and gives the same ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BEFORE_WORD = re.compile(r" (?=\S)")
_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")


def spaced_chunks(text: str) -> list[str]:
    """Cut a text before each space that precedes a word; the chunks join to the text.

    Byte-level BPE patterns attach one space to the word after it, so no token spans a cut.
    A space before other white space may share a token with it, so there is no cut there.
    """
    if _BEFORE_SPACE.search(text):
        first, *rest = _BEFORE_WORD.split(text)
    else:
        first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


class BoundedCache(dict):
    """A dictionary that, once full, drops the later half of its entries: frequent words come early."""

    entries = 600_000

    def make_room(self) -> None:
        if len(self) >= self.entries:
            first = list(islice(self.items(), self.entries // 2))
            self.clear()
            self.update(first)


class ChunkCache(BoundedCache):
    """Maps a chunk to ``encode(chunk)``; long chunks are not kept."""

    def __init__(self, encode: Callable, longest: int = 48):
        super().__init__()
        self.encode, self.longest = encode, longest

    def __missing__(self, chunk: str):
        value = self.encode(chunk)
        if len(chunk) <= self.longest:
            self.make_room()
            self[chunk] = value
        return value


class BatchCache(BoundedCache):
    """Maps words to encodings; ``encode`` gives (word, encoding) pairs for many words at once, in any order.

    Words of more than ``longest`` characters are forgotten when the next ones are learnt.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[tuple]], entries: int = 600_000, longest: int = 48):
        super().__init__()
        self.encode, self.entries, self.longest, self.passing = encode, entries, longest, []

    def learn(self, words: set[str]) -> None:
        """Make sure that all ``words`` are in the cache."""
        for word in self.passing:
            del self[word]
        self.make_room()
        new = list(words.difference(self))
        self.passing = [word for word in new if len(word) > self.longest]
        self.update(self.encode(new))


def joined(words: list[str], separator: str = "", size: int = 128) -> tuple[list[list[str]], list[str]]:
    """Groups of ``size`` words, and one text for each: a tokenizer takes few texts faster than many words."""
    groups = [words[at:at + size] for at in range(0, len(words), size)]
    return groups, [separator.join(group) for group in groups]


@lru_cache(maxsize=1)
def held(make: Callable, path: str):
    """``make(path)``, kept by a Python worker for its next task until it needs another one."""
    return make(path)


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches in slices with about ``size`` bytes of ``column``, or a single longer row, which bounds memory."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
