"""Byte-level BPE encoding by dynamic programming over byte prefixes.

The BPE encoding of every prefix of a byte string ends in one particular token. Storing that
token for each prefix length describes the encodings of all prefixes at once: appending bytes
only appends entries, and after an edit only entries near it change.
"""

from __future__ import annotations

import base64
import math
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.chunks import ChunkCache, held, small_batches, spaced_chunks
from stocktake.sources.tables import read_table

#: Words with their leading space, numbers, other signs, and white space are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Pieces of up to so many bytes share a table of prefixes; it is emptied at so many entries.
SHARED_BYTES, SHARED_PREFIXES = 64, 1_000_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of base64 tokens and numbers, one pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixCoder:
    """Encodes byte strings with merge ranks; ``ranks`` must hold all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._pairs: dict[tuple[int, int], bool] = {}
        self._made_of: dict[int, tuple[int, int]] = {}
        self._prefixes: dict[bytes, int] = {b"": -1}

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``; itself twice for a single byte."""
        halves = self._made_of.get(token)
        if halves is None:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                _, i = min((self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(pairwise(parts)))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            halves = self._made_of[token] = self.ranks[parts[0]], self.ranks[parts[-1]]
        return halves

    def _follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can stand after ``left`` in an encoding (-1: nothing before it).

        Undo the merges of both tokens from the latest back. Had the parts that touch at the
        border a merge of lower rank than the one just undone, it would have come first.
        """
        fits = self._pairs.get((left, right))
        if fits is None:
            if len(self._pairs) > 1_000_000:
                self._pairs.clear()
            a, b, limit, fits = left, right, math.inf, True
            while fits and left >= 0:
                fits = self.ranks.get(self.tokens[a] + self.tokens[b], math.inf) >= limit
                single_a, single_b = len(self.tokens[a]) == 1, len(self.tokens[b]) == 1
                if single_a and single_b:
                    break
                if single_a or not single_b and b >= a:
                    limit, b = b + 1, self._halves(b)[0]
                else:
                    limit, a = a, self._halves(a)[1]
            self._pairs[left, right] = fits
        return fits

    def last_tokens(self, data: bytes, last: list[int] | None = None, upto: int | None = None) -> list[int]:
        """The last token of each prefix of ``data`` of up to ``upto`` bytes (all by default).

        ``last`` holds the entries already known for the first bytes; it is extended in place.
        """
        last = [] if last is None else last
        ranks, follows = self.ranks, self._follows
        for end in range(len(last) + 1, (len(data) if upto is None else upto) + 1):
            for start in range(end - 1, max(-1, end - self.longest - 1), -1):
                token = ranks.get(data[start:end])
                if token is not None and follows(last[start - 1] if start else -1, token):
                    last.append(token)
                    break
            else:
                raise ValueError("the ranks do not cover every byte")
        return last

    def edit(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``data[start:stop]`` by ``new``; return the new bytes and their last tokens.

        Entries before the edit stay. Those after it are reused from where as many successive
        entries as the longest token has bytes agree with the old ones.
        """
        edited = data[:start] + new + data[stop:]
        table, shift, same = last[:start], len(edited) - len(data), 0
        for end in range(start + 1, len(edited) + 1):
            self.last_tokens(edited, table, end)
            old = end - shift
            same = same + 1 if old > stop and last[old - 1] == table[-1] else 0
            if same >= self.longest:
                return edited, table + last[old:]
        return edited, table

    def ids(self, last: list[int]) -> list[int]:
        """The encoding of a whole string, read backwards from its last tokens."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one piece of text; a piece that is itself a token stays whole.

        Short pieces share one table of prefixes, so a word costs only the bytes by which it
        exceeds the words seen before.
        """
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        if len(data) > SHARED_BYTES:
            return self.ids(self.last_tokens(data))
        if len(self._prefixes) > SHARED_PREFIXES:
            self._prefixes = {b"": -1}
        ranks, pairs, last, size = self.ranks, self._pairs, self._prefixes, len(data)
        known = size
        while data[:known] not in last:
            known -= 1
        for end in range(known + 1, size + 1):
            for start in range(end - 1, -1, -1):
                token = ranks.get(data[start:end])
                if token is not None:
                    before = last[data[:start]]
                    fits = pairs.get((before, token))
                    if fits or fits is None and self._follows(before, token):
                        last[data[:end]] = token
                        break
        out = []
        while size:
            out.append(last[data[:size]])
            size -= len(self.tokens[out[-1]])
        return out[::-1]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def text_encoder(rank_path: str) -> tuple[PrefixCoder, ChunkCache]:
    """A coder and a cache from a text's chunks to their ids as little-endian 32-bit integers."""
    coder, pieces = PrefixCoder(load_ranks(rank_path)), regex.compile(SPLIT_PATTERN)

    def encode(chunk: str) -> bytes:
        return np.array([i for piece in pieces.findall(chunk) for i in coder.encode(piece.encode())],
                        dtype="<u4").tobytes()

    return coder, ChunkCache(encode)


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token ids of every whole text, and the bytes that the ids decode to.

    Returns doc_id, ids (binary, little-endian unsigned 32-bit) and decoded (binary). A null
    text counts as empty and gives no ids. Every input row gives one row, repeated ones too.
    """
    def encode(batches):
        coder, cache = held(text_encoder, rank_path)
        for batch in small_batches(batches):
            ids = [b"".join(map(cache.__getitem__, spaced_chunks(text or ""))) for text in batch["text"].to_pylist()]
            decoded = [coder.decode(np.frombuffer(x, dtype="<u4").tolist()) for x in ids]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary()),
                                              pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary, decoded binary")


def encoded_digests(spark: SparkSession, base_dir: str, rank_path: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded bytes of each document."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    coded = encode_documents(read_table(spark, base_dir, "documents"), path)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
