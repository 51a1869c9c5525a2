"""Aligns the tokens that two tokenizers make of the same texts.

Both cover the same bytes, so their tokens can be merged by where they end. Two pointers walk along the
tokens of a text, and whichever token ends first lets its pointer advance. Where both end together, the
two tokens are linked and the text is cut. All texts of a batch take each step at once: their pointers are
one numpy vector, from which finished texts are removed. Long texts are walked in stretches, each with
pointers of its own, so that no step waits for a single text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.chunks import held, small_batches
from stocktake.llm.token_store import UNEVEN_SPACE, ChunkTable, TextEncoder, gathered, ids_of_chunks
from stocktake.session import shared_folder
from stocktake.sources.tables import read_table, write_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Tokens of a stretch, bytes of text that are aligned together, and words whose ids a process keeps.
STRETCH, SLICE_BYTES, KEPT_WORDS = 256, 1 << 20, 500_000

#: Stands for the ids of a word that cannot be restored from them.
BROKEN = 2**32 - 1

_WORD_SPACE = re.compile(r"(?<=[^ ]) (?=\S)")
_SPACE_SIGN, _BYTE_PIECE = "▁", re.compile("<0x[0-9A-F]{2}>")


def spaced_words(text: str) -> list[str]:
    """Cut a text at single spaces before words. No token of either tokenizer spans such a cut."""
    return _WORD_SPACE.split(text) if text else []


class TokenizerPair:
    """Encodes words, each with a space before it, by a byte-level vocabulary (A) and by one of pieces (B)."""

    def __init__(self, paths: tuple[str, str]):
        from sentencepiece import SentencePieceProcessor
        from tokenizers.pre_tokenizers import ByteLevel

        self.bytewise, self.pieces = TextEncoder(paths[0]), SentencePieceProcessor(model_file=paths[1])
        self.bytewise.tokenizer.encode_special_tokens = True
        # Byte-level vocabularies write printable bytes as themselves and the others as the signs from 256 on.
        signs = sorted(ByteLevel.alphabet())
        others = [byte for byte in range(256) if chr(byte) not in signs]
        self.byte_of = {sign: ord(sign) for sign in signs if ord(sign) < 256} | dict(zip(signs[-len(others):], others))
        vocabulary = self.bytewise.tokenizer.get_vocab()
        self.bytes_a = [b""] * (1 + max(vocabulary.values()))
        for token, number in vocabulary.items():
            self.bytes_a[number] = bytes(self.byte_of.get(sign, 0) for sign in token)
        names = self.pieces.id_to_piece(list(range(len(self.pieces))))
        self.bytes_b = [bytes([int(name[3:5], 16)]) if _BYTE_PIECE.fullmatch(name) else name.replace(_SPACE_SIGN, " ").encode()
                        for name in names]
        self.starts_word = np.array([name.startswith(_SPACE_SIGN) for name in names])
        self.sizes_a, self.sizes_b = (np.array(list(map(len, tokens))) for tokens in (self.bytes_a, self.bytes_b))
        self.tables = (ChunkTable(self.restoring(self.bytewise.new_ids, self.bytes_a), KEPT_WORDS),
                       ChunkTable(self.restoring(self.piece_ids, self.bytes_b), KEPT_WORDS))

    def piece_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All pieces of words that begin with a space, which the library adds itself, and their numbers."""
        plain = pc.and_(pc.greater(pc.binary_length(words), 1), pc.invert(pc.match_substring(words, _SPACE_SIGN)))
        return ids_of_chunks(words, plain, self.starts_word, lambda texts: self.pieces.encode([x[1:] for x in texts], num_threads=1))

    @staticmethod
    def restoring(encode: Callable, token_bytes: list[bytes]) -> Callable:
        """``encode``, with the single id BROKEN for words that their tokens do not restore."""
        def restored(ids: np.ndarray) -> bytes:
            return b"".join(map(token_bytes.__getitem__, ids.tolist()))

        def checked(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, sizes = encode(words)
            texts = words.to_pylist()
            if restored(ids) == "".join(texts).encode():
                return ids, sizes
            parts = [part if restored(part) == text.encode() else np.array([BROKEN], dtype="<u4")
                     for part, text in zip(np.split(ids, np.cumsum(sizes)[:-1]), texts)]
            return np.concatenate(parts), np.array(list(map(len, parts)))

        return checked

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """An order of the texts, and for both kinds all ids in that order and their number for each text.

        A text that one kind does not restore has no ids of either.
        """
        texts = pc.fill_null(texts, "")
        uneven = pc.or_(pc.match_substring_regex(texts, UNEVEN_SPACE), pc.match_substring_regex(texts, "^(?: |$)"))
        uneven = uneven.to_numpy(zero_copy_only=False)
        even, rest = pc.split_pattern(texts.filter(~uneven), " "), list(map(spaced_words, texts.filter(uneven).to_pylist()))
        counts = np.append(even.value_lengths().to_numpy(), list(map(len, rest))).astype(np.int64)
        single = pa.array([word for words in rest for word in words], pa.string())
        words = pa.concat_arrays([even.flatten(), single]).dictionary_encode()
        code, text = words.indices.to_numpy(), np.repeat(np.arange(len(counts)), counts)
        found = [table.look_up(pc.binary_join_element_wise(" ", words.dictionary, "")) for table in self.tables]
        broken = np.zeros(len(words.dictionary), dtype=bool)
        for ids, starts, _ in found:
            broken |= ids[starts] == BROKEN
        whole = np.bincount(text[broken[code]], minlength=len(counts)) == 0
        code, text = code[whole[text]], text[whole[text]]
        return np.argsort(uneven, kind="stable"), [
            (gathered(ids, starts[code], sizes[code]).astype(np.int64),
             np.bincount(text, sizes[code], len(counts)).astype(np.int64)) for ids, starts, sizes in found]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``ends_a`` and ``ends_b`` of all equal values, in ascending order.

    Both hold the ends of the tokens of several texts, counted on from one text to the next. ``first`` and
    ``stop`` delimit the A tokens of each text.
    """
    stretches = -(-(stop - first) // STRETCH)
    a = np.repeat(first, stretches) + STRETCH * (np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    limit = np.minimum(a + STRETCH, np.repeat(stop, stretches))
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), side="right")
    partner = np.full(len(ends_a), -1)
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        together = end_a == end_b
        partner[a[together]] = b[together]
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < limit
        if not going.all():
            a, b, limit = a[going], b[going], limit[going]
    linked = np.flatnonzero(partner >= 0)
    return linked, partner[linked]


def packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Successive runs of ``values``, of the given lengths, as little-endian unsigned 32-bit numbers."""
    offsets = np.concatenate([[0], 4 * np.cumsum(counts)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values.astype("<u4").tobytes())])


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column made by :func:`packed`, and how many each row has."""
    return (np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").astype(np.int64),
            pc.binary_length(column).to_numpy(zero_copy_only=False) // 4)


def aligned_batches(batches: Iterable[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    pair = held(TokenizerPair, (byte_path, piece_path))
    for batch in small_batches(batches, size=SLICE_BYTES):
        order, ((a, n_a), (b, n_b)) = pair.encode(batch["text"])
        stop_a, stop_b = np.cumsum(n_a), np.cumsum(n_b)
        at_a, at_b = common_ends(np.cumsum(pair.sizes_a[a]), np.cumsum(pair.sizes_b[b]), stop_a - n_a, stop_a)
        counts = np.diff(np.searchsorted(at_a, stop_a), prepend=0)
        cuts = (packed(at + 1 - np.repeat(stop - n, counts), counts)
                for at, stop, n in ((at_a, stop_a, n_a), (at_b, stop_b, n_b)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(order)), packed(a, n_a), packed(b, n_b), *cuts],
                                         ["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])


def align(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Tokens of every whole text by two tokenizers, and where they end together.

    Both encode the text after one space, and take special tokens in it for plain text. Returns doc_id,
    a_ids and b_ids, and for each cut the number of A tokens (a_cuts) and of B tokens (b_cuts) up to it, all
    as packed 32-bit numbers. The last two tokens before a cut are linked. Null and empty texts, and texts
    that one tokenizer does not restore, have no tokens. Every input row gives one row.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: aligned_batches(batches, byte_path, piece_path),
        "doc_id long, a_ids binary, b_ids binary, a_cuts binary, b_cuts binary")


def numbers_with(sign: str, n: int) -> np.ndarray:
    """The decimal numbers below ``n``, each followed by ``sign``, as rows of bytes that end in zeros."""
    return np.array([f"{k}{sign}" for k in range(n)], dtype="S11").view(np.uint8).reshape(n, 11)


def written_groups(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each token's part ends, in reading order."""
    size_a, size_b = 1 + a.max(initial=0), 1 + b.max(initial=0)
    signs = np.concatenate([numbers_with(",", max(size_a, size_b)), numbers_with("|", size_a), numbers_with(";", size_b)])
    last_a, last_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
    last_a[at_a], last_b[at_b] = True, True
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    token = np.empty(len(a) + len(b), dtype=np.int64)
    token[np.arange(len(a)) + np.concatenate([[0], at_b + 1])[group_a]] = a + np.where(last_a, max(size_a, size_b), 0)
    token[np.arange(len(b)) + at_a[group_b] + 1] = b + np.where(last_b, max(size_a, size_b) + size_a, 0)
    text = signs[token]
    return text[text > 0].tobytes(), np.cumsum(np.count_nonzero(signs, axis=1)[token])


def linked_batches(aligned: Iterable[pa.RecordBatch], b_size: int) -> Iterator[pa.RecordBatch]:
    for batch in aligned:
        (a, n_a), (b, n_b), (at_a, counts), (at_b, _) = (unpacked(batch[name]) for name in ("a_ids", "b_ids", "a_cuts", "b_cuts"))
        at_a, at_b = (at - 1 + np.repeat(np.cumsum(n) - n, counts) for at, n in ((at_a, n_a), (at_b, n_b)))
        text, ends = written_groups(a, b, at_a, at_b)
        stops = np.concatenate([[0], ends])[np.cumsum(n_a + n_b)].tolist()
        digests = [hashlib.sha256(text[start:stop - 1]).hexdigest() if stop > start else ""
                   for start, stop in zip([0, *stops], stops)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
             packed(a[at_a] * b_size + b[at_b], counts), pa.array(digests, pa.string())],
            ["doc_id", "n_a", "n_b", "links", "groups_sha256"])


def links(docs: DataFrame, byte_path: str, piece_path: str, b_size: int) -> DataFrame:
    """Per row of ``docs``: doc_id, n_a, n_b, links and groups_sha256, from the tokens that :func:`align` gives.

    A link is the number a * ``b_size`` + b of its two token ids; ``b_size`` is the size of vocabulary B.
    The digest is that of the groups between cuts, written as ``a1,a2|b1;a3|b2,b3``; it is empty without tokens.
    Both steps run in one Python process, so that tokens are never sent between tasks.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: linked_batches(aligned_batches(batches, byte_path, piece_path), b_size),
        "doc_id long, n_a long, n_b long, links binary, groups_sha256 string")


def link_counts(linked: DataFrame) -> DataFrame:
    """How often each link occurs in all texts: link, count. Every task adds up its own first."""
    def add(batches):
        links, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for batch in small_batches(batches, "links"):
            new, n = np.unique(unpacked(batch["links"])[0], return_counts=True)
            links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"link": links, "count": counts})

    return linked.select("links").mapInArrow(add, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))


def rate_links(linked: DataFrame, b_size: int) -> DataFrame:
    """``linked`` with n_best, the links that are the most frequent ones of their B token, and count_sum.

    The table of counts goes to every task. Of two tokens that end together, the shorter one is the end of the
    longer one, so that there are at most as many different links as the two vocabularies have bytes.
    """
    counts = link_counts(linked).toPandas().sort_values("link")
    best = counts["count"] == counts.groupby(counts["link"] % b_size)["count"].transform("max")
    sent = linked.sparkSession.sparkContext.broadcast(tuple(x.to_numpy() for x in (counts["link"], counts["count"], best)))

    def rate(batches):
        known, count, is_best = sent.value
        for batch in small_batches(batches, "links"):
            found, n = unpacked(batch["links"])
            place, stops = np.searchsorted(known, found), np.cumsum(n)
            sums = (np.concatenate([[0], np.cumsum(x[place], dtype=np.int64)]) for x in (is_best, count))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_a"], batch["n_b"], pa.array(n, pa.int64()), pa.array(n, pa.int64()),
                 *(pa.array(total[stops] - total[stops - n]) for total in sums), batch["groups_sha256"]], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return linked.mapInArrow(rate, ", ".join(f"{name} long" for name in names[:-1]) + ", groups_sha256 string")


def aligned_documents(spark: SparkSession, base_dir: str, vocabularies: str | None = None) -> DataFrame:
    """How well the tokens of two vocabularies match in each document, with the frequency of its links."""
    from sentencepiece import SentencePieceProcessor

    byte_path, piece_path = (os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_FILE, PIECE_FILE))
    b_size = len(SentencePieceProcessor(model_file=piece_path))
    linked = links(read_table(spark, base_dir, "documents"), byte_path, piece_path, b_size)
    return rate_links(write_table(linked, f"{shared_folder(spark, 'links')}/links.parquet"), b_size)
