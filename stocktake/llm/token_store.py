"""Token ids on disk as independent zstandard frames with a trailing seek table.

Each file holds the ids (little-endian unsigned 32-bit) of a run of documents in ascending doc_id
order, every document followed by an end id. Its parts, in order:

1. data frames: plain zstandard, each with the ids of some whole documents;
2. a skippable frame with the document table: doc_id, number of ids and data frame of each document;
3. a skippable frame with the seek table of the zstandard seekable format: compressed size, size and
   checksum (low 32 bits of XXH64 of the content) of each data frame, then their number.

So any zstandard tool restores the ids, and a reader that wants some documents fetches the tables from
the end of the file and decompresses only the frames that hold them.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.chunks import held, small_batches, spaced_chunks
from stocktake.session import cut_lineage, shared_folder
from stocktake.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"

#: A frame is closed once it holds so many ids.
FRAME_IDS = 1 << 18

#: A space before other white space or at the end of a text, and a chunk that begins a word, in RE2's syntax.
_WHITE = r"\s\x0b\x1c-\x1f\x{85}\p{Z}"
UNEVEN_SPACE, _SPACED_WORD = rf" (?:[{_WHITE}]|\z)", rf"^ [^{_WHITE}]"

_TABLE_MAGIC, _SEEK_MAGIC, _SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("n_ids", "<u8"), ("frame", "<u4")])
_FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_store(out, documents: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write (doc_id, ids) pairs to a binary file; return the numbers of documents and ids."""
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
    table: list[tuple[int, int, int]] = []
    frames: list[tuple[int, int, int]] = []
    held: list[bytes] = []
    size = total = 0

    def close() -> None:
        data = b"".join(held)
        packed = compressor.compress(data)
        out.write(packed)
        frames.append((len(packed), len(data), checksum(data)))
        held.clear()

    for doc_id, ids in documents:
        table.append((doc_id, len(ids) // 4, len(frames)))
        held.append(ids)
        size += len(ids)
        total += len(ids) // 4
        if size >= 4 * FRAME_IDS:
            close()
            size = 0
    if held:
        close()
    rows = np.array(table, dtype=_DOCUMENT).tobytes()
    out.write(struct.pack("<II", _TABLE_MAGIC, len(rows)) + rows)
    seek = np.array(frames, dtype=_FRAME).tobytes() + struct.pack("<IBI", len(frames), 0x80, _SEEK_END)
    out.write(struct.pack("<II", _SEEK_MAGIC, len(seek)) + seek)
    return len(table), total


class TokenStore:
    """Reads documents from a seekable file written by :func:`write_store`."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, 2)
        source.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEK_END:
            raise ValueError("no seek table at the end of the file")
        source.seek(end - 9 - count * _FRAME.itemsize)
        self.frames = np.frombuffer(source.read(count * _FRAME.itemsize), dtype=_FRAME)
        self.starts = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        source.seek(int(self.starts[-1]))
        _, size = struct.unpack("<II", source.read(8))
        self.table = np.frombuffer(source.read(size), dtype=_DOCUMENT)

    def frame(self, number: int) -> bytes:
        """The content of one data frame, after its checksum has been compared."""
        self.source.seek(int(self.starts[number]))
        packed = self.source.read(int(self.frames["packed"][number]))
        data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.frames["size"][number]))
        if checksum(data) != self.frames["checksum"][number]:
            raise ValueError(f"frame {number} is damaged")
        return data

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, bytes]]:
        """(doc_id, ids) of the wanted documents, or of all; other documents' frames stay packed."""
        chosen = np.ones(len(self.table), dtype=bool) if wanted is None else np.isin(self.table["doc_id"], list(wanted))
        for number in np.unique(self.table["frame"][chosen]):
            own, data = self.table["frame"] == number, self.frame(int(number))
            ends = 4 * np.cumsum(self.table["n_ids"][own].astype(np.int64))
            for row, doc_id, n, end in zip(chosen[own], self.table["doc_id"][own], self.table["n_ids"][own], ends):
                if row:
                    yield int(doc_id), data[int(end) - 4 * int(n):int(end)]


class TextEncoder:
    """Encodes texts with a tokenizers file; unknown words of a batch are encoded together."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.starts_chunk = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.starts_chunk[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        self.table = ChunkTable(self.new_ids)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as bytes. A text that spells an added token is encoded as a whole."""
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, UNEVEN_SPACE)
        for token in self.added:
            uneven = pc.or_(uneven, pc.match_substring(texts, token))
        uneven = uneven.to_numpy(zero_copy_only=False)
        words = pc.split_pattern(texts.filter(~uneven), " ")
        counts, flat = words.value_lengths().to_numpy(), words.flatten().dictionary_encode()
        code, first = flat.indices.to_numpy().astype(np.int64), np.cumsum(counts) - counts
        begun = flat.dictionary.take(pa.array(code[first]))
        code[first] = len(flat.dictionary) + np.arange(len(first))  # the only chunks without a space before them
        rest = [[text] if any(a in text for a in self.added) else spaced_chunks(text) for text in texts.filter(uneven).to_pylist()]
        single = pa.array([chunk for chunks in rest for chunk in chunks], pa.string())
        code = np.append(code, len(flat.dictionary) + len(first) + np.arange(len(single)))
        counts = np.append(counts, list(map(len, rest))).astype(np.int64)

        spaced = pc.binary_join_element_wise(" ", flat.dictionary, "")
        ids, starts, sizes = self.table.look_up(pa.concat_arrays([spaced, begun, single]))
        n = sizes[code]
        ends = np.concatenate([[0], np.cumsum(n)])
        data = gathered(ids, starts[code], n).tobytes()
        stops = (4 * ends[np.concatenate([[0], np.cumsum(counts)])]).tolist()
        out: list[bytes] = [b""] * len(texts)
        for row, start, stop in zip(np.argsort(uneven, kind="stable").tolist(), stops, stops[1:]):
            out[row] = data[start:stop]
        return out

    def new_ids(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks in their order, and the number of ids of each one.

        The vocabulary writes a leading space as U+0120, so a token that begins with it starts a spaced word.
        """
        return ids_of_chunks(chunks, pc.match_substring_regex(chunks, _SPACED_WORD), self.starts_chunk, lambda texts: [
            x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and lengths, one after the other."""
    ends = np.cumsum(counts)
    return values[np.arange(counts.sum()) + np.repeat(starts - ends + counts, counts)]


def ids_of_chunks(chunks: pa.Array, spaced: pa.Array, starts_chunk: np.ndarray,
                  encode: Callable[[list[str]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the chunks in their order, and the number of ids of each one.

    ``spaced`` chunks without a further space are joined to groups, which tokenizers take faster than single
    words. ``starts_chunk`` marks the tokens that begin with a space, and so the next chunk of a group.
    """
    grouped = pc.and_(spaced, pc.equal(pc.count_substring(chunks, " "), 1)).to_numpy(zero_copy_only=False)
    order, words = np.argsort(~grouped, kind="stable"), chunks.filter(grouped)
    offsets = pa.array(np.append(np.arange(0, len(words), 256), len(words)).astype(np.int32))
    texts = pc.binary_join(pa.ListArray.from_arrays(offsets, words), "").to_pylist() if len(words) else []
    ids = np.concatenate([np.empty(0, "<u4"), *(np.array(x, dtype="<u4") for x in encode(texts))])
    sizes = np.diff(np.append(np.flatnonzero(starts_chunk[ids]), len(ids)))
    others = [np.array(x, dtype="<u4") for x in encode(chunks.filter(~grouped).to_pylist())]
    ids, sizes = np.concatenate([ids, *others]), np.append(sizes, list(map(len, others))).astype(np.int64)
    if len(sizes) != len(chunks):
        raise ValueError("a token spans two words")
    back = np.argsort(order)
    return gathered(ids, (np.cumsum(sizes) - sizes)[back], sizes[back]), sizes[back]


class ChunkTable:
    """Ids of chunks in arrays, which hold up to ``entries`` short chunks between calls: frequent ones come early."""

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], entries: int = 1_000_000, longest: int = 48):
        self.encode, self.entries, self.longest = encode, entries, longest
        self.chunks, self.ids, self.sizes = pa.array([], pa.string()), np.empty(0, "<u4"), np.empty(0, np.int64)

    def look_up(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Some ids, and where those of each chunk start and how many they are. Unknown chunks are encoded together."""
        coded = chunks.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.chunks)
        new = coded.dictionary.filter(pc.is_null(place))
        new_ids, new_sizes = self.encode(new)
        place = pc.fill_null(place, -1).to_numpy().astype(np.int64)
        place[place < 0] = len(self.chunks) + np.arange(len(new))
        ids, sizes = np.concatenate([self.ids, new_ids]), np.concatenate([self.sizes, new_sizes])
        starts, place = np.cumsum(sizes) - sizes, place[coded.indices.to_numpy()]
        room = self.entries - len(self.chunks)
        short = np.flatnonzero(pc.binary_length(new).to_numpy() <= self.longest)[:max(0, room)]
        if len(short):
            kept = np.zeros(len(new), dtype=bool)
            kept[short] = True
            self.ids = np.concatenate([self.ids, new_ids[np.repeat(kept, new_sizes)]])
            self.sizes = np.concatenate([self.sizes, new_sizes[kept]])
            self.chunks = pa.concat_arrays([self.chunks, new.filter(kept)])
        return ids, starts[place], sizes[place]


def write_tokens(docs: DataFrame, folder: str, vocabulary_path: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all whole texts to files in ``folder``; return one row per file.

    Null texts count as empty and give only the end id; rows without doc_id come first, under the
    least 64-bit number; rows that repeat a doc_id are all written. File numbers follow the order of
    doc_id. A task writes under a name of its own and renames at the end, so that repeated or
    competing attempts leave whole files only. Returns file, n_docs and n_ids, computed once.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches):
        encoder, store = held(TextEncoder, vocabulary_path), None
        target, base = fs.FileSystem.from_uri(folder)
        name = f"{base}/tokens-{TaskContext.get().partitionId():06d}.zst"

        def documents():
            for batch in small_batches(batches):
                ids = encoder.encode(batch["text"])
                yield from ((doc_id, x + end) for doc_id, x in zip(batch["doc_id"].to_pylist(), ids))

        rows = documents()
        store = next(rows, None)
        if store is None:
            return
        own = f"{name}.{uuid.uuid4().hex}"
        with target.open_output_stream(own) as out:
            n_docs, n_ids = write_store(out, (x for part in ([store], rows) for x in part))
        target.move(own, name)
        yield pa.RecordBatch.from_pydict({"file": [name.rpartition("/")[2]], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return cut_lineage(ordered.mapInArrow(write, "file string, n_docs long, n_ids long"))


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    ``files`` is what :func:`write_tokens` returned; it has one short row per file.
    """
    starts, total = [], 0
    for row in sorted(files.collect()):
        starts.append((row["file"], total))
        total += row["n_ids"]

    def read(batches):
        source, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with source.open_input_file(f"{base}/{row['file']}") as data:
                    found = [(doc_id, len(ids) // 4, zlib.crc32(ids)) for doc_id, ids in TokenStore(data).documents()]
                ids, counts, sums = map(np.array, zip(*found))
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "start": row["start"] + np.cumsum(counts) - counts,
                                                  "n_tokens": counts, "ids_crc32": sums})

    listed = files.sparkSession.createDataFrame(starts, "file string, start long")
    return listed.repartition(max(1, len(starts)), "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write the ids of all documents to a new shared folder and read their places back."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    folder = shared_folder(spark, "tokens")
    return read_tokens(write_tokens(read_table(spark, base_dir, "documents"), folder, path), folder)
