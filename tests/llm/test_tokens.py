import io
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
import zstandard
from tokenizers import Tokenizer

from stocktake.llm import bpe, token_counts, token_store
from stocktake.session import shared_folder

PARTS = ["a", "the", " ", "  ", "\n", "\t", " ", "é", "1", "'s", "!", "\r\n", "ing", "́", "😀", "　", "²",
         "Thea", ",", "b.", "<|", "|>", "<|endoftext|>", "\n \n", "\u0130", "\ufb1d", "\u0958 \x1c", "\x85"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    short = ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(1500)]
    return [None, "", " ", "x" * 30_000, " y" * 20_000, "\n\n  " * 5000, *short]


def test_ids_equal_those_of_the_library(texts, made, vocabularies):
    path = os.path.join(vocabularies, bpe.RANK_FILE)
    library = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_ranks(path), special_tokens={})
    for row in bpe.encode_documents(made(texts), path).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert row["decoded"].decode() == text


def test_prefix_tables_can_be_extended_and_edited(vocabularies):
    coder = bpe.PrefixCoder(bpe.load_ranks(os.path.join(vocabularies, bpe.RANK_FILE)))
    draw = random.Random(1)
    data = b"theretherein" * 20
    last = coder.last_tokens(data)
    assert coder.ids(coder.last_tokens(data + b"gs", list(last))) == coder.ids(coder.last_tokens(data + b"gs"))
    for _ in range(50):
        start = draw.randint(0, len(data))
        stop, new = draw.randint(start, min(len(data), start + 9)), draw.choice([b"", b"x", b"there", b"ingin"])
        data, last = coder.edit(data, last, start, stop, new)
        assert last == coder.last_tokens(data)


def test_counts_equal_those_of_the_library(texts, made, vocabularies):
    path = os.path.join(vocabularies, token_counts.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(made(texts), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode())


def test_batches_hold_whole_texts_in_bounded_parts():
    texts = ["a b c d", "", "longwordwithoutspace", "e f"]
    parts = [part for batch in token_counts.balanced_parts(texts, 5) for part in zip(*batch)]
    assert ["".join(text for row, text in parts if row == k) for k in range(4)] == texts
    assert max(len(text) for row, text in parts if row != 2) <= 5


def test_stored_ids_are_read_back(texts, made, spark, vocabularies):
    path, folder = os.path.join(vocabularies, token_store.VOCABULARY_FILE), shared_folder(spark, "tokens")
    files = token_store.write_tokens(made(texts).repartition(3), folder, path)
    library, start = Tokenizer.from_file(path), 0
    for row in sorted(token_store.read_tokens(files, folder).collect()):
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = token_store.write_tokens(made(texts).limit(0), folder + "/none", path)
    assert token_store.read_tokens(empty, folder).count() == 0


def test_readers_decompress_only_wanted_frames(monkeypatch):
    monkeypatch.setattr(token_store, "FRAME_IDS", 4)
    documents = [(k, np.arange(k, dtype="<u4").tobytes()) for k in range(12)]
    out = io.BytesIO()
    assert token_store.write_store(out, documents) == (12, 66)
    store, frames = token_store.TokenStore(out), []
    monkeypatch.setattr(store, "frame", lambda n, read=store.frame: frames.append(n) or read(n))
    assert list(store.documents([7])) == [documents[7]] and len(frames) == 1
    assert list(store.documents()) == documents
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True) as plain:
        assert plain.read() == b"".join(ids for _, ids in documents)
    broken = bytearray(out.getvalue())
    broken[-11] ^= 1  # within the last checksum of the seek table
    with pytest.raises(ValueError):
        list(token_store.TokenStore(io.BytesIO(broken)).documents())
