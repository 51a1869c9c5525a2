"""Aligned tokens equal a plain comparison of token ends."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from stocktake.llm import alignment

PARTS = ["a", "the", " ", "  ", "\n", "\t", " the", "é", "12", "'s", "!", "\r\n", "ing", "́", "😀", "　", "²", "Thea", ",",
         "<|endoftext|>", "<s>", "\x1c", "\x85", "\xa0", "\0", "ß", " x", "日本", " "]


def plain(texts, folder):
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    b = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    a.encode_special_tokens = True
    names = b.id_to_piece(list(range(len(b))))
    piece_bytes = [bytes([int(name[3:5], 16)]) if name.startswith("<0x") else name.replace("▁", " ").encode() for name in names]
    found, counts = [], Counter()
    for text in texts:
        coded, pieces = a.encode(" " + (text or ""), add_special_tokens=False), b.encode(text or "")
        tokens = [piece_bytes[i] for i in pieces]
        if not text or b"".join(tokens).decode() != " " + text:
            found.append(None)
            continue
        assert ByteLevel().decode(coded.tokens) == " " + text
        # One sign of the byte-level vocabulary is one byte.
        ends_a, ends_b = ({end: k for k, end in enumerate(accumulate(map(len, x)), 1)} for x in (coded.tokens, tokens))
        ids, groups, links, i, j = coded.ids, [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            p, q = ends_a[end], ends_b[end]
            groups.append(",".join(map(str, ids[i:p])) + "|" + ",".join(map(str, pieces[j:q])))
            links.append((ids[p - 1], pieces[q - 1]))
            i, j = p, q
        counts.update(links)
        found.append((len(coded.ids), len(pieces), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (_, piece), n in counts.items():
        most[piece] = max(most[piece], n)
    return [(0,) * 6 + ("",) if row is None else
            (row[0], row[1], len(row[2]), len(row[2]), sum(counts[x] == most[x[1]] for x in row[2]), sum(counts[x] for x in row[2]),
             row[3]) for row in found]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    return [None, "", " ", "  ", "▁a", "x ▁ y", "word " * 1500, "x" * 3000, " ", *(
        "".join(draw.choices(PARTS, k=draw.randint(1, 14))) for _ in range(1500))]


def test_groups_links_and_counts_equal_plain_ones(texts, made, spark, tmp_path, vocabularies):
    made(texts, n_a=["own"] * len(texts)).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(map(tuple, alignment.aligned_documents(spark, str(tmp_path)).collect()))
    assert rows == [(k, *row) for k, row in enumerate(plain(texts, vocabularies))]


def test_job_on_stored_documents(spark, documents, odd_dir, vocabularies):
    rows = [row for row in documents.select("doc_id", "text").collect()]
    found = alignment.aligned_documents(spark, odd_dir).collect()
    want = [(row["doc_id"], *values) for row, values in zip(rows, plain([row["text"] for row in rows], vocabularies))]
    assert Counter(map(tuple, found)) == Counter(want)


def test_tables_without_rows_or_tokens(made, vocabularies):
    paths = [os.path.join(vocabularies, name) for name in (alignment.BYTE_FILE, alignment.PIECE_FILE)]
    for docs in (made(["x"]).limit(0), made([None, ""])):
        assert alignment.rate_links(alignment.links(docs, *paths, 32_000), 32_000).count() == docs.count()
        assert alignment.align(docs, *paths).where("octet_length(a_ids) > 0").count() == docs.where("text != ''").count()
