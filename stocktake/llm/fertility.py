"""Quality rules for texts: tokenizer fertility per script, beside plain rules on repetition.

A vocabulary learned from ordinary text needs few tokens for ordinary text. Texts that need many
tokens per letter, fall back to raw bytes or use very few distinct tokens are rejected. What is
ordinary depends on the writing system, so each script has its own bands.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.chunks import BatchCache, held, small_batches
from stocktake.llm.rows import drop_rows, text_key
from stocktake.llm.words import IS_SPACE, window_hashes, word_hashes
from stocktake.sources.tables import read_table

VOCABULARY_FILE = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Band:
    """Limits within which a text is kept."""

    least_letters_per_token: float
    most_byte_share: float
    least_entropy: float


#: Bands by script. Scripts with few entries of their own in the vocabulary spell many characters in bytes.
BANDS = {
    "latin": Band(1.5, 0.2, 4.0),
    "greek_cyrillic": Band(1.0, 0.3, 3.0),
    "semitic": Band(0.6, 0.6, 3.0),
    "south_asian": Band(0.3, 0.9, 2.5),
    "east_asian": Band(0.3, 0.9, 3.0),
    "none": Band(0.8, 0.9, 2.0),
}
SCRIPTS = list(BANDS)

#: The script of each first byte of a UTF-8 character; other bytes have none.
_SCRIPT_OF = np.full(256, len(SCRIPTS) - 1, dtype=np.int64)
_SCRIPT_OF[[*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)]] = 0
_SCRIPT_OF[0xCD:0xD4] = 1
_SCRIPT_OF[0xD6:0xDF] = 2
_SCRIPT_OF[0xE0] = 3
_SCRIPT_OF[0xE3:0xEE] = 4

#: ASCII letters and digits, and first bytes of all other characters.
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(0xC2, 0xF5)]] = True

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True

RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_letters long, script string, n_tokens long, byte_share double, token_entropy double")


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words that lie in a window of ``size`` words which the text has twice or more."""
    windows = window_hashes(words, size)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(words), dtype=bool)
    for found in (order[1:][equal], order[:-1][equal]):
        for k in range(size):
            covered[found + k] = True
    return int(covered.sum())


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip(b" \t\v\f\r")]
    return len(lines) - len(set(lines))


class Fertility:
    """Encodes words with a sentencepiece vocabulary."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
        self.known = BatchCache(lambda words: ((word, np.array(ids, dtype="<u2").tobytes())
                                               for word, ids in zip(words, pieces.encode(words, num_threads=1))))

    def measure(self, texts: list[str]) -> list[tuple[int, float, float]]:
        """Number, share of byte tokens and entropy in bits of each text's tokens."""
        split = [text.split() for text in texts]
        self.known.learn(set().union(*split))
        out = []
        for words in split:
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<u2")
            if not len(ids):
                out.append((0, 0.0, 0.0))
                continue
            counts = np.bincount(ids)
            share = counts[counts > 0] / len(ids)
            out.append((len(ids), float(self.is_byte[ids].mean()),
                        float(-(share * np.log2(share)).sum())))
        return out


def text_rules(data: bytes) -> tuple[int, int, int, int, int, int, str]:
    """Words, their characters, symbols, repeated lines, repeated words, letters and the main script."""
    buf = np.frombuffer(data, dtype=np.uint8)
    counts = np.bincount(buf, minlength=256)
    starts = counts[:128].sum() + counts[192:].sum()
    scripts = np.bincount(_SCRIPT_OF, weights=counts, minlength=len(SCRIPTS))[:-1]
    words = word_hashes(data)
    script = SCRIPTS[int(scripts.argmax())] if scripts.any() else "none"
    return (len(words), int(starts - counts[IS_SPACE].sum()), int(counts[_IS_SYMBOL].sum()), repeated_lines(data),
            repeated_words(words), int(counts[_IS_LETTER].sum()), script)


def measure_texts(docs: DataFrame, vocabulary_path: str, key: Column | None = None) -> DataFrame:
    """The figures of :data:`RESULT` for every row, and ``key``, a string, if given; a null text counts as empty."""
    names = [field.split()[0] for field in RESULT.split(", ")]
    carried, keys = ([], []) if key is None else (["key"], [key.alias("key")])

    def measure(batches):
        fertility = held(Fertility, vocabulary_path)
        for batch in small_batches(batches):
            texts = [text or "" for text in batch["text"].to_pylist()]
            columns = zip(*(text_rules(text.encode()) + own for text, own in zip(texts, fertility.measure(texts))))
            columns = list(columns) or [[] for _ in names[1:]]
            types = [pa.int64()] * 6 + [pa.string(), pa.int64()] + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, types),
                                              *(batch[name] for name in carried)], names + carried)

    return docs.select(F.col("doc_id").cast("long"), "text", *keys).mapInArrow(
        measure, ", ".join([RESULT, *(f"{name} string" for name in carried)]))


def with_verdicts(measured: DataFrame, bands: dict[str, Band] = BANDS) -> DataFrame:
    """Add base_failed (too short or mostly repeated) and kept (not failed and within its script's band)."""
    measured = measured.withColumn("letters_per_token", F.col("n_letters") / F.greatest("n_tokens", F.lit(1)))
    within = F.lit(False)
    for script, band in bands.items():
        within = within | ((F.col("script") == script)
                           & (F.col("letters_per_token") >= band.least_letters_per_token)
                           & (F.col("byte_share") <= band.most_byte_share)
                           & (F.col("token_entropy") >= band.least_entropy))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & within)


def drop_rejected(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """The rows of ``docs`` that pass the rules."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    rejected = with_verdicts(measure_texts(docs, path, text_key())).where("NOT kept").select("doc_id", "key")
    return drop_rows(docs, rejected, text_key())


def document_quality(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Figures and verdict of each document."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return with_verdicts(measure_texts(read_table(spark, base_dir, "documents"), path))
