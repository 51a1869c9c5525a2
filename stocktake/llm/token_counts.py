"""Token counts of texts without keeping their tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.chunks import BatchCache, held, joined
from stocktake.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"

#: Bytes of text that are encoded at once.
BATCH_BYTES = 1 << 20

#: Letters share no token with punctuation after them, so "word" and "word," need one encoding. An apostrophe
#: may belong to the letters that follow, as in 's, and a bar to a special token.
MARK_AFTER_LETTER = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{}~])")


def balanced_parts(texts: list[str], size: int = BATCH_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of about ``size`` characters, each with the row that every part belongs to.

    A longer text is split at spaces; where it has none, it stays whole. The tokenizer drops
    white space and never joins words across it, so the parts' counts add up to the text's.
    """
    rows, parts, room = [], [], size
    for row, text in enumerate(texts):
        start = 0
        while start < len(text):
            stop = len(text)
            if stop - start > room:
                stop = text.rfind(" ", start, start + room)
                if stop <= start:
                    stop = text.find(" ", start + room)
                stop = len(text) if stop < 0 else stop
            rows.append(row)
            parts.append(text[start:stop])
            room -= stop - start
            start = stop
            if room <= 0 or start < len(text):
                yield rows, parts
                rows, parts, room = [], [], size
    if parts:
        yield rows, parts


class TokenCounter:
    """Counts tokens by encoding each batch's unknown words together and keeping their lengths."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The same merges without normalisation, which lower-case words of Latin-1 letters do not need.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known = BatchCache(self.lengths, entries=1_000_000)

    def lengths(self, words: list[str]) -> Iterator[tuple[str, int]]:
        """Each word with its number of tokens.

        Words of letters are encoded in groups, and their lengths read off the tokens that end a word.
        A few letters fall apart into a letter and a mark, which gives a group more ends than words;
        its words are encoded one by one, as are all words with other characters.
        """
        simple, letters = [], []
        for word in filter(str.isalpha, words):
            (simple if word.isascii() or max(word) <= "\xff" else letters).append(word)
        single = [word for word in words if not word.isalpha()]
        for encoder, own in ((self.plain, simple), (self.tokenizer, letters)):
            groups, texts = joined(own, " ")
            # The vocabulary has no upper case; the full tokenizer lowers other letters by its own rules.
            texts = list(map(str.lower, texts)) if encoder is self.plain else texts
            for group, found in zip(groups, encoder.encode_batch_fast(texts, add_special_tokens=False)):
                ends = np.flatnonzero(self.ends_word[np.array(found.ids, dtype=np.int64)])
                if len(ends) == len(group):
                    yield from zip(group, np.diff(ends, prepend=-1).tolist())
                else:
                    single += group
        yield from zip(single, map(len, self.tokenizer.encode_batch_fast(single, add_special_tokens=False)))

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text, without added special tokens."""
        totals = np.zeros(len(texts), dtype=np.int64)
        for rows, parts in balanced_parts(texts):
            words = [MARK_AFTER_LETTER.sub(r"\1 \2", part.replace("\n", " ")).split(" ") for part in parts]
            self.known.learn(set().union(*words))
            for row, own in zip(rows, words):
                totals[row] += sum(map(self.known.__getitem__, own))
        return totals


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8) and n_tokens of its whole text; null counts as empty."""
    def count(batches):
        counter = held(TokenCounter, vocabulary_path)
        for batch in batches:
            counts = counter.counts([text or "" for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Token count of each document, and whether it exceeds a context of ``limit`` tokens."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counted = count_tokens(read_table(spark, base_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
