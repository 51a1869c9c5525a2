"""From raw documents to training sequences.

Texts that fail the quality rules go, then exact copies, then near duplicates. Secrets in the rest are
masked, and the documents are packed into sequences. Every stage works on all that its predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stocktake.llm.exact_dedup import drop_copies
from stocktake.llm.fertility import drop_rejected
from stocktake.llm.ngram_join import drop_near_duplicates
from stocktake.llm.packing import pack_documents
from stocktake.llm.secret_scan import mask_secrets
from stocktake.llm.token_counts import VOCABULARY_FILE, count_tokens
from stocktake.session import shared_folder
from stocktake.sources.tables import read_table


def keep_ordinary_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_rejected(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


#: Each function takes (spark, docs, sf_dir). All but the last return the columns of documents.
STAGES = [
    ("quality rules", keep_ordinary_texts),
    ("exact copies", keep_one_exact_copy),
    ("near duplicates", keep_one_near_duplicate),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is saved to shared storage and reread."""
    folder, docs = shared_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
