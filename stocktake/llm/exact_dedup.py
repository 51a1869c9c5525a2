"""Exact copies of texts, found by progressively finer keys.

Rows are grouped by length, then by a hash of their first characters, then by a digest of the full
text. Each step looks only at rows that the step before left in a group of two or more, so the search
digests few unique texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.rows import drop_rows
from stocktake.session import cut_lineage
from stocktake.sources.tables import read_table

PREFIX_CHARS = 128


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_digest(text: Column) -> Column:
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256)


def compare(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decisions on the texts that had to be digested, and the doc_id of each other row.

    Decisions are doc_id, digest, keep_id and group_size, one row per distinct doc_id and text. The
    other rows have no copy.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = ["length", "prefix"]
    keyed = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).alias("length"),
                        F.xxhash64(lower_ascii(F.substring(text, 1, PREFIX_CHARS))).alias("prefix"))
    short = cut_lineage(keyed.drop("text"))
    by_length = short.groupBy("length").count().where("count > 1")
    same_length = short.join(by_length, "length", "left_semi")
    by_prefix = same_length.groupBy(keys).count().where("count > 1").withColumn("alike", F.lit(True)).drop("count")
    marked = cut_lineage(short.join(by_prefix, keys, "left"))
    alike = marked.where("alike").select(F.col("doc_id").alias("id"), *keys).distinct()
    whole = keyed.join(alike, keyed["doc_id"].eqNullSafe(alike["id"]) & (keyed["length"] == alike["length"])
                       & (keyed["prefix"] == alike["prefix"]), "left_semi")
    digested = cut_lineage(whole.select("doc_id", text_digest(F.col("text")).alias("digest")).distinct())
    groups = digested.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    found = digested.join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size")
    return found, marked.where("alike IS NULL").select("doc_id")


def copies(docs: DataFrame) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Returns doc_id,
    keep_id (the greatest doc_id of the group), group_size and kept, one row per distinct doc_id and
    text. A row without doc_id stays only if its whole group has none.
    """
    found, alone = compare(docs)
    alone = alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return found.drop("digest").unionAll(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has no copy with a greater doc_id."""
    found, _ = compare(docs)
    return drop_rows(docs, found.where("NOT doc_id <=> keep_id").select("doc_id", "digest"), text_digest(F.col("text")))


def decisions(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the columns of :func:`copies` and text_sha256, the digest of the normalised text."""
    found, _ = compare(docs)
    rows = docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("text_sha256"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_sha256") == F.col("digest"))
    keep_id = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(found.withColumnRenamed("doc_id", "found_id"), same, "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decision on every document, with the digest of its normalised text."""
    return decisions(read_table(spark, base_dir, "documents"))
