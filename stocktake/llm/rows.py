"""Dropping single rows of documents, also where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key() -> Column:
    """A digest that tells apart the texts of rows with the same doc_id; null counts as empty."""
    return F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)


def drop_rows(docs: DataFrame, dropped: DataFrame, key: Column) -> DataFrame:
    """``docs`` without the rows whose doc_id and ``key`` are a row of ``dropped`` (two columns); null ids are equal."""
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"), key.alias("own_key"))
    same = F.col("own_id").eqNullSafe(F.col("dropped_id")) & (F.col("own_key") == F.col("dropped_key"))
    return keyed.join(dropped.toDF("dropped_id", "dropped_key"), same, "left_anti").select("row.*")
