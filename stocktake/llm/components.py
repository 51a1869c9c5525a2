"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (a, b: long) reaches: columns node and root.

    Every round links the neighbours of each node to the least of them, first the greater ones, then
    the lesser ones, until only stars are left. Rounds grow with the logarithm of the largest
    component, the table never exceeds the edges plus the nodes, and no component meets in one row.
    """
    def least(table: DataFrame) -> DataFrame:
        return table.groupBy("a").agg(F.min("b").alias("low"))

    edges, before = cut_lineage(edges.where("a != b").select("a", "b").distinct()), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = least(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = least(large)
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(small.unionAll(low.withColumnRenamed("low", "b")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
