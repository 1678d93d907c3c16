"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskfleet.llm.common import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("a").alias("_of")).agg(F.min("b").alias("_least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all
    nodes of edges (``a``, ``b``).

    Alternates two steps that tie neighbours to the smallest node around them
    until only stars remain; each round keeps at most the number of edges.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        # Larger neighbours of every node move to its smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.join(_smallest_neighbour(both), F.col("a") == F.col("_of")).where("b > a")
        large = near.select(F.col("b").alias("a"), F.least("_least", "a").alias("b")).distinct()
        # Every node and its smaller neighbours move to the smallest of them.
        near = large.join(_smallest_neighbour(large), F.col("a") == F.col("_of"))
        small = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b")).where("a != b").distinct()
        edges = stored(small, "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("b", "a"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
