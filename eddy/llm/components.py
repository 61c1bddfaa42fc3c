"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.tables import stage


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the component's smallest node) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of edges never grows, and each round shortens all paths, so a few
    rounds do whatever the shape of the graph.
    """
    edges = stage(_clean(edges.select("a", "b")), "edges")
    while True:
        # larger neighbours to the smallest one known
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _clean(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # smaller neighbours, and the node itself, to the smallest one known
        least = large.groupBy(F.col("a")).agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        following = stage(_clean(small), "edges")
        if _digest(following) == _digest(edges):
            break
        edges = following
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _clean(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())
