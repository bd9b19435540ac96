"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.common import stored


def _linked_to_least(edges: DataFrame, upwards: bool) -> DataFrame:
    """Relink neighbours to the least node around each node, which keeps every component.

    ``upwards`` relinks the greater neighbours of each node, else the lesser ones.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if upwards:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` (long); ``root`` is the least node reachable.

    Links are rewired to ever lesser nodes until each node links to its root
    only; the rounds grow with the logarithm of a component's length. Each round
    is two aggregations and joins, written to shared files. Links may repeat or
    lead from a node to itself; an empty table gives an empty result.
    """
    clean = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    sign = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = stored(clean(edges), "components")
    before = sign(edges)
    while before[0]:
        edges = stored(clean(_linked_to_least(clean(_linked_to_least(edges, True)), False)), "components")
        now = sign(edges)
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
