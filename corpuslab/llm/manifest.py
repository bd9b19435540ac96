"""Merkle manifests: one digest that vouches for every document of a dataset.

A document's leaf is the digest of its columns. In each tree (one per language, say)
leaves stand in key order, and every ``FANOUT`` consecutive nodes become the digest
of their digests until one is left; the trees' last nodes are joined to the root in the
same way. Each level is an aggregation that spreads the children of a parent over
``FANOUT`` slot columns: all slots together give the parent's digest, and all but one
give the siblings of that one. A document is proven by the siblings on its way to the
root, so a reader who knows the root can check a single document without the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.llm.common import stored
from corpuslab.operators.ranking import global_row_number

FANOUT = 8
SLOTS = [f"slot_{i}" for i in range(FANOUT)]


def row_digest(*values: Column) -> Column:
    """SHA-256 of several values in hex; lengths keep neighbours apart, and a null differs from every text."""
    marked = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*marked), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``tree, node`` with each node's ``place`` in its tree, from 0, and the tree's number of nodes ``n``."""
    placed = global_row_number(nodes, ["tree", *order], "row")
    # One row per tree: joined by broadcast if its files are small enough, else like any other table.
    trees = stored(placed.groupBy("tree").agg(F.min("row").alias("first"), F.count("*").alias("n")), "manifest-trees")
    return placed.join(trees, "tree").select("tree", (F.col("row") - F.col("first")).alias("place"), "n", "node")


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per parent: its children in slot columns, and its ``digest``; a node that is alone in its tree goes up as it is."""
    slots = [F.expr(f"first(CASE WHEN place % {FANOUT} = {i} THEN node END, true) AS {c}") for i, c in enumerate(SLOTS)]
    parents = nodes.groupBy("tree", "n", F.expr(f"place DIV {FANOUT} AS place")).agg(*slots)
    together = ", ".join(f"{c}.digest" for c in SLOTS)
    return parents.withColumn("digest", F.expr(f"IF(n = 1, slot_0.digest, sha2(concat_ws('', {together}), 256))"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Parents of the nodes, their parents, and so on until each tree has one; every level is stored."""
    levels = [stored(_parents(nodes), "manifest-level")]
    n = levels[0].agg(F.max("n")).first()[0] or 0
    while (n := -(-n // FANOUT)) > 1:
        up = levels[-1].select("tree", "place", F.ceil(F.col("n") / FANOUT).alias("n"), F.struct("digest").alias("node"))
        levels.append(stored(_parents(up), "manifest-level"))
    return levels


def _children(parents: DataFrame) -> DataFrame:
    """``tree, place, node, above, path`` of all children of ``parents``, which have ``above`` and their own ``path``."""
    digests = [f"{c}.digest" for c in SLOTS]
    joined = lambda some: f"concat_ws('', {', '.join(some)})" if some else "''"
    children = ", ".join(
        f"struct(place * {FANOUT} + {i} AS place, {c} AS node, {joined(digests[:i])} AS before, {joined(digests[i + 1 :])} AS after)"
        for i, c in enumerate(SLOTS)
    )
    spread = parents.selectExpr("tree", "above", "n", "path AS path_above", f"inline(array({children}))").where("node IS NOT NULL")
    path = "IF(n = 1, path_above, concat(array(struct(before, after)), path_above)) AS path"
    return spread.selectExpr("tree", "place", "node", "above", path)


def _down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Children of the lowest level with their paths; ``tops`` has ``tree, above, path`` of each tree's last node."""
    found = _children(levels[-1].join(tops, "tree"))
    for level in reversed(levels[:-1]):
        found = _children(level.join(found.select("tree", "place", "above", "path"), ["tree", "place"]))
    return found


NO_PATH = "CAST(array() AS array<struct<before:string,after:string>>)"


def with_proofs(records: DataFrame, tree: str, key: str) -> DataFrame:
    """``records`` with the ``subroot`` of their tree, the ``root`` of all, and the ``path`` that proves each.

    ``records`` has a column ``leaf``, see :func:`row_digest`, and should be slim: its
    columns travel with the leaves. Trees are ordered by the value of column ``tree``, leaves by column
    ``key``, nulls first in both; leaves of one key stand in order of their digests,
    so repeated rows give the same root in any order. ``path`` lists, from leaf to
    root, the digests that stand ``before`` and ``after`` a node. Columns already
    named ``subroot``, ``root`` or ``path`` are replaced. An empty table has no rows.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in records.columns if c not in ("subroot", "root", "path")))
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    nodes = records.select(name.alias("tree"), F.col(key).alias("key"), "leaf", F.struct(F.col("leaf").alias("digest"), kept.alias("record")).alias("node"))
    levels = _levels(_numbered(stored(nodes, "manifest-leaves"), ["key", "leaf"]))  # texts are read once
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.struct("digest", F.col("tree").alias("name")).alias("node"))
    upper = _levels(_numbered(subroots, ["name"]))
    root = upper[-1].select("tree", F.struct(F.col("digest").alias("root")).alias("above"), F.expr(NO_PATH).alias("path"))
    above = F.struct(F.col("node.digest").alias("subroot"), F.col("above.root").alias("root"))
    tops = stored(_down(upper, root).select(F.col("node.name").alias("tree"), above.alias("above"), "path"), "manifest-subroots")
    return _down(levels, tops).select("node.record.*", "above.subroot", "above.root", "path")


def siblings_on(path: Column) -> Column:
    """All digests of a path in one text, from leaf to root and left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def root_from(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to by its path; it equals the dataset's root only if the document is unchanged."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))
