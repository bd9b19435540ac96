"""Merkle manifests against a plain tree of hashes."""

import hashlib

from pyspark.sql import functions as F

from corpuslab.llm.manifest import root_from, row_digest, siblings_on, with_proofs


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def folded(nodes, paths):
    """Root of nodes (digest, rows below), noting the siblings of every row on the way."""
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for i, (_, rows) in enumerate(run):
                for row in rows:
                    paths[row].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1 :])))
        nodes = [(digest(*(d for d, _ in run)), [r for _, rows in run for r in rows]) for run in runs]
    return nodes[0]


def expected(rows):
    trees, paths = {}, [[] for _ in rows]
    for i, (key, tree, text) in enumerate(rows):
        trees.setdefault(tree, []).append((key is not None, key or 0, leaf_of(key, text), i))
    tops = [folded([(leaf, [i]) for *_, leaf, i in sorted(trees[t])], paths) for t in sorted(trees, key=lambda t: (t is not None, (t or "").encode()))]
    subroot = {i: d for d, members in tops for i in members}
    root = folded(tops, paths)[0]
    return sorted((leaf_of(key, text), subroot[i], root, "".join(b + a for b, a in paths[i])) for i, (key, _, text) in enumerate(rows))


def proven(spark, rows):
    df = spark.createDataFrame(rows, "key long, tree string, text string")
    records = df.select("*", row_digest(F.col("key"), F.col("text")).alias("leaf"), F.lit(1).alias("root"), F.lit(2).alias("place"))
    return with_proofs(records, "tree", "key")


def test_digests_and_proofs_equal_a_plain_tree(spark):
    # Trees of 75, 9, 8 and 1 leaves, one without a name, one named by an empty text; null keys and texts, repeated rows.
    rows = [(i * 7 % 75, "en", f"text {i}") for i in range(75)] + [(i, None, "ü" * i) for i in range(8)]
    rows += [(i, "", None) for i in range(7)] + [(3, "", None), (None, "", "x")] + [(5, "é", "")]
    out = proven(spark, rows)
    assert out.columns == ["key", "tree", "text", "leaf", "place", "subroot", "root", "path"]
    got = out.select("leaf", "subroot", "root", siblings_on(F.col("path")), (root_from(F.col("leaf"), F.col("path")) == F.col("root")).alias("ok")).collect()
    assert all(r["ok"] for r in got)
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)


def test_a_changed_document_leads_to_another_root(spark):
    out = proven(spark, [(i, "en", f"text {i}") for i in range(20)])
    changed = out.select("root", root_from(row_digest(F.col("key"), F.upper("text")), F.col("path")).alias("found"))
    assert all(r["root"] != r["found"] for r in changed.collect())


def test_one_document_and_none(spark):
    (row,) = proven(spark, [(1, "en", "alone")]).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == []
    assert proven(spark, []).count() == 0
