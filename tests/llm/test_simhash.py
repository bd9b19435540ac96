"""SimHash fingerprints and groups against plain Python over small texts."""

import itertools
import random

import pytest
import xxhash

from corpuslab.llm import simhash


def plain_fingerprint(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        w = w.replace(c, " ")
    w = [x for x in w.split(" ") if x]
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(prints, most):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, j in itertools.combinations(prints, 2):
            if (prints[i] ^ prints[j]).bit_count() <= most and root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    return root


def test_groups_equal_plain_python(spark, scratch):
    r = random.Random(3)
    vocabulary = [f"Word{i}É" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "two words", "x y z"]
    for _ in range(25):
        words = r.choices(vocabulary, k=r.choice([40, 90, 200]))
        texts.append(" ".join(words))
        for _ in range(r.choice([0, 1, 9])):
            words = list(words)
            words[r.randrange(len(words))] = r.choice(vocabulary)
            texts.append(" ".join(words))
    texts += texts[10:14]
    rows = [(i * 3, x, "clash") for i, x in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, fp string").write.parquet(f"{scratch}/documents.parquet")
    out = {x["doc_id"]: x for x in simhash.document_near_duplicates(spark, scratch).collect()}
    prints = {i: plain_fingerprint(x) for i, x, _ in rows}
    assert {i: x["fingerprint"] for i, x in out.items()} == {i: f"{x:016x}" for i, x in prints.items()}
    groups = plain_groups(prints, 3)
    assert len(set(groups.values())) < len(texts) - 20
    assert {i: x["component_id"] for i, x in out.items()} == groups


@pytest.mark.parametrize("most", [1, 3, 5])
def test_no_link_is_lost_at_any_distance(spark, most):
    r = random.Random(most)
    prints = set()
    for _ in range(12):
        x = r.getrandbits(64)
        for _ in range(12):
            prints.add(x - (x >> 63 << 64))
            for b in r.sample(range(64), r.randint(1, most + 1)):
                x ^= 1 << b
    found = simhash.links(spark.createDataFrame([(x,) for x in prints], "fp long"), most).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= most for a, b in found)
    roots = {x: x for x in prints}
    for _ in prints:
        for a, b in found:
            roots[a] = roots[b] = min(roots[a], roots[b])
    assert roots == plain_groups({x: x & (1 << 64) - 1 for x in sorted(prints)}, most)


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h i j k l m n o p"
    rows = [(5, text, 1), (2, text, 2), (2, text, 2), (None, text, 3), (9, "other words entirely here", 4)]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, x int"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)
    rows = [(1, text, 1), (1, "quite another text under that id", 2), (1, None, 3), (1, "", 3), (4, text, 4)]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, x int"))
    assert sorted(r["x"] for r in kept.collect()) == [1, 2, 3]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0 and simhash.one_of_each_group(empty).count() == 0
