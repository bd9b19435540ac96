"""Benchmark passages in documents against plain Python over small texts."""

import hashlib
import random
import re

from corpuslab.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items):
    w, hit, found = words(text), set(), set()
    for item, content in items:
        q = words(content)
        n = min(10, len(q))
        for i in range(len(q) - n + 1 if q else 0):
            for j in range(len(w) - n + 1):
                if w[j : j + n] == q[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_query_equals_plain_python(spark, scratch):
    r = random.Random(8)
    vocabulary = ["The", "of", "É", "é", "ﬁ", "İx", "a1", "Σας", *(f"w{i}" for i in range(30))]
    some = lambda n: r.choice([" ", ", ", "\n"]).join(r.choices(vocabulary, k=n))
    items = [(i, some(n)) for i, n in enumerate([10, 11, 25, 40, 9, 3, 2, 1, 0, 30, 30])] + [(10, some(12)), (12, None), (13, "the " * 30)]
    texts = [None, "", "...", "w1", "THE " * 12, *(some(80) for _ in range(20))]
    for _, x in items:
        if x:
            cut = " ".join(words(x)[r.randint(0, 3) :])
            texts += [f"{some(5)} {x.upper() if x.isascii() else x} {some(5)}", cut, f"{cut} {some(3)} {x}-{x}", x[:-2]]
    rows = [(i, x, "clash") for i, x in enumerate([*texts, texts[-3]])]
    spark.createDataFrame(rows, "doc_id long, text string, items string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = {x[0]: tuple(x)[1:] for x in decontamination.document_contamination(spark, scratch).collect()}
    assert len(out) == len(rows)
    for i, text, _ in rows:
        assert out[i] == plain(text, items), (i, text)


def test_filter_with_repeated_and_missing_ids(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, f"x {item} y", 1), (1, "clean text", 2), (None, item, 3), (None, "other clean text", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame([(None, item)], "item_id long, text string")
    kept = decontamination.without_contaminated(docs, benchmark)
    assert sorted(r["n_hit"] for r in kept.collect()) == [2, 4]
    assert decontamination.without_contaminated(docs, benchmark.limit(0)).count() == 4
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0
