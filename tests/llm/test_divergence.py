"""Source divergence against plain counting."""

import random
import re
from collections import Counter

import pytest

from corpuslab.llm import divergence
from corpuslab.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, top):
    rows = [tuple(x or "" for x in r) for r in rows]
    out = []
    for lang in {r[0] for r in rows}:
        texts = [(s, TERM.findall(t.translate(LOWER))) for n, s, t in rows if n == lang]
        n_docs = Counter(w for _, words in texts for w in set(words))
        kept = [w for w, n in n_docs.items() if n >= min_docs]
        counts = {s: Counter() for s, _ in texts}
        for s, words in texts:
            counts[s].update(w for w in words if w in set(kept))
        share = lambda c: {w: 1 + 1_000_000_000 * (c[w] + 5) // (sum(c.values()) + 5 * len(kept)) for w in kept}
        p, q = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        for s in counts:
            pairs = [(-sum(abs(p[s][w] - p[o][w]) for w in kept), o.encode()) for o in counts if o != s]
            terms = [(q[w] - p[s][w], w.encode()) for w in kept if counts[s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(8)
    words = ["Alpha", "alpha", "beta", "Ünder", "ünder", "straße", "x", "10th", "c_d", "中文", "don't", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(r.choice(["en", "de", None]), r.choice(["a", "b", "c", "é", None]), " ".join(r.choices(words, k=r.randint(0, 12)))) for _ in range(150)]
    rows += [("fr", "a", "rare"), ("fr", "b", None), ("en", "silent", "."), ("en", "a", None), ("es", "alone", "")]
    return rows + rows[:20] + [("en", "long", "alpha Beta\n" * 200_000)]


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_equals_plain_counting_also_where_terms_share_a_digest(spark, rows, digest_bits):
    df = spark.createDataFrame([(*x, 1) for x in rows], "lang string, source string, text string, rank int")
    got = source_divergence(df, min_docs=6, top_terms=5, digest_bits=digest_bits)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 6, 5)


def test_without_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_counts_of_all_terms_are_moved_once_and_never_stored(spark, rows, monkeypatch):
    plans = {}

    def stored(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return df

    monkeypatch.setattr(divergence, "stored", stored)
    source_divergence(spark.createDataFrame(rows, "lang string, source string, text string"), min_docs=6)
    assert sorted(plans) == ["kept-terms", "languages"]
    assert plans["kept-terms"].count("Exchange") == 1
