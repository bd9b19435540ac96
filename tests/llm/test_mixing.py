"""Source mixes: targets, sums by length, and what a whole mix takes."""

import itertools
import random
from collections import Counter

import numpy as np

from corpuslab.llm import mixing


def test_targets_stop_at_three_times_the_size():
    got = mixing.targets({"a": 100, "b": 10, "c": 1, None: 0}, {"a": 1, "b": 2, "c": 3, None: 9})
    assert got == {"b": 30.0, "c": 3.0, None: 0.0, "a": 78.0}


def test_subset_sums_are_the_best_possible():
    r = random.Random(2)
    for _ in range(200):
        lengths = np.array(r.sample(range(0, 30), 4))
        counts, budget = np.array([r.randint(0, 3) for _ in lengths]), r.randint(0, 90)
        best = max(s for x in itertools.product(*(range(c + 1) for c in counts)) if (s := int(np.dot(x, lengths))) <= budget)
        taken = mixing._subset_sum(lengths, counts, budget)
        assert (taken <= counts).all() and int(np.dot(taken, lengths)) == best


def test_few_documents_meet_the_budget_as_nearly_as_any_choice():
    r = random.Random(6)
    cases = [([50, 70, 80], [1, 1, 1], 150), ([50_000, 70_000, 80_000], [1, 1, 1], 150_000), ([49_999, 70_001, 80_003], [1, 1, 1], 150_004)]
    for _ in range(300):
        lengths = r.sample(range(r.choice([0, 300]), 400), 4)
        cases.append((lengths, [r.randint(0, 3) for _ in lengths], r.randint(0, 2500)))
    for lengths, counts, budget in cases:
        best = max(s for x in itertools.product(*(range(c + 1) for c in counts)) if (s := int(np.dot(x, lengths))) <= budget)
        taken = mixing.documents_by_length(np.array(lengths), np.array(counts), budget)
        assert (0 <= taken).all() and (taken <= counts).all() and int(np.dot(taken, lengths)) == best


def test_every_length_gives_its_share():
    r = np.random.default_rng(1)
    lengths, counts = np.unique(r.lognormal(6, 1, 30000).astype(np.int64), return_counts=True)
    budget = int(0.4 * (lengths * counts).sum())
    taken = mixing.documents_by_length(lengths, counts, budget)
    assert (taken <= counts).all() and int((taken * lengths).sum()) == budget
    assert 0.35 < taken[lengths < 400].sum() / counts[lengths < 400].sum() < 0.45


def test_mix_of_a_table(spark, scratch):
    r = random.Random(4)
    rows = [(i, " ".join("w" * r.randint(1, 60)), r.choice([*"aaaaabbcdé", None]), 1.0) for i in range(900)]
    rows += [(900, None, "a", 1.0), (901, " ", "only blank", 1.0), (3, *rows[3][1:])]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    df.drop("target").write.parquet(f"{scratch}/documents.parquet")
    out, again = (sorted(map(tuple, mixing.document_mix(spark, scratch).collect())) for _ in range(2))
    assert out == again and len(out) == len(rows)
    source = {r[0]: r[2] for r in rows}
    total, taken, want = sum(r[1] for r in out), Counter(), {}
    for doc_id, size, source_size, target, words in out:
        assert size == len((rows[doc_id][1] or "").split()) and words <= 3 * size
        taken[source[doc_id]] += words
        want[source[doc_id]] = (source_size, target)
    assert abs(sum(t for _, t in want.values()) - total) < 1e-6
    assert all(abs(taken[s] - t) <= 61 and t <= 3 * n for s, (n, t) in want.items())
    repeated = mixing.mixed(df)
    assert repeated.columns == df.columns
    assert Counter(r["doc_id"] for r in repeated.collect() if r["text"] and r["text"].strip()) == Counter(
        {i: sum(w for d, s, _, _, w in out if d == i) // n for i, n in {d: s for d, s, *_ in out}.items() if n}
    )
    assert mixing.mixed(df.limit(0)).count() == 0
