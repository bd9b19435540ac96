"""Repeated passages and the suffix order behind them, against plain Python."""

import hashlib
import random

import numpy as np

from corpuslab.llm.repeated_passages import document_repeats, without_repeats
from corpuslab.llm.suffix_order import Suffixes, sorted_within
from corpuslab.llm.window_runs import GRAM, PRIME, ContentHashes, _gram_hashes, window_runs


def test_suffixes_are_in_order():
    r = np.random.default_rng(1)
    data = np.concatenate([r.integers(97, 99, 3000, np.uint8), np.tile(np.frombuffer(b"abcabd", np.uint8), 300)])
    starts, groups = r.permutation(len(data) - 20), r.integers(0, 5, len(data) - 20)
    order = sorted_within(Suffixes(data, 20), starts, groups)
    keys = [(groups[i], data[starts[i] : starts[i] + 20].tobytes()) for i in order]
    assert keys == sorted(keys) and sorted(order) == list(range(len(starts)))


def plain(rows, width=50):
    seen, out = {}, {}
    data = {i: (x or "").encode() for i, x in rows}
    for i in sorted(data):
        b = data[i]
        hit = set()
        for j in range(len(b) - width + 1):
            if seen.setdefault(b[j : j + width], i) < i:
                hit.update(range(j, j + width))
        kept = bytes(c for j, c in enumerate(b) if j not in hit)
        out[i] = len(b), len(hit), sum(j - 1 not in hit for j in hit), hashlib.sha256(kept).hexdigest()
    return out


def test_query_equals_plain_python(spark, scratch):
    r = random.Random(6)
    some = lambda n, letters="abcdefgh é漢\n": "".join(r.choices(letters, k=n))
    passages = [some(n) for n in (48, 49, 50, 51, 60, 120, 400)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 300, "xy" * 90, some(3000), *passages]
    for _ in range(60):
        parts = [some(r.choice([0, 1, 30, 200])), r.choice(passages), some(r.choice([0, 3, 90])), r.choice(passages)[r.randint(0, 20) :], some(20)]
        texts.append("".join(parts))
    for i in range(40):
        copy = list(texts[r.randint(7, 60)])
        for _ in range(i % 4):
            copy[r.randrange(len(copy))] = "?"
        texts.append("".join(copy))
    r.shuffle(texts)
    rows = [(i * 5 - 100, x) for i, x in enumerate(texts)]
    odd = [(*rows[30], 1), (None, passages[-1], 1)]
    table = spark.createDataFrame([(*x, 1) for x in rows] + odd, "doc_id long, text string, removed int")
    table.repartition(5).write.parquet(f"{scratch}/documents.parquet")
    out = [tuple(x) for x in document_repeats(spark, scratch).collect()]
    assert len(out) == len(rows) + 2
    want = plain(rows)
    for doc_id, *found in out:
        assert tuple(found) == want[doc_id] if doc_id is not None else found[1] == 0
    # Groups and contents may go on from batch to batch, with the same result.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert sorted(map(str, out)) == sorted(str(tuple(x)) for x in document_repeats(spark, scratch).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_common_line_in_different_surroundings(spark, scratch):
    r = random.Random(3)
    line = "all rights to this page are reserved by its owner, 2024"
    rows = [(i, f"{r.randrange(30)} {r.choice('abc')}{line}{r.choice('xy')}{r.randrange(50)}" * r.choice([1, 1, 2])) for i in range(2000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    want = plain(rows)
    assert {i: tuple(found) for i, *found in document_repeats(spark, scratch).collect()} == want


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert document_repeats(spark, scratch).count() == 0


def test_texts_written_to_collide_stay_whole(spark):
    # Made up for this test: these two have equal polynomial hashes for one well-known base.
    pair = ["obasdrnnxptzawwsltivcgeykfokmbzkszpfnkntvcxgecnoth", "ghcyfsoltuwyeupwntivcgeykfokmbzkstngmionvbrihcvipg"]
    docs = spark.createDataFrame(list(enumerate(pair, 1)), "doc_id long, text string")
    assert [r["removed"] for r in without_repeats(docs).collect()] == [[], []]


def test_content_hashes_equal_plain_arithmetic():
    r = np.random.default_rng(8)
    data, p = r.integers(0, 256, 3000).astype(np.uint8), int(PRIME)
    for base in (2, p - 1, 1234567890123456789 % p):
        hashes = ContentHashes(base)
        starts, ends = np.array([0, 5, 2950, 7]), np.array([3000, 80, 3000, 8])
        for some in (data[:100], data):
            inside = ends <= len(some)
            want = [sum((int(x) + 1) * pow(base, i, p) for i, x in enumerate(some[a:b])) % p for a, b in zip(starts[inside], ends[inside])]
            assert hashes.of(some, starts[inside], ends[inside]).tolist() == want


def test_texts_that_collide_for_every_base_stay_whole(spark):
    # Made up for this test: a string of low hash recurs in every window, so each text is one run. Between its
    # places, one letter follows the Thue-Morse sequence in one text and its opposite in the other.
    # Polynomial hashes modulo a power of two can't tell the two apart.
    r = np.random.default_rng(1)
    many = r.integers(97, 123, 6_000_000).astype(np.uint8)
    at = int(np.argmin(_gram_hashes(many, GRAM)))
    low, own = many[at : at + GRAM].tobytes().decode(), [r.integers(97, 123, 17).astype(np.uint8).tobytes().decode() for _ in range(1024)]
    pair = ["".join(low + x + "xy"[i.bit_count() % 2 ^ flip] for i, x in enumerate(own)) for flip in (0, 1)]
    assert all(len(window_runs(np.frombuffer(x.encode(), np.uint8), 50, ContentHashes(3)).start) == 1 for x in pair)
    docs = spark.createDataFrame([(1, pair[0]), (2, pair[1]), (3, pair[0])], "doc_id long, text string")
    assert {r["doc_id"]: len(r["kept"]) for r in without_repeats(docs).collect()} == {1: len(pair[0]), 2: len(pair[0]), 3: 0}
