"""Topic models: planted topics are recovered, mixtures and topics keep their laws."""

import pytest
from pyspark.sql import functions as F

from corpuslab.operators import features, topics

# Two made-up word sets; planted documents use one set each.
SET_A = ["bank", "loan", "credit", "deposit", "interest"]
SET_B = ["coal", "mine", "steel", "ore", "furnace"]


def _planted(spark):
    rows = []
    for doc in range(60):
        words = SET_A if doc % 2 == 0 else SET_B
        for j, w in enumerate(words):
            rows.append((doc, w, 2 + (doc + j) % 3))
    counts = spark.createDataFrame(rows, "id long, term string, tf long")
    vocab = spark.createDataFrame([(i, w) for i, w in enumerate(SET_A + SET_B)], "term_index int, term string")
    cells = counts.join(vocab, "term")
    ids = spark.range(61).select(F.col("id"))
    return features.to_sparse_vectors(cells, ids, 10), vocab


@pytest.mark.parametrize("optimizer", ["online", "em"])
def test_planted_topics_are_recovered(spark, optimizer):
    vectors, vocab = _planted(spark)
    data = topics.lda_input(vectors)
    if optimizer == "online":
        model = topics.fit_online_lda(data, k=2, max_iter=30, seed=1234, subsampling_rate=1.0)
    else:
        model = topics.fit_em_lda(data, k=2, max_iter=30, seed=1234, doc_concentration=6.0, topic_concentration=1.1)
    described = topics.decode_terms(topics.describe_topics(model, 5), vocab).collect()
    found = {}
    for r in described:
        found.setdefault(r["topic"], set()).add(r["term"])
    assert sorted(map(sorted, found.values())) == sorted([sorted(SET_A), sorted(SET_B)])
    for t in found:
        weights = [r["weight"] for r in sorted(described, key=lambda r: r["rank"]) if r["topic"] == t]
        assert all(w > 0 for w in weights)
        assert weights == sorted(weights, reverse=True)
        assert sum(weights) <= 1 + 1e-9
    data.unpersist()


def test_mixtures_sum_to_one_and_empty_vectors_get_zeros(spark, scratch):
    vectors, _ = _planted(spark)
    data = topics.lda_input(vectors)
    model = topics.fit_online_lda(data, k=3, max_iter=10, seed=1234)
    mix = topics.topic_mixtures(model, data).groupBy("id").agg(F.sum("weight").alias("s"), F.min("weight").alias("m"), F.count("*").alias("k"))
    rows = {r["id"]: r for r in mix.collect()}
    assert len(rows) == 61
    assert all(r["k"] == 3 and r["m"] >= 0 for r in rows.values())
    assert rows[60]["s"] == 0.0
    assert all(abs(r["s"] - 1) < 1e-6 for i, r in rows.items() if i != 60)
    topics.save_model(model, f"{scratch}/model")
    again = topics.load_model(f"{scratch}/model")
    before = [tuple(r) for r in topics.describe_topics(model, 5).orderBy("topic", "rank").collect()]
    after = [tuple(r) for r in topics.describe_topics(again, 5).orderBy("topic", "rank").collect()]
    assert before == after
    data.unpersist()


def test_same_layout_and_seed_repeat_the_fit(spark):
    vectors, _ = _planted(spark)
    first = topics.lda_input(vectors)
    a = topics.fit_online_lda(first, k=2, max_iter=10, seed=99)
    second = topics.lda_input(vectors.orderBy(F.desc("id")))
    b = topics.fit_online_lda(second, k=2, max_iter=10, seed=99)
    ta = [tuple(r) for r in topics.describe_topics(a, 10).orderBy("topic", "rank").collect()]
    tb = [tuple(r) for r in topics.describe_topics(b, 10).orderBy("topic", "rank").collect()]
    assert ta == tb
    first.unpersist()
    second.unpersist()


def test_decoding_fails_on_an_unknown_index(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    topics_df = spark.createDataFrame([(0, 0, 1, 0.5), (0, 1, 7, 0.25)], "topic int, rank int, term_index int, weight double")
    vocab = spark.createDataFrame([(1, "bank"), (2, "loan")], "term_index int, term string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        topics.decode_terms(topics_df, vocab).collect()
    ok = topics.decode_terms(topics_df.where("term_index = 1"), vocab).collect()
    assert [(r["term_index"], r["term"]) for r in ok] == [(1, "bank")]


def test_inference_from_a_stored_model_matches_direct_inference(spark, scratch):
    from corpuslab.plans.topics import infer_topics

    vectors, vocab = _planted(spark)
    data = topics.lda_input(vectors)
    model = topics.fit_online_lda(data, k=2, max_iter=20, seed=1234, subsampling_rate=1.0)
    topics.save_model(model, f"{scratch}/model")
    # Report lines made up for the test: each planted document as one text line,
    # plus a document whose words are all outside the vocabulary.
    rows = []
    for doc in range(60):
        words = SET_A if doc % 2 == 0 else SET_B
        text = " ".join(w for j, w in enumerate(words) for _ in range(2 + (doc + j) % 3))
        rows.append((f"/landing/new/doc{doc:03d}.txt", 0, text))
    rows.append(("/landing/new/other.txt", 0, "unrelated wording entirely"))
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    got = {(r["file_name"], r["topic"]): r["weight"] for r in infer_topics(f"{scratch}/model", lines, vocab, 10).collect()}
    assert len(got) == 61 * 2
    assert got[("other.txt", 0)] == 0.0 and got[("other.txt", 1)] == 0.0
    direct = {(r["id"], r["topic"]): r["weight"] for r in topics.topic_mixtures(model, data).collect()}
    for doc in range(60):
        for t in range(2):
            assert got[(f"doc{doc:03d}.txt", t)] == pytest.approx(direct[(doc, t)], abs=1e-6)
