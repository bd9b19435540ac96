"""Vocabulary, kept counts, smoothed IDF, TF-IDF and sparse vectors on a worked example."""

import pytest
from pyspark.ml.feature import CountVectorizer, IDF
from pyspark.sql import functions as F

from corpuslab.functions.text import letter_tokens
from corpuslab.operators import features, stats

# A tiny corpus made up for the test.
DOCS = [
    (0, "bank bank loan loan loan the the"),
    (1, "bank coal coal the the"),
    (2, "coal coal coal loan mine the"),
    (3, "the"),
]


def _pipeline(spark, max_df=3):
    docs = spark.createDataFrame(DOCS, "id long, text string").select("id", letter_tokens("text").alias("tokens"))
    counts = stats.term_counts(docs, key="id")
    term_stats = stats.term_stats(counts, key="id")
    vocab = features.fit_vocabulary(term_stats, size=3000, min_df=2, max_df=max_df)
    kept = features.kept_counts(counts, vocab, min_tf=2, key="id")
    idf = features.smoothed_idf(kept, vocab, n_docs=4)
    return docs, term_stats, vocab, kept, idf


def test_term_stats_and_vocabulary(spark):
    _, term_stats, vocab, _, _ = _pipeline(spark)
    got = {r["term"]: (r["total_tf"], r["document_count"]) for r in term_stats.collect()}
    assert got == {"the": (6, 4), "coal": (5, 2), "loan": (4, 2), "bank": (3, 2), "mine": (1, 1)}
    assert [(r["term_index"], r["term"]) for r in vocab.orderBy("term_index").collect()] == [(0, "coal"), (1, "loan"), (2, "bank")]


def test_max_df_bound_is_inclusive(spark):
    _, _, vocab, _, _ = _pipeline(spark, max_df=2)
    assert [r["term"] for r in vocab.orderBy("term_index").collect()] == ["coal", "loan", "bank"]


def test_smoothed_idf_counts_after_min_tf(spark):
    _, _, _, _, idf = _pipeline(spark)
    got = {r["term"]: (r["document_count"], r["idf"]) for r in idf.collect()}
    assert got["coal"][0] == 2 and got["coal"][1] == pytest.approx(0.510826, abs=1e-6)
    assert got["loan"][0] == 1 and got["loan"][1] == pytest.approx(0.916291, abs=1e-6)
    assert got["bank"][0] == 1 and got["bank"][1] == pytest.approx(0.916291, abs=1e-6)


def test_tfidf_cells(spark):
    _, _, _, kept, idf = _pipeline(spark)
    got = {(r["id"], r["term"]): (r["tf"], r["tfidf"]) for r in features.tfidf(kept, idf).collect()}
    assert set(got) == {(0, "loan"), (0, "bank"), (1, "coal"), (2, "coal")}
    assert got[(0, "loan")][1] == pytest.approx(2.748872, abs=1e-6)
    assert got[(0, "bank")][1] == pytest.approx(1.832581, abs=1e-6)
    assert got[(1, "coal")][1] == pytest.approx(1.021651, abs=1e-6)
    assert got[(2, "coal")][1] == pytest.approx(1.532477, abs=1e-6)


def test_sparse_vectors_match_mllib(spark):
    docs, _, vocab, kept, idf = _pipeline(spark)
    ids = docs.select("id")
    ours = {r["id"]: r["features"] for r in features.to_sparse_vectors(kept, ids, 3).collect()}
    assert ours[3].size == 3 and ours[3].numNonzeros() == 0
    terms = [r["term"] for r in vocab.orderBy("term_index").collect()]
    from pyspark.ml.feature import CountVectorizerModel

    model = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="v", minTF=2.0)
    theirs = {r["id"]: r["v"] for r in model.transform(docs).collect()}
    assert ours == theirs
    ref = IDF(inputCol="v", outputCol="w").fit(model.transform(docs))
    ref_idf = list(ref.idf)
    our_idf = [r["idf"] for r in idf.orderBy("term_index").collect()]
    assert our_idf == pytest.approx(ref_idf, abs=1e-12)


def test_vocabulary_total_counts_agree_with_countvectorizer(spark):
    docs, term_stats, vocab, _, _ = _pipeline(spark)
    fitted = CountVectorizer(inputCol="tokens", outputCol="v", minDF=2, maxDF=3, vocabSize=3000).fit(docs)
    assert sorted(fitted.vocabulary) == sorted(r["term"] for r in vocab.collect())


def test_word_length_counts_pairs_not_tokens(spark):
    _, _, vocab, kept, _ = _pipeline(spark)
    lengths = kept.select(F.length("term").alias("word_length")).groupBy("word_length").count().collect()
    assert [(r[0], r[1]) for r in lengths] == [(4, 4)]
