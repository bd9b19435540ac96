"""End-to-end topic jobs on the mid-size tables keep the laws of their results."""

from pyspark.sql import functions as F

from corpuslab.functions.stopwords import ENGLISH_STOP_WORDS
from corpuslab.plans import topics, vectors
from corpuslab.session import OUTPUT_DIR_CONF, new_run_dir
from corpuslab.sources.tables import read_report_lines
from sqlcompare import tables_dir


def _check_topic_terms(rows, k, n, vocab_terms=None):
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r["topic"], []).append(r)
    assert sorted(by_topic) == list(range(k))
    for t, items in by_topic.items():
        items.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in items] == list(range(len(items)))
        assert len(items) == n
        weights = [r["weight"] for r in items]
        assert all(w > 0 for w in weights)
        assert all(a >= b for a, b in zip(weights, weights[1:]))
        assert sum(weights) <= 1 + 1e-9
        assert len({r["term"] for r in items}) == len(items)
        if vocab_terms is not None:
            assert all(r["term"] in vocab_terms for r in items)


def test_flagship_topic_words(spark):
    folder = tables_dir("sf0.01")
    rows = topics.topic_words(read_report_lines(spark, folder), max_iter=50).collect()
    vocab = {r["term"] for r in vectors.build_features(read_report_lines(spark, folder), stop_words=ENGLISH_STOP_WORDS).vocab.collect()}
    _check_topic_terms(rows, 12, 30, vocab)
    assert not any(r["term"] in ENGLISH_STOP_WORDS for r in rows)


def test_counts_job_mixtures(spark, scratch):
    folder = tables_dir("sf0.01")
    mix = topics.online_lda_job_to(spark, folder, f"{scratch}/lda", value_col="tf", max_iter=20, show=False)
    sums = mix.groupBy("id").agg(F.sum("weight").alias("s"), F.count("*").alias("k"), F.min("weight").alias("m")).collect()
    n_docs = vectors.build_features(read_report_lines(spark, folder)).n_docs
    assert len(sums) == n_docs
    assert all(r["k"] == 12 and r["m"] >= 0 and (abs(r["s"] - 1) < 1e-6 or r["s"] == 0) for r in sums)
    assert spark.read.parquet(f"{scratch}/lda/documents").count() == n_docs


def test_topics_of_tfidf_weights_and_of_small_corpora(spark):
    lines = read_report_lines(spark, tables_dir("sf0.01"))
    _check_topic_terms(topics.topic_words(lines, stop_words=None, value_col="tfidf", max_iter=5).collect(), 12, 30)
    few = read_report_lines(spark, tables_dir("sf0.001"))
    assert topics.topic_words(few, min_df=0.01, max_df=0.5, max_iter=5).count() > 0


def test_stored_topic_models_replace_earlier_ones(spark, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    try:
        for _ in range(2):
            topics.store_topic_models(spark, tables_dir("sf0.01"), new_run_dir(spark, "topic_models"), max_iter=3)
        terms = topics.stored_topic_models(spark).collect()
        assert sorted((r["model"], r["topic"]) for r in terms) == [(m, t) for m in ("counts", "tfidf") for t in range(12)]
        assert all(len(set(r["term_indices"])) == len(r["term_weights"]) == 30 and sum(r["term_weights"]) <= 1 + 1e-9 for r in terms)
        mixtures = topics.stored_topic_models(spark, "topic_mixtures")
        assert mixtures.count() == mixtures.select("model", "id").distinct().count() > 0
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)


def test_topic_shares_of_a_year_sum_to_one(spark):
    folder = tables_dir("sf0.01")
    rows = topics.topic_trend_by_year(spark, folder).collect()
    years = {}
    for r in rows:
        years.setdefault(r["year"], []).append(r)
    assert all(len(x) == 12 and abs(sum(r["share"] for r in x) - 1) < 1e-6 and len({r["n_documents"] for r in x}) == 1 for x in years.values())
    weights = topics.infer_topics_new_reports(spark, folder).where("weight > 0")
    assert sum(x[0]["n_documents"] for x in years.values()) == weights.select("file_name").distinct().count()
