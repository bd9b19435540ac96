"""Topic fits spread over as many partitions as the session says, and repeat."""

import pytest

from corpuslab.operators import topics
from corpuslab.plans import topics as jobs
from sqlcompare import tables_dir


@pytest.fixture()
def sixteen(spark):
    spark.conf.set(topics.LDA_PARTITIONS_CONF, "16")
    yield
    spark.conf.unset(topics.LDA_PARTITIONS_CONF)


def test_setting_and_seed_repeat_a_fit(spark, sixteen):
    rows = [(i, [float(i % 5), 1.0, float(i % 3), 2.0]) for i in range(60)]
    from pyspark.ml.functions import array_to_vector

    vectors = spark.createDataFrame(rows, "id long, v array<double>").select("id", array_to_vector("v").alias("features"))
    fit = lambda: topics.fit_online_lda(topics.lda_input(vectors), k=3, max_iter=5).topicsMatrix().toArray().tolist()
    assert fit() == fit()


def test_tasks_of_a_fit_grow_with_the_documents(spark, monkeypatch):
    monkeypatch.setattr(topics, "DOCUMENTS_PER_PARTITION", 10)
    ids = spark.range(95)
    assert topics.lda_input(ids, n_docs=95).rdd.getNumPartitions() == 10
    assert topics.lda_input(ids, n_docs=12).rdd.getNumPartitions() == topics.LDA_PARTITIONS


def test_jobs_tell_a_fit_how_many_documents_there_are(spark, monkeypatch):
    seen = []

    def fit(data, *args, **kwargs):
        seen.append((data.rdd.getNumPartitions(), data.count()))
        raise InterruptedError

    monkeypatch.setattr(topics, "DOCUMENTS_PER_PARTITION", 5)
    monkeypatch.setattr(topics, "fit_online_lda", fit)
    with pytest.raises(InterruptedError):
        jobs.report_topic_words_small_corpus(spark, tables_dir("sf0.01"))
    (partitions, n_docs), = seen
    assert partitions == -(-n_docs // 5) > topics.LDA_PARTITIONS
