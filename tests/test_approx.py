"""Bounded-error jobs stay within their stated bounds of the exact answers."""

import pytest

from corpuslab.plans import approx, corpus, mixtures, term_totals
from corpuslab.sources.tables import read_table
from sqlcompare import tables_dir


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


def test_distinct_terms_within_five_percent(spark, folder):
    exact = corpus.report_term_stats(spark, folder).count()
    row = approx.approx_distinct_terms(spark, folder).first()
    assert abs(row["n_terms"] - exact) <= 0.05 * exact
    assert row["n_documents"] == corpus.assign_report_ids(spark, folder).count()


def test_common_terms_band(spark, folder):
    stats = {r["term"]: r["document_count"] for r in corpus.report_term_stats(spark, folder).collect()}
    n = corpus.assign_report_ids(spark, folder).count()
    got = {r["term"]: r["document_count"] for r in approx.approx_report_document_frequency(spark, folder).collect()}
    assert all(t in got for t, d in stats.items() if d >= 0.005 * n)
    assert all(stats[t] >= 0.001 * n and abs(e - stats[t]) <= 0.001 * n for t, e in got.items())


def test_top_terms_band(spark, folder):
    stats = {r["term"]: r["total_tf"] for r in corpus.report_term_stats(spark, folder).collect()}
    total = sum(stats.values())
    t100 = sorted(stats.values(), reverse=True)[99]
    got = {r["term"]: r["total_tf"] for r in approx.approx_top_terms(spark, folder).collect()}
    assert len(got) == 100
    assert all(t in got for t, v in stats.items() if v > t100 + 0.001 * total)
    assert all(stats[t] >= t100 - 0.001 * total and abs(e - stats[t]) <= 0.001 * total for t, e in got.items())


def test_quartiles_within_rank_error(spark, folder):
    approx_rows = mixtures.approx_topic_quartiles(spark, folder).collect()
    assert len(approx_rows) == 36
    values = mixtures.topic_weights_long(read_table(spark, folder, "topic_mixtures"))
    by_topic = {}
    for r in values.collect():
        by_topic.setdefault(r["topic"], []).append(r["weight"])
    for r in approx_rows:
        vals = sorted(by_topic[r["topic"]])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert any(abs(k - r["p"] * n) <= 0.01 * n for k in ranks)


def test_deciles_within_rank_error(spark, folder):
    rows = term_totals.approx_term_totals_quantiles(spark, folder).orderBy("p").collect()
    vals = sorted(r["document_count"] for r in read_table(spark, folder, "term_totals").collect())
    n = len(vals)
    assert len(rows) == 9
    assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert any(abs(k - r["p"] * n) <= 0.001 * n for k in ranks)


def test_rare_terms_are_left_out_before_pairs_are_made_distinct(spark, folder):
    plan = approx.approx_report_document_frequency(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("file_name") < plan.index("Join LeftSemi") < plan.index("n_lines")  # from the last step to the first
