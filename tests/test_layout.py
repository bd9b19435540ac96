"""Results do not depend on partitioning, and plans stay inside the JVM."""

import contextlib
import io

import pytest

from corpuslab.operators import documents, features, sampling, stats, summaries
from corpuslab.plans import corpus, mixtures, term_totals
from corpuslab.sources.tables import read_report_lines, read_table
from sqlcompare import normalise, tables_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def lines(spark):
    return read_report_lines(spark, tables_dir("sf0.01")).cache()


@pytest.mark.parametrize("parts", [1, 4])
def test_statistics_are_layout_independent(spark, lines, parts):
    base = lines.repartition(parts)
    counts = stats.term_counts(documents.line_tokens(base))
    got = {
        "counts": normalise(counts.collect()),
        "stats": normalise(stats.term_stats(counts).collect()),
        "vocab": normalise(features.fit_vocabulary(stats.term_stats(counts), min_df=3, max_df=40).collect()),
        "docs": normalise(documents.clean_documents(base).collect()),
    }
    reference_counts = stats.term_counts(documents.line_tokens(lines.coalesce(1)))
    assert got["counts"] == normalise(reference_counts.collect())
    assert got["vocab"] == normalise(
        features.fit_vocabulary(stats.term_stats(reference_counts), min_df=3, max_df=40).collect()
    )
    assert got["docs"] == normalise(documents.clean_documents(lines.coalesce(1)).collect())


@pytest.mark.parametrize("parts", [1, 4])
def test_samples_and_summaries_are_layout_independent(spark, parts):
    mix = read_table(spark, tables_dir("sf0.01"), "topic_mixtures")
    laid = mix.repartition(parts)
    assert normalise(sampling.sample_fraction(laid, "id", 0.3).collect()) == normalise(sampling.sample_fraction(mix, "id", 0.3).collect())
    values = mixtures.topic_weights_long(laid)
    box = normalise(summaries.box_stats(values, ["topic"], "weight", "id").collect())
    assert box == normalise(summaries.box_stats(mixtures.topic_weights_long(mix.coalesce(1)), ["topic"], "weight", "id").collect())
    totals = read_table(spark, tables_dir("sf0.01"), "term_totals")
    assert normalise(sampling.sample_n(totals.repartition(parts), "term", 100, 42).collect()) == normalise(
        sampling.sample_n(totals, "term", 100, 42).collect()
    )


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [corpus.report_term_stats, corpus.report_basenames, corpus.check_report_deliveries, corpus.report_df_histogram,
     mixtures.topic_violin_report, mixtures.topic_mass_report, term_totals.sample_term_totals],
    ids=lambda f: f.__name__,
)
def test_plans_run_without_python(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark):
    spark.catalog.clearCache()
    plan = _plan(corpus.report_basenames(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<file_path:string>" in plan
    plan = _plan(mixtures.topic_lead_weight(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<model:string,topic:int,term_indices:array<int>,term_weights:array<double>>" in plan


def test_corpus_statistics_have_no_window(spark):
    for df in (corpus.report_term_stats(spark, tables_dir("sf0.01")), corpus.assign_report_ids(spark, tables_dir("sf0.01"))):
        assert "Window" not in _plan(df)


def test_lines_are_dealt_out_before_copies_are_dropped(spark):
    lines = spark.createDataFrame([("a.txt", 1, "net cash"), ("a.txt", 1, "net cash"), ("a.txt", 2, None)], "file_path string, line_no long, line string")
    found = documents.distinct_lines(lines)
    assert sorted(found.collect(), key=lambda r: r["line_no"]) == [("a.txt", 1, "net cash"), ("a.txt", 2, None)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")  # the tree has the last step first


def test_line_tokens_are_ready_when_gathered(spark, tmp_path):
    lines = [("in/a.txt", 1, "Net cash, year-end"), ("in/a.txt", 1, "Net cash, year-end"), ("in/a.txt", 2, None)]
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(f"{tmp_path}/report_lines.parquet")
    found = corpus.tokenize_report_lines(spark, str(tmp_path)).coalesce(1)
    assert "regexp_replace" not in _plan(found)
    assert [r["tokens"] for r in found.orderBy("line_no").collect()] == [["net", "cash", "yearend"], []]
