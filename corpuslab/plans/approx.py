"""Bounded-error summaries of the report corpus.

* distinct terms: a HyperLogLog++ sketch (``approx_count_distinct``) merged
  across tasks, 1% relative standard error;
* most frequent terms: ``approx_top_k``, a mergeable frequent-items sketch of
  bounded size, in one aggregation;
* common terms and their document counts: the number of lines bounds a term's
  number of documents, so only terms on enough lines are counted exactly, and
  the error bound holds with zero error.

Quantile sketches of the saved tables live with their jobs
(:func:`corpuslab.plans.term_totals.approx_term_totals_quantiles`,
:func:`corpuslab.plans.mixtures.approx_topic_quartiles`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.text import file_basename, letter_tokens
from corpuslab.operators import documents, stats
from corpuslab.sources.tables import read_report_lines

# Terms in at least this share of documents are reported as common.
COMMON_SHARE = 0.005
TOP_TERMS = 100
# Items tracked by the frequent-items sketch; the count error is about
# 3.5 / (tracked / 0.75 rounded up to a power of two) of all tokens.
TRACKED_ITEMS = 10000


def approx_distinct_terms(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """``n_terms, n_documents``: sketched number of distinct letter tokens, exact documents.

    Neither number depends on repeated lines, so the lines are not de-duplicated.
    """
    lines = read_report_lines(spark, tables_dir)
    # Counted apart: beside an exact distinct count, Spark would keep a sketch per document.
    n_documents = lines.select(F.count_distinct(file_basename("file_path")).cast("long")).scalar()
    terms = lines.select(F.explode(letter_tokens("line")).alias("term"))
    sketch = terms.agg(F.approx_count_distinct("term", rsd).cast("long").alias("n_terms"))
    return sketch.select("n_terms", n_documents.alias("n_documents"))


def approx_report_document_frequency(spark: SparkSession, tables_dir: str, share: float = COMMON_SHARE) -> DataFrame:
    """``term, document_count`` of every term found in at least ``share`` of the documents.

    A term is on at least as many lines as in documents, so lines are counted first (one counter
    per term and task), and only terms on enough lines go into the distinct
    (document, term) pairs that are counted exactly. Repeated lines change neither step's outcome.
    """
    lines = read_report_lines(spark, tables_dir)
    n_docs = lines.select(F.count_distinct(file_basename("file_path"))).scalar()
    on_lines = lines.select(
        file_basename("file_path").alias("file_name"), F.explode(F.array_distinct(letter_tokens("line"))).alias("term")
    )
    frequent = on_lines.groupBy("term").agg(F.count(F.lit(1)).alias("n_lines")).where(F.col("n_lines") >= F.lit(share) * n_docs)
    df = stats.document_frequency(on_lines.join(frequent.select("term"), "term", "left_semi").distinct())
    return df.where(F.col("document_count") >= F.lit(share) * n_docs).select(
        "term", F.col("document_count").cast("long")
    )


def approx_top_terms(spark: SparkSession, tables_dir: str, n: int = TOP_TERMS, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """``term, total_tf``: the ``n`` most frequent letter tokens from a frequent-items sketch.

    ``approx_top_k`` keeps a mergeable frequent-items sketch of at most
    ``tracked`` items per task and merges the sketches, so memory stays bounded
    however many distinct terms there are. With 10,000 tracked items a count is
    off by at most about 0.02% of all tokens. Lines are de-duplicated first,
    because repeated rows must count once.
    """
    tokens = documents.line_tokens(read_report_lines(spark, tables_dir))
    sketch = tokens.select(F.explode("tokens").alias("term")).agg(
        F.expr(f"approx_top_k(term, {int(n)}, {int(tracked)})").alias("top")
    )
    return sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("long").alias("total_tf")
    )
