"""Corpus statistics: term counts, per-term totals, document frequency and IDF.

Every aggregation here is a ``groupBy`` with map-side partial aggregation, so a
hot term or a huge document is combined inside each task before the shuffle;
the shuffle carries at most one row per (task, key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def term_counts(tokens: DataFrame, key: str = "file_name", tokens_col: str = "tokens") -> DataFrame:
    """``key, term, tf``: occurrences of every token in every document.

    ``tokens`` holds one token array per row (a line or a whole document) and
    must already be free of repeated lines.
    """
    exploded = tokens.select(key, F.explode(tokens_col).alias("term"))
    return exploded.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_stats(counts: DataFrame, key: str = "file_name") -> DataFrame:
    """``term, total_tf, document_count`` from ``key, term, tf`` triples.

    ``document_count`` counts documents whose tf is above zero, so a term seen
    only with zero counts gets ``0, 0``.
    """
    return counts.groupBy("term").agg(
        F.sum("tf").cast("long").alias("total_tf"),
        F.count(F.when(F.col("tf") > 0, F.lit(1))).cast("long").alias("document_count"),
    )


def document_frequency(doc_terms: DataFrame) -> DataFrame:
    """``term, document_count`` from distinct ``(document, term)`` pairs."""
    return doc_terms.groupBy("term").agg(F.count(F.lit(1)).alias("document_count"))


def plain_idf(doc_freq: DataFrame, total_docs: int | F.Column) -> DataFrame:
    """``term, document_count, idf`` with ``idf = ln(N / df)``; rows with ``df = 0`` are dropped.

    ``total_docs`` is a number or a scalar column (for example a scalar
    subquery counting the corpus inside the same plan).

    The IDF is negative when ``df > N`` and NaN when ``df < 0``, as the formula
    gives; no smoothing is applied.
    """
    n = total_docs if isinstance(total_docs, F.Column) else F.lit(float(total_docs))
    ratio = n.cast("double") / F.col("document_count").cast("double")
    idf = F.when(ratio < 0, F.lit(float("nan"))).otherwise(F.log(ratio))
    return doc_freq.where(F.col("document_count") != 0).withColumn("idf", idf)


def doc_term_bags(triples: DataFrame, key: str = "doc") -> DataFrame:
    """``key, bag, n_terms``: one ``map<term, summed tf>`` per document.

    Repeated (document, term) lines are summed first, with partial aggregation,
    so the per-document collect sees one entry per distinct term.
    """
    summed = triples.groupBy(key, "term").agg(F.sum("tf").cast("long").alias("tf"))
    return summed.groupBy(key).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("term", "tf")))).alias("bag"),
        F.count(F.lit(1)).alias("n_terms"),
    )


def summed_term_counts(triples: DataFrame, key: str = "doc") -> DataFrame:
    """``key, term, tf`` with repeated (document, term) rows summed."""
    return triples.groupBy(key, "term").agg(F.sum("tf").cast("long").alias("tf"))
