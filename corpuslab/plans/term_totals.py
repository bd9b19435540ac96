"""Jobs over the aggregated term statistics table ``term_totals``.

Rankings, a reproducible 10,000-term sample and the distribution summaries the
term chart shows: a 20-bin histogram of document counts and the kernel density
curve over it. The deciles job replaces the sample with a bounded-error sketch
over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.operators.ranking import global_row_number
from corpuslab.operators.sampling import sample_n, top_n
from corpuslab.operators.summaries import histogram, histogram_density
from corpuslab.sources.tables import read_table

SAMPLE_SIZE = 10000
SAMPLE_SEED = 42


def by_document_count() -> list:
    """Document count descending, then term ascending (UTF-8 bytes)."""
    return [F.desc("document_count"), F.asc("term")]


def _term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "term_totals")


def top_terms(stats: DataFrame, n: int = 5) -> DataFrame:
    """``rank, term, total_tf, document_count``: the ``n`` terms in the most documents."""
    return top_n(stats, by_document_count(), n).select("rank", "term", "total_tf", "document_count")


def top_terms_by_document_count(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """The five terms found in the most documents; prints the schema and the rows."""
    top = top_terms(_term_totals(spark, tables_dir), 5)
    if show:
        top.printSchema()
        top.show(5, truncate=False)
    return top


def rank_term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rank, term, total_tf, document_count`` for every term, ranked without a one-task sort."""
    stats = _term_totals(spark, tables_dir)
    ranked = global_row_number(stats, by_document_count(), out_col="rank")
    return ranked.select("rank", "term", "total_tf", "document_count")


def sample_term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly 10,000 terms (all if fewer), drawn by a seeded key hash."""
    return sample_n(_term_totals(spark, tables_dir), "term", SAMPLE_SIZE, SAMPLE_SEED)


def term_stats_report(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """``bin, lo, hi, n``: 20-bin histogram of the sample's document counts."""
    if show:
        top_terms(_term_totals(spark, tables_dir), 5).show(5, truncate=False)
    return histogram(sample_term_totals(spark, tables_dir), "document_count", bins=20)


def term_count_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``grid_index, x, density, scaled``: KDE of the sample's document counts on 200 points."""
    return histogram_density(sample_term_totals(spark, tables_dir), "document_count", grid=200, bins=20)


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_term_totals_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 100000) -> DataFrame:
    """``p, value``: deciles of document counts from a quantile sketch of the whole table.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is at
    most ``n / accuracy``, here 0.001% of the rows.
    """
    spark_df = _term_totals(spark, tables_dir)
    sketch = spark_df.agg(F.percentile_approx("document_count", DECILES, accuracy).alias("q"))
    return sketch.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in DECILES]), F.col("i") + 1).alias("p"),
        F.col("value").cast("long").alias("value"),
    )
