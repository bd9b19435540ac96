"""Which words spread from year to year, and which stand together as phrases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.functions.stopwords import ENGLISH_STOP_WORDS
from corpuslab.functions.text import MIN_TOKEN_LENGTH, file_basename, letter_tokens
from corpuslab.operators.documents import distinct_lines, line_tokens
from corpuslab.plans.topics import report_years
from corpuslab.session import new_run_dir
from corpuslab.sources.sinks import write_parquet
from corpuslab.sources.tables import read_report_files, read_report_lines

EMERGING_TERMS = 20
MIN_PAIRS = 5
#: Log-likelihood ratios above this happen by chance once in a thousand cases.
MIN_SCORE = 10.83


def _whole(count: Column | str) -> Column:
    """A count as a decimal whose products with other counts stay exact."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(18,0)")


def emerging_terms(spark: SparkSession, tables_dir: str, n: int = EMERGING_TERMS) -> DataFrame:
    """``year, rank, term, share, previous_share``: the terms whose share of documents rose most since the year before.

    Only years that have documents in the preceding calendar year as well are
    listed. Documents without a delivery have no year and are left out. Rises
    are compared as fractions, so rounding decides no rank; ties go by term.
    """
    lines = read_report_lines(spark, tables_dir)
    years = report_years(read_report_files(spark, tables_dir)).where("year IS NOT NULL")
    names = lines.select(file_basename("file_path").alias("file_name")).distinct()
    sizes = names.join(years, "file_name").groupBy("year").agg(F.count("*").alias("size"))
    before = sizes.select((F.col("year") + 1).alias("year"), F.col("size").alias("previous_size"))

    tokens = line_tokens(lines, stop_words=ENGLISH_STOP_WORDS)
    terms = tokens.select("file_name", F.explode(F.array_distinct("tokens")).alias("term")).distinct()
    counts = terms.join(years, "file_name").groupBy("year", "term").agg(F.count("*").alias("n"))
    # Each count also stands beside the next year's, so one aggregation pairs them without a join by term.
    none = F.lit(0).cast("long")
    twice = F.array(
        F.struct("year", F.col("n").alias("n"), none.alias("previous")),
        F.struct((F.col("year") + 1).alias("year"), none.alias("n"), F.col("n").alias("previous")),
    )
    paired = counts.select("term", F.inline(twice)).groupBy("year", "term").agg(F.sum("n").alias("n"), F.sum("previous").alias("previous"))
    # One row per year on this side.
    shares = paired.join(sizes.join(before, "year"), "year")
    # Both sizes are the same for all terms of a year, so the numerators have the order of the rises.
    rise = _whole("n") * _whole("previous_size") - _whole("previous") * _whole("size")
    order = Window.partitionBy("year").orderBy(F.col("rise").desc(), "term")
    top = shares.withColumn("rise", rise).where("rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.select(
        "year", (F.col("rank") - 1).alias("rank"), "term", (F.col("n") / F.col("size")).alias("share"), (F.col("previous") / F.col("previous_size")).alias("previous_share")
    )


def phrases(lines: DataFrame, min_pairs: int = MIN_PAIRS, min_score: float = MIN_SCORE) -> DataFrame:
    """``first_word, second_word, pair_count, score``: neighbouring words that stand together more often than by chance.

    The score is the log-likelihood ratio of "starts with the first word" against
    "ends with the second", over all neighbouring words of all lines. Short words
    and stop words count as neighbours, but no phrase has one.
    """
    words = distinct_lines(lines).select(letter_tokens("line", min_len=1).alias("w")).where(F.size("w") > 1)
    neighbours = F.arrays_zip(F.slice("w", 1, F.size("w") - 1).alias("first_word"), F.slice("w", 2, F.size("w") - 1).alias("second_word"))
    counted = words.select(F.inline(neighbours)).groupBy("first_word", "second_word").agg(F.count("*").alias("pair_count"))
    pairs = write_parquet(counted, new_run_dir(lines.sparkSession, "word_pairs"))

    def long_enough(word: str) -> Column:
        return (F.length(word) >= MIN_TOKEN_LENGTH) & ~F.col(word).isin(list(ENGLISH_STOP_WORDS))

    total = pairs.select(F.sum("pair_count")).scalar()
    candidates = pairs.where((F.col("pair_count") >= min_pairs) & long_enough("first_word") & long_enough("second_word"))
    table = (
        candidates.join(pairs.groupBy("first_word").agg(F.sum("pair_count").alias("f")), "first_word")
        .join(pairs.groupBy("second_word").agg(F.sum("pair_count").alias("s")), "second_word")
        .withColumn("total", total)
        .withColumn("excess", _whole("pair_count") * _whole("total") - _whole("f") * _whole("s"))
        .where("excess > 0")
    )
    a, f, s, n = (F.col(c).cast("double") for c in ("pair_count", "f", "s", "total"))
    excess = F.col("excess").cast("double")

    def cell(observed: Column, rows: Column, columns: Column, sign: int) -> Column:
        # log1p of the excess over the expected count keeps its digits where both counts are huge.
        return F.when(observed > 0, observed * F.log1p(sign * excess / (rows * columns))).otherwise(0.0)

    score = 2 * (cell(a, f, s, 1) + cell(f - a, f, n - s, -1) + cell(s - a, n - f, s, -1) + cell(n - f - s + a, n - f, n - s, 1))
    return table.select("first_word", "second_word", "pair_count", score.alias("score")).where(F.col("score") >= min_score)


def report_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``first_word, second_word, pair_count, score``: the fixed two-word phrases of the report lines."""
    return phrases(read_report_lines(spark, tables_dir))
