"""A stored search index over whole texts, and word searches answered from it alone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.functions.text import word_tokens
from corpuslab.operators import stats
from corpuslab.session import new_run_dir
from corpuslab.sources.sinks import write_parquet
from corpuslab.sources.tables import read_table

SEARCHES = ("cash flow", "Goodwill impairment", "net_profit 2023")


def build_search_index(texts: DataFrame, out_dir: str) -> None:
    """Store the index of ``file_path, text`` under ``out_dir``: from a table, or a folder read as whole files.

    ``terms`` holds every term's inverse document frequency, ``postings`` its
    weight in each text, divided by the length of the text's weights. Both lie in
    order of terms, so that a search reads only the row groups of its own terms;
    a common term's postings are spread over several files.
    """
    spark = texts.sparkSession
    tokens = texts.select("file_path", word_tokens("text").alias("tokens"))
    counts = write_parquet(stats.term_counts(tokens, key="file_path"), f"{out_dir}/counts")
    n_texts = texts.select(F.count("*")).scalar()
    idf = stats.plain_idf(counts.groupBy("term").agg(F.count("*").alias("document_count")), n_texts)
    terms = write_parquet(idf.select("term", "idf").repartitionByRange("term").sortWithinPartitions("term"), f"{out_dir}/terms")
    weights = counts.join(terms.where("idf > 0"), "term").select("term", "file_path", (F.col("tf") * F.col("idf")).alias("w"))
    lengths = weights.groupBy("file_path").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    postings = weights.join(lengths, "file_path").select("term", "file_path", (F.col("w") / F.col("length")).alias("weight"))
    write_parquet(postings.repartitionByRange("term", "file_path").sortWithinPartitions("term", "file_path"), f"{out_dir}/postings")


def search(spark: SparkSession, index_dir: str, searches: Iterable[str], n: int = 10) -> DataFrame:
    """``search, rank, file_path, score``: the ``n`` texts closest to each search by the cosine of their weights.

    Case, order and punctuation of the words don't matter. Words that no text has
    are left out of a search, and a search without matches has no rows.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    words = asked.select("search", F.explode(word_tokens("search")).alias("term")).groupBy("search", "term").agg(F.count("*").alias("tf"))
    # The words of the searches alone; as literals they reach the scans of both tables.
    listed = F.col("term").isin([r["term"] for r in words.select("term").distinct().collect()])
    terms = spark.read.parquet(f"{index_dir}/terms").where(listed)
    weights = words.join(terms, "term").select("search", "term", (F.col("tf") * F.col("idf")).alias("q"))
    lengths = weights.groupBy("search").agg(F.sqrt(F.sum(F.col("q") * F.col("q"))).alias("length"))
    postings = spark.read.parquet(f"{index_dir}/postings").where(listed)
    products = postings.join(F.broadcast(weights.join(lengths, "search")), "term")  # one row per word of a search
    scores = products.groupBy("search", "file_path").agg(F.sum(F.col("q") / F.col("length") * F.col("weight")).alias("score"))
    best = Window.partitionBy("search").orderBy(F.round("score", 9).desc(), "file_path")
    top = scores.where("score > 0").withColumn("n", F.row_number().over(best)).where(F.col("n") <= n)
    return top.select("search", (F.col("n") - 1).alias("rank"), "file_path", "score")


def search_reports(spark: SparkSession, tables_dir: str, searches: Iterable[str] = SEARCHES) -> DataFrame:
    """``search, rank, file_path, score``: the ten reports that answer each word search best, from a stored index."""
    index_dir = new_run_dir(spark, "search_index")
    build_search_index(read_table(spark, tables_dir, "report_texts"), index_dir)
    return search(spark, index_dir, searches)
