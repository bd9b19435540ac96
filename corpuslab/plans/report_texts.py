"""Jobs on whole report files: loading them as lines, and finding similar reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.functions.text import letter_tokens
from corpuslab.operators import features, stats
from corpuslab.operators.documents import assign_dense_ids_counted
from corpuslab.session import new_run_dir
from corpuslab.sources.sinks import write_parquet
from corpuslab.sources.tables import read_table

LINE_END = r"\r\n|\r|\n"


def text_lines(texts: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` of every ``.txt`` file in ``file_path, text``.

    Lines end at LF, CRLF or CR and are numbered from 0, empty ones included. A
    byte order mark at the start of a file is dropped.
    """
    text = F.regexp_replace("text", r"\A\x{FEFF}", "")
    parts = F.split(text, LINE_END)
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return texts.where(F.col("file_path").endswith(".txt")).select("file_path", F.posexplode(lines).alias("n", "line")).select(
        "file_path", F.col("n").cast("long").alias("line_no"), "line"
    )


def load_report_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, line_no, line``: the report files as a stored table of lines, input of all report jobs."""
    return write_parquet(text_lines(read_table(spark, tables_dir, "report_texts")), new_run_dir(spark, "report_lines"))


def most_similar(texts: DataFrame, n: int = 10) -> DataFrame:
    """``file_path, rank, similar_path, cosine``: the ``n`` texts closest to each by TF-IDF cosine.

    Only texts that share a vocabulary term are compared. A vocabulary term is in
    at most ``features.MAX_DF`` texts, so a term never gives more than the square
    of that number of products, however many texts there are.
    """
    spark = texts.sparkSession
    ids, n_docs = assign_dense_ids_counted(texts.select("file_path"), "file_path", "id")
    tokens = texts.select("file_path", letter_tokens("text").alias("tokens"))
    counts = write_parquet(stats.term_counts(tokens, key="file_path").join(ids, "file_path").select("id", "term", "tf"), new_run_dir(spark, "text_term_counts"))
    vocab = write_parquet(features.fit_vocabulary(stats.term_stats(counts)), new_run_dir(spark, "text_vocabulary"))
    kept = features.kept_counts(counts, vocab, key="id")
    cells = features.tfidf(kept, features.smoothed_idf(kept, vocab, n_docs)).where("tfidf > 0")
    lengths = cells.groupBy("id").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("length"))
    unit = cells.join(lengths, "id").select("id", "term_index", (F.col("tfidf") / F.col("length")).alias("w"))
    unit = write_parquet(unit, new_run_dir(spark, "text_vectors"))

    other = unit.select(F.col("id").alias("other"), "term_index", F.col("w").alias("v"))
    pairs = unit.join(other, "term_index").where("id < other").groupBy("id", "other").agg(F.sum(F.col("w") * F.col("v")).alias("cosine"))
    both = F.explode(F.array(F.struct("id", "other"), F.struct(F.col("other").alias("id"), F.col("id").alias("other"))))
    directed = pairs.select(both.alias("p"), "cosine").select("p.id", "p.other", "cosine")
    # Ids follow the order of paths, so they also break ties.
    nearest = Window.partitionBy("id").orderBy(F.round("cosine", 9).desc(), "other")
    top = directed.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= n)
    similar = ids.select(F.col("id").alias("other"), F.col("file_path").alias("similar_path"))
    return top.join(ids, "id").join(similar, "other").select("file_path", (F.col("n") - 1).alias("rank"), "similar_path", "cosine")


def similar_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, rank, similar_path, cosine``: the ten reports most like each report."""
    return most_similar(read_table(spark, tables_dir, "report_texts"))
