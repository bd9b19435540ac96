"""Jobs over the report folder: cleaning, tokens, documents, ids and statistics.

Every job here reads ``report_lines`` (one row per line of a report file) from
a tables folder and returns a DataFrame. Jobs whose result is a stage of the
corpus pipeline also store it, under a fresh folder of the session's output
area, and return the stored copy.

Documents are keyed by the base name of the file path; repeated rows of a line
count once; a null line is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.stopwords import ENGLISH_STOP_WORDS
from corpuslab.functions.text import file_basename
from corpuslab.operators import documents, stats
from corpuslab.operators.sampling import preview
from corpuslab.operators.summaries import histogram
from corpuslab.session import new_run_dir
from corpuslab.sources.delimited import write_tsv
from corpuslab.sources.sinks import write_parquet
from corpuslab.sources.tables import read_report_files, read_report_lines


def cleaned_corpus(lines: DataFrame, stop_words=None) -> DataFrame:
    """``file_name, all_words, all_word_lengths`` for every document of ``lines``."""
    return documents.clean_documents(lines, stop_words=stop_words)


def clean_reports_to(spark: SparkSession, tables_dir: str, out_path: str, stop_words=None, show: bool = True) -> DataFrame:
    """Clean the report folder into one row per document, store it at ``out_path``."""
    lines = read_report_lines(spark, tables_dir)
    stored = write_parquet(cleaned_corpus(lines, stop_words), out_path)
    if show:
        preview(stored, ["file_name"]).show(truncate=80)
    return stored


def clean_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned corpus: letter tokens of every document, in line order, and their lengths."""
    return clean_reports_to(spark, tables_dir, new_run_dir(spark, "cleaned"))


def clean_reports_without_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`clean_reports`, with English stop words removed before the length filter."""
    return clean_reports_to(
        spark, tables_dir, new_run_dir(spark, "cleaned_without_stop_words"), stop_words=ENGLISH_STOP_WORDS
    )


def tokenize_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, line_no, file_name, tokens``: letter tokens of every distinct line.

    They are stored first, so that lines are tokenised once and in parallel, even
    if the result is read several times or gathered into a single file.
    """
    tokens = documents.line_tokens(read_report_lines(spark, tables_dir))
    return write_parquet(tokens.select("file_path", "line_no", "file_name", "tokens"), new_run_dir(spark, "line_tokens"))


def report_basenames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, file_name, paths_sharing_name``: base names and how many paths share each."""
    paths = read_report_lines(spark, tables_dir).select("file_path").distinct()
    named = paths.select("file_path", file_basename("file_path").alias("file_name"))
    sharing = named.groupBy("file_name").agg(F.count(F.lit(1)).alias("paths_sharing_name"))
    return named.join(sharing, "file_name").select("file_path", "file_name", "paths_sharing_name")


def whole_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, text, n_lines``: every report file as one LF-joined record."""
    return documents.whole_texts(read_report_lines(spark, tables_dir))


def assign_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, id``: dense ids of the documents in ascending name order."""
    names = read_report_lines(spark, tables_dir).select(file_basename("file_path").alias("file_name"))
    return documents.assign_dense_ids(names, "file_name", "id")


def latest_deliveries(files: DataFrame) -> DataFrame:
    """``file_path, size_bytes, modified_at, landed_at, deliveries``: current delivery per path.

    The latest delivery has the greatest ``landed_at``, then ``modified_at``, then
    ``size_bytes``; exact repeated log rows count once in ``deliveries``.
    """
    distinct_rows = files.select("file_path", "size_bytes", "modified_at", "landed_at").distinct()
    latest = distinct_rows.groupBy("file_path").agg(
        F.max(F.struct("landed_at", "modified_at", "size_bytes")).alias("_latest"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return latest.select(
        "file_path",
        F.col("_latest.size_bytes").alias("size_bytes"),
        F.col("_latest.modified_at").alias("modified_at"),
        F.col("_latest.landed_at").alias("landed_at"),
        "deliveries",
    )


def check_report_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths with lines but no delivery, and delivered paths without lines."""
    log = latest_deliveries(read_report_files(spark, tables_dir)).select(
        "file_path", F.col("size_bytes").alias("latest_size"), F.lit(True).alias("in_log")
    )
    content = read_report_lines(spark, tables_dir).select("file_path").distinct().withColumn("has_lines", F.lit(True))
    both = log.join(content, "file_path", "full_outer")
    return both.select(
        "file_path",
        F.coalesce("in_log", F.lit(False)).alias("in_log"),
        F.coalesce("has_lines", F.lit(False)).alias("has_lines"),
        "latest_size",
    ).where(F.col("in_log") != F.col("has_lines"))


def report_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, term, tf``: occurrences of every letter token per document."""
    return stats.term_counts(documents.line_tokens(read_report_lines(spark, tables_dir)))


def report_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, total_tf, document_count``: corpus totals of every letter token."""
    return stats.term_stats(report_term_counts(spark, tables_dir))


def report_df_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bin, lo, hi, n``: 20-bin histogram of every term's document count, no sampling."""
    return histogram(report_term_stats(spark, tables_dir), "document_count", bins=20)


def report_distinct_word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, term``: each word-character token once per report file."""
    lines = read_report_lines(spark, tables_dir)
    return documents.distinct_word_tokens(lines, key="file_path")


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """``term, document_count`` of word tokens, one document per file path.

    Word tokens never span a line break, so each file's distinct tokens are the
    union of its lines' tokens: the count needs no whole-file record, and a huge
    file is spread over as many tasks as its lines.
    """
    return stats.document_frequency(documents.distinct_word_tokens(lines, key="file_path"))


def word_document_frequency_of_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, document_count`` of word tokens over the report files of ``tables_dir``."""
    return word_document_frequency(read_report_lines(spark, tables_dir))


def doc_frequency_job_to(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write ``term<TAB>document_count`` text at ``out_path`` (which must not exist) and return the counts."""
    df = word_document_frequency(read_report_lines(spark, tables_dir))
    write_tsv(df, "term", "document_count", out_path)
    from corpuslab.sources.delimited import read_tsv_pairs

    return read_tsv_pairs(spark, out_path, "term", "document_count", "bigint")


def doc_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency of word tokens over report files, written as TSV text."""
    return doc_frequency_job_to(spark, tables_dir, new_run_dir(spark, "doc_frequency"))


def report_plain_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, document_count, idf``: ``ln(N / df)`` of word tokens, N = report files."""
    lines = read_report_lines(spark, tables_dir)
    # N as a scalar subquery: counted inside the same plan, no separate action.
    n_files = lines.select(F.count_distinct("file_path")).scalar()
    return stats.plain_idf(word_document_frequency(lines), n_files)


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word_length, n``: letter tokens of the whole corpus counted by length, repeats included.

    The corpus-wide view of the cleaned documents' ``all_word_lengths``; counted
    from distinct lines with partial aggregation, never from whole documents.
    """
    tokens = documents.line_tokens(read_report_lines(spark, tables_dir))
    lengths = tokens.select(F.explode("tokens").alias("t")).select(F.length("t").cast("int").alias("word_length"))
    return lengths.groupBy("word_length").agg(F.count(F.lit(1)).alias("n"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, n_tokens, n_terms``: letter tokens and distinct terms of every document.

    Documents without tokens have zeros. Built from the per-document term
    counts, so a huge document is summed across many tasks.
    """
    lines = read_report_lines(spark, tables_dir)
    counts = stats.term_counts(documents.line_tokens(lines))
    per_doc = counts.groupBy("file_name").agg(
        F.sum("tf").cast("long").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms")
    )
    names = lines.select(file_basename("file_path").alias("file_name")).distinct()
    return names.join(per_doc, "file_name", "left").select(
        "file_name",
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce("n_terms", F.lit(0)).cast("long").alias("n_terms"),
    )
