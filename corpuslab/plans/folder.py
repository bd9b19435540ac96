"""The corpus jobs run straight from a folder of text files, one file per document.

The folder is read line by line (:func:`corpuslab.sources.textfiles.scan_text_lines`),
so a large file is split across tasks; the document-frequency job reads each
file as one unsplit record. Documents are keyed by base name, as in the
table-based jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.stopwords import ENGLISH_STOP_WORDS
from corpuslab.functions.text import letter_tokens, token_lengths
from corpuslab.operators import documents, stats
from corpuslab.sources.delimited import write_tsv
from corpuslab.sources.sinks import write_parquet
from corpuslab.sources.textfiles import scan_text_lines, scan_whole_files


def clean_folder(spark: SparkSession, folder: str, out_path: str, stop_words=None) -> DataFrame:
    """``file_name, all_words, all_word_lengths`` of every file, stored at ``out_path``.

    Each file split is one ordering chunk: lines are sorted by position inside
    their split and splits by their byte offset.
    """
    lines = scan_text_lines(spark, folder)
    tokens = lines.select(
        "file_path",
        "file_name",
        "line_no",
        F.col("block_start").alias("_chunk"),
        letter_tokens("line", stop_words=stop_words).alias("tokens"),
    )
    docs = documents.assemble_documents(tokens, chunk_col="_chunk")
    cleaned = docs.select("file_name", "all_words", token_lengths("all_words").alias("all_word_lengths"))
    return write_parquet(cleaned, out_path)


def folder_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """``term, total_tf, document_count`` of the letter tokens of every file."""
    lines = scan_text_lines(spark, folder)
    return stats.term_stats(stats.term_counts(documents.line_tokens(lines, dedupe=False)))


def topic_words_of_folder(
    spark: SparkSession,
    folder: str,
    k: int = 12,
    max_iter: int = 500,
    seed: int = 1234,
    n_terms: int = 30,
    stop_words=ENGLISH_STOP_WORDS,
) -> DataFrame:
    """``topic, rank, term, weight``: from a folder of reports to the words of each topic."""
    from corpuslab.plans.topics import topic_words

    lines = scan_text_lines(spark, folder).select("file_path", "line_no", "line")
    return topic_words(lines, k=k, max_iter=max_iter, seed=seed, n_terms=n_terms, stop_words=stop_words)


def doc_frequency_of_folder(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Word-token document frequency of every file, each read as one unsplit record.

    Writes ``term<TAB>document_count`` text at ``out_path``, which must not exist.
    """
    texts = scan_whole_files(spark, folder).select("file_path", F.col("text").alias("line"))
    df = stats.document_frequency(documents.distinct_word_tokens(texts, key="file_path"))
    write_tsv(df, "term", "document_count", out_path)
    return df


def plain_idf_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``term, document_count, idf``: unsmoothed IDF of word tokens, N = files in the folder."""
    texts = scan_whole_files(spark, folder).select("file_path", F.col("text").alias("line"))
    n_files = texts.select("file_path").distinct().count()
    df = stats.document_frequency(documents.distinct_word_tokens(texts, key="file_path"))
    return stats.plain_idf(df, n_files)
