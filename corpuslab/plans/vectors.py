"""Vocabulary, count vectors and TF-IDF of the report corpus.

:func:`build_features` runs the shared part once: letter tokens, term counts,
document ids, the vocabulary and the kept counts (``tf >= min_tf``). The
per-term counts are stored as a table because both the vocabulary fit and the
vectorisation read them. The vocabulary itself is collected to the driver: it
is capped by its ``size`` parameter and must become a saved model anyway.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.text import file_basename
from corpuslab.operators import documents, features, stats
from corpuslab.operators.sampling import preview
from corpuslab.session import new_run_dir
from corpuslab.sources.sinks import load_vocabulary_model, save_vocabulary_model, vocabulary_frame, write_parquet
from corpuslab.sources.tables import read_report_lines, read_table

#: How the vocabulary is chosen, as stored with its model.
FIT_PARAMS = {"vocabSize": features.VOCAB_SIZE, "minDF": float(features.MIN_DF), "maxDF": float(features.MAX_DF)}


@dataclass
class ReportFeatures:
    """The shared intermediate tables of one vectorisation."""

    tokens: DataFrame  # file_path, line_no, file_name, tokens (distinct lines)
    counts: DataFrame  # file_name, term, tf
    doc_ids: DataFrame  # file_name, id
    n_docs: int
    vocab: DataFrame  # term_index, term, total_tf, document_count
    terms: list[str]
    kept: DataFrame  # id, file_name, term_index, term, tf
    idf: DataFrame  # term_index, term, document_count, idf
    min_tf: int


def build_features(
    lines: DataFrame,
    stop_words=None,
    size: int = features.VOCAB_SIZE,
    min_df: float = features.MIN_DF,
    max_df: float = features.MAX_DF,
    min_tf: int = features.MIN_TF,
) -> ReportFeatures:
    """Tokens, counts, ids, vocabulary, kept counts and smoothed IDF of ``lines``."""
    spark = lines.sparkSession
    tokens = documents.line_tokens(lines, stop_words=stop_words)
    counts = write_parquet(stats.term_counts(tokens), new_run_dir(spark, "term_counts"))
    names = lines.select(file_basename("file_path").alias("file_name"))
    doc_ids, n_docs = documents.assign_dense_ids_counted(names, "file_name", "id")
    fitted = features.fit_vocabulary(stats.term_stats(counts), size=size, min_df=min_df, max_df=max_df, n_docs=n_docs)
    rows = fitted.orderBy("term_index").collect()
    if not rows:
        raise ValueError("the vocabulary is empty: no term has a document count inside the band")
    vocab = spark.createDataFrame(
        [(r["term_index"], r["term"], r["total_tf"], r["document_count"]) for r in rows],
        "term_index int, term string, total_tf bigint, document_count bigint",
    )
    kept = features.kept_counts(counts, vocab, min_tf=min_tf).join(doc_ids, "file_name").select(
        "id", "file_name", "term_index", "term", "tf"
    )
    idf = features.smoothed_idf(kept, vocab, n_docs)
    return ReportFeatures(tokens, counts, doc_ids, n_docs, vocab, [r["term"] for r in rows], kept, idf, min_tf)


def vector_rows(feats: ReportFeatures) -> DataFrame:
    """``id, file_name, term_index, term, tf, tfidf``: one row per kept cell."""
    return features.tfidf(feats.kept, feats.idf).select("id", "file_name", "term_index", "term", "tf", "tfidf")


def count_vectors(feats: ReportFeatures, value_col: str = "tf", out_col: str = "features") -> DataFrame:
    """``id, <out_col>``: sparse vectors of every document, empty ones included."""
    cells = vector_rows(feats) if value_col == "tfidf" else feats.kept
    return features.to_sparse_vectors(cells, feats.doc_ids, len(feats.terms), value_col=value_col, out_col=out_col)


def vectorize_reports_to(spark: SparkSession, tables_dir: str, out_dir: str, show: bool = True) -> DataFrame:
    """Fit the vocabulary and store the model, long rows, count vectors and TF-IDF vectors under ``out_dir``.

    The long rows are written first and both vector columns are built from the
    stored copy in one aggregation, so counts and IDF are computed once.
    """
    from corpuslab.operators.documents import clean_documents

    lines = read_report_lines(spark, tables_dir)
    feats = build_features(lines)
    save_vocabulary_model(feats.terms, f"{out_dir}/vocabulary_model", min_tf=float(feats.min_tf), **FIT_PARAMS)
    stored = write_parquet(vector_rows(feats), f"{out_dir}/vector_rows")
    vecs = features.to_sparse_vector_columns(stored, feats.doc_ids, len(feats.terms), {"features": "tf", "tfidf": "tfidf"})
    vecs = vecs.join(feats.doc_ids, "id").persist(StorageLevel.MEMORY_AND_DISK)
    cleaned = clean_documents(lines)
    write_parquet(
        vecs.join(cleaned, "file_name").select("id", "file_name", "all_words", "all_word_lengths", "features"),
        f"{out_dir}/count_vectors",
    )
    write_parquet(vecs.select("id", "file_name", "tfidf"), f"{out_dir}/tfidf_vectors")
    vecs.unpersist()
    if show:
        preview(stored, ["id", "term_index"]).show(truncate=60)
    return stored


def vectorize_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, file_name, term_index, term, tf, tfidf``: count and TF-IDF cells of every document."""
    return vectorize_reports_to(spark, tables_dir, new_run_dir(spark, "vectorize"))


def fit_report_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term_index, term, total_tf, document_count``: the fitted vocabulary, also saved as a model."""
    feats = build_features(read_report_lines(spark, tables_dir))
    save_vocabulary_model(feats.terms, new_run_dir(spark, "vocabulary_model"), min_tf=float(feats.min_tf), **FIT_PARAMS)
    return feats.vocab


def report_smoothed_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term_index, term, document_count, idf`` of every vocabulary term, counted after ``min_tf``."""
    return build_features(read_report_lines(spark, tables_dir)).idf


def top_tfidf_terms_per_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """``file_name, rank, term_index, term, tfidf``: each document's ``n`` heaviest TF-IDF terms.

    A document has at most one row per vocabulary term, so each window group is
    bounded by the vocabulary size; filtering on the row number itself lets
    Spark keep only the top ``n`` per document in every task before the shuffle.
    """
    from pyspark.sql import Window

    rows = vector_rows(build_features(read_report_lines(spark, tables_dir)))
    w = Window.partitionBy("id").orderBy(F.desc("tfidf"), F.asc("term_index"))
    ranked = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return ranked.select("file_name", (F.col("_rn") - 1).cast("int").alias("rank"), "term_index", "term", "tfidf")


def unused_vocabulary_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary terms with no kept count in any document."""
    feats = build_features(read_report_lines(spark, tables_dir))
    used = feats.kept.select("term_index").distinct()
    return feats.vocab.join(used, "term_index", "left_anti").select("term_index", "term", "total_tf", "document_count")


def reports_with_empty_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, file_name, n_tokens``: documents whose count vector is empty."""
    feats = build_features(read_report_lines(spark, tables_dir))
    non_empty = feats.kept.select("id").distinct()
    n_tokens = feats.tokens.groupBy("file_name").agg(F.sum(F.size("tokens")).cast("long").alias("n_tokens"))
    return (
        feats.doc_ids.join(non_empty, "id", "left_anti")
        .join(n_tokens, "file_name", "left")
        .select("id", "file_name", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))
    )


def vectorize_with_vocabulary(lines: DataFrame, vocab: DataFrame, min_tf: int = features.MIN_TF) -> DataFrame:
    """``file_name, term_index, term, tf`` of ``lines`` against a given vocabulary."""
    counts = stats.term_counts(documents.line_tokens(lines))
    return features.kept_counts(counts, vocab, min_tf=min_tf)


def vectorize_with_saved_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count cells of the reports against the saved vocabulary table, ``tf >= 2``."""
    vocab = read_table(spark, tables_dir, "vocab_model")
    return vectorize_with_vocabulary(read_report_lines(spark, tables_dir), vocab)


def vectorize_with_vocabulary_model(spark: SparkSession, lines: DataFrame, model_path: str) -> DataFrame:
    """Count cells against a saved ``CountVectorizerModel``; its ``minTF`` applies."""
    model = load_vocabulary_model(model_path)
    vocab = vocabulary_frame(spark, model)
    return vectorize_with_vocabulary(lines, vocab, min_tf=int(model.getMinTF()))


def word_length_histogram_of(vector_table: DataFrame, vocab: DataFrame) -> DataFrame:
    """``word_length, n``: kept (document, term) cells counted by the term's length.

    The count itself is ignored: a term counts once per document. ``vocab`` is
    vocabulary-sized and broadcast.
    """
    cells = vector_table.select(F.explode(F.col("features_unwrapped.indices")).alias("term_index"))
    lengths = F.broadcast(vocab.select("term_index", F.length("term").cast("int").alias("word_length")))
    return cells.join(lengths, "term_index").groupBy("word_length").agg(F.count(F.lit(1)).alias("n"))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word_length, n``: vocabulary word lengths over the non-zero count-vector cells.

    Runs the vectorisation, then reloads the stored vocabulary model and count
    vectors, as a later analysis step would.
    """
    out_dir = new_run_dir(spark, "word_length_histogram")
    vectorize_reports_to(spark, tables_dir, out_dir, show=False)
    model = load_vocabulary_model(f"{out_dir}/vocabulary_model")
    vocab = vocabulary_frame(spark, model)
    vectors = spark.read.parquet(f"{out_dir}/count_vectors").select(
        F.unwrap_udt("features").alias("features_unwrapped")
    )
    return word_length_histogram_of(vectors, vocab)
