"""Topic-model jobs on the report corpus: online and EM LDA, sweeps and inference.

Each fit starts from the vectorisation of :mod:`corpuslab.plans.vectors`, lays
the vectors out reproducibly (:func:`corpuslab.operators.topics.lda_input`) and
returns long tables of topic terms or document mixtures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.stopwords import ENGLISH_STOP_WORDS
from corpuslab.functions.text import file_basename
from corpuslab.operators import topics
from corpuslab.operators.inference import mixture_inference, summed_topic_gains
from corpuslab.operators.documents import assign_dense_ids
from corpuslab.operators.features import MAX_DF, MIN_DF
from corpuslab.plans.report_texts import text_lines
from corpuslab.plans.vectors import FIT_PARAMS, build_features, count_vectors, vectorize_with_vocabulary
from corpuslab.session import latest_output, new_run_dir
from corpuslab.sources.sinks import save_vocabulary_model, write_parquet
from corpuslab.sources.tables import read_report_files, read_report_lines, read_table, table_path

ONLINE_K = 12
ONLINE_MAX_ITER = 500
EM_K = 10
EM_MAX_ITER = 10
TOP_TERMS = 30
EM_TOP_TERMS = 10
SWEEP_KS = (8, 9, 12)


def _show_topics(described: DataFrame, vocab: DataFrame, n_terms: int) -> None:
    decoded = topics.decode_terms(described, vocab)
    decoded.groupBy("topic").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda r: r["term"]), " ").alias("terms")
    ).orderBy("topic").show(truncate=False)


def online_lda_job_to(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    value_col: str = "tf",
    k: int = ONLINE_K,
    max_iter: int = ONLINE_MAX_ITER,
    seed: int = topics.DEFAULT_SEED,
    show: bool = True,
) -> DataFrame:
    """Fit online LDA on count (``tf``) or TF-IDF (``tfidf``) vectors and store the mixtures.

    Writes the documents with their vectors and mixtures and the model under
    ``out_dir``; returns ``id, topic, weight`` read from the stored documents.
    """
    feats = build_features(read_report_lines(spark, tables_dir))
    vectors = count_vectors(feats, value_col=value_col, out_col="features")
    data = topics.lda_input(vectors, n_docs=feats.n_docs)
    model = topics.fit_online_lda(data, k=k, max_iter=max_iter, seed=seed)
    if show:
        _show_topics(topics.describe_topics(model, TOP_TERMS), feats.vocab, TOP_TERMS)
    documents = topics.mixture_arrays(model, data).join(feats.doc_ids, "id")
    stored = write_parquet(
        documents.select("id", "file_name", "features", "topicDistribution", "topic_distribution"),
        f"{out_dir}/documents",
    )
    topics.save_model(model, f"{out_dir}/model")
    data.unpersist()
    return stored.select("id", F.posexplode("topic_distribution").alias("topic", "weight")).select(
        "id", F.col("topic").cast("int").alias("topic"), "weight"
    )


def lda_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, topic, weight``: 12-topic online LDA mixtures from count vectors."""
    return online_lda_job_to(spark, tables_dir, new_run_dir(spark, "lda_counts"), value_col="tf")


def lda_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, topic, weight``: 12-topic online LDA mixtures from TF-IDF vectors."""
    return online_lda_job_to(spark, tables_dir, new_run_dir(spark, "lda_tfidf"), value_col="tfidf")


def topic_words(
    lines: DataFrame,
    k: int = ONLINE_K,
    max_iter: int = ONLINE_MAX_ITER,
    seed: int = topics.DEFAULT_SEED,
    n_terms: int = TOP_TERMS,
    stop_words=ENGLISH_STOP_WORDS,
    value_col: str = "tf",
    min_df: float = MIN_DF,
    max_df: float = MAX_DF,
) -> DataFrame:
    """``topic, rank, term_index, term, weight``: the words of each topic, from raw report lines in one job.

    Topics are fitted on counts (``tf``) or on ``tfidf`` weights. Document-count
    bounds below 1 are fractions of the number of documents.
    """
    feats = build_features(lines, stop_words=stop_words, min_df=min_df, max_df=max_df)
    data = topics.lda_input(count_vectors(feats, value_col=value_col), n_docs=feats.n_docs)
    model = topics.fit_online_lda(data, k=k, max_iter=max_iter, seed=seed)
    described = topics.describe_topics(model, n_terms)
    data.unpersist()
    return topics.decode_terms(described, feats.vocab).select("topic", "rank", "term_index", "term", "weight")


def report_topic_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: report folder to the 30 words of each of 12 topics, stop words removed."""
    return topic_words(read_report_lines(spark, tables_dir)).drop("term_index")


def report_topic_words_small_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, rank, term, weight`` where terms of 1% to 50% of the documents count, so few documents suffice."""
    return topic_words(read_report_lines(spark, tables_dir), min_df=0.01, max_df=0.5).drop("term_index")


def lda_tfidf_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, rank, term_index, term, weight``: the 30 heaviest terms of each topic fitted on TF-IDF weights."""
    return topic_words(read_report_lines(spark, tables_dir), stop_words=None, value_col="tfidf")


def store_topic_models(spark: SparkSession, tables_dir: str, out_dir: str, max_iter: int = ONLINE_MAX_ITER) -> None:
    """Fit topics on counts and on TF-IDF weights and store the vocabulary, topic terms and mixtures of both.

    The tables have the form of ``topic_model_terms`` and ``topic_mixtures``, with
    the model's name in each row.
    """
    feats = build_features(read_report_lines(spark, tables_dir))
    save_vocabulary_model(feats.terms, f"{out_dir}/vocabulary_model", min_tf=float(feats.min_tf), **FIT_PARAMS)
    terms, mixtures = [], []
    for name, value_col in (("counts", "tf"), ("tfidf", "tfidf")):
        data = topics.lda_input(count_vectors(feats, value_col=value_col), n_docs=feats.n_docs)
        model, label = topics.fit_online_lda(data, k=ONLINE_K, max_iter=max_iter), F.lit(name).alias("model")
        described = model.describeTopics(TOP_TERMS)
        terms.append(described.select(label, "topic", F.col("termIndices").alias("term_indices"), F.col("termWeights").alias("term_weights")))
        mixtures.append(topics.mixture_arrays(model, data).select(label, "id", "topic_distribution"))
    write_parquet(mixtures[0].union(mixtures[1]), f"{out_dir}/topic_mixtures")
    write_parquet(terms[0].union(terms[1]), f"{out_dir}/topic_model_terms")


def stored_topic_models(spark: SparkSession, table: str = "topic_model_terms") -> DataFrame:
    """The newest stored topic terms or ``topic_mixtures`` of both models, in any later session too."""
    return spark.read.parquet(latest_output(spark, "topic_models", table))


def topic_model_from_saved_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, topic, term_indices, term_weights`` of both report models, stored and read back."""
    run_dir = new_run_dir(spark, "topic_models")
    store_topic_models(spark, tables_dir, run_dir)
    return spark.read.parquet(f"{run_dir}/topic_model_terms")  # another run may have ended since


def lda_em_reports_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Fit 10-topic EM LDA on the count vectors, save it, decode its ten top words per topic."""
    feats = build_features(read_report_lines(spark, tables_dir))
    data = topics.lda_input(count_vectors(feats), n_docs=feats.n_docs)
    model = topics.fit_em_lda(data, k=EM_K, max_iter=EM_MAX_ITER, seed=topics.DEFAULT_SEED)
    topics.save_model(model, f"{out_dir}/model")
    described = topics.describe_topics(topics.load_model(f"{out_dir}/model"), EM_TOP_TERMS)
    data.unpersist()
    return topics.decode_terms(described, feats.vocab).select("topic", "rank", "term_index", "term", "weight")


def lda_em_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, rank, term_index, term, weight`` of a 10-topic EM fit on the report vectors."""
    return lda_em_reports_to(spark, tables_dir, new_run_dir(spark, "lda_em_reports"))


def lda_topic_count_sweep(spark: SparkSession, tables_dir: str, ks=SWEEP_KS, parallelism: int | None = None) -> DataFrame:
    """``k, topic, rank, term_index, term, weight``: online LDA for several topic counts.

    The vectors are built and laid out once and shared by every fit. The fits
    are independent, so they are submitted from ``parallelism`` driver threads
    at once (as model tuning does); each fit's result depends only on its input
    layout and seed, not on what runs beside it.
    """
    from concurrent.futures import ThreadPoolExecutor

    feats = build_features(read_report_lines(spark, tables_dir))
    data = topics.lda_input(count_vectors(feats), n_docs=feats.n_docs)

    def fit_and_describe(k: int):
        model = topics.fit_online_lda(data, k=k, max_iter=ONLINE_MAX_ITER, seed=topics.DEFAULT_SEED)
        described = topics.describe_topics(model, TOP_TERMS).withColumn("k", F.lit(int(k)))
        return [tuple(r) for r in described.collect()]

    with ThreadPoolExecutor(max_workers=parallelism or len(ks)) as pool:
        results = list(pool.map(fit_and_describe, ks))
    data.unpersist()
    # Small: k topics x 30 terms per fit.
    rows = [row for fit in results for row in fit]
    swept = spark.createDataFrame(rows, "topic int, rank int, term_index int, weight double, k int")
    return topics.decode_terms(swept, feats.vocab).select("k", "topic", "rank", "term_index", "term", "weight")


def infer_topics(model_path: str, lines: DataFrame, vocab: DataFrame, n_terms: int) -> DataFrame:
    """``file_name, topic, weight``: mixtures of new documents from a stored model, no refit.

    ``vocab`` must be the vocabulary the model was fitted on; terms outside it
    are ignored and documents without kept counts get all-zero mixtures.
    """
    from corpuslab.operators import features

    model = topics.load_model(model_path)
    cells = vectorize_with_vocabulary(lines, vocab)
    names = lines.select(file_basename("file_path").alias("file_name"))
    ids = assign_dense_ids(names, "file_name", "id")
    vectors = features.to_sparse_vectors(cells.join(ids, "file_name"), ids, n_terms)
    mixtures = topics.topic_mixtures(model, vectors)
    return mixtures.join(ids, "id").select("file_name", "topic", "weight")


def _bags(cells: DataFrame) -> DataFrame:
    """``file_name, terms, counts``: each document's kept counts as two arrays."""
    return cells.groupBy("file_name").agg(F.collect_list("term_index").alias("terms"), F.collect_list(F.col("tf").cast("double")).alias("counts"))


def _mixtures_of_stored_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, w``: every report's topic weights under the stored model, all 0 without a kept count."""
    lines = read_report_lines(spark, tables_dir)
    vocab = read_table(spark, tables_dir, "vocab_model")
    # One row per topic, one weight per vocabulary term: fixed with the model.
    model = spark.read.parquet(table_path(tables_dir, "saved_topic_model")).orderBy("topic").collect()
    infer = mixture_inference([r["doc_concentration"] for r in model], [r["term_weights"] for r in model])
    bags = _bags(vectorize_with_vocabulary(lines, vocab))
    names = lines.select(file_basename("file_path").alias("file_name")).distinct()
    return names.join(bags, "file_name", "left").select("file_name", infer("terms", "counts").alias("w"))


def infer_topics_new_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, topic, weight``: mixtures of all reports from the stored model, without a fit.

    Reports without a kept count of any vocabulary term get weight 0 on every topic.
    """
    return _mixtures_of_stored_model(spark, tables_dir).select("file_name", F.posexplode("w").alias("topic", "weight"))


def report_years(files: DataFrame) -> DataFrame:
    """``file_name, year``: the year (UTC) of the last change of any delivered file of a name."""
    day = F.floor(F.unix_seconds(F.max("modified_at")) / 86400).cast("int")
    return files.groupBy(file_basename("file_path").alias("file_name")).agg(F.year(F.date_from_unix_date(day)).alias("year"))


def topic_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``year, topic, n_documents, share``: how much of each year's reports every topic takes up.

    A report's year is that of the last change (UTC) of any delivered file of its
    name, null if none was delivered. Reports with no weight on any topic are left out.
    """
    years = report_years(read_report_files(spark, tables_dir))
    mixtures = _mixtures_of_stored_model(spark, tables_dir).where(F.exists("w", lambda x: x > 0))
    weights = mixtures.join(years, "file_name", "left").select("year", F.posexplode("w").alias("topic", "weight"))
    return weights.groupBy("year", "topic").agg(F.count("*").alias("n_documents"), F.avg("weight").alias("share"))


def update_topic_model_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Add what the reports say about each topic's terms to the stored model, and store the new model under ``out_dir``.

    The table ``saved_topic_model`` there has the form of the one that was read,
    which stays as it is.
    """
    vocab = read_table(spark, tables_dir, "vocab_model")
    saved = spark.read.parquet(table_path(tables_dir, "saved_topic_model"))
    model = saved.orderBy("topic").collect()  # one row per topic, one weight per vocabulary term
    cells = write_parquet(vectorize_with_vocabulary(read_report_lines(spark, tables_dir), vocab), new_run_dir(spark, "kept_counts"))
    gains = summed_topic_gains(_bags(cells), [r["topic"] for r in model], [r["doc_concentration"] for r in model], [r["term_weights"] for r in model])
    totals = cells.groupBy("term_index").agg(F.sum("tf").cast("long").alias("term_count"))
    weights = saved.select("topic", F.posexplode("term_weights").alias("term_index", "stored"))
    gain = F.coalesce("gain", F.lit(0.0))
    updated = weights.join(vocab, "term_index").join(totals, "term_index", "left").join(gains, ["topic", "term_index"], "left").select(
        "topic", "term_index", "term", F.coalesce("term_count", F.lit(0).cast("long")).alias("term_count"), gain.alias("gain"), (F.col("stored") + gain).alias("weight")
    )
    result = write_parquet(updated, f"{out_dir}/topic_term_gains")
    by_index = F.sort_array(F.collect_list(F.struct("term_index", "weight")))
    learned = result.groupBy("topic").agg(F.transform(by_index, lambda x: x["weight"]).alias("term_weights"))
    write_parquet(saved.select("topic", "doc_concentration").join(learned, "topic"), f"{out_dir}/saved_topic_model")
    return result


def update_topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, term_index, term, term_count, gain, weight``: the stored model after learning from the reports, without a refit."""
    return update_topic_model_to(spark, tables_dir, new_run_dir(spark, "updated_topic_model"))


def describe_folder_to(texts: DataFrame, out_dir: str, max_iter: int = ONLINE_MAX_ITER, n_terms: int = 10, min_df: float = MIN_DF) -> DataFrame:
    """``file_path, topic, weight, topic_terms``: what each text file is mainly about, by topics fitted on all of them.

    Stores the vocabulary, the model and all topic mixtures under ``out_dir``.
    Files without a kept count have no topic, weight 0 and no terms.
    """
    spark = texts.sparkSession
    lines = write_parquet(text_lines(texts), f"{out_dir}/report_lines")
    ids = write_parquet(assign_dense_ids(lines, "file_path", "file"), f"{out_dir}/files")
    # Documents go by base name; a number as the path keeps files of one name in different folders apart.
    numbered = lines.join(ids, "file_path").select(F.col("file").cast("string").alias("file_path"), "line_no", "line")
    feats = build_features(numbered, stop_words=ENGLISH_STOP_WORDS, min_df=min_df)
    save_vocabulary_model(feats.terms, f"{out_dir}/vocabulary_model", min_tf=float(feats.min_tf), **FIT_PARAMS | {"minDF": float(min_df)})
    data = topics.lda_input(count_vectors(feats), n_docs=feats.n_docs)
    model = topics.fit_online_lda(data, k=ONLINE_K, max_iter=max_iter)
    topics.save_model(model, f"{out_dir}/model")
    named = feats.doc_ids.select("id", F.col("file_name").cast("long").alias("file")).join(ids, "file")
    mixtures = topics.mixture_arrays(model, data).join(named, "id").select("file_path", "topic_distribution")
    mixtures = write_parquet(mixtures, f"{out_dir}/topic_mixtures")

    described = topics.decode_terms(topics.describe_topics(model, n_terms), feats.vocab)
    ranked = F.sort_array(F.collect_list(F.struct("rank", "term")))
    terms = described.groupBy("topic").agg(F.transform(ranked, lambda x: x["term"]).alias("topic_terms"))
    weight = F.array_max("topic_distribution")
    heaviest = F.when(weight > 0, F.array_position("topic_distribution", weight) - 1).cast("int")
    found = mixtures.select("file_path", heaviest.alias("topic"), weight.alias("weight")).join(F.broadcast(terms), "topic", "left")
    return found.select("file_path", "topic", "weight", F.coalesce("topic_terms", F.array().cast("array<string>")).alias("topic_terms"))


def describe_report_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, topic, weight, topic_terms``: the main topic of every report file, in words."""
    return describe_folder_to(read_table(spark, tables_dir, "report_texts"), new_run_dir(spark, "folder_overview"))
