"""Jobs over saved topic models: topic descriptions and per-document mixtures.

``topic_model_terms`` holds the 30 heaviest terms of every topic of two saved
fits (``counts`` and ``tfidf``); ``topic_mixtures`` holds each document's
12-weight topic mixture. The jobs decode, reshape, sample and summarise them.
Topic numbers of different models are unrelated, so models are never joined on
``topic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.text import file_basename, letter_tokens
from corpuslab.operators import summaries, topics
from corpuslab.operators.sampling import sample_fraction
from corpuslab.session import new_run_dir
from corpuslab.sources.sinks import write_parquet
from corpuslab.sources.tables import read_report_lines, read_table

N_TOPICS = 12
SAMPLE_SEED = 1234
BOX_FRACTION = 0.3
VIOLIN_FRACTION = 0.8


def _mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_mixtures")


def _model_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_model_terms").dropDuplicates(["model", "topic"])


def topic_weights_long(mixtures: DataFrame) -> DataFrame:
    """``id, topic, weight``: one row per document and mixture entry."""
    return mixtures.select("id", F.posexplode("topic_distribution").alias("topic", "weight")).select(
        "id", F.col("topic").cast("int").alias("topic"), "weight"
    )


def model_terms_long(model_terms: DataFrame) -> DataFrame:
    """``model, topic, rank, term_index, weight``: one row per listed term of every topic."""
    return model_terms.select(
        "model",
        "topic",
        F.posexplode(F.arrays_zip("term_indices", "term_weights")).alias("rank", "cell"),
    ).select(
        "model",
        "topic",
        F.col("rank").cast("int").alias("rank"),
        F.col("cell.term_indices").alias("term_index"),
        F.col("cell.term_weights").alias("weight"),
    )


def decode_saved_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, topic, rank, term_index, term, weight``: topic terms decoded with the saved vocabulary."""
    vocab = read_table(spark, tables_dir, "vocab_model")
    decoded = topics.decode_terms(model_terms_long(_model_terms(spark, tables_dir)), vocab)
    return decoded.select("model", "topic", "rank", "term_index", "term", "weight")


def export_topic_mixtures_to(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Store ``id, weights`` (a plain array of the mixture) at ``out_path`` and return the stored copy."""
    export = _mixtures(spark, tables_dir).select("id", F.col("topic_distribution").alias("weights"))
    return write_parquet(export, out_path)


def export_topic_mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, weights``: the saved mixtures as plain arrays, written as a table."""
    return export_topic_mixtures_to(spark, tables_dir, new_run_dir(spark, "topic_mixture_export"))


def topic_mixture_wide(spark: SparkSession, tables_dir: str, k: int = N_TOPICS) -> DataFrame:
    """``id, topic_0 .. topic_<k-1>``: one column per topic."""
    dist = F.col("topic_distribution")
    return _mixtures(spark, tables_dir).select("id", *[F.get(dist, i).alias(f"topic_{i}") for i in range(k)])


def sample_mixtures(spark: SparkSession, tables_dir: str, fraction: float, seed: int = SAMPLE_SEED) -> DataFrame:
    """Documents whose id draw is below ``fraction``; the same rows on any layout."""
    return sample_fraction(_mixtures(spark, tables_dir), "id", fraction, seed)


def sample_topic_mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, topic_distribution`` of a reproducible 30% document sample."""
    return sample_mixtures(spark, tables_dir, BOX_FRACTION)


def topic_mass(mixtures: DataFrame, k: int = N_TOPICS) -> DataFrame:
    """``topic, mass``: each topic's summed weight; one pass, ``k`` sums, no explode."""
    dist = F.col("topic_distribution")
    sums = mixtures.agg(F.array(*[F.coalesce(F.sum(F.get(dist, i)), F.lit(0.0)) for i in range(k)]).alias("m"))
    return sums.select(F.posexplode("m").alias("topic", "mass")).select(F.col("topic").cast("int").alias("topic"), "mass")


def topic_mass_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, mass``: total weight per topic over all documents, not normalised."""
    return topic_mass(_mixtures(spark, tables_dir))


def topic_mass_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, mass, n_docs``: topic mass over the 30% sample and the sample size."""
    sample = sample_mixtures(spark, tables_dir, BOX_FRACTION)
    dist = F.col("topic_distribution")
    sums = sample.agg(
        F.array(*[F.coalesce(F.sum(F.get(dist, i)), F.lit(0.0)) for i in range(N_TOPICS)]).alias("m"),
        F.count(F.lit(1)).alias("n_docs"),
    )
    return sums.select(F.posexplode("m").alias("topic", "mass"), "n_docs").select(
        F.col("topic").cast("int").alias("topic"), "mass", F.col("n_docs").cast("long").alias("n_docs")
    )


def topic_box_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, n, q1, median, q3, whisker_lo, whisker_hi`` over the 30% sample."""
    values = topic_weights_long(sample_mixtures(spark, tables_dir, BOX_FRACTION))
    return summaries.box_stats(values, ["topic"], "weight", "id")


def topic_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, topic, weight``: sampled values strictly beyond their topic's whiskers."""
    values = topic_weights_long(sample_mixtures(spark, tables_dir, BOX_FRACTION))
    box = summaries.box_stats(values, ["topic"], "weight", "id")
    return summaries.box_outliers(values, box, ["topic"], "weight", "id").select("id", "topic", "weight")


def topic_violin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, grid_index, x, density``: per-topic KDE over the 80% sample, 100 points."""
    values = topic_weights_long(sample_mixtures(spark, tables_dir, VIOLIN_FRACTION))
    return summaries.kernel_density(values, "weight", ["topic"], grid=100, pad_bandwidths=2.0)


def compare_model_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, topic, rank, weight``: weight against rank for every topic of both models."""
    return model_terms_long(_model_terms(spark, tables_dir)).select("model", "topic", "rank", "weight")


def topic_lead_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, topic, term_index, weight`` of each topic's heaviest term."""
    return _model_terms(spark, tables_dir).select(
        "model",
        "topic",
        F.get(F.col("term_indices"), 0).alias("term_index"),
        F.get(F.col("term_weights"), 0).alias("weight"),
    )


def compare_weight_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, grid_index, x, density``: KDE of each model's pooled top-term weights."""
    weights = model_terms_long(_model_terms(spark, tables_dir))
    return summaries.kernel_density(weights, "weight", ["model"], grid=100, pad_bandwidths=2.0)


QUARTILES = [0.25, 0.5, 0.75]


def approx_topic_quartiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """``topic, p, value``: quartiles per topic from a quantile sketch over all mixtures.

    The sketch's rank error is at most ``n / accuracy`` (0.01% of the documents)
    and it is merged across tasks, so no topic's values are gathered in one place.
    """
    values = topic_weights_long(_mixtures(spark, tables_dir))
    q = values.groupBy("topic").agg(F.percentile_approx("weight", QUARTILES, accuracy).alias("q"))
    return q.select("topic", F.posexplode("q").alias("i", "value")).select(
        "topic",
        F.element_at(F.array(*[F.lit(p) for p in QUARTILES]), F.col("i") + 1).alias("p"),
        "value",
    )


TOP_DOCUMENTS = 10


def topic_top_documents(spark: SparkSession, tables_dir: str, n: int = TOP_DOCUMENTS) -> DataFrame:
    """``topic, rank, id, weight``: the ``n`` documents weighing most on each topic.

    Ties break by id. The filter on the row number lets Spark keep only the
    top ``n`` per topic inside every task before the shuffle, so a topic
    carried by most documents is never sorted in one task.
    """
    from pyspark.sql import Window

    values = topic_weights_long(_mixtures(spark, tables_dir))
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("id"))
    top = values.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return top.select("topic", (F.col("_rn") - 1).cast("int").alias("rank"), "id", "weight")


def dominant_topic_share(spark: SparkSession, tables_dir: str, k: int = N_TOPICS) -> DataFrame:
    """``topic, n_docs, share``: documents whose heaviest topic is each topic.

    The dominant topic is the lowest-numbered topic holding the document's
    largest weight; all-zero mixtures have none and are left out. ``share`` is
    ``n_docs`` over all documents with a dominant topic. One row per topic
    0..k-1, zero counts included.
    """
    from pyspark.sql import Window

    dist = F.col("topic_distribution")
    heaviest = F.array_max(dist)
    dominant = _mixtures(spark, tables_dir).where(heaviest > 0).select(
        (F.array_position(dist, heaviest) - 1).cast("int").alias("topic")
    )
    counts = dominant.groupBy("topic").agg(F.count(F.lit(1)).alias("n_docs"))
    topics_df = spark.range(k).select(F.col("id").cast("int").alias("topic"))
    # Both sides have at most k rows.
    full = topics_df.join(F.broadcast(counts), "topic", "left").select(
        "topic", F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs")
    )
    # A window over the k per-topic rows (never over documents) gives the total.
    total = F.sum("n_docs").over(Window.partitionBy())
    return full.select("topic", "n_docs", F.try_divide(F.col("n_docs"), total).alias("share"))


def coherence(model_terms: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """``model, topic, coherence, n_pairs, absent_terms``: how often a topic's terms occur in the same documents.

    ``model_terms`` is ``model, topic, terms`` (heaviest first), ``doc_terms`` one row
    per document and distinct term. For each pair of terms, the share of the heavier
    term's documents that hold the lighter one too, smoothed by 1, adds its logarithm.
    A document gives at most one row per pair of a topic's terms, added up before the shuffle.
    """
    ranked = model_terms.select("model", "topic", F.posexplode("terms").alias("rank", "term"))
    found = doc_terms.join(F.broadcast(ranked), "term")  # topics times listed terms
    ranks = found.groupBy("file_name", "model", "topic").agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    pairs = F.flatten(F.transform("ranks", lambda light: F.transform(F.filter("ranks", lambda r: r <= light), lambda heavy: F.struct(heavy.alias("heavy"), light.alias("light")))))
    together = ranks.select("model", "topic", F.explode(pairs).alias("p")).groupBy("model", "topic", "p.heavy", "p.light").agg(F.count("*").alias("n"))

    # A term paired with itself gives its own number of documents.
    topic = ["model", "topic"]
    alone = together.where("heavy = light").select(*topic, "heavy", F.col("n").alias("n_heavy"))
    light = ranked.select(*topic, F.col("rank").alias("light"))
    wanted = alone.join(light, topic).where("heavy < light").join(together, [*topic, "heavy", "light"], "left")
    scores = wanted.groupBy(*topic).agg(
        F.sum(F.log((F.coalesce("n", F.lit(0)) + 1) / F.col("n_heavy"))).alias("coherence"), F.count("*").alias("n_pairs")
    )
    present = alone.groupBy(*topic).agg(F.count("*").alias("n_present"))
    return model_terms.join(scores, topic, "left").join(present, topic, "left").select(
        *topic,
        F.coalesce("coherence", F.lit(0.0)).alias("coherence"),
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        (F.size("terms") - F.coalesce("n_present", F.lit(0))).cast("int").alias("absent_terms"),
    )


def topic_coherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, topic, coherence, n_pairs, absent_terms`` of every saved topic in the reports."""
    saved = _model_terms(spark, tables_dir)
    decoded = topics.decode_terms(model_terms_long(saved), read_table(spark, tables_dir, "vocab_model"))
    terms = decoded.groupBy("model", "topic").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda r: r["term"]).alias("terms"))
    listed = saved.select("model", "topic").join(terms, ["model", "topic"], "left").withColumn("terms", F.coalesce("terms", F.array().cast("array<string>")))
    tokens = read_report_lines(spark, tables_dir).select(file_basename("file_path").alias("file_name"), F.explode(letter_tokens("line")).alias("term"))
    return coherence(listed, tokens.distinct())
