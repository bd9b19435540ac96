"""How many topics fit the reports: models of several sizes judged on reports they have not seen."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.functions.stopwords import ENGLISH_STOP_WORDS
from corpuslab.functions.text import letter_tokens
from corpuslab.operators import features, topics
from corpuslab.operators.documents import assign_dense_ids
from corpuslab.plans.topics import ONLINE_MAX_ITER, SWEEP_KS
from corpuslab.plans.vectors import build_features, count_vectors
from corpuslab.session import new_run_dir
from corpuslab.sources.sinks import write_parquet
from corpuslab.sources.tables import read_table

#: One text of so many is held out.
HOLD_OUT = 5


def judge_topic_counts(texts: DataFrame, ks: Iterable[int] = SWEEP_KS, max_iter: int = ONLINE_MAX_ITER, min_df: float = features.MIN_DF) -> DataFrame:
    """``k, n_tokens, perplexity, baseline_perplexity, best``: how well models of ``k`` topics predict held-out texts.

    Every fifth text in order of ``file_path`` is held out. Half of its vocabulary
    words, every other one, give its topics; the other half are predicted. The
    baseline predicts each word by its share of the other texts' words. The lowest
    perplexity is best, with the smaller ``k`` on a tie. Perplexities are null if no
    word was held out.
    """
    spark, ks = texts.sparkSession, sorted(set(ks))
    ids = assign_dense_ids(texts, "file_path", "id")
    numbered = write_parquet(texts.join(ids, "file_path").select("id", "text"), new_run_dir(spark, "numbered_texts"))
    held_out = F.col("id") % HOLD_OUT == 0
    lines = numbered.where(~held_out).select(F.col("id").cast("string").alias("file_path"), F.lit(0).cast("long").alias("line_no"), F.col("text").alias("line"))
    feats = build_features(lines, stop_words=ENGLISH_STOP_WORDS, min_df=min_df)
    data = topics.lda_input(count_vectors(feats), n_docs=feats.n_docs)

    tokens = numbered.where(held_out).select("id", F.posexplode(letter_tokens("text", stop_words=ENGLISH_STOP_WORDS)).alias("at", "term"))
    known = tokens.join(F.broadcast(feats.vocab.select("term", "term_index")), "term")  # no larger than the vocabulary may be
    place = F.row_number().over(Window.partitionBy("id").orderBy("at")) - 1
    halves = known.withColumn("scored", place % 2 == 1).groupBy("id", "term_index", "scored").agg(F.count("*").alias("tf"))
    halves = write_parquet(halves, new_run_dir(spark, "held_out_words"))
    given, scored = halves.where("NOT scored"), halves.where("scored").select("id", "term_index", "tf")
    vectors = features.to_sparse_vectors(given, given.select("id").distinct(), len(feats.terms)).checkpoint()

    def perplexity(p: F.Column) -> F.Column:
        return F.exp(-F.sum(F.col("tf") * F.log(p)) / F.sum("tf"))

    def judged(k: int) -> tuple:
        model = topics.fit_online_lda(data, k=k, max_iter=max_iter)
        weights = model.topicsMatrix().toArray()  # vocabulary size x k
        rows = [(i, row) for i, row in enumerate((weights / weights.sum(axis=0)).tolist())]
        chances = spark.createDataFrame(rows, "term_index int, chances array<double>")
        mixtures = topics.mixture_arrays(model, vectors).select("id", "topic_distribution")
        products = F.zip_with("topic_distribution", "chances", lambda x, y: x * y)
        p = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
        found = scored.join(mixtures, "id").join(F.broadcast(chances), "term_index").agg(F.sum("tf"), perplexity(p)).first()
        return k, found[0] or 0, found[1]

    with ThreadPoolExecutor(len(ks)) as pool:  # the fits are independent of each other
        found = list(pool.map(judged, ks))
    total = feats.vocab.select(F.sum("total_tf")).scalar()
    shares = feats.vocab.select("term_index", (F.col("total_tf") / total).alias("share"))
    baseline = scored.join(F.broadcast(shares), "term_index").agg(perplexity(F.col("share"))).first()[0]
    best = min((x for x in found if x[2] is not None), key=lambda x: (x[2], x[0]), default=(None,))[0]
    return spark.createDataFrame([(*x, baseline, x[0] == best) for x in found], "k int, n_tokens long, perplexity double, baseline_perplexity double, best boolean")


def choose_topic_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``k, n_tokens, perplexity, baseline_perplexity, best``: 8, 9 and 12 topics judged on held-out reports."""
    return judge_topic_counts(read_table(spark, tables_dir, "report_texts"))
