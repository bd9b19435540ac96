"""Topic models on MLlib LDA, with their inputs laid out reproducibly.

MLlib's LDA draws its mini-batches and initial state per partition, so the same
seed gives the same model only on the same layout. :func:`lda_input` fixes the
layout: documents hash-partitioned by id into a set number of partitions, sorted by id inside each partition, and persisted for the iterations.

Results are returned as long tables:

* topics: ``topic, rank, term_index, weight`` (heaviest first, rank from 0);
* mixtures: ``id, topic, weight`` for every document and topic; a document with
  an empty vector gets weight 0 on every topic.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, DistributedLDAModel, LDAModel, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting for the partitions of every fit's input: the tasks, and so the cores, that each
# iteration spreads over. They are part of what a seed reproduces, so where it is unset they follow from
# the number of documents alone, never from the cluster.
LDA_PARTITIONS_CONF = "spark.corpuslab.ldaPartitions"
LDA_PARTITIONS = 4
DOCUMENTS_PER_PARTITION = 2048
DEFAULT_SEED = 1234


def fit_partitions(n_docs: int) -> int:
    """Partitions for a fit on ``n_docs`` documents: ``LDA_PARTITIONS``, more for over ``DOCUMENTS_PER_PARTITION`` in each."""
    return max(LDA_PARTITIONS, -(-n_docs // DOCUMENTS_PER_PARTITION))


def lda_input(vectors: DataFrame, partitions: int | None = None, id_col: str = "id", n_docs: int = 0) -> DataFrame:
    """``vectors`` hash-partitioned by id, sorted and checkpointed.

    Without ``partitions``, their number is the session's ``spark.corpuslab.ldaPartitions``,
    or :func:`fit_partitions` of ``n_docs`` where that is unset. The layout is fixed, so a seed reproduces a fit. The checkpoint cuts the
    lineage: every LDA iteration runs small jobs over this input, and a short
    lineage keeps their scheduling cost low and lets a lost partition be re-read
    instead of recomputed. The result is deliberately not cached: MLlib's LDA
    then persists its own converted copy of the vectors, which each iteration
    reads directly (a cached DataFrame would be decoded again every iteration).
    """
    from corpuslab.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(vectors.sparkSession)
    partitions = partitions or int(vectors.sparkSession.conf.get(LDA_PARTITIONS_CONF, str(fit_partitions(n_docs))))
    return vectors.repartition(partitions, id_col).sortWithinPartitions(id_col).checkpoint(eager=True)


def fit_online_lda(
    data: DataFrame,
    k: int = 12,
    max_iter: int = 500,
    seed: int = DEFAULT_SEED,
    features_col: str = "features",
    subsampling_rate: float = 0.05,
) -> LocalLDAModel:
    """Online variational LDA with MLlib defaults (5% mini-batches, learned document prior)."""
    lda = LDA(
        k=k,
        maxIter=max_iter,
        seed=seed,
        optimizer="online",
        featuresCol=features_col,
        subsamplingRate=subsampling_rate,
        optimizeDocConcentration=True,
    )
    return lda.fit(data)


def fit_em_lda(
    data: DataFrame,
    k: int = 10,
    max_iter: int = 10,
    seed: int = DEFAULT_SEED,
    doc_concentration: float = 6.0,
    topic_concentration: float = 1.1,
    features_col: str = "features",
    checkpoint_interval: int = 10,
) -> DistributedLDAModel:
    """Expectation-maximisation LDA on the GraphX implementation.

    The graph is checkpointed every ``checkpoint_interval`` iterations into the
    session's checkpoint folder, which keeps lineage short on long fits.
    """
    from corpuslab.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(data.sparkSession)
    lda = LDA(
        k=k,
        maxIter=max_iter,
        seed=seed,
        optimizer="em",
        featuresCol=features_col,
        docConcentration=[float(doc_concentration)],
        topicConcentration=float(topic_concentration),
        checkpointInterval=checkpoint_interval,
    )
    return lda.fit(data)


def describe_topics(model: LDAModel, n_terms: int = 30) -> DataFrame:
    """``topic, rank, term_index, weight``: the ``n_terms`` heaviest terms per topic.

    Weights are normalised over the whole vocabulary, so the top ``n_terms`` of a
    topic sum to at most 1.
    """
    described = model.describeTopics(n_terms)
    return described.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "cell"),
    ).select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        F.col("cell.termIndices").cast("int").alias("term_index"),
        F.col("cell.termWeights").alias("weight"),
    )


def decode_terms(topics: DataFrame, vocab: DataFrame) -> DataFrame:
    """Adds ``term`` to rows with a ``term_index``; an index missing from ``vocab`` fails the job.

    ``topics`` holds topic descriptions, bounded by models x topics x terms per
    topic. The vocabulary may be large (a global vocabulary grows with the
    data), so it is first cut down to the indices the topics use, by a semi
    join that broadcasts only those indices; the cut-down vocabulary, at most one
    row per used index, is then broadcast back to the topic rows.
    """
    from corpuslab.sources.delimited import true_or_fail

    used = topics.select("term_index").distinct()
    wanted = vocab.select("term_index", F.col("term").alias("_term")).join(F.broadcast(used), "term_index", "left_semi")
    joined = topics.join(F.broadcast(wanted), "term_index", "left")
    message = F.concat(F.lit("term index not in the vocabulary: "), F.col("term_index").cast("string"))
    return joined.where(true_or_fail(F.col("_term").isNotNull(), message)).withColumnRenamed("_term", "term")


def topic_mixtures(model: LDAModel, data: DataFrame, id_col: str = "id") -> DataFrame:
    """``id, topic, weight`` for every document and topic (no shuffle: the model is shipped)."""
    inferred = model.transform(data).select(id_col, vector_to_array("topicDistribution").alias("_dist"))
    return inferred.select(id_col, F.posexplode("_dist").alias("topic", "weight")).select(
        id_col, F.col("topic").cast("int").alias("topic"), "weight"
    )


def mixture_arrays(model: LDAModel, data: DataFrame, id_col: str = "id") -> DataFrame:
    """``data`` plus ``topicDistribution`` and its plain-array copy ``topic_distribution``."""
    return model.transform(data).withColumn("topic_distribution", vector_to_array("topicDistribution"))


def save_model(model: LDAModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> LDAModel:
    """Reload a saved LDA model of either kind."""
    kind = DefaultParamsReader.loadMetadata(path, SparkSession.active())["class"]
    return (DistributedLDAModel if kind.endswith(".DistributedLDAModel") else LocalLDAModel).load(path)
