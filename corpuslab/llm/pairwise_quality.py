"""Quality scores learnt from pairs of documents, one better than the other.

A Bradley-Terry model: the chance that document a is better than b is the logistic
function of the difference of their scores, and a score is a weighted sum of text
features. Weights minimise the logistic loss over feature differences of pairs of
a good and a poor labelled document. The threshold is the score quantile that
leaves as large a share of all labelled documents below it as the labels call poor;
scores are shifted so that it lies at ``THRESHOLD`` and squeezed into 0 to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm.common import let, read, stored, words
from corpuslab.llm.text_counts import n_matching, n_repeated_lines, n_symbols, n_words_repeated
from corpuslab.operators.summaries import exact_order_statistics

THRESHOLD = 0.3
#: Labelled documents that weights are fitted on at most, drawn by a hash of their ids, and pairs made of them.
MAX_LABELLED = 20_000
PAIRS = 50_000


def features(text: Column) -> Column:
    """Features of a text between 0 and 1, as an array; a null or empty text has only zeros."""

    def of(w: Column) -> Column:
        n, chars = F.greatest(F.size(w), F.lit(1)), F.greatest(F.length(text), F.lit(1))
        share = lambda part, whole: F.least(F.lit(1.0), F.coalesce(part, F.lit(0)) / F.coalesce(whole, F.lit(1)))
        return F.array(
            share(n_words_repeated(w), n),
            share(n_symbols(text), n),
            share(n_matching(text, "[!?]"), n),
            share(n_matching(text, r"\p{Lu}"), chars),
            share(n_matching(text, r"\p{Nd}"), chars),
            share(n - F.size(F.array_distinct(w)), n),
            share(n_repeated_lines(text), F.size(F.split(text, "\n"))),
            share(F.length(F.array_join(w, "")), 20 * n),
            share(F.log1p(F.size(w).cast("double")), F.lit(12.0)),
        )

    return let(words(text), of)


@dataclass(frozen=True)
class PairwiseModel:
    weights: list[float]
    shift: float

    def total(self, x: Column) -> Column:
        total = F.lit(self.shift)
        for i, w in enumerate(self.weights):
            total = total + F.lit(w) * F.get(x, F.lit(i))
        return total

    def score(self, x: Column) -> Column:
        return 1 / (1 + F.exp(-self.total(x)))


def fit_pairs(x: np.ndarray, good: np.ndarray, pairs: int = PAIRS, penalty: float = 1e-4, seed: int = 5) -> list[float]:
    """Weights fitted on feature rows ``x`` with labels ``good``; with one label only, all are zero."""
    if good.all() or not good.any():
        return [0.0] * x.shape[1]
    draw, scale = np.random.default_rng(seed), x.std(axis=0) + 1e-3
    difference = (draw.choice(x[good], pairs) - draw.choice(x[~good], pairs)) / scale
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-difference @ weights))
        slope = difference.T @ (1 - p) / pairs - penalty * weights
        bend = (difference * (p * (1 - p))[:, None]).T @ difference / pairs + penalty * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return (weights / scale).tolist()


def fit(featured: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> PairwiseModel:
    """Fit on ``doc_id, x`` with ``doc_id, quality``; rows without a quality are left out.

    At most about ``max_labelled`` labelled rows come to the driver, a few numbers
    each, to fit the weights. The threshold is exact over all labelled rows. With one
    label only, all documents score the threshold.
    """
    known = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    share = min(1.0, max_labelled / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = sorted((r["doc_id"], r["good"], r["x"]) for r in featured.join(drawn, "doc_id").select("doc_id", "good", "x").collect())
    x = np.array([r[2] for r in rows], float) if rows else np.empty((0, 0))
    weights = fit_pairs(x, np.array([r[1] for r in rows], bool))
    at_threshold = float(np.log(THRESHOLD / (1 - THRESHOLD)))
    if not any(weights):
        return PairwiseModel(weights, at_threshold + 1e-9)
    total = PairwiseModel(weights, 0.0).total(F.col("x")).alias("total")
    totals = stored(featured.join(known, "doc_id").select(F.lit(0).alias("all"), "good", total), "labelled-totals")
    poor = totals.where("NOT good").count()
    ranks = featured.sparkSession.createDataFrame([(0, poor - 1), (0, poor)], "all int, _rank long")
    around = [r["_v"] for r in exact_order_statistics(totals, ["all"], "total", ranks).collect()]
    return PairwiseModel(weights, at_threshold - sum(around) / 2)


def is_held_out(doc_id: Column) -> Column:
    """One id in five, by checksum, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document's whole text, learnt from the labels that aren't held out."""
    docs = read(spark, tables_dir, "documents")
    featured = stored(docs.select("doc_id", features(F.coalesce("text", F.lit(""))).alias("x")), "text-features")
    model = fit(featured, read(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id"))))
    scored = featured.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("x")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
