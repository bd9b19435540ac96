"""Topic mixtures of documents from a stored topic model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms of documents whose topic weights are calculated together.
TERMS_AT_ONCE = 20_000


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the log gamma function for positive numbers."""
    x, shift = np.asarray(x, float).copy(), 0.0
    for _ in range(8):  # the series below needs larger numbers
        shift, x = shift - 1 / x, x + 1
    y = 1 / x**2
    return shift + np.log(x) - 0.5 / x - y * (1 / 12 - y * (1 / 120 - y * (1 / 252 - y / 240)))


def _converged(prior: np.ndarray, shares: np.ndarray, counts: np.ndarray, sizes: np.ndarray, tolerance: float, most: int) -> np.ndarray:
    """Topic weights, not yet scaled, of documents with ``sizes`` terms each; ``shares`` and ``counts`` have a row per term of each."""
    found, left = np.empty((len(sizes), len(prior))), np.arange(len(sizes))
    first = np.cumsum(sizes) - sizes
    g = prior + np.add.reduceat(counts, first)[:, None] / len(prior)
    for _ in range(most):
        e = np.exp(digamma(g) - digamma(g.sum(axis=1))[:, None])
        dealt = counts / np.einsum("tk,tk->t", np.repeat(e, sizes, axis=0), shares)
        new = prior + e * np.add.reduceat(shares * dealt[:, None], first)
        moving = np.abs(new - g).max(axis=1) >= tolerance
        found[left] = g = new
        if not moving.any():
            break
        if not moving.all():  # finished documents take no further part
            rows = np.repeat(moving, sizes)
            shares, counts, sizes, left, g = shares[rows], counts[rows], sizes[moving], left[moving], g[moving]
            first = np.cumsum(sizes) - sizes
    return found


def mixtures(
    prior: np.ndarray, term_shares: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], tolerance: float = 1e-6, most: int = 2000
) -> np.ndarray:
    """Variational topic weights, a row per document, from its terms and their counts; zeros for documents without terms.

    ``term_shares`` has a row per topic and a column per vocabulary term. Documents are
    calculated together, about ``TERMS_AT_ONCE`` terms at a time.
    """
    found = np.zeros((len(terms), len(prior)))
    sizes = np.array([len(t) for t in terms], int)
    filled = np.flatnonzero(sizes)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes[filled]) // TERMS_AT_ONCE)) + 1
    for some in np.split(filled, cuts):
        if len(some):
            shares = term_shares.T[np.concatenate([terms[i] for i in some])]
            g = _converged(prior, shares, np.concatenate([counts[i] for i in some]).astype(float), sizes[some], tolerance, most)
            found[some] = g / g.sum(axis=1, keepdims=True)
    return found


def _term_shares(term_weights: list[list[float]]) -> np.ndarray:
    weights = np.array(term_weights)
    return np.exp(digamma(weights) - digamma(weights.sum(axis=1))[:, None])


def mixture_inference(doc_concentration: list[float], term_weights: list[list[float]]) -> Callable:
    """A column function of ``terms, counts`` (arrays; null: none) that gives a document's topic weights."""
    prior, shares = np.array(doc_concentration), _term_shares(term_weights)

    @F.pandas_udf("array<double>")
    def infer(terms: pd.Series, counts: pd.Series) -> pd.Series:
        none = np.empty(0, int)
        bags = [(none, none) if t is None else (t, c) for t, c in zip(terms, counts)]
        return pd.Series(list(mixtures(prior, shares, [t for t, _ in bags], [c for _, c in bags])))

    return infer


def summed_topic_gains(bags: DataFrame, topics: list[int], doc_concentration: list[float], term_weights: list[list[float]]) -> DataFrame:
    """``topic, term_index, gain``: the counts of ``terms, counts`` rows, dealt out to topics by the stored model and summed.

    Every task adds up its own documents first, so what is shuffled depends on the
    model's size and the number of tasks, not on the documents.
    """
    prior, shares = np.array(doc_concentration), _term_shares(term_weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gains = np.zeros(shares.shape)
        for batch in batches:
            weights = mixtures(prior, shares, list(batch["terms"]), list(batch["counts"]))
            for g, terms, counts in zip(weights, batch["terms"], batch["counts"]):
                g = g * (prior.sum() + counts.sum())
                p = np.exp(digamma(g) - digamma(g.sum()))[:, None] * shares[:, terms]
                gains[:, terms] += counts * p / p.sum(axis=0)
        topic, term = np.nonzero(gains)
        yield pd.DataFrame({"topic": np.array(topics)[topic], "term_index": term, "gain": gains[topic, term]})

    dealt = bags.select("terms", "counts").mapInPandas(run, "topic int, term_index int, gain double")
    return dealt.groupBy("topic", "term_index").agg(F.sum("gain").alias("gain"))
