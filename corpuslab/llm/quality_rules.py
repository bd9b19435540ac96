"""Quality rules that stop at the first failure, cheapest useful rule first.

A rule is a condition on the text that rejects a document. What a rule costs and
how much it rejects is measured on a random sample; the rules then run in order
of documents rejected per second of work, and a rule only sees documents that
all rules before it let pass. The order changes the cost, never the verdict.

Null and empty texts have no words and fail ``few_words``. Each row is judged on
its own, so repeated rows get the same verdict and further columns pass through.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm.common import let, read, stored, words
from corpuslab.llm.text_counts import n_matching, n_repeated_lines, n_symbols, n_words_repeated, text_counts


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[Column], Column]


def _n_words(text: Column) -> Column:
    return F.size(words(text))


FEW_WORDS = QualityRule("few_words", lambda text: _n_words(text) < 10)
REPEATED_PASSAGES = QualityRule(
    "repeated_passages", lambda text: let(words(text), lambda w: 100 * n_words_repeated(w) > 20 * F.size(w))
)
#: Conditions on marks and layout, which clean prose in any language stays far away from.
FORM_RULES = (
    QualityRule("symbols", lambda text: 2 * n_symbols(text) > _n_words(text)),
    QualityRule("exclamations", lambda text: 2 * n_matching(text, "[!]") > _n_words(text)),
    QualityRule("repeated_lines", lambda text: 10 * n_repeated_lines(text) > 3 * F.size(F.split(text, "\n"))),
)
ALL_RULES = (FEW_WORDS, REPEATED_PASSAGES, *FORM_RULES)


def by_rejection_per_cost(
    docs: DataFrame, rules: tuple[QualityRule, ...], sample_rows: int = 1000, seed: int = 7
) -> list[QualityRule]:
    """The rules, most rejected documents per second first, as timed on about ``sample_rows`` random rows."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = stored(docs.select("text").sample(share, seed), "quality-rule-sample").coalesce(1)

    def measure(condition: Column) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return rejected, time.perf_counter() - began

    measure(F.col("text").isNull())  # the first job also pays for opening the sample
    _, overhead = measure(F.length("text") < 0)
    worth = {}
    for rule in rules:
        rejected, seconds = measure(rule.rejects(F.col("text")))
        worth[rule.name] = rejected / max(seconds - overhead, 1e-3)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_failed(text: Column, rules: list[QualityRule]) -> Column:
    """Name of the first rule that rejects the text, null if none does; later rules aren't evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(text), F.lit(rule.name)).otherwise(verdict)
    return verdict


def drop_rejected(docs: DataFrame, rules: tuple[QualityRule, ...] = ALL_RULES) -> DataFrame:
    """The documents that pass every rule, columns as they are."""
    ordered = by_rejection_per_cost(docs, rules)
    return docs.where(first_failed(F.col("text"), ordered).isNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept.

    ``base_failed`` documents have fewer than 10 words, or more than 20% of their
    words in repeated passages. The others are kept unless a form rule rejects
    them; ``failed_rule`` names it.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    ordered = by_rejection_per_cost(docs, FORM_RULES)
    counts = docs.select("doc_id", "text", text_counts(F.col("text")).alias("c")).select("doc_id", "text", "c.*")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.withColumn("base_failed", base_failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), F.lit(None)).otherwise(first_failed(F.col("text"), ordered)).alias("failed_rule"),
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule",
    )
