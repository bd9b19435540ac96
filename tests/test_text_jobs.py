"""Searches from a stored index, phrases, topic counts, folder overviews and model updates."""

import math
import os
from collections import Counter

import numpy as np
import pytest

from corpuslab.operators.inference import digamma, mixtures
from corpuslab.operators.topics import load_model
from corpuslab.plans import search, topic_count, topics, word_use
from corpuslab.plans.vectors import vectorize_with_vocabulary
from corpuslab.sources.tables import read_report_lines, read_table
from corpuslab.sources.textfiles import scan_whole_files


def one_mixture(prior, shares, counts):
    """Topic weights of one document, calculated by itself; ``shares`` has a column per term of it."""
    g = prior + counts.sum() / len(prior)
    for _ in range(2000):
        p = np.exp(digamma(g) - digamma(g.sum()))[:, None] * shares
        new = prior + (p / p.sum(axis=0)) @ counts
        done, g = np.abs(new - g).max() < 1e-6, new
        if done:
            break
    return g / g.sum()


def test_documents_calculated_together_get_their_own_mixtures(monkeypatch):
    rng = np.random.default_rng(5)
    prior, shares = rng.uniform(0.05, 1, 6), rng.dirichlet(np.full(300, 0.3), 6) + 1e-9
    sizes = [0, 1, 300, 7, 0, 40, 2, 120, 0]
    terms = [rng.choice(300, n, replace=False) for n in sizes]
    counts = [rng.integers(1, 50, n) for n in sizes]
    expected = [one_mixture(prior, shares[:, t], c) if len(t) else np.zeros(6) for t, c in zip(terms, counts)]
    for at_once in (1, 100, 20_000):
        monkeypatch.setattr("corpuslab.operators.inference.TERMS_AT_ONCE", at_once)
        assert np.abs(mixtures(prior, shares, terms, counts) - expected).max() < 1e-9
    assert mixtures(prior, shares, [], []).shape == (0, 6)


def test_index_of_a_folder_answers_later_searches(spark, scratch):
    folder = f"{scratch}/reports"
    os.mkdir(folder)
    files = {"a.txt": "Cash flow, cash\nflow", "b c.txt": "cash only", "d.txt": "", "e.txt": "flow of goods"}
    for name, text in files.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    search.build_search_index(scan_whole_files(spark, folder), f"{scratch}/index")
    for name in files:
        os.rename(f"{folder}/{name}", f"{folder}/{name}.away")  # the texts can't be read any more
    found = search.search(spark, f"{scratch}/index", ["cash flow", "FLOW; cash!", "nothing", ""]).collect()
    by_search = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_search.setdefault(r["search"], []).append((os.path.basename(r["file_path"]), round(r["score"], 9)))
    assert set(by_search) == {"cash flow", "FLOW; cash!"}
    assert by_search["cash flow"] == by_search["FLOW; cash!"]
    assert by_search["cash flow"][0] == ("a.txt", 1.0)
    assert {name for name, _ in by_search["cash flow"]} == {"a.txt", "b c.txt", "e.txt"}


def test_phrases_cross_digits_but_not_stop_words_or_lines(spark):
    lines = ["year ended 31 December", "the cost of sales", "Cash FLOW", None, "", "flow"] * 6 + ["some other words follow"] * 9
    rows = [("r.txt", i, line) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows + rows[:9], "file_path string, line_no long, line string")
    found = {(r["first_word"], r["second_word"]): r["pair_count"] for r in word_use.phrases(table).collect()}
    assert found == {("year", "ended"): 6, ("ended", "december"): 6, ("cash", "flow"): 6, ("words", "follow"): 9}


def test_topics_predict_better_than_word_shares(spark, data_dir):
    texts = read_table(spark, f"{data_dir}/sf0.01", "report_texts")
    rows = topic_count.judge_topic_counts(texts, ks=(3, 8), max_iter=60).collect()
    assert [r["k"] for r in rows] == [3, 8]
    assert all(1 < r["perplexity"] < r["baseline_perplexity"] for r in rows)
    assert [r["best"] for r in rows] == [r["perplexity"] == min(x["perplexity"] for x in rows) for r in rows]


def test_word_share_baseline_equals_plain_python(spark):
    words = ["bank", "coal", "ship", "wheat"]
    texts = [" ".join(words[(i * j) % 4] for j in range(4 + i % 7)) for i in range(40)] + [None, ""]
    rows = [(f"{i:02d}.txt", t) for i, t in enumerate(texts)]
    found = topic_count.judge_topic_counts(spark.createDataFrame(rows, "file_path string, text string"), ks=(2,), max_iter=5).first()
    train = Counter(w for i, t in enumerate(texts) if i % 5 for w in (t or "").split())
    document_counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in set((t or "").split()))
    vocab = {w for w in train if document_counts[w] >= 10}
    total = sum(train[w] for w in vocab)
    scored = [w for t in texts[::5] for w in [x for x in (t or "").split() if x in vocab][1::2]]
    assert found["n_tokens"] == len(scored) > 0
    assert found["baseline_perplexity"] == pytest.approx(math.exp(-sum(math.log(train[w] / total) for w in scored) / len(scored)))


def test_folder_overview(spark, scratch):
    themes = [["bank", "loan", "credit"], ["coal", "mine", "shaft"]]
    texts = [(f"in/{i % 2}/r+{i // 2}%20.txt", " ".join(themes[i % 2] * 4)) for i in range(40)]
    texts += [("in/other.txt", "12 the"), ("in/null.txt", None), ("in/left.out", "bank bank")]
    found = topics.describe_folder_to(spark.createDataFrame(texts, "file_path string, text string"), scratch, max_iter=30).collect()
    by_path = {r["file_path"]: r for r in found}
    assert len(found) == 41 and set(by_path) == {p for p, t in texts if t and p.endswith(".txt")}
    other = by_path.pop("in/other.txt")
    assert (other["topic"], other["weight"], other["topic_terms"]) == (None, 0, [])
    terms = {}
    for r in by_path.values():
        assert 1 / 12 - 1e-6 <= r["weight"] <= 1 + 1e-6
        assert terms.setdefault(r["topic"], r["topic_terms"]) == r["topic_terms"] and len(set(r["topic_terms"])) == 6
    assert spark.read.parquet(f"{scratch}/topic_mixtures").count() == 41
    assert load_model(f"{scratch}/model").vocabSize() == 6


def test_model_learns_what_documents_add(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    rows = topics.update_topic_model_to(spark, folder, scratch).collect()
    saved = spark.read.parquet(f"{folder}/saved_topic_model.parquet").orderBy("topic").collect()
    prior, weights = np.array([r["doc_concentration"] for r in saved]), np.array([r["term_weights"] for r in saved])
    shares = np.exp(digamma(weights) - digamma(weights.sum(axis=1))[:, None])
    documents, counts = {}, np.zeros(weights.shape[1])
    for r in vectorize_with_vocabulary(read_report_lines(spark, folder), read_table(spark, folder, "vocab_model")).collect():
        documents.setdefault(r["file_name"], []).append((r["term_index"], r["tf"]))
        counts[r["term_index"]] += r["tf"]
    gains = np.zeros(weights.shape)
    for cells in documents.values():
        t, c = (np.array(x) for x in zip(*cells))
        g = one_mixture(prior, shares[:, t], c.astype(float)) * (prior.sum() + c.sum())
        for term, n in cells:
            p = np.exp(digamma(g)) * shares[:, term]
            gains[:, term] += n * p / p.sum()
    assert len(rows) == weights.size
    for r in rows:
        at = r["topic"], r["term_index"]
        assert r["term_count"] == counts[at[1]] and r["gain"] == pytest.approx(gains[at], rel=1e-3, abs=1e-3)
        assert r["weight"] == weights[at] + r["gain"]
    stored = spark.read.parquet(f"{scratch}/saved_topic_model").collect()
    by_place = {(r["topic"], r["term_index"]): r["weight"] for r in rows}
    assert all(r["term_weights"] == [by_place[r["topic"], i] for i in range(weights.shape[1])] for r in stored)
