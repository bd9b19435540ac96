"""Odd file names, line ends inside fields, tables of part files, and stored models."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuslab.operators.inference import digamma
from corpuslab.plans import approx, topics, vectors
from corpuslab.sources import textfiles
from corpuslab.sources.sinks import load_vocabulary_model, save_vocabulary_model


def test_plus_signs_in_file_names(spark, scratch):
    for name in ("a+b.txt", "a b.txt", "a%20b.txt"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(name)
    for scan, column in ((textfiles.scan_whole_files, "text"), (textfiles.scan_text_lines, "line")):
        rows = scan(spark, scratch).select("file_name", column).collect()
        assert sorted(map(tuple, rows)) == sorted((n, n) for n in ("a+b.txt", "a b.txt", "a%20b.txt"))


def test_distinct_terms_keep_no_sketch_per_document(spark, data_dir):
    plan = approx.approx_distinct_terms(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any("approx_count_distinct" in line and "keys=[file" in line for line in plan.split("\n"))


def test_vocabulary_model_tells_how_it_was_chosen(spark, scratch):
    save_vocabulary_model(["a", "b"], f"{scratch}/v", **vectors.FIT_PARAMS)
    model = load_vocabulary_model(f"{scratch}/v")
    assert (model.getVocabSize(), model.getMinDF(), model.getMaxDF(), model.getMinTF()) == (3000, 10, 1350, 2)


def test_inferred_mixtures_solve_the_models_equations(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert np.allclose(digamma([1, 0.1, 30]), [-0.5772156649, -10.4237549404, 3.3844381326])
    out = {}
    for r in topics.infer_topics_new_reports(spark, folder).collect():
        out.setdefault(r["file_name"], {})[r["topic"]] = r["weight"]
    model = spark.read.parquet(f"{folder}/saved_topic_model.parquet").orderBy("topic").collect()
    a, terms = np.array([r[1] for r in model]), np.array([r[2] for r in model])
    bags = {}
    for r in vectors.vectorize_with_saved_vocabulary(spark, folder).collect():
        bags.setdefault(r["file_name"], {})[r["term_index"]] = r["tf"]
    assert len(out) == spark.read.parquet(f"{folder}/report_lines.parquet").select(F.element_at(F.split("file_path", "/"), -1)).distinct().count()
    for name, found in out.items():
        w = np.array([found[t] for t in range(12)])
        if name not in bags:
            assert not w.any()
            continue
        index, c = list(bags[name]), np.array(list(bags[name].values()), float)
        g = w * (a.sum() + c.sum())
        p = np.exp((digamma(g) - digamma(g.sum()))[:, None] + digamma(terms[:, index]) - digamma(terms.sum(axis=1))[:, None])
        assert abs(w.sum() - 1) < 1e-6 and np.abs(a + (p / p.sum(axis=0)) @ c - g).max() < 0.05
