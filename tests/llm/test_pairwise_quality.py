"""Pairwise quality scores: accuracy on labels held out, and odd inputs."""

import os
import random
import zlib

from corpuslab.llm.pairwise_quality import THRESHOLD, document_quality_scores, fit


def test_held_out_labels_are_predicted(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scores = {r["doc_id"]: r for r in document_quality_scores(spark, folder).collect()}
    labels = [(r["quality"], scores[r["doc_id"]]) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()]
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in scores.items())
    held = [(q, r["predicted"]) for q, r in labels if r["held_out"]]
    good, poor = ([p for q, p in held if q == k] for k in (1, 0))
    print(len(good), sum(good), len(poor), sum(poor))
    assert sum(good) / len(good) > 0.97 and 1 - sum(poor) / len(poor) > 0.85


def test_threshold_rests_on_all_labels(spark):
    r = random.Random(8)
    rows = [(i, int(r.random() < 0.7)) for i in range(3000)]
    featured = spark.createDataFrame([(i, [r.gauss(good, 1), r.random()]) for i, good in rows], "doc_id long, x array<double>")
    model = fit(featured, spark.createDataFrame(rows, "doc_id long, quality int"), max_labelled=200)
    assert featured.where(model.score(featured["x"]) < THRESHOLD).count() == sum(not good for _, good in rows)


def test_odd_rows_and_no_labels(spark, scratch):
    rows = [(None, None, 1), (1, "", 1), (2, "a b " * 50, 1), (2, "a b " * 50, 1), (3, "x" * 300000, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, x int").write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(2, None), (None, 1)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    out = document_quality_scores(spark, scratch).collect()
    assert len(out) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == 1 for r in out)
