"""Streaming jobs: several batches, a stop and a restart give the batch result once."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from corpuslab.sources import line_buckets
from sqlcompare import normalise, tables_dir


def _split(table, parts):
    n = table.num_rows
    step = (n + parts - 1) // parts
    return [table.slice(i * step, step) for i in range(parts)]


def _deliver(folder, name, piece, i):
    pq.write_table(piece, os.path.join(folder, f"{name}-{i:04d}.parquet"))


def _run_in_two_sessions(spark, scratch, name, pieces, run):
    src = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    os.makedirs(src)
    half = len(pieces) // 2
    for i, p in enumerate(pieces[:half]):
        _deliver(src, name, p, i)
    query, log = run(spark, src, out)
    for q in query if isinstance(query, tuple) else (query,):
        q.awaitTermination()
    for i, p in enumerate(pieces[half:], start=half):
        _deliver(src, name, p, i)
    query, log = run(spark, src, out)
    for q in query if isinstance(query, tuple) else (query,):
        q.awaitTermination()
    return log.read(spark)


def _lines_with_repeats(scale="sf0.01"):
    table = pq.read_table(os.path.join(tables_dir(scale), "report_lines.parquet"))
    pieces = _split(table, 4)
    # The same rows land again in a later delivery: repeated rows across batches.
    pieces.append(table.slice(0, 500))
    return pieces


def _expected(spark, fn, scale="sf0.01"):
    return normalise(fn(spark, tables_dir(scale)).collect())


def test_one_file_reads_one_bucket_of_lines(spark, scratch):
    folder, schema = f"{scratch}/buckets", "file_path string, line_no long, line string"
    rows = [(f"x/{i}.txt", n, f"line {n}") for i in range(40) for n in range(3)]
    line_buckets.write_line_buckets(spark.createDataFrame(rows, schema), folder)
    path = spark.createDataFrame([("x/7.txt",)], "file_path string")
    (own,) = path.select(line_buckets.path_bucket()).first()
    for bucket in os.listdir(folder):
        for name in os.listdir(f"{folder}/{bucket}") if bucket.startswith("bucket=") and bucket != f"bucket={own}" else []:
            with open(f"{folder}/{bucket}/{name}", "wb") as f:
                f.write(b"not a table")  # made up for this test: any read of another bucket fails
    read = lambda: sorted(map(tuple, line_buckets.lines_of(spark, folder, path).collect()))
    assert read() == [r for r in rows if r[0] == "x/7.txt"]
    line_buckets.replace_lines(spark.createDataFrame([("x/7.txt", 0, "new")], schema), path, folder)
    assert read() == [("x/7.txt", 0, "new")]
    line_buckets.replace_lines(spark.createDataFrame([], schema), path, folder)
    assert read() == []
