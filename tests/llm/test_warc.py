"""Web archives: round trip of odd pages, revisits, chunks and damage."""

import hashlib

import pytest
from pyspark.sql import functions as F

from corpuslab.llm import warc

BIG = "é<p>\r\n\r\n</p>" * 300
ROWS = [
    (1, "http://a/1", BIG), (2, "http://a/2", BIG), (9, None, BIG), (3, "u\r\nx", "x" * 999), (4, "u", "x" * 999),
    (5, "u", None), (6, "u", ""), (7, "u", "漢" * 70000), (8, "u", "漢" * 70000), (10, "u", "y" * 65536), (11, "u", "x" * 1000),
    (5, "u", None), (12, "u", "z" * 200000), (12, "u", "w" * 200000), (None, "u", "v" * 150000),
]


def expected(page_id, html):
    data = (html or "").encode()
    same = [p for p, _, x in ROWS if p is not None and (x or "").encode() == data]
    revisit = len(data) >= 1000 and page_id is not None and max(same) != page_id
    return page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", max(same) if revisit else None


def test_archive_round_trip(spark, scratch):
    df = spark.createDataFrame([(*r, 1) for r in ROWS], "page_id long, url string, html string, digest int").repartition(3)
    df.write.parquet(f"{scratch}/pages.parquet")
    out = [tuple(r) for r in warc.archived_pages(spark, scratch).collect()]
    assert sorted(out, key=str) == sorted((expected(p, x) for p, _, x in ROWS), key=str)


def test_chunks_join_to_valid_records_and_damage_is_found(spark, scratch):
    warc.write_archive(spark.createDataFrame(ROWS[:3], "page_id long, url string, html string"), f"{scratch}/a", 100)
    chunks = spark.read.parquet(f"{scratch}/a")
    data = b"".join(bytes(r["data"]) for r in chunks.orderBy("record_no", "chunk_no").collect())
    for _ in ROWS[:3]:
        head, _, data = data.partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        assert head.startswith(b"WARC/1.1\r\n") and data[:size] in (b"", BIG.encode()) and data[size : size + 4] == b"\r\n\r\n"
        data = data[size + 4 :]
    assert data == b""
    chunks.where("chunk_no <> 1").write.parquet(f"{scratch}/b")
    chunks.withColumn("data", F.when(F.col("chunk_no") == 2, F.encode(F.repeat(F.lit("!"), 100), "UTF-8")).otherwise(F.col("data"))).write.parquet(f"{scratch}/c")
    for name in ("b", "c"):
        with pytest.raises(Exception, match="chunk"):
            warc.read_archive(spark, f"{scratch}/{name}").collect()


def test_empty_table(spark, scratch):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/a")
    assert warc.read_archive(spark, f"{scratch}/a").count() == 0
