"""Web archive records as a table of chunks.

A page becomes one WARC record: header lines, a blank line, the payload, two line
ends. The archive is a table with one row per piece of a record, keyed by record
number and chunk number, so writing and reading hold one chunk of output at a time,
however large a payload is. A record's chunks in order are its bytes, and all
records' bytes one after the other are a valid WARC file. Each chunk carries the
SHA-1 of the payload up to its end, so damage is found at the chunk it is in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm.common import read, whole_text
from corpuslab.session import new_run_dir

CHUNK_BYTES = 1 << 16
#: Payloads from this size on are stored once; equal ones become revisits.
REVISIT_BYTES = 1000
BATCH_BYTES = 1 << 23
CHUNK = pa.schema([
    ("record_no", pa.int64()), ("chunk_no", pa.int32()), ("n_chunks", pa.int32()), ("data", pa.binary()), ("payload_sha1", pa.string()),
])
CHUNK_SQL = "record_no long, chunk_no int, n_chunks int, data binary, payload_sha1 string"
PAGE = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
])


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, digest, refers_to``: each payload's digest, and the page that stores it if another does.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest page_id stores the payload.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), whole_text(F.col("html")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    large = F.octet_length("html") >= REVISIT_BYTES
    stores = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
    joined = rows.join(stores.drop("n"), "digest", "left")
    return joined.select("page_id", "url", "html", "digest", F.when(F.col("last") != F.col("page_id"), F.col("last")).alias("refers_to"))


def _header(page_id: int | None, url: str | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    one_line = " ".join((url or "").split())
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {one_line}", f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {size}",
    ]
    lines += [] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*lines, f"Content-Length: {size if refers_to is None else 0}", "", ""]).encode()


def _pieces(header: bytes, payload: memoryview, size: int) -> Iterator[tuple[bytes, str]]:
    """The record's bytes, at most ``size`` of the payload at a time, and the payload's digest so far."""
    so_far = hashlib.sha1()
    for at in range(0, max(1, len(payload)), size):
        part = payload[at : at + size]
        so_far.update(part)
        last = at + size >= len(payload)
        yield b"".join((header if at == 0 else b"", part, b"\r\n\r\n" if last else b"")), so_far.hexdigest()


def write_archive(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a record for every row of ``page_id, url, html`` to a new chunk table at ``path``.

    A null html is an empty payload and a null url an empty header value; repeated
    rows and rows without a page_id each get their record. Further columns aren't stored.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, record_no = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*batch.columns):
                refers_to, source = refers_to.as_py(), html.as_buffer()
                header = _header(page_id.as_py(), url.as_py(), source.size if source else 0, digest.as_py(), refers_to, date)
                payload = memoryview(source or b"") if refers_to is None else memoryview(b"")
                n = max(1, -(-len(payload) // chunk_bytes))
                for i, (data, so_far) in enumerate(_pieces(header, payload, chunk_bytes)):
                    rows.append((record_no, i, n, data, so_far))
                    held += len(data)
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNK)], schema=CHUNK)
                        rows, held = [], 0
                record_no += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNK)], schema=CHUNK)

    with_revisits(pages).mapInArrow(run, CHUNK_SQL).write.option("compression", "zstd").parquet(path)


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record from its chunks in order; fails on a missing or damaged chunk."""
    expected, state, fields, left = 0, hashlib.sha1(), {}, 0
    for batch in batches:
        rows = []
        for record_no, chunk_no, n_chunks, data, so_far in zip(*batch.columns):
            body, number = memoryview(data.as_buffer()), chunk_no.as_py()
            if number == 0 and expected == 0:
                head, _, _ = bytes(body).partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                state, body, left = hashlib.sha1(), body[len(head) + 4 :], int(fields["Content-Length"])
            elif number != expected:
                raise ValueError(f"record {record_no}: chunk {expected} is missing")
            state.update(body[:left])
            left -= min(left, len(body))
            if state.hexdigest() != so_far.as_py():
                raise ValueError(f"record {record_no}: chunk {number} is damaged")
            expected = (number + 1) % n_chunks.as_py()
            if expected == 0:
                digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                if left or not revisit and digest != state.hexdigest():
                    raise ValueError(f"record {record_no}: the payload doesn't match its header")
                page = lambda name: None if (x := fields.get(name, "<urn:page:None>")[10:-1]) == "None" else int(x)
                refers_to = page("WARC-Refers-To")
                rows.append((page("WARC-Record-ID"), int(fields["WARC-Payload-Length"]), digest, fields["WARC-Type"], refers_to))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PAGE)], schema=PAGE)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record, read from its bytes.

    Only records of several chunks are brought together; the others are read where they are.
    """
    chunks, out = spark.read.schema(CHUNK_SQL).parquet(path), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    together = chunks.where("n_chunks > 1").repartition("record_no").sortWithinPartitions("record_no", "chunk_no")
    return chunks.where("n_chunks = 1").mapInArrow(_read_records, out).union(together.mapInArrow(_read_records, out))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then list the archive's records with payload size, digest and type."""
    path = new_run_dir(spark, "web-archive")
    write_archive(read(spark, tables_dir, "pages"), path)
    return read_archive(spark, path)
