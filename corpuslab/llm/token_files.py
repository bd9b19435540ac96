"""Token ids of a corpus in binary files with constant-time access by document key.

The files are a table of segments in ascending key order. A segment holds about a
million raw ids (little-endian, unsigned, 32 bits), each document's end position,
and a minimal perfect hash index from document keys to documents. Segments name
their smallest and largest key, so a reader skips all others by file statistics.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.llm.common import read, whole_text
from corpuslab.llm.key_index import KeyIndex
from corpuslab.llm.token_ids import encoder
from corpuslab.session import new_run_dir

END_ID = 2
SEGMENT_IDS = 1 << 20
#: Part and place of a segment, its keys, its documents' bounds, and the index: bits, their ranks, fingerprints, first document and documents by slot.
SEGMENT = pa.schema([
    ("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("min_key", pa.int64()), ("max_key", pa.int64()),
    ("keys", pa.list_(pa.int64())), ("bounds", pa.binary()), ("sizes", pa.binary()), ("bits", pa.binary()), ("ranks", pa.binary()),
    ("fingerprints", pa.binary()), ("firsts", pa.binary()), ("counts", pa.binary()), ("ids", pa.binary()),
])
SEGMENT_SQL = (
    "part int, ids_before long, n_ids long, min_key long, max_key long, keys array<long>, bounds binary, sizes binary, "
    "bits binary, ranks binary, fingerprints binary, firsts binary, counts binary, ids binary"
)


def _segment(part: int, ids_before: int, keys: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
    bounds = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int64)
    nulls = sum(k is None for k in keys)  # they sort first, and aren't in the index
    distinct, firsts, counts = np.unique(np.array(keys[nulls:], np.int64), return_index=True, return_counts=True)
    index = KeyIndex.build(distinct)
    by_slot = np.argsort(index.slots(distinct))
    row = (
        part, ids_before, int(bounds[-1]), int(distinct[0]) if len(distinct) else None, int(distinct[-1]) if len(distinct) else None, keys,
        bounds.tobytes(), index.sizes.tobytes(), index.bits.tobytes(), index.ranks.tobytes(), index.fingerprints.tobytes(),
        (firsts[by_slot] + nulls).tobytes(), counts[by_slot].tobytes(), b"".join(ids),
    )
    return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, SEGMENT)], schema=SEGMENT)


def write_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every whole text of ``doc_id, text``, add ``end_id`` to each, and write the ids to ``path``.

    A null or empty text is its end id alone. Rows that share a doc_id are all
    written, one after the other; rows without one come first and can only be read
    in sequence. Further columns aren't stored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())  # a vocabulary file: a few MB
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, keys, ids = TaskContext.get().partitionId(), 0, 0, [], []
        encode = encoder(tokenizer.value).encode
        for batch in batches:
            for key, found in zip(batch.column("doc_id").to_pylist(), encode(x.as_py() for x in batch.column("text"))):
                keys.append(key)
                ids.append(found + end)
                held += len(ids[-1]) // 4
                if held >= segment_ids:
                    yield _segment(part, before, keys, ids)
                    before, held, keys, ids = before + held, 0, [], []
        if keys:
            yield _segment(part, before, keys, ids)

    rows = docs.select(F.col("doc_id").cast("long"), whole_text(F.col("text")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SEGMENT_SQL).write.option("compression", "zstd").parquet(path)


def _index(row: dict) -> tuple[KeyIndex, np.ndarray, np.ndarray, np.ndarray]:
    """A segment's key index, first document and number of documents by slot, and all documents' bounds."""
    array = lambda name, kind: np.frombuffer(row[name], kind)
    index = KeyIndex(array("sizes", np.int64), array("bits", np.uint64), array("ranks", np.int64), array("fingerprints", np.uint32))
    return index, array("firsts", np.int64), array("counts", np.int64), array("bounds", np.int64)


def ids_of(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of each row written under ``doc_id``, found through the index; none if there is no such key."""
    found = []
    for row in spark.read.parquet(path).where((F.col("min_key") <= doc_id) & (F.col("max_key") >= doc_id)).orderBy("ids_before").toLocalIterator():
        index, firsts, counts, bounds = _index(row)
        slot = index.slots(np.array([doc_id]))[0]
        if slot >= 0:
            ids = np.frombuffer(row["ids"], "<u4")
            found += [ids[bounds[i] : bounds[i + 1]] for i in range(firsts[slot], firsts[slot] + counts[slot])]
    return found


def documents_in(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files, located through the index.

    ``start`` counts the ids of all documents before it.
    """
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per output partition
    begins = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                index, firsts, counts, bounds = _index(row)
                named, ids = [k for k in row["keys"] if k is not None], memoryview(row["ids"])
                nulls, keys = len(row["keys"]) - len(named), np.unique(np.array(named, np.int64))
                slots = index.slots(keys)
                if (slots < 0).any() or counts[slots].sum() != len(named):
                    raise ValueError(f"the index of part {row['part']} doesn't know all its keys")
                n = counts[slots]
                nth = np.arange(len(named)) - np.repeat(np.cumsum(n) - n, n)  # among the rows of one key
                at = np.r_[np.arange(nulls), np.repeat(firsts[slots], n) + nth]
                begins, ends = bounds[at], bounds[at + 1]
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                start = begins + row["ids_before"] + row["part_start"]
                found = pa.array([*[None] * nulls, *np.repeat(keys, n).tolist()], pa.int64())
                columns = [found, pa.array(start), pa.array(ends - begins), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.join(F.broadcast(begins), "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def written_and_read(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of all documents to a new folder and list what the files hold."""
    path = new_run_dir(docs.sparkSession, "token-ids")
    write_ids(docs, path, tokenizer_file or default_tokenizer())
    return documents_in(docs.sparkSession, path)


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids in the binary files."""
    return written_and_read(read(spark, tables_dir, "documents"))
