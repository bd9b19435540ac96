"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A 64-bit fingerprint is cut into so few segments that two fingerprints within the
wanted distance have one segment that differs by at most one bit. Each segment is
indexed as it is and with each single bit blanked out; fingerprints that share an
index entry are compared in full. Equal fingerprints are one node throughout, and
an index entry gives a tree of links rather than all its pairs, so groups of
thousands of copies cost no more than their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm.common import read, stored, whole_text
from corpuslab.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included.

    Words are split at ASCII white space and compared with A-Z in lower case. A
    bit is set if more than half of the shingles' XXH64 hashes have it. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(shingle_words)))) if len(tokens) >= shingle_words else [b" ".join(tokens)]
    n = max(1, len(tokens) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):  # a long text needs no more memory than this many hashes
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _digest(text: Column) -> Column:
    return F.sha2(whole_text(text), 256)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, digests: bool = False) -> DataFrame:
    """``doc_id, fp`` of every row; ``fp`` is the signed fingerprint of its whole text (null: empty).

    With ``digests``, ``digest`` follows, which tells different texts apart.
    """
    more = [_digest(F.col("text")).alias("digest")] if digests else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array(prints, pa.int64()), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fp", *batch.schema.names[2:]])

    rows = docs.select(F.col("doc_id").cast("long"), whole_text(F.col("text")).alias("text"), *more)
    return rows.mapInArrow(run, "doc_id long, fp long" + ", digest string" * digests)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment: enough that ``max_bits`` can't put two bits in all of them."""
    n = max(2, max_bits // 2 + 1)
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _index(prints: DataFrame, max_bits: int) -> DataFrame:
    """``entry, value, fp``: each segment as it is, and with each of its bits blanked out."""
    entries, n = [], 0
    for first, width in _segments(max_bits):
        mask = (1 << width) - 1
        segment = f"shiftrightunsigned(fp, {first}) & {mask}L"
        blanked = f"transform(sequence(0, {width - 1}), i -> struct({n} + i AS entry, {segment} & ~shiftleft(1L, i) AS value))"
        entries += [blanked, f"array(struct({n + width} AS entry, {segment} AS value))"]
        n += width + 1
    return prints.selectExpr("fp", f"explode(concat({', '.join(entries)})) AS e").select("e.entry", "e.value", "fp")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _tree(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within ``max_bits`` that connect what all such links among these fingerprints connect."""
    left = prints
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = _distance(left, reached[0]) <= max_bits
            found, left = left[near], left[~near]
            if len(found):
                yield np.full(len(found), reached[0]), found
            reached = np.concatenate([reached[1:], found])


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links between distinct fingerprints ``fp``, enough to connect all within ``max_bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 3  # the last entry's rows, as it may go on in the next batch
        for batch in batches:
            columns = [np.concatenate([k, c.to_numpy(zero_copy_only=False).astype(np.int64)]) for k, c in zip(kept, batch.columns)]
            entry, value, _ = columns
            starts = np.flatnonzero(np.r_[True, (entry[1:] != entry[:-1]) | (value[1:] != value[:-1])])
            kept = [c[starts[-1] :] for c in columns]
            yield from found(columns[2], starts)
        yield from found(kept[2], np.array([0, len(kept[2])]))

    def found(fp: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links within each run of rows but the last."""
        sizes = np.diff(starts)
        twos = starts[:-1][sizes == 2]
        twos = twos[_distance(fp[twos], fp[twos + 1]) <= max_bits]
        pairs = [(fp[twos], fp[twos + 1])]
        for at, n in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
            pairs += _tree(fp[at : at + n], max_bits)
        a, b = (np.concatenate(x) for x in zip(*pairs))
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    index = _index(prints, max_bits).repartition("entry", "value").sortWithinPartitions("entry", "value")
    return index.mapInArrow(run, "a long, b long").distinct()


def _rooted(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints`` with ``root``, which is the same for all fingerprints ``fp`` that links connect."""
    roots = connected_components(links(prints.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    return prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``doc_id, text``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the row's own included; ties and repeated rows
    fall into one component. Rows without a doc_id are compared like others, and
    get a null component only if no row in it has an id. Other columns are not
    used. An empty table gives no rows.
    """
    rows = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    rooted = _rooted(prints, max_bits)
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(components, "root").select("fp", "component_id")
    return rows.join(named, "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without their near duplicates: of each group the smallest doc_id stays, once.

    Different texts may share a doc_id: each group keeps a text of its own, and of
    several under its smallest doc_id the one with the smallest digest. Rows without
    a doc_id can't be named as the one to keep; all of them stay.
    """
    rows = with_fingerprints(docs, shingle_words, digests=True)
    least = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "digest"))).alias("least")
    prints = stored(rows.groupBy("fp").agg(least), "distinct-fingerprints")
    chosen = _rooted(prints, max_bits).groupBy("root").agg(F.min("least").alias("least")).select("least.*")
    named = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), _digest(F.col("text")).alias("digest"))
    kept = named.join(chosen, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    return kept.select("doc.*").unionByName(docs.where("doc_id IS NULL"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicates(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
