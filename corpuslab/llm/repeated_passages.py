"""Remove passages of 50 bytes or more that an earlier document holds as well.

A text is a row of overlapping 50-byte windows. Runs of windows are grouped by a
short string of bytes that equal windows always agree on, so repeats meet in one
group wherever they are. A run that an earlier document holds as a whole is removed
at once, and a run whose group has no other content is done. The rest is cut again,
by strings nearly as long as a window, and judged in the same way: a common line
brings many texts together at first, but few of them also agree on what surrounds it.
Where runs of such a group still differ, their windows are suffixes of the runs' text:
they are put in order by a hash-compared merge sort, equal neighbours are confirmed
byte by byte, and all but those of the earliest document are removed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.llm.common import read, stored, whole_text
from corpuslab.llm.suffix_order import Suffixes, sorted_within
from corpuslab.llm.window_runs import GRAM, PRIME, ContentHashes, window_runs

WIDTH = 50
#: In the second cut, windows of a group agree on all but this many of their bytes.
FREE_BYTES = 6
#: Windows that are sorted together at least, if there are as many.
SORTED_WINDOWS = 500_000
#: A place is the first window's byte times 2^32 plus the number of windows.
_SHIFT = 32
_WINDOWS = (1 << _SHIFT) - 1
RUN_SQL = "gram long, content long, doc_id long, place long"


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


def _numpy(batch: pa.RecordBatch, names: list[str]) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def _batch(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["gram", "content", "doc_id", "place"])


def _covered(places: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` windows, whether one of the places has it."""
    starts = places >> _SHIFT
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(np.minimum(starts + (places & _WINDOWS), n), minlength=n + 1)[: n + 1]
    return np.cumsum(change[:n]) > 0


def _runs(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """One row per run of windows of every text, or of the windows at its ``places`` if it has that column.

    Contents are hashed with a base drawn for this table alone.
    """
    base = 2 + int.from_bytes(os.urandom(16)) % (int(PRIME) - 2)
    some = "places" in texts.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = ContentHashes(base)
        for batch in batches:
            held, n = [], 0
            for i, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text"))):
                data = _bytes(text)
                among = _covered(batch.column("places")[i].values.to_numpy(), max(len(data) - width + 1, 0)) if some else None
                r = window_runs(data, width, contents, gram, among)
                held.append((r.gram, r.content, np.full(len(r.start), doc_id), r.start << _SHIFT | r.windows))
                n += len(r.start)
                if n > 100_000:
                    yield _batch(held)
                    held, n = [], 0
            if n:
                yield _batch(held)

    return texts.mapInArrow(run, RUN_SQL)


def _judged(runs: DataFrame) -> DataFrame:
    """``gram, doc_id, place, differs``: runs that an earlier document holds whole, and those whose group has other contents.

    Rows come in order of gram, content and document. Of each content only the
    earliest document's rows can differ, so large groups of copies pass by, and runs whose
    group has no other content end here. No more than one content's rows are held.
    """
    names = ["gram", "content", "doc_id", "place"]

    def rows(columns: list[np.ndarray], which: np.ndarray, differs: bool) -> Iterator[pa.RecordBatch]:
        if which.any():
            gram, _, doc_id, place = (pa.array(c[which]) for c in columns)
            yield pa.RecordBatch.from_arrays([gram, doc_id, place, pa.array(np.full(len(gram), differs))], ["gram", "doc_id", "place", "differs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ahead = [np.empty(0, np.int64)] * 4, None  # the last content, and the gram of the one ahead of it
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [np.concatenate(x) for x in zip(held, _numpy(batch, names))]
            gram, content, doc_id, _ = columns
            first = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])])
            sizes = np.diff(np.r_[first, len(gram)])
            earliest = np.repeat(doc_id[first], sizes) == doc_id
            yield from rows(columns, ~earliest, False)
            same = gram[first[1:]] == gram[first[:-1]]
            differs = np.repeat(np.r_[ahead is not None and ahead == gram[0], same] | np.r_[same, False], sizes)
            last = first[-1]
            yield from rows([c[:last] for c in columns], (differs & earliest)[:last], True)
            held = [c[last:][earliest[last:]] for c in columns]
            ahead = gram[first[-2]] if len(first) > 1 else ahead
        if len(held[0]) and ahead is not None and ahead == held[0][0]:
            yield from rows(held, np.ones(len(held[0]), bool), True)

    ordered = runs.repartition("gram").sortWithinPartitions("gram", "content", "doc_id")
    return ordered.mapInArrow(run, "gram long, doc_id long, place long, differs boolean")


def _with_bytes(runs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``gram, doc_id, place, data``: the runs with the bytes that their windows cover."""
    by_text = runs.groupBy("doc_id").agg(F.collect_set(F.struct("gram", "place")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            gram, place = (x.to_numpy() for x in runs.flatten().flatten())
            owner = np.repeat(np.arange(len(runs)), runs.value_lengths())
            text, doc_id = [bytes(x.as_buffer()) for x in batch.column("text")], batch.column("doc_id").to_numpy()
            spans = zip(owner.tolist(), (place >> _SHIFT).tolist(), (place & _WINDOWS).tolist())
            data = [text[i][at : at + n + width - 1] for i, at, n in spans]
            for at in range(0, len(data), 100_000):
                some = slice(at, at + 100_000)
                columns = [pa.array(x[some]) for x in (gram, doc_id[owner], place)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(data[some], pa.binary())], ["gram", "doc_id", "place", "data"])

    return texts.join(by_text, "doc_id").select("doc_id", "text", "runs").mapInArrow(run, "gram long, doc_id long, place long, data binary")


def repeated_windows(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, docs: np.ndarray, width: int) -> np.ndarray:
    """Whether a document before the window's own holds the window at ``starts`` in the same group."""
    suffixes = Suffixes(data, width)
    order = sorted_within(suffixes, starts, groups)
    a, b = order[:-1], order[1:]
    same = groups[a] == groups[b]
    same[same] = suffixes.equal(starts[a[same]], starts[b[same]])
    classes = np.flatnonzero(np.r_[True, ~same])
    earliest = np.repeat(np.minimum.reduceat(docs[order], classes), np.diff(np.r_[classes, len(order)]))
    repeated = np.zeros(len(order), bool)
    repeated[order] = docs[order] > earliest
    return repeated


def _compared(runs: DataFrame, width: int) -> DataFrame:
    """``doc_id, place``: windows of the runs that an earlier document of their group holds."""

    def found(table: pa.Table) -> pa.RecordBatch:
        gram, doc_id, place = (table.column(c).to_numpy() for c in ("gram", "doc_id", "place"))
        group = np.cumsum(np.r_[False, gram[1:] != gram[:-1]])
        first, n = place >> _SHIFT, place & _WINDOWS
        joined = b"".join(table.column("data").to_pylist())
        owner = np.repeat(np.arange(len(n)), n)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        starts = np.repeat(np.cumsum(n + width - 1) - (n + width - 1), n) + inside
        repeated = repeated_windows(np.frombuffer(joined, np.uint8), starts, group[owner], doc_id[owner], width)
        # Neighbouring windows of one run become one place again.
        begins = np.flatnonzero(repeated & np.r_[True, ~repeated[:-1] | (owner[1:] != owner[:-1])])
        ends = np.flatnonzero(repeated & np.r_[~repeated[1:] | (owner[1:] != owner[:-1]), True]) + 1
        places = (first[owner[begins]] + inside[begins]) << _SHIFT | (ends - begins)
        return pa.RecordBatch.from_arrays([pa.array(doc_id[owner[begins]]), pa.array(places)], ["doc_id", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, windows = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                held.append(batch.slice(at, 4096))
                windows += int((held[-1].column("place").to_numpy() & _WINDOWS).sum())
                if windows >= SORTED_WINDOWS:
                    table = pa.Table.from_batches(held)
                    gram = table.column("gram").to_numpy()
                    if cut := int(np.searchsorted(gram, gram[-1])):
                        yield found(table.slice(0, cut))
                        held, windows = table.slice(cut).combine_chunks().to_batches(), 0
        if held:
            yield found(pa.Table.from_batches(held))

    return runs.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, "doc_id long, place long")


def _spans(places: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Maximal stretches of bytes that the windows at these places cover."""
    places = np.sort(places)
    starts = places >> _SHIFT
    ends = np.maximum.accumulate(starts + (places & _WINDOWS) + width - 1)
    new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
    return list(zip(starts[new].tolist(), ends[np.r_[new[1:], len(ends)] - 1].tolist()))


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``doc_id, text``.

    ``removed`` are the stretches of UTF-8 bytes (start, end) that windows of
    ``width`` bytes cover which also start in a document with a smaller doc_id;
    ``kept`` is the rest, joined. Texts shorter than a window, null and empty ones
    stay whole, and so do rows without a doc_id, which no document comes before.
    Rows that repeat a doc_id are taken to repeat its text. Other columns aren't used.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text(F.col("text")).alias("text"))
    named = texts.where("doc_id IS NOT NULL")
    judged = stored(_judged(_runs(named, width, GRAM)), "judged-runs")
    places = judged.where("differs").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    again = _runs(named.join(places, "doc_id"), width, max(GRAM, width - FREE_BYTES))
    rejudged = stored(_judged(again), "rejudged-runs")
    compared = _compared(_with_bytes(rejudged.where("differs"), named, width), width)
    whole = judged.where("NOT differs").union(rejudged.where("NOT differs")).select("doc_id", "place")
    repeats = whole.union(compared).groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text"), batch.column("places")):
                data, kept, at = memoryview(text.as_buffer() or b""), [], 0
                spans = _spans(places.values.to_numpy(), width) if places.is_valid else []
                for start, end in [*spans, (len(data), len(data))]:
                    kept.append(data[at:start])
                    at = end
                rows.append((len(data), [{"start": a, "end": b} for a, b in spans], b"".join(kept)))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), span, pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "removed", "kept"])

    joined = texts.join(repeats, "doc_id", "left").select("doc_id", "text", "places")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and stretches that each document loses to earlier ones, and a digest of what it keeps."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
