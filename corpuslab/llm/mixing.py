"""Mix document sources to target weights, to the word.

Each source gets a share of the corpus by weight, at most ``MAX_COPIES`` times its
size. Whole copies of a source fill most of its target. For what is left, its
documents are counted by exact length; a proportional number of each length is
taken, and a subset-sum search, which takes more documents and gives others back,
closes the last gap.
Which documents of a length are taken follows from a seeded hash of their ids.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.llm.common import read, stored, words

MAX_COPIES = 3
#: Bits that the subset-sum search keeps at most (512 MB); it then settles for the best sum so far.
SEARCH_BITS = 1 << 32


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Words wanted of each source: all words shared by weight, none above ``max_copies`` times the source's size."""
    capped: dict[str | None, float] = {}
    while True:
        free = [s for s in sizes if s not in capped]
        left, weight = sum(sizes.values()) - sum(capped.values()), sum(weights[s] for s in free)
        shares = {s: left * weights[s] / weight for s in free} if weight else dict.fromkeys(free, 0.0)
        above = {s: float(max_copies * sizes[s]) for s in free if shares[s] > max_copies * sizes[s]}
        if not above:
            return capped | shares
        capped |= above


def _subset_sum(lengths: np.ndarray, counts: np.ndarray, budget: int, start: np.ndarray | None = None) -> np.ndarray:
    """How many of each length to take so that their sum is as near below the budget as possible.

    The search changes ``start`` (by default nothing is taken), whose sum is within
    the budget: few documents of every length first, then more. Sums that can be
    reached are bits of one integer; lots of 1, 2, 4, ... equal lengths, taken or
    given back, stand for all their numbers.
    """
    taken = np.zeros(len(lengths), np.int64) if start is None else start.astype(np.int64)
    able = np.flatnonzero((lengths > 0) & (counts > 0))
    if not len(able) or (taken[able] == counts[able]).all():
        return taken
    able = able[np.argsort(lengths[able], kind="stable")]
    unit = int(np.gcd.reduce(lengths[able]))
    length = {int(i): int(lengths[i]) // unit for i in able}
    gap = (budget - int((taken * lengths).sum())) // unit
    # More changes than this can be ordered so that a sum comes twice; what lies between is needless.
    most = gap + 2 * max(length.values()) + 1
    left = {(i, sign): min(most, int(n)) for i in length for sign, n in ((1, counts[i] - taken[i]), (-1, taken[i]))}
    top = gap + sum(n * length[i] for (i, sign), n in left.items() if sign < 0) + 1
    reached, zero, lot, kept, steps = 1, 0, 1, 0, []  # bit ``zero`` stands for the sum of ``start``
    while any(left.values()):
        for (i, sign), n in left.items():
            if not n or reached >> gap + zero & 1 or kept > SEARCH_BITS:
                continue
            size = min(lot, n)
            left[i, sign] -= size
            steps.append((i, sign * size, reached, zero))
            kept += reached.bit_length()
            reached |= reached << size * length[i]
            zero += size * length[i] if sign < 0 else 0
            if reached.bit_length() > top:
                reached &= (1 << top) - 1
        if reached >> gap + zero & 1 or kept > SEARCH_BITS:
            break
        lot *= 2
    total = (reached & (2 << gap + zero) - 1).bit_length() - 1 - zero
    for i, change, before, zero in reversed(steps):
        if total + zero < 0 or not before >> total + zero & 1:
            taken[i] += change
            total -= change * length[i]
    return taken


def documents_by_length(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for ``budget`` words, a like share of every length."""
    share, taken = budget / max(1, int((lengths * counts).sum())), np.zeros(len(lengths), np.int64)
    due, left = 0.0, budget
    order = np.argsort(lengths)
    for i in order:
        if length := int(lengths[i]):
            due += share * length * int(counts[i])
            taken[i] = max(0, min(int(counts[i]), round(due / length), left // length))
            due -= int(taken[i]) * length
            left -= int(taken[i]) * length
    for i in order[::-1]:  # what the rounding left over
        if length := int(lengths[i]):
            more = min(int(counts[i] - taken[i]), left // length)
            taken[i] += more
            left -= more * length
    return _subset_sum(lengths, counts, budget, taken)


def _by_position(weights: list[float], sources: list[str | None]) -> dict[str | None, float]:
    """Weights in turn for the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: weights[i % len(weights)] for i, s in enumerate(ordered)}


def with_copies(docs: DataFrame, weights: list[float] | Mapping[str | None, float] = (1, 2, 3), seed: int = 11) -> DataFrame:
    """``docs`` (``doc_id, source, size``, more may follow) with ``source_size, target, copies``.

    ``weights`` is by source, or a list taken in turn by sources in code-point order.
    A null source is a source of its own. Documents of size 0 add no words and
    get whole copies only. Rows that share a doc_id, or have none, are decided
    on alike. One row per source comes to the driver, as many as there are weights.
    """
    key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    sized = docs.select("source", F.col("size").cast("long").alias("size"), key.alias("key"), F.shiftright(key, 55).alias("bucket"))
    sized = stored(sized, "document-sizes")
    counted = stored(sized.groupBy("source", "size", "bucket").count(), "documents-by-length")
    sizes = {r["source"]: int(r["n"]) for r in counted.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("n")).collect()}
    wanted = targets(sizes, weights if isinstance(weights, Mapping) else _by_position(list(weights), list(sizes)))
    whole = {s: min(MAX_COPIES, int(wanted[s] // sizes[s])) if sizes[s] else 0 for s in sizes}
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], wanted[s], whole[s], round(wanted[s] - whole[s] * sizes[s]) if whole[s] < MAX_COPIES else 0) for s in sizes],
        "source string, source_size long, target double, whole int, budget long",
    )
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        taken = documents_by_length(rows["size"].to_numpy(), rows["n"].to_numpy(), int(rows["budget"].iloc[0]))
        return rows[["source", "size"]].assign(take=taken)

    by_length = counted.groupBy("source", "size").agg(F.sum("count").alias("n"))
    lengths = by_length.join(F.broadcast(plan), same_source(by_length, plan)).select(by_length["source"], "size", "n", "budget")
    takes = stored(lengths.groupBy("source").applyInPandas(fit, "source string, size long, take long"), "documents-to-take")

    # The hash below which a length's documents are taken: find the bucket it lies in, then its place there.
    same_length = lambda a, b: same_source(a, b) & (a["size"] == b["size"])
    before = F.sum("count").over(Window.partitionBy("source", "size").orderBy("bucket")) - F.col("count")
    ahead = counted.withColumn("before", before)
    edge = ahead.join(takes, same_length(ahead, takes)).where("before <= take AND take < before + count")
    edge = edge.select(ahead["source"], ahead["size"], "bucket", (F.col("take") - F.col("before")).alias("place"))
    inside = sized.join(edge, same_length(sized, edge) & (sized["bucket"] == edge["bucket"])).select(sized["source"], sized["size"], sized["bucket"], "key", "place")
    place = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("key"))
    cuts = stored(inside.withColumn("n", place).where("n = place + 1").select("source", "size", F.col("key").alias("cut")), "length-cuts")

    cut = docs.join(cuts, same_length(docs, cuts), "left").select(*(docs[c] for c in docs.columns), "cut")
    joined = cut.join(F.broadcast(plan), same_source(cut, plan)).select(*(cut[c] for c in cut.columns), "source_size", "target", "whole")
    copies = F.col("whole") + F.when(F.col("cut").isNull() | (key < F.col("cut")), 1).otherwise(0)
    return joined.withColumn("copies", F.least(copies, F.lit(MAX_COPIES))).drop("cut", "whole")


def mixed(docs: DataFrame, weights: list[float] | Mapping[str | None, float] = (1, 2, 3)) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, columns as they are."""
    sized = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    times = F.explode(F.expr("array_repeat(0, copies)"))
    return with_copies(sized, weights).select("doc", times).select("doc.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size in words of every document, its source's size and target, and how many of its words the mix takes."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    mix = with_copies(stored(docs, "documents-to-mix"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
