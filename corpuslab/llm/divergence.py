"""How the sources of a language differ in the words that they use.

Terms are counted per source under fixed-width digests, by which all counts are dealt out
once. Terms that share a digest are counted apart and numbered. Only terms common enough to be
kept are stored; their texts are joined back only for those that a report lists.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.llm.common import read, stored

MIN_DOCS = 30
TOP_TERMS = 50
#: A term's share of its source, per thousand million, with 5 added to every count.
SCALE, ADDED = 1_000_000_000, 5
BLOCK_BYTES = 1 << 20
#: Distinct terms of all sources that a task holds before it hands on their counts.
HELD_TERMS = 300_000

#: ASCII letters in lower case, bytes of other characters as they are, all else blank.
_LETTERS = bytes(b + 32 if chr(b) in string.ascii_uppercase else b if b > 127 or chr(b) in string.ascii_lowercase else 32 for b in range(256))
COUNTS = pa.schema([
    ("lang", pa.string()), ("source", pa.string()), ("digest", pa.int64()), ("term", pa.string()), ("n", pa.int64()), ("n_docs", pa.int64()),
])


def _blocks(text: bytes) -> Iterator[list[bytes]]:
    """Terms of a text, block by block."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split(b" ")
        at = end


def _term_counts(docs: DataFrame, digest_bits: int) -> DataFrame:
    """``lang, source, digest, term, n, n_docs``: occurrences and documents of each term, counted per task."""

    def rows(counts: dict, n_docs: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            found.pop(b"", None)
            terms = list(found)
            digest = np.array([xxhash.xxh64_intdigest(t) for t in terms], np.uint64) >> np.uint64(64 - digest_bits)
            own = n_docs[lang, source]
            columns = [[lang] * len(terms), [source] * len(terms), digest.view(np.int64), pa.array(terms, pa.binary()).cast(pa.string()), list(found.values()), [own[t] for t in terms]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, COUNTS)], schema=COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n_docs = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                key, seen = (lang.as_py(), source.as_py()), set()
                for terms in _blocks(bytes(text.as_buffer() or b"").translate(_LETTERS)):
                    counts[key].update(terms)
                    seen.update(terms)
                n_docs[key].update(seen)
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from rows(counts, n_docs)
                counts.clear()
                n_docs.clear()
        yield from rows(counts, n_docs)

    return docs.mapInArrow(run, "lang string, source string, digest long, term string, n long, n_docs long")


def _kept_terms(counts: DataFrame, min_docs: int) -> DataFrame:
    """``lang, digest, nth, term, n, sources``: terms in ``min_docs`` documents of their language, counted in every source.

    ``nth`` tells terms apart that share a digest. Every step groups by the digest at least, so the counts move once.
    """
    by_source = counts.repartition("digest").groupBy("digest", "lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    in_language = F.sum("n_docs").over(Window.partitionBy("digest", "lang", "term"))
    common = by_source.withColumn("n_docs", in_language).where(F.col("n_docs") >= min_docs)
    terms = common.groupBy("digest", "lang", "term").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources")  # one entry per source
    )
    return stored(terms.withColumn("nth", F.row_number().over(Window.partitionBy("digest", "lang").orderBy("term"))), "kept-terms")


def share(n: str, total: str, n_terms: str) -> str:
    """SQL for 1 + floor(``SCALE`` * (n + ``ADDED``) / (total + ``ADDED`` * n_terms)) in whole numbers of any size."""
    exact = lambda x: f"CAST({x} AS DECIMAL(20,0))"
    return f"1 + ({SCALE} * ({exact(n)} + {ADDED})) DIV ({exact(total)} + {ADDED} * {exact(n_terms)})"


def _languages(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, n_terms, total, all``: every source of a language with its kept terms' total, also if it has none."""
    totals = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    found = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0, ["total"])
    languages = found.groupBy("lang").agg(F.sum("total").alias("total"), F.sort_array(F.collect_list(F.struct("source", "total"))).alias("all"))
    n_terms = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    return stored(languages.join(n_terms, "lang", "left").na.fill(0, ["n_terms"]), "languages")


def _distances(shares: DataFrame) -> DataFrame:
    """``lang, a, b, value``: sums of differences of sources a < b, by place; each task adds up its terms first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            lang, shares = (batch.column(c) for c in ("lang", "shares"))
            for name in lang.unique():
                own = pa.compute.filter(shares, pa.compute.equal(lang, name))
                table = own.flatten().to_numpy().reshape(len(own), -1)
                total = sums.setdefault(name.as_py(), np.zeros((table.shape[1],) * 2, np.int64))
                for a in range(table.shape[1]):
                    total[a, a + 1 :] += np.abs(table[:, a + 1 :] - table[:, a : a + 1]).sum(axis=0)
        for name, total in sums.items():
            a, b = (x.astype(np.int32) for x in np.triu_indices(len(total), 1))
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(total[a, b])], ["lang", "a", "b", "value"])

    return shares.mapInArrow(run, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``docs`` (``lang, source, text``).

    A term is a run of ASCII letters and non-ASCII characters, with A-Z in lower case. A
    language keeps the terms found in ``min_docs`` of its rows; see :func:`share` for a term's share of a
    source or language. Part ``pair`` ranks the other sources of the language by how
    much their shares differ, summed over all kept terms. Part ``term`` ranks the
    ``top_terms`` terms whose share in the source exceeds that in the language most.
    Values descend; equal ones stand in order of their items.

    Null languages, sources and texts count as empty, repeated rows count each time,
    texts of any length are read whole, and an empty table gives no rows. Fewer
    ``digest_bits`` save nothing; they let tests bring about digests that several terms share.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = _kept_terms(_term_counts(docs, digest_bits), min_docs)
    languages = _languages(docs, terms)
    known = terms.drop("term").withColumnRenamed("n", "n_lang").join(languages, "lang").withColumn("found", F.map_from_entries("sources"))
    each = f"transform(all, s -> {share('coalesce(found[s.source], 0)', 's.total', 'n_terms')}) AS shares"
    distances = _distances(known.selectExpr("lang", each))

    sides = languages.select("lang", "all", F.posexplode("all.source").alias("i", "source")).select("lang", "i", "source", F.posexplode("all.source").alias("j", "item"))
    pairs = sides.where("i <> j").withColumns({"a": F.least("i", "j"), "b": F.greatest("i", "j")}).join(distances, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    one = known.selectExpr("*", "inline(filter(all, s -> found[s.source] IS NOT NULL)) AS (source, source_total)")
    above = one.selectExpr("lang", "source", "digest", "nth", f"({share('found[source]', 'source_total', 'n_terms')}) - ({share('n_lang', 'total', 'n_terms')}) AS value").where("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    listed = above.withColumn("rank", F.rank().over(by_value)).where(F.col("rank") <= top_terms)  # with all that tie for the last rank
    texts = terms.select("lang", "digest", "nth", "term")
    named = listed.join(texts, ["lang", "digest", "nth"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.union(named).withColumn("rank", F.row_number().over(ranks))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ by language, and the terms that mark each source."""
    return source_divergence(read(spark, tables_dir, "documents"))
