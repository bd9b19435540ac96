"""Find passages of benchmark items in documents.

An item's text is cut into windows of ten consecutive words. A document can only
hold a window if it holds every short shingle of it, so it is enough to look for the
rarest one: its places in documents, shifted by its place in the window, are where
the window can start. Starts before the document's first word are dropped, and what
is left is compared word by word. All of it is built-in expressions and joins.

Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslab.llm.common import let, read, stored, whole_text

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    lower = F.translate(whole_text(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, NOT_A_WORD), "")


def _shingles(tokens: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order."""
    n = F.size(tokens) - (width - 1)
    hashes = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.slice(tokens, i, width)))
    return F.when(n > 0, hashes).otherwise(F.array().cast("array<long>"))


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``item, window, width, shingles``: every distinct window of every item, and its shingles' hashes in order.

    An item with fewer words than a window is one window, one without words none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (window_words - 1)))
    windows = items.where(F.size("w") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, window_words))).alias("window"))
    width = F.least(F.lit(shingle_words), F.size("window"))
    by_width = F.coalesce(*(F.when(width == k, _shingles(F.col("window"), k)) for k in range(1, shingle_words + 1)))
    return windows.distinct().select("item", "window", width.alias("width"), by_width.alias("shingles"))


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``n_words, n_hit, items``: words, words inside an item's window, and the items found.

    ``items`` are item ids as strings in ascending order. Null and empty texts have
    no words. Repeated rows and rows without a doc_id are each checked on their own
    text; an item_id on several rows counts once, and items without one count their
    words but aren't listed. An empty benchmark finds nothing. Columns already
    named like the new ones are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "items")
    windows = stored(item_windows(benchmark, window_words, shingle_words), "benchmark-windows")
    wanted = stored(windows.select("width", F.explode("shingles").alias("shingle")).distinct(), "benchmark-shingles")
    widths = [r["width"] for r in wanted.select("width").distinct().collect()]  # at most shingle_words values

    # Places of the benchmark's shingles in documents; all other shingles end in this join.
    def places(width: int) -> DataFrame:
        own = wanted.where(F.col("width") == width).select("shingle")
        every = docs.select("doc_id", F.posexplode(let(plain_words(F.col("text")), lambda w: _shingles(w, width))).alias("at", "shingle"))
        return every.join(own, "shingle").select("doc_id", "at", "shingle", F.lit(width).alias("width"))

    found = docs.select("doc_id", F.lit(0).alias("at"), F.lit(0).cast("long").alias("shingle"), F.lit(0).alias("width")).limit(0)
    for width in widths:
        found = found.unionByName(places(width))
    found = stored(found, "shingle-places")

    # The rarest shingle of each window, and the window starts that its places allow.
    numbered = windows.select("item", "window", "width", F.posexplode("shingles").alias("offset", "shingle"))
    counts = found.groupBy("width", "shingle").count()
    rarity = Window.partitionBy("item", "window").orderBy(F.coalesce("count", F.lit(0)), "shingle", "offset")
    ranked = numbered.join(counts, ["width", "shingle"], "left").withColumn("rank", F.row_number().over(rarity))
    rarest = stored(ranked.where("rank = 1 AND count > 0").select("item", "window", "width", "offset", "shingle"), "rarest-shingles")
    start = F.col("at") - F.col("offset")
    starts = found.join(rarest, ["width", "shingle"]).where(start >= 0).select("doc_id", F.struct(start.alias("start"), "item", "window").alias("c"))
    candidates = starts.groupBy("doc_id").agg(F.collect_set("c").alias("candidates")).withColumnRenamed("doc_id", "candidate_doc")

    def verified(w: Column, c: Column) -> Column:
        fits = lambda x: (x["start"] + F.size(x["window"]) <= F.size(w)) & (F.slice(w, x["start"] + 1, F.size(x["window"])) == x["window"])
        hits = F.filter(F.coalesce(c, F.array()), fits)
        covered = lambda x: F.sequence(x["start"], x["start"] + F.size(x["window"]) - 1)
        items = lambda h: F.array_compact(F.array_distinct(F.transform(h, lambda x: x["item"])))
        return let(hits, lambda h: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.transform(h, covered)))).cast("long").alias("n_hit"),
            F.sort_array(items(h)).alias("items"),
        ))

    joined = docs.join(candidates, docs["doc_id"].eqNullSafe(F.col("candidate_doc")), "left")
    result = let(plain_words(F.col("text")), lambda w: verified(w, F.col("candidates")))
    return joined.select(*(docs[c] for c in docs.columns), result.alias("found_in_text")).select(*docs.columns, "found_in_text.*")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of any benchmark item, columns as they are."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text")
    return contamination(whole, benchmark).where("n_hit = 0").select("doc.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many lie in benchmark passages, and a digest of the items found."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
