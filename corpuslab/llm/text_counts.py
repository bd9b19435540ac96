"""Counts over one text as built-in expressions, for quality rules and scores.

All functions take the text column and return one value per row, computed inside
the row: no text is exploded or shuffled. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslab.llm.common import let, whole_text, words


def n_matching(text: Column, characters: str) -> Column:
    """Number of characters of a text in a regular-expression character class."""
    return (F.length(whole_text(text)) - F.length(F.regexp_replace(whole_text(text), f"{characters}+", ""))).cast("long")


def n_symbols(text: Column) -> Column:
    return n_matching(text, "[#*$%&|<>]")


def n_repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(whole_text(text), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def _covered(starts: Column, width: int) -> Column:
    """Positions covered by windows of one width at ascending starts."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).alias("last"))
    return F.aggregate(
        starts,
        state,
        lambda s, i: F.struct((s["n"] + F.least(F.lit(width), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )


def n_words_repeated(tokens: Column, width: int = 5) -> Column:
    """Words inside a window of ``width`` words that the text holds twice or more.

    Windows are compared by 64-bit hash. Sorting, which finds where the repeats
    are, is left out for the many texts whose windows all differ.
    """
    n_windows = F.size(tokens) - (width - 1)
    hashes = F.transform(F.sequence(F.lit(1), n_windows), lambda i: F.xxhash64(F.slice(tokens, i, width)))

    def repeated(sorted_windows: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(sorted_windows, i)["h"] == x["h"], F.lit(False))
        found = F.filter(sorted_windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return _covered(F.sort_array(F.transform(found, lambda x: x["i"])), width)

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(placed), repeated)
        )

    return F.when(n_windows < 2, F.lit(0).cast("long")).otherwise(let(hashes, count))


def text_counts(text: Column) -> Column:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text as one struct."""
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            n_symbols(text).alias("n_symbols"),
            n_repeated_lines(text).alias("n_dup_lines"),
            n_words_repeated(w).alias("n_repeat_words"),
        ),
    )
