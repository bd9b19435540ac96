"""Text column expressions: base names, cleaning and the two tokenisers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.

Two tokenisers exist on purpose, because the corpus jobs use both:

* **letter tokens** (``letter_tokens``): delete every character that is neither
  a Unicode letter nor ASCII whitespace, and every CJK unified ideograph
  (U+4E00 to U+9FFF); lower-case; split on runs of ASCII whitespace; keep tokens
  of at least three characters. Deleting (not blanking) joins neighbours:
  ``year-end`` becomes ``yearend`` and a no-break space glues two words.
* **word tokens** (``word_tokens``): maximal runs of ASCII letters, digits and
  underscore, lower-cased. Accented letters and CJK characters separate words,
  so ``Café`` gives ``caf``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as Java's \s defines it: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = " \\t\\n\\x0B\\f\\r"
# Runs that letter cleaning deletes: anything but a letter or ASCII
# whitespace, plus the CJK unified ideographs block.
LETTER_CLEAN_PATTERN = "[[^\\p{L}" + ASCII_WHITESPACE + "]\\x{4E00}-\\x{9FFF}]+"
# Separator of letter tokens: one or more ASCII whitespace characters.
WHITESPACE_RUN_PATTERN = "[" + ASCII_WHITESPACE + "]+"
# A word token: a maximal run of ASCII letters, digits and underscore.
WORD_TOKEN_PATTERN = "[A-Za-z0-9_]+"

MIN_TOKEN_LENGTH = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_basename(path: Column | str) -> Column:
    """Text after the last ``/`` of a path; the whole path when it has none."""
    return F.substring_index(_col(path), "/", -1)


def clean_letters(text: Column | str) -> Column:
    """Null as ``""``; delete non-letters (ASCII whitespace kept) and CJK; lower-case."""
    return F.lower(F.regexp_replace(F.coalesce(_col(text), F.lit("")), LETTER_CLEAN_PATTERN, ""))


def split_whitespace(cleaned: Column | str) -> Column:
    """Split on ASCII whitespace runs; may hold empty strings at the ends."""
    return F.split(_col(cleaned), WHITESPACE_RUN_PATTERN)


def keep_min_length(tokens: Column | str, min_len: int = MIN_TOKEN_LENGTH) -> Column:
    """Tokens of at least ``min_len`` characters, order and repeats kept."""
    return F.filter(_col(tokens), lambda t: F.length(t) >= min_len)


def drop_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Remove every token equal to one of ``words``, keeping order and repeats.

    Unlike ``array_except`` this keeps repeated occurrences of the other tokens.
    A long ``isin`` list becomes a hash-set lookup in the optimiser.
    """
    listed = list(words)
    return F.filter(_col(tokens), lambda t: ~t.isin(listed))


def letter_tokens(
    text: Column | str,
    stop_words: Iterable[str] | None = None,
    min_len: int = MIN_TOKEN_LENGTH,
) -> Column:
    """Letter tokens of a text column (see module docstring).

    ``stop_words`` are removed after lower-casing and splitting, before the
    length filter; both filters only drop tokens, so their order does not change
    the result, and the cheaper length filter runs first.
    """
    tokens = keep_min_length(split_whitespace(clean_letters(text)), min_len)
    if stop_words:
        long_enough = [w for w in stop_words if len(w) >= min_len and "'" not in w]
        if long_enough:
            tokens = drop_words(tokens, long_enough)
    return tokens


def token_lengths(tokens: Column | str) -> Column:
    """Character length of every token, as ``array<int>``."""
    return F.transform(_col(tokens), lambda t: F.length(t))


def word_tokens(text: Column | str) -> Column:
    """Word-character tokens of a text column, lower-cased, in order, repeats kept."""
    found = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(WORD_TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))
