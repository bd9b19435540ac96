"""Parsers and writers for the tab-delimited text outputs of older jobs.

Two line formats exist:

* term counts, ``doc:word<TAB>count``;
* document frequencies, ``word<TAB>document_count``.

Both drop trailing TABs first (a writer that ends lines with a separator must not
produce an extra empty field), then split on TAB. A count must be a base-10
32-bit integer with an optional sign and nothing else; casting alone would
accept surrounding blanks, so the text is matched against a pattern as well.

Policies differ by reader and are explicit arguments or separate functions:
the strict term-count reader fails the job on any malformed line, the
quarantine reader marks such lines and never fails, and the document-frequency
reader skips lines of the wrong shape but fails on a bad number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_PATTERN = r"\A[+-]?[0-9]+\z"


def strip_trailing_tabs(line: Column) -> Column:
    return F.regexp_replace(line, r"\t+\z", "")


def parse_int32(text: Column) -> Column:
    """The integer when ``text`` is a signed base-10 32-bit integer, else NULL."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int")).cast("long")


def parse_term_count_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Mark every ``doc:word<TAB>count`` line as valid or not and parse the valid ones.

    Returns ``line, valid, doc, term, tf``: one row per input row, repeats kept;
    ``doc``, ``term`` and ``tf`` are NULL on malformed lines. A line is valid when,
    after dropping trailing TABs, it has exactly two TAB fields, the first has
    exactly two ``:`` fields and the second is a 32-bit integer.
    """
    line = F.col(line_col)
    fields = F.split(strip_trailing_tabs(F.coalesce(line, F.lit(""))), "\t", -1)
    key = F.split(F.get(fields, 0), ":", -1)
    count = parse_int32(F.get(fields, 1))
    valid = (F.size(fields) == 2) & (F.size(key) == 2) & count.isNotNull()
    return lines.select(
        line.alias("line"),
        valid.alias("valid"),
        F.when(valid, F.get(key, 0)).alias("doc"),
        F.when(valid, F.get(key, 1)).alias("term"),
        F.when(valid, count).alias("tf"),
    )


def true_or_fail(condition: Column, message: Column) -> Column:
    """A predicate that is true where ``condition`` holds and fails the job elsewhere.

    Used in a filter, so column pruning can never skip the check.
    """
    return F.when(condition, F.lit(True)).otherwise(F.raise_error(message))


def read_term_counts_strict(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``doc, term, tf`` of every line; the job fails on the first malformed line."""
    parsed = parse_term_count_lines(lines, line_col)
    message = F.concat(F.lit("malformed term-count line: "), F.coalesce(F.col("line"), F.lit("<null>")))
    return parsed.where(true_or_fail(F.col("valid"), message)).select("doc", "term", "tf")


def valid_term_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``doc, term, tf`` of the well-formed lines only; malformed ones are ignored."""
    return parse_term_count_lines(lines, line_col).where("valid").select("doc", "term", "tf")


def read_doc_freq_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``term, document_count`` per ``word<TAB>df`` line, repeats kept.

    Lines without exactly two fields are skipped; a two-field line whose count is
    not a 32-bit integer fails the job.
    """
    line = F.col(line_col)
    fields = F.split(strip_trailing_tabs(F.coalesce(line, F.lit(""))), "\t", -1)
    count = parse_int32(F.get(fields, 1))
    message = F.concat(F.lit("bad document count in line: "), line)
    return (
        lines.where(F.size(fields) == 2)
        .where(true_or_fail(count.isNotNull(), message))
        .select(F.get(fields, 0).alias("term"), count.alias("document_count"))
    )


#: Characters that end a field or a line, and how they are written inside keys; the backslash comes first.
ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def _escaped(key: Column) -> Column:
    for character, written in ESCAPES.items():
        key = F.replace(key, F.lit(character), F.lit(written))
    return key


def _unescaped(key: Column) -> Column:
    """Undo :func:`_escaped`; written backslashes are set apart first, so that what follows them stays as it is."""
    parts = F.split(key, r"\\\\", -1)

    def plain(part: Column) -> Column:
        for character, written in list(ESCAPES.items())[1:]:
            part = F.replace(part, F.lit(written), F.lit(character))
        return part

    return F.array_join(F.transform(parts, plain), "\\")


def write_tsv(df: DataFrame, key_col: str, value_col: str, path: str) -> None:
    """Write ``key<TAB>value`` text files, sorted by key within each file.

    Line ends, tabs and backslashes inside keys are written as ``\\n``, ``\\r``, ``\\t`` and
    ``\\\\``, so every row is one line with two fields.

    The write fails if ``path`` already exists, so an earlier output is never
    replaced by accident.
    """
    (
        df.select(F.concat_ws("\t", _escaped(F.col(key_col)), F.col(value_col).cast("string")).alias("value"))
        .sortWithinPartitions("value")
        .write.mode("errorifexists")
        .text(path)
    )


def read_tsv_pairs(spark, path: str, key_col: str, value_col: str, value_type: str) -> DataFrame:
    """Read back ``key<TAB>value`` text written by :func:`write_tsv`."""
    fields = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        _unescaped(F.get(fields, 0)).alias(key_col), F.get(fields, 1).cast(value_type).alias(value_col)
    )
