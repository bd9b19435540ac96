"""From report lines to documents: de-duplication, tokens, assembly and ids.

A report file arrives as many rows ``(file_path, line_no, line)``; rows of one
file are spread over the table, and whole files or single rows may arrive twice
(copies are identical). Documents are keyed by the file's base name, so files
with the same name in different folders form one document.

Skew: one bulk file can hold a large share of all lines. Nothing here groups a
whole file's raw lines in one task: tokens are computed per line, per-document
arrays are assembled from fixed-size chunks of lines that are sorted in
parallel, and dense ids come from range partitions plus per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.text import file_basename, letter_tokens, token_lengths, word_tokens
from corpuslab.operators.ranking import global_row_number_counted

# Lines per chunk when a document's tokens are assembled in order.
CHUNK_LINES = 4096


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, line`` with repeated rows removed.

    Copies of a line are identical, so a plain ``distinct`` removes them with a
    hash aggregation (keeping one value per key with ``first`` would need a sort).
    Lines are dealt out first: copies are few, so comparing lines where they are
    read saves next to nothing, and one task would hold all lines of a large file.
    """
    return lines.select("file_path", "line_no", "line").repartition("file_path", "line_no").distinct()


def line_tokens(
    lines: DataFrame,
    stop_words: Iterable[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """``file_path, line_no, file_name, tokens``: letter tokens of every distinct line.

    Lines are de-duplicated before tokenising: the de-duplication shuffle is
    needed anyway, and tokenising after it spreads the regular-expression work
    over all shuffle partitions whatever the layout of the input files.
    """
    source = distinct_lines(lines) if dedupe else lines
    return source.select(
        "file_path",
        "line_no",
        file_basename("file_path").alias("file_name"),
        letter_tokens("line", stop_words=stop_words).alias("tokens"),
    )


def line_chunk(chunk_lines: int = CHUNK_LINES) -> F.Column:
    """The chunk of consecutive line numbers a line belongs to."""
    return F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long")


def assemble_documents(
    tokens: DataFrame,
    key: str = "file_name",
    tokens_col: str = "tokens",
    chunk_lines: int = CHUNK_LINES,
    out_col: str = "all_words",
    chunk_col: str | None = None,
) -> DataFrame:
    """One row per ``key`` with the tokens of all its lines in order.

    Lines are ordered by ``file_path`` then ``line_no``. Copies of a line are
    dropped here, so the input may still hold repeated ``(file_path, line_no)``
    rows. Work is split in two aggregations:

    1. per ``(key, file_path, line_no div chunk_lines)`` collect and sort at most
       ``chunk_lines`` lines, in parallel even for one huge file;
    2. per ``key`` sort the chunk arrays (one entry per chunk) and concatenate.

    A key whose lines have no tokens gets ``[]``. ``chunk_col`` names a column
    already holding :func:`line_chunk`, for inputs partitioned by it.
    """
    chunk = F.col(chunk_col) if chunk_col else line_chunk(chunk_lines)
    per_chunk = (
        tokens.groupBy(key, "file_path", chunk.alias("chunk"))
        .agg(F.sort_array(F.collect_set(F.struct("line_no", tokens_col))).alias("lines"))
        .select(key, "file_path", "chunk", F.flatten(F.transform("lines", lambda r: r[tokens_col])).alias("words"))
    )
    return join_chunks(per_chunk, key, out_col)


def join_chunks(per_chunk: DataFrame, key: str = "file_name", out_col: str = "all_words") -> DataFrame:
    """One row per ``key`` with the ``words`` of its chunks, in order of ``file_path`` and ``chunk``."""
    return per_chunk.groupBy(key).agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("file_path", "chunk", "words"))),
                lambda r: r["words"],
            )
        ).alias(out_col)
    )


def clean_documents(lines: DataFrame, stop_words: Iterable[str] | None = None) -> DataFrame:
    """``file_name, all_words, all_word_lengths``: one cleaned row per document.

    Raw lines are first hash-partitioned by ``(file_path, chunk)``; tokenising
    then runs in parallel after that shuffle, and the chunk aggregation reuses
    its partitioning, so the whole job has two shuffles and a huge file is
    spread over as many partitions as it has chunks.
    """
    chunked = lines.withColumn("_chunk", line_chunk()).repartition("file_path", "_chunk")
    tokens = chunked.select(
        "file_path",
        "line_no",
        "_chunk",
        file_basename("file_path").alias("file_name"),
        letter_tokens("line", stop_words=stop_words).alias("tokens"),
    )
    docs = assemble_documents(tokens, chunk_col="_chunk")
    return docs.select("file_name", "all_words", token_lengths("all_words").alias("all_word_lengths"))


def whole_texts(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``file_path, text, n_lines``: each file rebuilt as one LF-joined record.

    Each ``(file_path, line_no)`` counts once and a null line is empty. The same
    two-level chunked assembly as :func:`assemble_documents` keeps the sorting
    of a huge file spread over many tasks.
    """
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("long")
    per_chunk = (
        lines.select("file_path", "line_no", F.coalesce("line", F.lit("")).alias("line"))
        .groupBy("file_path", chunk.alias("chunk"))
        .agg(F.sort_array(F.collect_set(F.struct("line_no", "line"))).alias("lines"))
        .select(
            "file_path",
            "chunk",
            F.array_join(F.transform("lines", lambda r: r["line"]), "\n").alias("text"),
            F.size("lines").cast("long").alias("n"),
        )
    )
    return per_chunk.groupBy("file_path").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "text"))), lambda r: r["text"]), "\n").alias("text"),
        F.sum("n").alias("n_lines"),
    )


def distinct_word_tokens(lines: DataFrame, key: str = "file_path") -> DataFrame:
    """``key, term``: each word token once per document.

    Word tokens never span a line break, so a document's distinct tokens are the
    union of its lines' tokens; the array is de-duplicated per line before the
    explode and again per document by the aggregation, with map-side combining.
    """
    per_line = lines.select(key, F.explode(F.array_distinct(word_tokens("line"))).alias("term"))
    return per_line.distinct()


def assign_dense_ids_counted(
    keys: DataFrame,
    key: str,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """``(key, id)`` rows as in :func:`assign_dense_ids`, and the number of keys."""
    distinct_keys = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return global_row_number_counted(distinct_keys, [key], out_col=id_col, num_partitions=num_partitions)


def assign_dense_ids(
    keys: DataFrame,
    key: str,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """``key, id``: distinct non-null keys numbered 0..n-1 in ascending key order.

    Keys are compared as Spark compares strings, by UTF-8 bytes. The numbering
    is a range-partitioned global row number (see
    :func:`corpuslab.operators.ranking.global_row_number_counted`), so no step
    moves all keys into one task and the same keys get the same ids on any layout.
    """
    return assign_dense_ids_counted(keys, key, id_col, num_partitions)[0]
