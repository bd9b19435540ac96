"""Readers for folders of text files, where one file is one document.

* :func:`scan_text_lines` gives one row per line with its file and position, so
  large files split across tasks.
* :func:`scan_whole_files` gives one unsplit record per file, as the
  document-frequency job reads its input.

Spark reports file paths URL-encoded (a space arrives as ``%20``); both readers
decode them so that the path matches the name on disk. Invalid UTF-8 is
replaced, not passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.functions.text import file_basename


def _decoded_path() -> F.Column:
    # A plus sign arrives as it is, but decoding takes it for a space.
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, file_name, block_start, line_no, line`` for every line under ``path``.

    Large files are split across tasks. ``block_start`` is the byte offset of the
    file split a line was read from and ``line_no`` increases with the line's
    position inside that split, so ``(block_start, line_no)`` orders the lines
    of a file without gathering the file in one task. A trailing CR of CRLF
    files is kept, as the line reader leaves it.
    """
    return spark.read.text(path).select(
        _decoded_path().alias("file_path"),
        file_basename(_decoded_path()).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_no"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, file_name, text``: one unsplit UTF-8 record per file."""
    return spark.read.text(path, wholetext=True).select(
        _decoded_path().alias("file_path"),
        file_basename(_decoded_path()).alias("file_name"),
        F.make_valid_utf8(F.col("value")).alias("text"),
    )
