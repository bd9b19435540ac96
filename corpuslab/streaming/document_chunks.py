"""Documents kept as chunks of tokenised lines, put together only when they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslab.functions.text import token_lengths
from corpuslab.operators.documents import join_chunks, line_chunk
from corpuslab.streaming.upsert_log import UpsertLog

KEYS = ["file_name", "file_path", "chunk", "batch"]
LINE = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("tokens", T.ArrayType(T.StringType()))])
SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("batch", T.LongType()),
    T.StructField("lines", T.ArrayType(LINE)),
])


class DocumentChunks:
    """Table at ``path`` of the lines that each micro-batch brought, by file and chunk of line numbers.

    Lines of one chunk may come in several batches; each batch adds its own row, and
    a replayed batch replaces that row.
    """

    def __init__(self, path: str) -> None:
        self.log = UpsertLog(path, KEYS, SCHEMA)

    def create(self, spark: SparkSession) -> DocumentChunks:
        self.log.create(spark)
        return self

    def write_batch(self, lines: DataFrame, epoch_id: int) -> None:
        """Store new distinct lines (``file_name, file_path, line_no, tokens``): one row per chunk that they touch."""
        rows = lines.groupBy("file_name", "file_path", line_chunk().alias("chunk")).agg(F.collect_list(F.struct("line_no", "tokens")).alias("lines"))
        self.log.write_batch(rows.withColumn("batch", F.lit(epoch_id)), epoch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """``file_name, all_words, all_word_lengths`` of every document, lines in order of path and number."""
        lines = F.sort_array(F.flatten(F.collect_list("lines")))
        chunks = self.log.read(spark).groupBy("file_name", "file_path", "chunk").agg(lines.alias("lines"))
        words = chunks.select("file_name", "file_path", "chunk", F.flatten("lines.tokens").alias("words"))
        return join_chunks(words).select("file_name", "all_words", token_lengths("all_words").alias("all_word_lengths"))
