"""Readers for the landing tables, each with an explicit schema.

Reading with a declared schema (rather than trusting footers) keeps column types
stable when a delivery writes a different physical type, and lets Parquet prune
columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

TEXT_LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

VOCAB_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("term_index", T.IntegerType()),
        T.StructField("term", T.StringType()),
    ]
)

TOPIC_MODEL_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("topic", T.IntegerType()),
        T.StructField("term_indices", T.ArrayType(T.IntegerType())),
        T.StructField("term_weights", T.ArrayType(T.DoubleType())),
    ]
)

TOPIC_MIXTURES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("topic_distribution", T.ArrayType(T.DoubleType())),
    ]
)

TERM_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("total_tf", T.LongType()),
        T.StructField("document_count", T.LongType()),
    ]
)

REPORT_TEXTS_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("text", T.StringType())])

SCHEMAS = {
    "report_lines": REPORT_LINES_SCHEMA,
    "report_files": REPORT_FILES_SCHEMA,
    "report_texts": REPORT_TEXTS_SCHEMA,
    "term_count_lines": TEXT_LINE_SCHEMA,
    "doc_freq_lines": TEXT_LINE_SCHEMA,
    "vocab_model": VOCAB_MODEL_SCHEMA,
    "topic_model_terms": TOPIC_MODEL_TERMS_SCHEMA,
    "topic_mixtures": TOPIC_MIXTURES_SCHEMA,
    "term_totals": TERM_TOTALS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table, ``<tables_dir>/<name>.parquet``, with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_lines")


def read_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_files")

