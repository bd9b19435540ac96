"""Report lines stored in hash buckets of their path, so that a few files are read without all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslab.session import ensure_checkpoint_dir
from corpuslab.sources.tables import SCHEMAS

BUCKETS = 256
#: Parts that the lines of a bucket are written in, dealt by line number: a bulk file isn't one task's work.
PARTS = 8


def path_bucket(path: str = "file_path") -> Column:
    return F.pmod(F.xxhash64(path), F.lit(BUCKETS)).cast("int")


def _write(lines: DataFrame, folder: str, **options: str) -> None:
    dealt = lines.repartition("bucket", F.pmod(F.xxhash64("line_no"), F.lit(PARTS)))
    dealt.write.mode("overwrite" if options else "errorifexists").options(**options).partitionBy("bucket").parquet(folder)


def write_line_buckets(lines: DataFrame, folder: str) -> None:
    """Store ``file_path, line_no, line`` in a new folder."""
    _write(lines.withColumn("bucket", path_bucket()), folder)


def replace_lines(lines: DataFrame, paths: DataFrame, folder: str) -> None:
    """Let ``lines`` take the place of all stored lines of ``paths``; only the buckets of these paths are rewritten."""
    spark, changed = lines.sparkSession, _buckets_of(paths)
    ensure_checkpoint_dir(spark)
    kept = _read(spark, folder, changed).join(paths.select("file_path").distinct(), "file_path", "left_anti")
    rows = kept.unionByName(lines.select("file_path", "line_no", "line")).withColumn("bucket", path_bucket())
    # A row without a path in each bucket, so that a bucket that lost all its lines is rewritten too.
    marks = spark.createDataFrame([(None, None, None, b) for b in changed], "file_path string, line_no long, line string, bucket int")
    # Buckets can't be written while they are read, hence the checkpoint.
    _write(rows.unionByName(marks).checkpoint(), folder, partitionOverwriteMode="dynamic")


def _buckets_of(paths: DataFrame) -> list[int]:
    return [r[0] for r in paths.select(path_bucket()).distinct().collect()]  # BUCKETS numbers at most


def _read(spark: SparkSession, folder: str, buckets: list[int]) -> DataFrame:
    schema = T.StructType([*SCHEMAS["report_lines"].fields, T.StructField("bucket", T.IntegerType())])
    return spark.read.schema(schema).parquet(folder).where(F.col("bucket").isin(buckets) & F.col("file_path").isNotNull()).drop("bucket")


def lines_of(spark: SparkSession, folder: str, paths: DataFrame) -> DataFrame:
    """Stored lines of the files in ``paths`` (``file_path``); other buckets aren't read."""
    return _read(spark, folder, _buckets_of(paths)).join(paths.select("file_path"), "file_path", "left_semi")
