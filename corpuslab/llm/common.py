"""What the corpus-preparation operators share: reading tables, words, stored stages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslab.session import new_run_dir

#: Runs of the six ASCII white-space characters; everything between them is a word.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a stage to the session's shared folder and read it back.

    Later stages start from the files, so nothing is computed twice and a lost
    executor costs no more than the tasks it was running.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole_text(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Words of a text in order; a null or blank text has none."""
    return F.array_remove(F.split(whole_text(text), WHITE_SPACE), "")
