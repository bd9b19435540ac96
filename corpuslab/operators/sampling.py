"""Reproducible samples and top-k reports.

Samples draw on :func:`corpuslab.functions.hashing.key_hash`, a function of the
row's key alone, so the same rows are drawn on any partitioning; a seeded
``DataFrame.sample`` would change with the layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.functions.hashing import key_hash


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int = 1234) -> DataFrame:
    """Rows whose key draw is below ``fraction``: a Bernoulli sample without replacement."""
    return df.where(key_hash(key, seed) < F.lit(float(fraction)))


def sample_n(df: DataFrame, key: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows without replacement (all rows when fewer): the smallest ``(draw, key)``.

    A top-k: each task keeps its ``n`` smallest rows and one merge picks the
    final ``n``; the table is never fully sorted.
    """
    columns = df.columns
    drawn = df.withColumn("_draw", key_hash(key, seed))
    return drawn.orderBy("_draw", key).limit(n).select(*columns)


def top_n(df: DataFrame, order: list[Column | str], n: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position from 0 (``n=None`` is not allowed here).

    A top-k report: the limit is the feature. Positions are numbered on the at
    most ``n`` surviving rows.
    """
    from pyspark.sql import Window

    head = df.orderBy(*order).limit(int(n))
    return head.withColumn(rank_col, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def preview(df: DataFrame, order: list[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of a stage in a stated order, for display."""
    return df.orderBy(*order).limit(n)
