"""Global row numbers without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task. Here rows
are range-partitioned on the ordering, sorted inside each partition, and each
row's number is its partition's offset plus its position in the partition. The
offsets table has one row per partition, so it is the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslab.session import ensure_checkpoint_dir


def global_row_number_counted(
    df: DataFrame,
    order: list[Column | str],
    out_col: str = "row_number",
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """``df`` plus ``out_col`` = position from 0 in ``order``, and the row count.

    ``order`` must be a total order on the rows (add a unique column to break
    ties), otherwise equal rows are numbered in an arbitrary order. The numbered
    rows are checkpointed once because range bounds come from a sample and a
    second evaluation could pick different bounds. Only one count per partition
    travels to the driver; the offsets go back as a literal array.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = dict(numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, total = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(part, 0)
    if not offsets:
        return numbered.withColumn(out_col, F.col("_pos")).drop("_part", "_pos"), 0
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part") + 1)
    return numbered.withColumn(out_col, offset + F.col("_pos")).drop("_part", "_pos"), total


def global_row_number(
    df: DataFrame,
    order: list[Column | str],
    out_col: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``out_col`` = position from 0 in ``order`` (see :func:`global_row_number_counted`)."""
    return global_row_number_counted(df, order, out_col, num_partitions)[0]


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column | str],
    out_col: str = "rank",
) -> DataFrame:
    """``df`` plus ``out_col`` = position from 0 inside its group, in ``order``.

    Unlike a window partitioned by the group, a huge group is spread over many
    tasks: rows get a global number in ``(group, order)`` and the group's first
    number is subtracted. ``order`` must break ties inside a group.
    """
    numbered = global_row_number(df, [*group_cols, *order], out_col="_global")
    starts = numbered.groupBy(*group_cols).agg(F.min("_global").alias("_start"))
    return numbered.join(starts, group_cols).withColumn(out_col, F.col("_global") - F.col("_start")).drop("_global", "_start")
