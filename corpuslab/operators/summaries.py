"""Distribution summaries computed on the cluster: histograms, densities, box plots.

These are the numbers behind the corpus charts. Each returns a small table;
the work is spread over the data. What is broadcast or sent to the driver is
bounded by groups and parameters, never by rows: per-group scalars (minimum,
maximum, count, standard deviation, quartiles) and, for exact quartiles,
per-rank bucket counts.

Formulas:

* histogram: ``bins`` equal bins over ``[min, max]`` (``[min - 0.5, max + 0.5]``
  when they are equal), numbered from 0, the maximum in the last bin, empty
  bins included;
* density: Gaussian kernel with Scott's bandwidth ``h = s * n^(-1/5)`` (``s`` the
  sample standard deviation), ``f(x) = sum exp(-((x - v) / h)^2 / 2) / (n h sqrt(2 pi))``;
  groups with ``n < 2`` or ``s = 0`` give no rows;
* box: linearly interpolated quartiles at ``p * (n - 1)``, whiskers at the most
  extreme values within 1.5 IQR of the box, never inside it; outliers strictly
  beyond the whiskers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SQRT_2PI = math.sqrt(2.0 * math.pi)
# Densities add up values by cells this many bandwidths wide, with this many powers each:
# kernels within ten bandwidths of a value are then right to about 1e-11 of themselves.
CELL_WIDTH = 0.125
CELL_POWERS = 12


def histogram(values: DataFrame, value_col: str, bins: int = 20) -> DataFrame:
    """``bin, lo, hi, n``: equal-width histogram of one numeric column.

    The range comes from one scalar subquery inside the same plan, so defining
    the histogram runs nothing; values are counted per bin with partial
    aggregation and joined to the ``bins`` bin numbers.
    """
    spark = values.sparkSession
    v = F.col(value_col).cast("double")
    present = values.where(F.col(value_col).isNotNull())
    bounds = present.agg(F.struct(F.min(v).alias("mn"), F.max(v).alias("mx")).alias("b")).scalar()
    mn, mx = bounds["mn"], bounds["mx"]
    lo0 = F.when(mn == mx, mn - F.lit(0.5)).otherwise(mn)
    hi0 = F.when(mn == mx, mx + F.lit(0.5)).otherwise(mx)
    width = (hi0 - lo0) / F.lit(float(bins))
    binned = present.select(F.least(F.floor((v - lo0) / width), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    bin_ids = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    edge = lo0 + F.col("bin").cast("double") * width
    return (
        bin_ids.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            edge.alias("lo"),
            (edge + width).alias("hi"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
        .orderBy("bin")
    )


def _bandwidth_stats(values: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    v = F.col(value_col).cast("double")
    stats = values.groupBy(*group_cols).agg(
        F.count(v).alias("n"),
        F.stddev_samp(v).alias("s"),
        F.min(v).alias("vmin"),
        F.max(v).alias("vmax"),
    )
    return stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )


def _kernel_sums(values: DataFrame, group_cols: list[str], grid: int) -> DataFrame:
    """``<groups>, grid_index, ksum``: at each grid point, the sum of the kernels of all values.

    ``values`` has a value ``v`` found ``m`` times, the bandwidth ``h`` and the grid's first
    point ``a`` and ``step``; ``h`` and ``step`` are among the groups. Values fall into
    cells of ``CELL_WIDTH`` bandwidths. With ``s`` a value's and ``d`` a grid point's distance
    from the cell's centre in bandwidths, the kernel is ``exp(-d^2/2) exp(-s^2/2) exp(d s)``,
    and the last factor is a power series. So a cell passes on ``CELL_POWERS`` sums over
    its values, and only cells meet the grid.
    """
    v, h, a = F.col("v"), F.col("h"), F.col("a")
    offset = (v - a) / h
    cells = values.where(v.isNotNull()).withColumn("cell", F.floor(offset / F.lit(CELL_WIDTH)))
    s = offset - (F.col("cell") + 0.5) * F.lit(CELL_WIDTH)
    cells = cells.withColumn("s", s).withColumn("w", F.col("m") * F.exp(-F.col("s") * F.col("s") / 2.0))
    sums = [F.sum(F.col("w") * F.pow("s", F.lit(float(p))) / float(math.factorial(p))).alias(f"s{p}") for p in range(CELL_POWERS)]
    points = (
        cells.groupBy(*group_cols, "cell").agg(*sums)
        .withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))))
        .withColumn("d", F.col("grid_index") * F.col("step") / h - (F.col("cell") + 0.5) * F.lit(CELL_WIDTH))
    )
    series = F.col(f"s{CELL_POWERS - 1}")
    for p in reversed(range(CELL_POWERS - 1)):
        series = series * F.col("d") + F.col(f"s{p}")
    return points.groupBy(*group_cols, "grid_index").agg(F.sum(F.exp(-F.col("d") * F.col("d") / 2.0) * series).alias("ksum"))


def kernel_density(
    values: DataFrame,
    value_col: str,
    group_cols: list[str] | None = None,
    grid: int = 100,
    pad_bandwidths: float = 2.0,
) -> DataFrame:
    """``<groups>, grid_index, x, density`` of a Gaussian KDE per group.

    The grid of each group runs from ``min - pad*h`` to ``max + pad*h`` in
    ``grid`` points. Equal values are collapsed to ``(value, multiplicity)``
    first and then summed by cells, so nothing pairs values with the grid or with
    each other and no group is gathered in one task. Per-group statistics (one
    row per group) are joined back to the values.
    """
    groups = list(group_cols or [])
    if not groups:
        values = values.withColumn("_all", F.lit(0))
        return kernel_density(values, value_col, ["_all"], grid, pad_bandwidths).drop("_all")
    stats = _bandwidth_stats(values, groups, value_col)
    collapsed = values.groupBy(*groups, F.col(value_col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("m"))
    a = F.col("vmin") - F.lit(pad_bandwidths) * F.col("h")
    b = F.col("vmax") + F.lit(pad_bandwidths) * F.col("h")
    step = (b - a) / F.lit(float(grid - 1))
    located = collapsed.join(stats.select(*groups, "n", "h", a.alias("a"), step.alias("step")), groups)
    summed = _kernel_sums(located, [*groups, "n", "h", "a", "step"], grid)
    return summed.select(
        *groups,
        F.col("grid_index").cast("int").alias("grid_index"),
        (F.col("a") + F.col("grid_index") * F.col("step")).alias("x"),
        (F.col("ksum") / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))).alias("density"),
    )


def histogram_density(values: DataFrame, value_col: str, grid: int = 200, bins: int = 20) -> DataFrame:
    """``grid_index, x, density, scaled``: the KDE drawn over :func:`histogram`.

    The grid spans ``[min, max]`` in ``grid`` points; ``scaled = density * n *
    (max - min) / bins`` puts the curve in histogram units.
    """
    v = F.col(value_col).cast("double")
    row = values.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    spark = values.sparkSession
    empty = spark.createDataFrame([], "grid_index int, x double, density double, scaled double")
    if row is None or row["n"] < 2 or row["s"] is None or row["s"] == 0:
        return empty
    n, s, lo, hi = int(row["n"]), float(row["s"]), float(row["lo"]), float(row["hi"])
    h = s * n ** -0.2
    step = (hi - lo) / (grid - 1)
    collapsed = values.groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("m"))
    located = collapsed.select("v", "m", F.lit(h).alias("h"), F.lit(lo).alias("a"), F.lit(step).alias("step"))
    density = F.col("ksum") / F.lit(n * h * SQRT_2PI)
    return (
        _kernel_sums(located, ["h", "step"], grid)
        .select(
            F.col("grid_index").cast("int").alias("grid_index"),
            (F.lit(lo) + F.col("grid_index") * F.lit(step)).alias("x"),
            density.alias("density"),
            (density * F.lit(n * (hi - lo) / bins)).alias("scaled"),
        )
    )


QUARTILES = (0.25, 0.5, 0.75)
# A quantile sketch gives a value whose rank is off by 1 / accuracy of all values at most.
SKETCH_ACCURACY = 2000
# Buckets per narrowing pass.
SELECT_BUCKETS = 1024


def _with_fields(schema: T.StructType, extra: list) -> T.StructType:
    """A new schema: ``schema``'s fields followed by ``extra`` ``(name, type)`` fields."""
    return T.StructType([*schema.fields, *[T.StructField(n, t) for n, t in extra]])


def exact_order_statistics(
    values: DataFrame,
    group_cols: list[str],
    value_col: str,
    targets: DataFrame,
    buckets: int = SELECT_BUCKETS,
) -> DataFrame:
    """``<groups>, _rank, _v``: the value at each 0-based rank of ``targets`` (``<groups>, _rank``).

    Exact selection without sorting the data. ``targets`` may also name ``_near_lo`` and
    ``_near_hi``, values that the wanted one probably lies between, as well as the group's ``_min``
    and ``_max``; else a first pass finds the latter and starts from them. Each pass splits
    every target's range into ``buckets`` equal-width buckets and counts values
    per bucket, with partial aggregation in every task; the target's rank
    then falls into one bucket, which becomes the next range, or beside a range that was
    guessed wrong, which only costs a pass. A target is done when its range holds a single value. Only the
    per-target state (at most ``buckets`` rows per target) reaches the driver between passes.
    """
    spark = values.sparkSession
    v = F.col(value_col).cast("double")
    base = values.select(*group_cols, v.alias("_v"))
    guessed = "_near_lo" in targets.columns
    if guessed:
        state = targets.select(*group_cols, "_rank", F.col("_near_lo").alias("_lo"), F.col("_near_hi").alias("_hi"), "_min", "_max")
    else:
        ends = base.groupBy(*group_cols).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
        state = ends.join(targets.select(*group_cols, "_rank"), group_cols).select(
            *group_cols, "_rank", F.col("_min").alias("_lo"), F.col("_max").alias("_hi"), "_min", "_max"
        )
    # How many values lie below a range is known once it was counted, and from the start for the widest range.
    state = state.dropDuplicates([*group_cols, "_rank"]).withColumn("_below", F.lit(None if guessed else 0).cast("long"))
    rows = [r.asDict() for r in state.collect()]
    keys = [*group_cols, "_rank"]
    schema = state.schema

    while todo := [r for r in rows if r["_lo"] != r["_hi"] or r["_below"] is None]:
        bounds = spark.createDataFrame(todo, schema)
        width = (F.col("_hi") - F.col("_lo")) / F.lit(float(buckets))
        # A width that rounds to zero still parts the lowest value from the others.
        place = F.when(width > 0, F.floor((F.col("_v") - F.col("_lo")) / width)).when(F.col("_v") > F.col("_lo"), 1).otherwise(0)
        bucket = F.when(F.col("_v") < F.col("_lo"), -1).otherwise(F.least(place, F.lit(buckets - 1))).cast("int")
        counted = (
            base.join(F.broadcast(bounds), group_cols)
            .where((F.col("_v") <= F.col("_hi")) & (F.col("_below").isNull() | (F.col("_v") >= F.col("_lo"))))
            .groupBy(*keys, bucket.alias("_b"))
            .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
            .collect()
        )
        by_target = {}
        for c in counted:
            by_target.setdefault(tuple(c[k] for k in keys), []).append(c)
        narrowed = {}
        for r in todo:
            key = tuple(r[k] for k in keys)
            below = r["_below"] or 0
            for c in sorted(by_target.get(key, []), key=lambda c: c["_b"]):
                if below + c["_c"] > r["_rank"]:
                    narrowed[key] = {**r, "_lo": c["_bmin"], "_hi": c["_bmax"], "_below": below}
                    break
                below += c["_c"]
            else:  # beyond a guessed range
                narrowed[key] = {**r, "_lo": r["_hi"], "_hi": r["_max"], "_below": None}
        rows = [narrowed.get(tuple(r[k] for k in keys), r) for r in rows]

    return spark.createDataFrame(
        [(*[r[g] for g in group_cols], r["_rank"], float(r["_lo"])) for r in rows],
        _with_fields(values.select(*group_cols).schema, [("_rank", T.LongType()), ("_v", T.DoubleType())]),
    )


def box_stats(values: DataFrame, group_cols: list[str], value_col: str, id_col: str) -> DataFrame:
    """``<groups>, n, q1, median, q3, whisker_lo, whisker_hi`` per group, exactly.

    Quartiles interpolate between the values at ranks ``floor(p(n-1))`` and
    ``ceil(p(n-1))``, found by exact selection
    (:func:`exact_order_statistics`): a quantile sketch says between which values they
    lie, and mostly one counting pass finds them there, instead of sorting the data, so even a group holding most rows is never gathered in one task.
    Whiskers are conditional minima and maxima, combined per task before the
    shuffle. ``id_col`` is not needed for the numbers and is accepted so the
    outlier report can share the arguments.
    """
    spark = values.sparkSession
    v = F.col(value_col).cast("double")
    base = values.select(*group_cols, v.alias("_v"))
    around = [p + side * 2 / SKETCH_ACCURACY for p in QUARTILES for side in (-1, 1)]
    sketch = F.percentile_approx("_v", around, SKETCH_ACCURACY)
    found = base.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"), sketch.alias("_near"))
    counts = [r.asDict() for r in found.collect()]
    wanted = []
    for r in counts:
        for i, p in enumerate(QUARTILES):
            pos = (r["n"] - 1) * p
            for rank in {math.floor(pos), math.ceil(pos)}:
                wanted.append((*[r[g] for g in group_cols], int(rank), *r["_near"][2 * i : 2 * i + 2], r["_min"], r["_max"]))
    group_schema = base.select(*group_cols).schema
    doubles = [(name, T.DoubleType()) for name in ("_near_lo", "_near_hi", "_min", "_max")]
    targets = spark.createDataFrame(wanted, _with_fields(group_schema, [("_rank", T.LongType()), *doubles]))
    at = {tuple(row)[:-1]: row["_v"] for row in exact_order_statistics(base, group_cols, "_v", targets).collect()}
    rows = []
    for r in counts:
        g = tuple(r[c] for c in group_cols)
        qs = []
        for p in QUARTILES:
            pos = (r["n"] - 1) * p
            lo_v, hi_v = at[(*g, math.floor(pos))], at[(*g, math.ceil(pos))]
            qs.append(lo_v + (hi_v - lo_v) * (pos - math.floor(pos)))
        rows.append((*g, int(r["n"]), *qs))
    # One row per group.
    fences = spark.createDataFrame(
        rows,
        _with_fields(group_schema, [("n", T.LongType()), ("q1", T.DoubleType()), ("median", T.DoubleType()), ("q3", T.DoubleType())]),
    )
    fences = fences.withColumn("_iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - F.lit(1.5) * F.col("_iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("_iqr")
    reach = base.join(F.broadcast(fences), group_cols).groupBy(*group_cols).agg(
        F.min(F.when(F.col("_v") >= low_fence, F.col("_v"))).alias("_wlo"),
        F.max(F.when(F.col("_v") <= high_fence, F.col("_v"))).alias("_whi"),
    )
    return fences.join(reach, group_cols).select(
        *group_cols,
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("_wlo"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("_whi"), F.col("q3")).alias("whisker_hi"),
    )


def box_outliers(values: DataFrame, box: DataFrame, group_cols: list[str], value_col: str, id_col: str) -> DataFrame:
    """``id, <groups>, weight``: values strictly beyond their group's whiskers."""
    v = F.col(value_col).cast("double")
    bounds = box.select(*group_cols, "whisker_lo", "whisker_hi")
    return (
        values.join(bounds, group_cols)
        .where((v < F.col("whisker_lo")) | (v > F.col("whisker_hi")))
        .select(F.col(id_col), *group_cols, v.alias("weight"))
    )
