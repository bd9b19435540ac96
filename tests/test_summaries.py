"""Histogram, kernel density and box-plot numbers against worked examples and NumPy."""

import math

import numpy as np
import pytest

from corpuslab.operators import summaries


def _values(spark, values, group="g"):
    return spark.createDataFrame([(group, i, float(v)) for i, v in enumerate(values)], "g string, id long, v double")


def test_box_and_outliers(spark):
    df = _values(spark, [1, 2, 3, 4, 5, 100])
    box = summaries.box_stats(df, ["g"], "v", "id").first()
    assert (box["q1"], box["median"], box["q3"]) == pytest.approx((2.25, 3.5, 4.75))
    assert (box["whisker_lo"], box["whisker_hi"]) == (1.0, 5.0)
    out = summaries.box_outliers(df, summaries.box_stats(df, ["g"], "v", "id"), ["g"], "v", "id").collect()
    assert [r["weight"] for r in out] == [100.0]


def test_box_with_equal_values(spark):
    df = _values(spark, [7, 7, 7])
    box = summaries.box_stats(df, ["g"], "v", "id").first()
    assert (box["q1"], box["median"], box["q3"], box["whisker_lo"], box["whisker_hi"]) == (7.0, 7.0, 7.0, 7.0, 7.0)


def test_box_matches_numpy_on_random_groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(3):
        for i, v in enumerate(rng.exponential(1.0 + g, size=200 + 37 * g)):
            rows.append((str(g), g * 1000 + i, float(v)))
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = {r["g"]: r for r in summaries.box_stats(df, ["g"], "v", "id").collect()}
    for g in range(3):
        vals = np.array([v for gg, _, v in rows if gg == str(g)])
        q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
        assert (got[str(g)]["q1"], got[str(g)]["median"], got[str(g)]["q3"]) == pytest.approx((q1, med, q3))
        iqr = q3 - q1
        assert got[str(g)]["whisker_hi"] == pytest.approx(max(vals[vals <= q3 + 1.5 * iqr].max(), q3))
        assert got[str(g)]["whisker_lo"] == pytest.approx(min(vals[vals >= q1 - 1.5 * iqr].min(), q1))


def test_histogram_bins(spark):
    df = _values(spark, [1, 2, 3, 4, 5, 100])
    rows = summaries.histogram(df, "v", bins=20).collect()
    assert len(rows) == 20
    assert rows[0]["n"] == 5 and rows[19]["n"] == 1 and sum(r["n"] for r in rows) == 6
    assert rows[1]["lo"] - rows[0]["lo"] == pytest.approx(4.95)


def test_histogram_of_equal_values(spark):
    rows = summaries.histogram(_values(spark, [7, 7, 7]), "v", bins=20).collect()
    assert sum(r["n"] for r in rows) == 3
    assert len([r for r in rows if r["n"]]) == 1
    assert rows[0]["lo"] == 6.5 and rows[19]["hi"] == pytest.approx(7.5)


def test_density_of_two_points(spark):
    df = _values(spark, [0, 1])
    h = math.sqrt(0.5) * 2 ** -0.2
    assert h == pytest.approx(0.615572, abs=1e-6)
    rows = summaries.kernel_density(df, "v", ["g"], grid=3, pad_bandwidths=0.0).orderBy("grid_index").collect()
    assert rows[1]["x"] == pytest.approx(0.5)
    assert rows[1]["density"] == pytest.approx(0.465980, abs=1e-6)


def test_density_by_cells_equals_the_direct_sum(spark):
    rng = np.random.default_rng(3)
    groups = {"even": rng.uniform(-5, 5, 900), "far": np.r_[rng.pareto(1.5, 1500), 900.0], "copies": np.r_[np.zeros(700), rng.normal(0, 1e-3, 80)]}
    df = spark.createDataFrame([(g, float(v)) for g, vals in groups.items() for v in vals] + [("even", None)], "g string, v double")
    density = summaries.kernel_density(df, "v", ["g"], grid=100)
    got = {}
    for r in density.orderBy("g", "grid_index").collect():
        got.setdefault(r["g"], []).append((r["x"], r["density"]))
    for g, vals in groups.items():
        x, found = np.array(got[g]).T
        h = vals.std(ddof=1) * len(vals) ** -0.2
        assert x == pytest.approx(np.linspace(vals.min() - 2 * h, vals.max() + 2 * h, 100))
        direct = np.exp(-(((x[:, None] - vals) / h) ** 2) / 2).sum(axis=1) / (len(vals) * h * math.sqrt(2 * math.pi))
        assert np.abs(found - direct).max() < 1e-9 * direct.max()
        seen = direct > 1e-20 * direct.max()
        assert found[seen] == pytest.approx(direct[seen], rel=1e-9)


def test_only_cells_meet_the_grid(spark):
    plan = summaries.kernel_density(_values(spark, [0, 1]), "v", ["g"])._jdf.queryExecution().optimizedPlan().toString().splitlines()
    grid, cells = (next(i for i, line in enumerate(plan) if word in line) for word in ("Generate explode", "AS s11"))
    assert grid < cells  # plans are printed from the last step to the first


def test_density_skips_degenerate_groups(spark):
    df = _values(spark, [7, 7, 7]).unionByName(_values(spark, [1.0], group="single"))
    assert summaries.kernel_density(df, "v", ["g"], grid=10).count() == 0
    assert summaries.histogram_density(_values(spark, [7, 7, 7]), "v", grid=200).count() == 0


def test_histogram_density_matches_numpy(spark):
    vals = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55], dtype=float)
    rows = summaries.histogram_density(_values(spark, vals), "v", grid=200, bins=20).orderBy("grid_index").collect()
    n, s = len(vals), vals.std(ddof=1)
    h = s * n ** -0.2
    xs = np.linspace(vals.min(), vals.max(), 200)
    dens = np.exp(-(((xs[:, None] - vals[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert [r["x"] for r in rows] == pytest.approx(list(xs))
    assert [r["density"] for r in rows] == pytest.approx(list(dens))
    assert rows[0]["scaled"] == pytest.approx(dens[0] * n * (vals.max() - vals.min()) / 20)


def test_exact_selection_through_narrowing_passes(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g, n in (("many_zeros", 300), ("spread", 257), ("tiny", 3)):
        vals = rng.exponential(1.0, size=n)
        if g == "many_zeros":
            vals[: n // 2] = 0.0
        vals[::7] = np.round(vals[::7], 1)
        rows += [(g, i, float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    sizes = {g: sum(1 for r in rows if r[0] == g) for g in ("many_zeros", "spread", "tiny")}
    targets = spark.createDataFrame([(g, r) for g, n in sizes.items() for r in range(n)], "g string, _rank long")
    got = summaries.exact_order_statistics(df, ["g"], "v", targets, buckets=3).collect()
    expected = {g: sorted(v for gg, _, v in rows if gg == g) for g in sizes}
    assert len(got) == sum(sizes.values())
    for r in got:
        assert r["_v"] == expected[r["g"]][r["_rank"]]


def _counting_passes(monkeypatch, spark):
    """Counts how often bounds are sent out, once for each counting pass."""
    seen, broadcast = [], summaries.F.broadcast
    monkeypatch.setattr(summaries.F, "broadcast", lambda df: (seen.append(df.columns), broadcast(df))[1])
    return lambda: sum("_below" in columns for columns in seen)


def test_quartiles_of_smooth_data_take_two_counting_passes_at_most(spark, monkeypatch):
    passes = _counting_passes(monkeypatch, spark)
    r = np.random.default_rng(4)
    groups = {"a": r.lognormal(0, 2, 30_000), "b": r.normal(5, 1, 4_000), "c": np.array([2.0, 1.0])}
    df = spark.createDataFrame([(g, float(x)) for g, values in groups.items() for x in values], "g string, w double")
    got = {b["g"]: (b["q1"], b["median"], b["q3"]) for b in summaries.box_stats(df, ["g"], "w", "g").collect()}
    for g, values in groups.items():
        assert got[g] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-12)
    assert passes() <= 2


@pytest.mark.parametrize("near", [(-5.0, -1.0), (0.0, 3.0), (50.0, 50.0), (98.0, 99.0), (200.0, 300.0)])
def test_a_wrong_guess_still_ends_at_the_exact_value(spark, near):
    df = spark.createDataFrame([(1, float(x)) for x in range(100)], "g int, w double")
    rows = [(1, rank, *near, 0.0, 99.0) for rank in (0, 50, 99)]
    targets = spark.createDataFrame(rows, "g int, _rank long, _near_lo double, _near_hi double, _min double, _max double")
    assert {r["_rank"]: r["_v"] for r in summaries.exact_order_statistics(df, ["g"], "w", targets).collect()} == {0: 0.0, 50: 50.0, 99: 99.0}
