"""Exploration jobs against reference SQL over the fully built wide table."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sql_check import assert_same_rows, duck
from tabflow.operators import profile, wide
from tabflow.plans import explore

CASES = [
    (explore.wide_patient_table, explore.WIDE_PATIENT_TABLE_SQL),
    (explore.describe_numeric, explore.DESCRIBE_NUMERIC_SQL),
    (explore.describe_categorical, explore.DESCRIBE_CATEGORICAL_SQL),
    (explore.feature_histograms, explore.FEATURE_HISTOGRAMS_SQL),
    (explore.density_curves, explore.DENSITY_CURVES_SQL),
    (explore.box_stats_by_type, explore.BOX_STATS_BY_TYPE_SQL),
    (explore.correlation_matrix, explore.CORRELATION_MATRIX_SQL),
    (explore.pair_counts_by_type, explore.PAIR_COUNTS_BY_TYPE_SQL),
    (explore.pair_grid_by_type, explore.PAIR_GRID_BY_TYPE_SQL),
    (explore.class_density_curves, explore.CLASS_DENSITY_CURVES_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, root_name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    assert_same_rows(job(spark, root), duck(root), sql, digits=5)


def weighted(spark, columns: dict):
    """A weighted value table of ``name -> (values, weights)``."""
    frames = [pd.DataFrame({"column_name": c, "x": x.astype(float), "w": w.astype(np.int64)}) for c, (x, w) in columns.items()]
    return spark.createDataFrame(pd.concat(frames)).repartition(6)


@pytest.fixture(scope="module")
def continuous(spark):
    """Made-up columns with very many distinct values, heavy values and far outliers."""
    rng = np.random.default_rng(3)
    n = 60_000
    columns = {
        "normal": (np.unique(rng.normal(size=n)), 1), "heavy": (np.r_[np.arange(n), 1e15], 1),
        "far": (np.unique(rng.standard_cauchy(n) * 1e3), 3), "single": (np.array([4.0]), 7)}
    columns = {c: (x, np.full(len(x), w)) for c, (x, w) in columns.items()}
    columns["heavy"][1][123] = 40_000  # one value holds two fifths of the rows
    return columns, weighted(spark, columns)


def test_quantiles_of_many_distinct_values(continuous):
    columns, table = continuous
    got = {r.column_name: r for r in profile.weighted_quantiles(table, ["column_name"], {"lo": 0.01, "q": 0.25, "m": 0.5, "top": 1.0}).collect()}
    for c, (x, w) in columns.items():
        want = np.quantile(np.repeat(x, w), [0.01, 0.25, 0.5, 1.0])
        assert [got[c].lo, got[c].q, got[c].m, got[c].top] == pytest.approx(want, rel=1e-12), c


def test_no_task_sorts_a_whole_column(continuous):
    _, table = continuous
    plan = profile.weighted_quantiles(table, ["column_name"], {"m": 0.5})._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2  # over ranges, and inside the ranges that hold a rank
    assert any("_range" in line.split("], [")[1] for line in windows)


def test_approximate_quartiles_are_values_within_one_percent(continuous):
    columns, table = continuous
    got = {r.column_name: r for r in profile.approx_describe(table, [*columns, "absent"]).collect()}
    assert got["absent"]["count"] == 0 and got["absent"].q50 is None
    for c, (x, w) in columns.items():
        ends, r = np.cumsum(w), got[c]
        assert (r["count"], r["min"], r["max"]) == (ends[-1], x[0], x[-1])
        for p, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            at = np.searchsorted(x, value)
            assert x[at] == value
            assert ends[at] >= (p - 0.01) * ends[-1] and ends[at] - w[at] <= (p + 0.01) * ends[-1]


def test_approx_describe_close_to_exact(spark, sf001):
    exact = {r.column_name: r for r in explore.describe_numeric(spark, sf001).collect()}
    approx = {r.column_name: r for r in explore.approx_describe_numeric(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        a = approx[c]
        assert a["count"] == e["count"] and a["min"] == e["min"] and a["max"] == e["max"]
        assert abs(a["mean"] - e["mean"]) < 1e-9
        # quartiles of small integer codes: a value of the column near the exact one
        for q in ("q25", "q50", "q75"):
            assert abs(a[q] - e[q]) <= 1.0


@pytest.mark.parametrize("pad", [0.0, 3.0])
def test_fast_densities_equal_the_direct_sum(continuous, pad):
    columns, table = continuous
    curves = {}
    for r in profile.kde_curves(table, ["column_name"], points=50, pad_bandwidths=pad).collect():
        curves.setdefault(r.column_name, []).append((r.point, r.x, r.density))
    assert set(curves) == {"normal", "heavy", "far"}  # a constant has no curve
    for c, points in curves.items():
        x, w = columns[c]
        n = w.sum()
        mean = (x * w).sum() / n
        b = np.sqrt((w * (x - mean) ** 2).sum() / (n - 1)) * n ** -0.2
        for _, g, density in sorted(points):
            want = (w * np.exp(-0.5 * ((g - x) / b) ** 2)).sum() / (n * np.sqrt(2 * np.pi))
            assert density * b == pytest.approx(want, abs=1e-9)


def test_binned_pairs_match_numpy(spark):
    # continuous measurements, made up, in two chains; other chains are empty
    rng, n = np.random.default_rng(6), 3000
    age, got, fibros = rng.normal(size=n), rng.exponential(size=n), rng.normal(size=n)
    dispat = spark.createDataFrame([(i, "L", "0", repr(float(age[i]))) for i in range(n)], "m_id long, Type string, sex string, age string")
    columns = {chain: [*names] for chain, names in wide.CHAIN_COLUMNS.items()}
    values = {"got": got, "fibros": fibros}
    frames = {chain: spark.createDataFrame([(i, *[repr(float(values[c][i])) if c in values else None for c in names]) for i in range(n)],
                                           "m_id long, " + ", ".join(f"{c} string" for c in names)) for chain, names in columns.items()}
    names = {"age": age, "got": got, "fibros": fibros}
    table = spark.createDataFrame([(c, float(v), 1) for c, x in names.items() for v in x], "column_name string, x double, w long")
    edges = {r.column_name: np.linspace(r.lo, r.hi, r.bins + 1) for r in profile.histogram_bins(table).collect()}

    def number(c):
        return F.col(c).cast("double")

    counts = wide.pair_value_counts(dispat, frames, list(names), number, profile.histogram_bins(table)).collect()
    for a in names:
        for b in names:
            if a != b:
                want = np.histogram2d(names[a], names[b], [edges[a], edges[b]])[0]
                got_grid = np.zeros_like(want)
                for r in counts:
                    if (r.x_col, r.y_col) == (a, b):
                        got_grid[r.x, r.y] = r["count"]
                assert np.array_equal(got_grid, want), (a, b)


def test_explore_job_writes_every_report(spark, sf0001):
    rows = {r.report: r.rows for r in explore.explore_patient_profile(spark, sf0001).collect()}
    assert rows["correlation_matrix"] == 196
    assert rows["describe_numeric"] == 14


def test_correlation_of_large_values_with_a_small_spread(spark):
    rng = np.random.default_rng(1)
    flag = rng.integers(0, 2, 500)
    data = {"large": 1e8 + rng.normal(size=500) + flag, "flag": flag.astype(float), "same": np.full(500, 3e7)}
    table = spark.createDataFrame(pd.DataFrame(data))
    got = {(r.col_a, r.col_b): r.r for r in profile.correlation_matrix(table, list(data)).collect()}
    assert got["large", "flag"] == pytest.approx(np.corrcoef(data["large"], flag)[0, 1], abs=1e-6)
    assert got["large", "large"] == 1 and got["same", "same"] is None and got["same", "flag"] is None


def test_correlation_of_pairs_far_from_their_columns_means(spark):
    # where both exist, x is near 1e8 with a small spread; elsewhere it is near -1e8
    rows = [(1e8 + i, float(i), None) for i in range(10)] + [(-1e8 - i, None, 1.0) for i in range(10)]
    got = {(r.col_a, r.col_b): (r.n, r.r) for r in profile.correlation_matrix(
        spark.createDataFrame(rows, "x double, y double, z double"), ["x", "y", "z"]).collect()}
    assert got["x", "y"] == got["y", "x"] == (10, pytest.approx(1.0)) and got["x", "x"] == (20, 1.0)
    assert got["x", "z"] == (10, None) and got["y", "z"] == (0, None) and len(got) == 9


def test_correlations_build_no_wide_rows(spark, sf0001):
    plan = explore.correlation_matrix(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "in_id" not in plan and "b_id" not in plan  # the links are read once, patient by patient
