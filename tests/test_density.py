"""Kernel density curves against a NumPy brute force, on rows built here."""

import math
import random

import numpy as np

from ahuflow.operators.density import binned_kde, grouped_kde


def brute_kde(values, gridsize=200, cut=3.0):
    v = np.asarray(values, dtype=float)
    n = len(v)
    h = v.std(ddof=1) * n ** (-0.2)
    x = np.linspace(v.min() - cut * h, v.max() + cut * h, gridsize)
    d = np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return x, d


def groups():
    rng = random.Random(11)
    rows = [("a", round(rng.gauss(0, 1), 2)) for _ in range(300)]
    rows += [("b", round(rng.gauss(5, 0.3), 3)) for _ in range(120)]
    rows += [("c", 1.0), ("d", 2.0), ("d", 2.0), ("e", None), ("e", 3.0), ("e", 4.0)]
    return rows


def test_exact_kde_matches_brute_force(spark):
    rows = groups()
    df = spark.createDataFrame(rows, "g string, v double")
    got = grouped_kde(df, "v", ["g"]).toPandas()
    assert set(got["g"]) == {"a", "b", "e"}, "one-row and zero-variance groups give no curve"
    for g in ("a", "b", "e"):
        x, d = brute_kde([v for k, v in rows if k == g and v is not None])
        part = got[got.g == g].sort_values("grid_idx")
        assert part["grid_idx"].tolist() == list(range(200))
        np.testing.assert_allclose(part["x"], x, rtol=1e-12, atol=1e-12)
        np.testing.assert_allclose(part["density"], d, rtol=1e-9, atol=1e-12)
        # The grid stops 3 bandwidths past the extremes, which leaves out about 0.13% of the mass.
        assert abs(np.trapezoid(part["density"], part["x"]) - 1) < 2e-3


def test_binned_kde_within_one_percent_of_peak(spark):
    rows = groups()
    df = spark.createDataFrame(rows, "g string, v double")
    exact = grouped_kde(df, "v", ["g"]).toPandas().sort_values(["g", "grid_idx"]).reset_index(drop=True)
    approx = binned_kde(df, "v", ["g"]).toPandas().sort_values(["g", "grid_idx"]).reset_index(drop=True)
    assert len(exact) == len(approx)
    for g, part in exact.groupby("g"):
        other = approx[approx.g == g]
        err = np.abs(part["density"].to_numpy() - other["density"].to_numpy()).max()
        assert err <= 0.01 * part["density"].max()
