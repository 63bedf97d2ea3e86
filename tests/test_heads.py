"""Output layers solved in closed form, against the same least-squares problem stated row by row."""

import numpy as np
import pytest

from ahuflow.operators.heads import fit_heads, score_with_heads
from ahuflow.operators.network import Layer, Network


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(4)
    kernel, bias = rng.normal(0, 1, (2, 6)), rng.normal(0, 1, 6)
    kernel[:, 5], bias[5] = 0, -1  # A unit that is never active.
    return Network("n", [Layer(kernel, bias, "relu"), Layer(rng.normal(0, 1, (6, 1)), np.array([0.3]), "linear")])


def by_hand(network, x, y, penalty):
    """Least squares over the rows, with one further row for every weight that should stay near its start."""
    h = np.column_stack([np.maximum(x @ network.layers[0].kernel + network.layers[0].bias, 0), np.ones(len(x))])
    start = np.append(network.layers[1].kernel[:, 0], network.layers[1].bias)
    pull = np.sqrt(penalty) * np.eye(len(start))
    return np.linalg.lstsq(np.vstack([h / np.sqrt(len(x)), pull]), np.concatenate([y / np.sqrt(len(x)), pull @ start]), rcond=None)[0]


def test_heads_against_rows(spark, network):
    rng = np.random.default_rng(1)
    sizes = {1: 900, 2: 40, 3: 1}
    data = [(k, *map(float, rng.normal(0, 1, 3))) for k, n in sizes.items() for _ in range(n)]
    frame = spark.createDataFrame([*data, (1, None, 1.0, 1.0), (4, 1.0, 1.0, None)], "unit long, a double, b double, y double").repartition(5)
    heads = fit_heads(frame, "unit", ["a", "b"], "y", network, penalty=0.01)
    got = {r.unit: r for r in heads.collect()}
    assert got.keys() == sizes.keys()
    for unit, n in sizes.items():
        own = np.array([r[1:] for r in data if r[0] == unit])
        want = by_hand(network, own[:, :2], own[:, 2], 0.01)
        assert got[unit].n == n and [*got[unit].kernel, got[unit].bias] == pytest.approx(want.tolist(), abs=1e-9)
        assert got[unit].kernel[5] == network.layers[1].kernel[5, 0]
    scored = score_with_heads(frame.where("a IS NOT NULL"), heads, "unit", ["a", "b"], network).toPandas()
    row = scored[scored.unit == 2].iloc[0]
    hidden = np.maximum(np.array([row.a, row.b]) @ network.layers[0].kernel + network.layers[0].bias, 0)
    assert row.pred == pytest.approx(hidden @ np.array(got[2].kernel) + got[2].bias)
    assert set(scored.unit) == {1, 2, 3}
    assert fit_heads(frame.where("false"), "unit", ["a", "b"], "y", network).count() == 0
