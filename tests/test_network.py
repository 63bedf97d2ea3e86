"""Forward passes, head swaps and shape checks on networks with rule-made weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ahuflow.operators.network import (
    Layer,
    Network,
    layer_diff,
    load_networks,
    networks_table,
    predict_columns,
    shape_report,
)


def rule_net(m, widths=(4, 30, 30, 30, 1)):
    """Fixed weights from a rule, so outputs are known without training."""
    layers = []
    for l in range(len(widths) - 1):
        a, b = widths[l], widths[l + 1]
        k = np.array([[((17 * m + 31 * l + 7 * i + 13 * j + i * j) % 23 - 10) / 64 for j in range(b)]
                      for i in range(a)])
        bias = np.array([((5 * m + 3 * l + j) % 7 - 2) / 64 for j in range(b)])
        layers.append(Layer(k, bias, "linear" if l == len(widths) - 2 else "relu"))
    return Network(f"m{m}", layers)


INPUTS = [(0.0, 0.0, 0.0, 0.0), (0.5, 1.0, 0.25, 0.75), (1.0, 1.0, 1.0, 1.0)]
EXPECTED = {  # (body, head): outputs for the three inputs
    (1, 1): [-0.017910, -0.004223, -0.021937],
    (2, 2): [0.065842, 0.058169, 0.051295],
    (1, 2): [0.046859, 0.058041, 0.052458],
    (2, 1): [-0.034962, 0.021057, 0.035531],
}


def test_rule_networks_and_swaps(spark):
    nets = {1: rule_net(1), 2: rule_net(2)}
    df = spark.createDataFrame(INPUTS, "a double, b double, c double, d double")
    models = {f"b{b}h{h}": nets[b].with_head_of(nets[h], name=f"b{b}h{h}") for b, h in EXPECTED}
    got = predict_columns(df, models, ["a", "b", "c", "d"]).collect()
    for (b, h), exp in EXPECTED.items():
        vals = [r[f"_z_b{b}h{h}"] for r in got]
        np.testing.assert_allclose(vals, exp, atol=5e-7)


def test_swap_leaves_inputs_unchanged_and_self_swap_is_identity():
    a, b = rule_net(1), rule_net(2)
    before = [lay.kernel.copy() for lay in a.layers]
    c = a.with_head_of(b)
    assert all(np.array_equal(x, lay.kernel) for x, lay in zip(before, a.layers))
    x = np.array(INPUTS)
    np.testing.assert_array_equal(a.with_head_of(a).forward(x), a.forward(x))
    assert not np.array_equal(c.forward(x), a.forward(x))


def test_swap_with_mismatched_head_raises():
    with pytest.raises(ValueError):
        rule_net(1).with_head_of(rule_net(2, widths=(4, 20, 20, 20, 1)))


def test_store_load_and_shape_report(spark):
    good = rule_net(1)
    narrow = rule_net(3, widths=(4, 20, 20, 20, 1))
    table = networks_table(spark, {"good": good, "narrow": narrow})
    bad = spark.createDataFrame(
        [("gap", 0, "relu", [[1.0, 2.0]], [0.0, 0.0]), ("gap", 2, "linear", [[1.0], [1.0]], [0.0]),
         ("ragged", 0, "relu", [[1.0, 2.0], [1.0]], [0.0, 0.0]), ("ragged", 1, "linear", [[1.0], [1.0]], [0.0]),
         ("nan", 0, "linear", [[float("nan")]], [0.0]),
         ("act", 0, "relu", [[1.0]], [0.0])],
        table.schema)
    rep = {r.model_name: r for r in shape_report(table.unionByName(bad)).collect()}
    assert rep["good"].ok and rep["good"].widths == [30, 30, 30, 1] and rep["good"].in_width == 4
    assert rep["narrow"].ok and rep["narrow"].n_layers == 4
    assert not rep["gap"].ok and not rep["ragged"].ok and not rep["nan"].ok and not rep["act"].ok
    loaded = load_networks(table.unionByName(bad))
    assert loaded["good"].is_valid(4, 1) and not loaded["gap"].is_valid(None, 1)
    assert not loaded["ragged"].is_valid(None, 1)
    np.testing.assert_array_equal(loaded["good"].layers[2].kernel, good.layers[2].kernel)


def test_layer_diff(spark):
    a, b = rule_net(1), rule_net(1)
    b.layers[3] = Layer(b.layers[3].kernel + 0.5, b.layers[3].bias, "linear")
    table = networks_table(spark, {"a": a, "b": b, "n": rule_net(1, widths=(4, 30, 30, 20, 1))})
    got = {r.layer: r for r in layer_diff(table, "a", "b").collect()}
    assert [got[i].changed for i in range(4)] == [False, False, False, True]
    assert got[3].max_abs_diff == pytest.approx(0.5)
    other = {r.layer: r for r in layer_diff(table, "a", "n").collect()}
    assert not other[2].same_shape and other[2].max_abs_diff is None and other[2].changed
    assert other[1].same_shape


def test_null_input_gives_null_prediction(spark):
    df = spark.createDataFrame([(None, 1.0, 1.0, 1.0)], "a double, b double, c double, d double")
    r = predict_columns(df, {"m": rule_net(1)}, ["a", "b", "c", "d"]).collect()[0]
    assert r["_z_m"] is None
    assert df.where(F.col("a").isNull()).count() == 1
