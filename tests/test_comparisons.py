"""Distribution distances and action sweeps against plain computations on small tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ahuflow.operators.distributions import distribution_gaps
from ahuflow.operators.network import Layer, Network
from ahuflow.operators.scaling import Ranges
from ahuflow.plans.comparisons import sweep_actions
from ahuflow.plans.prepare import FieldRanges


def gaps(a, b):
    """Largest height and area between two empirical distribution functions, number by number."""
    if not len(a) or not len(b):
        return None, None
    x = np.unique(np.concatenate([a, b]))
    height = [abs((a <= v).mean() - (b <= v).mean()) for v in x]
    return max(height), sum(h * w for h, w in zip(height, np.diff(x)))


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_gaps_against_every_number(spark, partitions):
    rng = np.random.default_rng(5)
    sides = {1: (rng.normal(0, 1, 500), rng.normal(1, 2, 300)), 2: (np.round(rng.normal(0, 1, 400), 1), np.round(rng.normal(0, 1, 400), 1)),
             3: (np.full(600, 2.5), np.array([2.5, 2.5, 7.0])), 4: (np.zeros(0), np.array([1.0, 2.0])), 5: (np.array([1.0, 2]), np.array([5.0, 9]))}
    rows = [(k, float(v), first) for k, pair in sides.items() for first, part in zip((True, False), pair) for v in part]
    rows += [(1, None, True), (1, float("nan"), False), (6, None, True)]
    frame = spark.createDataFrame(rows, "k int, v double, first boolean")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.k: (r.largest_gap, r.mean_distance) for r in distribution_gaps(frame, ["k"], "v", F.col("first")).collect()}
        turned = {r.k: (r.largest_gap, r.mean_distance) for r in distribution_gaps(frame, ["k"], "v", ~F.col("first")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got.keys() == sides.keys() == turned.keys()
    for k, pair in sides.items():
        assert got[k] == pytest.approx(gaps(*pair), abs=1e-12) and turned[k] == pytest.approx(got[k], abs=1e-12)
    assert got[5][0] == 1
    a, b = map(np.sort, sides[2])
    assert got[2][1] == pytest.approx(np.abs(a - b).mean())


def test_no_task_ranks_a_whole_group(spark):
    frame = spark.range(1000).select(F.lit(1).alias("k"), F.col("id").cast("double").alias("v"), (F.col("id") % 2 == 0).alias("first"))
    plan = distribution_gaps(frame, ["k"], "v", F.col("first"))._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "_upto_" in line]
    assert windows and all("_range" in line.split("],")[-2] for line in windows)


def test_sweep(spark):
    ranges = FieldRanges(Ranges({"cdu": (0.0, 4.0), "fan": (0.0, 2.0), "oat": (20.0, 40.0), "oah": (30.0, 90.0)}), Ranges({"sat": (10.0, 30.0)}))
    rng = np.random.default_rng(2)
    weights = rng.normal(0, 0.3, (4, 1))
    deaf = weights.copy()
    deaf[:2] = 0
    nets = {"a.b": Network("a.b", [Layer(weights, np.array([0.4]), "linear")]), "deaf": Network("deaf", [Layer(deaf, np.array([0.4]), "linear")])}
    actions = pd.DataFrame({"action_id": [0, 1, 5], "cdu": [0, 0, 4], "fan": [0, 2, 2]})
    weather = pd.DataFrame({"oat": [25.0, 31.0, 31.0, 38.0], "oah": [40.0, 55.0, 55.0, 80.0]})
    got = sweep_actions(spark.createDataFrame(weather).repartition(3), nets, actions, ranges).toPandas().set_index(["model_name", "action_id"])
    assert len(got) == 6 and (got.n == 4).all()
    for name, w in (("a.b", weights), ("deaf", deaf)):
        for action, cdu, fan in actions.itertuples(index=False):
            x = np.column_stack([np.full(4, cdu / 4), np.full(4, fan / 2), (weather.oat - 20) / 20, (weather.oah - 30) / 60])
            drop = weather.oat - ((x @ w)[:, 0] + 0.4) * 20 - 10
            row = got.loc[(name, action)]
            assert [row.mean_drop, row.min_drop, row.max_drop] == pytest.approx([drop.mean(), drop.min(), drop.max()])
    assert got.loc["deaf"].mean_drop.nunique() == 1 < got.loc["a.b"].mean_drop.nunique()
    assert sweep_actions(spark.createDataFrame(weather).where("false"), nets, actions, ranges).count() == 0
