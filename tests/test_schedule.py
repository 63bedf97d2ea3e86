"""Control schedules: held per block, repeatable, independent of partitioning, roughly uniform."""

from ahuflow.operators.schedule import sample_schedule
from ahuflow.plans import basics
from ahuflow.sources.tables import read_table


def actions(spark):
    rows = [(0, [0, 0, 0, 0], 0), (1, [0, 0, 0, 0], 1)] + [(k, [1] * (k - 1) + [0] * (5 - k), 1) for k in range(2, 6)]
    return spark.createDataFrame(rows, "action_id int, units array<int>, fan int")


def test_schedule_blocks_and_repeatability(spark):
    a = sample_schedule(spark, actions(spark), seed=42, runs=3, steps=3000).toPandas()
    b = sample_schedule(spark, actions(spark).repartition(4), seed=42, runs=3, steps=3000).toPandas()
    key = ["run", "step"]
    assert a.sort_values(key)["action_id"].tolist() == b.sort_values(key)["action_id"].tolist()
    assert len(a) == 9000 and a.groupby(key).size().max() == 1
    a["block"] = a["seconds"] // 1800
    assert (a.groupby(["run", "block"])["action_id"].nunique() == 1).all()
    shares = a.groupby(["run", "block"])["action_id"].first().value_counts(normalize=True)
    assert set(shares.index) == set(range(6)) and shares.min() > 0.12 and shares.max() < 0.22
    row = a[a.action_id == 4].iloc[0]
    assert [row.cdu1, row.cdu2, row.cdu3, row.cdu4, row.fan] == [1, 1, 1, 0, 1]
    other = sample_schedule(spark, actions(spark), seed=7, runs=3, steps=3000).toPandas()
    assert other.sort_values(key)["action_id"].tolist() != a.sort_values(key)["action_id"].tolist()


def test_every_simulated_run_has_a_schedule_of_its_length(spark, sf0001):
    got = basics.simulated_run_schedules(spark, sf0001).toPandas()
    last = read_table(spark, sf0001, "run_rows").toPandas().groupby("run_id").step.max()
    assert (got.groupby("run_id").size() == last + 1).all() and not got.duplicated(["run_id", "step"]).any()
    assert (got.groupby(["run_id", got.seconds // 1800]).action_id.nunique() == 1).all()
