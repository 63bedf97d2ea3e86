"""Block bootstrap: exact numbers of draws, and intervals against resamples drawn one by one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ahuflow.operators import resampling
from ahuflow.plans import comparisons, scoring
from tests.conftest import data_root, table_dirs


@pytest.mark.parametrize("blocks", [1, 2, 7, 8, 9, 37])
def test_draws_fit_together(monkeypatch, blocks):
    monkeypatch.setattr(resampling, "GROUP", 4)
    counts = np.hstack([resampling.draws(g, blocks, 20_000, 5) for g in range(-(-blocks // 4))])
    assert counts.shape == (20_000, blocks) and (counts.sum(axis=1) == blocks).all()
    # Each count is binomial, and two of them lean against each other.
    assert counts.mean(axis=0) == pytest.approx(np.ones(blocks), abs=0.05)
    assert counts.var(axis=0) == pytest.approx(np.full(blocks, 1 - 1 / blocks), abs=0.08)
    if blocks > 1:
        assert np.cov(counts[:, 0], counts[:, -1])[0, 1] == pytest.approx(-1 / blocks, abs=0.05)


def test_sums_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(resampling, "GROUP", 8)
    rows = spark.range(60).select((F.col("id") % 3).alias("a"), F.floor(F.col("id") / 3).alias("b"), F.lit("m").alias("k"), F.sqrt("id").alias("x"))
    got = [{r.resample: r.x for r in resampling.resampled_sums(frame, ["a", "b"], "a", "k", ["x"], 50, 2).collect()}
           for frame in (rows, rows.orderBy(F.desc("x")).repartition(7))]
    assert got[0] == pytest.approx(got[1]) and len(got[0]) == 51
    assert got[0][0] == pytest.approx(np.sqrt(np.arange(60)).sum())


@pytest.mark.parametrize("base_dir", table_dirs() + [str(data_root() / "sf0.001")])
def test_intervals_against_plain_resamples(spark, base_dir):
    nets = scoring.valid_networks(spark, base_dir)
    test = scoring.attach_predictions(scoring.full_test_rows(spark, base_dir), nets, scoring.stored_field_ranges(spark, base_dir)).toPandas()
    days = [g for _, g in test.groupby(["asset_id", test.ts.dt.date])]
    rng = np.random.default_rng(9)
    weights = rng.multinomial(len(days), np.full(len(days), 1 / len(days)), 100_000)

    def scores(model, w):
        n, y, e, e2 = (w @ np.array([f(g) for g in days]) for f in (
            len, lambda g: g.label.sum(), lambda g: (g.label - g[f"_p_{model}"]).sum(), lambda g: ((g.label - g[f"_p_{model}"]) ** 2).sum()))
        return {"cv_rmse": 100 * np.sqrt(e2 / n) / (y / n), "nmbe": 100 * e / (y / n * (n - 1))}

    drawn = {m: scores(m, weights) for m in nets}
    actual = {m: scores(m, np.ones((1, len(days)))) for m in nets}
    got = comparisons.scorecard_intervals(spark, base_dir).collect()
    assert len(got) == 2 * (len(nets) + len(nets) * (len(nets) - 1) // 2)
    for r in got:
        sample, value = drawn[r.model_name][r.metric], actual[r.model_name][r.metric][0]
        if r.other_model is not None:
            sample, value = sample - drawn[r.other_model][r.metric], value - actual[r.other_model][r.metric][0]
        assert r.days == len(days) and r.value == pytest.approx(value)
        # With few days many resamples are equal, up to the last bits of their sums.
        low, high, tiny = r.low, r.high, 1e-9
        assert (sample < low - tiny).mean() <= 0.035 and (sample <= low + tiny).mean() >= 0.015
        assert (sample > high + tiny).mean() <= 0.035 and (sample >= high - tiny).mean() >= 0.015
