"""The quality classifier: accuracy on held-out documents, its class prior and unusual rows."""

import numpy as np
from pyspark.sql import functions as F

from ahuflow.llm import jobs, quality
from ahuflow.llm.tables import table
from tests.llm.conftest import LONG, ODD


def test_held_out_accuracy(spark, sf001):
    got = jobs.quality_scores(spark, sf001).where("held_out").join(table(spark, sf001, "labels"), "doc_id").toPandas()
    assert (got.quality == got.predicted).mean() > 0.9
    good, bad = got.score[got.quality == 1], got.score[got.quality == 0]
    assert (good.to_numpy()[:, None] > bad.to_numpy()).mean() > 0.98


def test_prior_of_mixed_rows():
    rng = np.random.default_rng(1)
    for share in (0.2, 0.6, 0.9):
        good = rng.normal(2, 1, 8000)
        mixed = np.where(rng.random(8000) < share, rng.normal(2, 1, 8000), rng.normal(-2, 1, 8000))
        assert abs(quality.class_prior(good, mixed) - share) < 0.04


def test_learns_without_bad_labels():
    rng = np.random.default_rng(2)
    x, good = rng.normal(0, 1, (6000, quality.MEASURES)), rng.random(6000) < 0.7
    x[good, 0] += 4
    model = quality.learn(x[good][:2000], x)
    assert abs(model.prior - 0.7) < 0.08
    assert ((model.logits(x) > 0) == good).mean() > 0.9


def test_measures():
    assert len(quality.describe("A b.")) == quality.MEASURES
    assert (quality.describe(None) == quality.describe("")).all()
    assert np.isfinite(quality.describe(LONG)).all() and quality.describe(LONG).max() <= 1
    assert (quality.describe(LONG) != quality.describe(LONG + " $$" * 9000)).any()


def test_unusual_rows(spark, odd_docs, no_docs):
    labels = odd_docs.select("doc_id", F.lit(1).alias("quality"))
    for docs, marks in ((odd_docs, labels), (odd_docs, labels.where("false")), (no_docs, labels)):
        model = quality.fit(docs, marks)
        rows = quality.score(odd_docs, model).collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
        assert quality.score(no_docs, model).count() == 0
