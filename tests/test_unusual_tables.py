"""Jobs on valid tables that hold no usable network, one network, odd names or short state vectors."""

import os

import pytest
from pyspark.sql import functions as F

from ahuflow.plans import basics, scoring
from ahuflow.session import fresh_dir
from ahuflow.sources.tables import read_table


@pytest.fixture
def tables_with_layers(spark, sf0001, tmp_path):
    def make(layers):
        for name in os.listdir(sf0001):
            if name != "model_layers.parquet":
                (tmp_path / name).symlink_to(os.path.join(sf0001, name))
        layers.write.parquet(str(tmp_path / "model_layers.parquet"))
        return str(tmp_path)
    return make


def test_no_valid_network(spark, sf0001, tables_with_layers):
    folder = tables_with_layers(read_table(spark, sf0001, "model_layers").where("layer = 1"))
    assert scoring.scorecard(spark, folder).count() == 0
    assert scoring.mlp_predict(spark, folder).count() == 0
    assert scoring.swap_and_score(spark, folder).count() == 0


def test_one_network_with_an_odd_name(spark, sf0001, tables_with_layers):
    layers = read_table(spark, sf0001, "model_layers").where("model_name = 'full_field'")
    folder = tables_with_layers(layers.withColumn("model_name", F.lit("site's v1.2")))
    rows = scoring.scorecard(spark, folder).collect()
    assert [r.model_name for r in rows] == ["site's v1.2"] and rows[0].n > 0
    assert scoring.swap_and_score(spark, folder).count() == 0


def test_short_state_vectors_are_kept_in_quarantine(spark, tmp_path):
    states = [(1, 1, 0, 0, 0, [1.0] * 8), (2, 1, 1, 0, 600, [1.0] * 7), (3, 1, 2, 1, 1200, [0.0] * 8)]
    spark.createDataFrame(states, "state_id long, run_id long, seq int, stop_flag int, seconds long, state_values array<double>") \
        .write.parquet(str(tmp_path / "run_states.parquet"))
    out = fresh_dir(spark, "states")
    assert basics.unpack_run_states(spark, str(tmp_path), out).count() == 1
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.state_id, r.reason) for r in bad] == [(2, "expected 8 values, found 7")]
