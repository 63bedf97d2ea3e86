"""The network regressor inside a pipeline: it learns, and comes back from disk unchanged."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from ahuflow.ml import NetworkModel, NetworkRegressor
from ahuflow.session import fresh_dir


@pytest.fixture(scope="module")
def rows(spark):
    angle = F.col("id") * 0.37
    return spark.range(2000).select("id", F.sin(angle).alias("a"), F.cos(angle * 1.7).alias("b")).withColumn("y", F.abs("a") - 0.5 * F.col("b"))


def same_weights(one, other):
    return len(one.layers) == len(other.layers) and all(
        (a.kernel == b.kernel).all() and (a.bias == b.bias).all() and a.activation == b.activation for a, b in zip(one.layers, other.layers))


def test_pipeline_round_trip(spark, rows):
    stages = [SQLTransformer(statement="SELECT *, a * 2 AS a2 FROM __THIS__"),
              NetworkRegressor(inputCols=["a2", "b"], labelCol="y", predictionCol="drop.hat", keyCols=["id"], hiddenLayers=[12], maxIter=40,
                               seed=3, stepSize=0.01, shards=2)]
    path = fresh_dir(spark, "pipeline")
    Pipeline(stages=stages).write().save(f"{path}/untrained")
    fitted = Pipeline.load(f"{path}/untrained").fit(rows)
    got = fitted.transform(rows).select("y", F.col("`drop.hat`").alias("p")).toPandas()
    assert np.mean((got.y - got.p) ** 2) < 0.1 * got.y.var()

    fitted.write().save(f"{path}/trained")
    loaded = PipelineModel.load(f"{path}/trained")
    assert same_weights(loaded.stages[1].network, fitted.stages[1].network)
    assert loaded.stages[1].uid == fitted.stages[1].uid and loaded.stages[1].getOrDefault("hiddenLayers") == [12]
    assert (loaded.transform(rows).select(F.col("`drop.hat`").alias("p")).toPandas().p == got.p).all()


def test_missing_values(spark, rows):
    holes = rows.withColumn("b", F.when(F.col("id") % 5 > 0, F.col("b")))
    model = NetworkRegressor(inputCols=["a", "b"], labelCol="y", keyCols=["id"], hiddenLayers=[4], maxIter=2).fit(holes)
    assert isinstance(model, NetworkModel)
    assert model.transform(holes).where("prediction IS NULL").count() == 400
    assert model.transform(holes, {model.predictionCol: "other"}).columns[-1] == "other"
