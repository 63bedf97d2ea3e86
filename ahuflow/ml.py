"""The network regressor as a Spark ML stage, for pipelines, tuning and saved models.

``NetworkRegressor`` trains as :func:`ahuflow.operators.training.fit_mlp` does and
``NetworkModel`` scores as the other jobs do.  Both can be saved and loaded, alone or in a
``Pipeline``; a model keeps its weights as a layer table, so jobs that read stored networks
can use ``<path>/layers`` as it is.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed, HasStepSize
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from ahuflow.operators.network import Network, load_networks, networks_table, predict_columns
from ahuflow.operators.training import TrainConfig, fit_mlp
from ahuflow.sources.stores import load_layers, save_layers


class NetworkParams(HasInputCols, HasLabelCol, HasPredictionCol, HasMaxIter, HasSeed, HasStepSize):
    """Parameters that the regressor and its model share."""

    keyCols = Param(Params._dummy(), "keyCols", "columns that identify a row and fix its place in training", TypeConverters.toListString)
    hiddenLayers = Param(Params._dummy(), "hiddenLayers", "units of each hidden layer", TypeConverters.toListInt)
    shards = Param(Params._dummy(), "shards", "tasks that train side by side", TypeConverters.toInt)

    def __init__(self, *args):
        super().__init__(*args)
        base = TrainConfig()
        self._setDefault(labelCol="label", predictionCol="prediction", hiddenLayers=list(base.hidden), maxIter=base.epochs, seed=base.seed,
                         stepSize=base.learning_rate, shards=base.shards)


class NetworkRegressor(Estimator, NetworkParams, DefaultParamsReadable, DefaultParamsWritable):
    """Trains a dense network on numeric input columns, leaving out rows with a missing value."""

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol=None, predictionCol=None, keyCols=None, hiddenLayers=None, maxIter=None, seed=None,
                 stepSize=None, shards=None):
        super().__init__()
        self._set(**{name: value for name, value in self._input_kwargs.items() if value is not None})

    def _fit(self, dataset: DataFrame) -> "NetworkModel":
        get = self.getOrDefault
        config = TrainConfig(hidden=tuple(get("hiddenLayers")), epochs=get("maxIter"), learning_rate=get("stepSize"), seed=get("seed"), shards=get("shards"))
        result = fit_mlp(dataset, get("inputCols"), get("labelCol"), get("keyCols"), config, name=self.uid)
        return self._copyValues(NetworkModel(result.network))


class NetworkModel(Model, NetworkParams, MLReadable, MLWritable):
    """A trained network that adds its prediction to every row; a missing input gives NULL."""

    def __init__(self, network: Network):
        super().__init__()
        self.network = network

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict_columns(dataset, {self.getOrDefault("predictionCol"): self.network}, self.getOrDefault("inputCols"), prefix="")

    def write(self) -> MLWriter:
        return NetworkWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return NetworkReader()


class NetworkWriter(MLWriter):
    def __init__(self, model: NetworkModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        save_layers(networks_table(self.sparkSession, [self.model.network]), f"{path}/layers")


class NetworkReader(MLReader):
    def load(self, path: str) -> NetworkModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        (network,) = load_networks(load_layers(self.sparkSession, f"{path}/layers")).values()
        model = NetworkModel(network)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
