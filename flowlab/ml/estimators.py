"""The dense attack classifier as a stage of ``pyspark.ml`` pipelines.

It takes the features that Spark's own stages make (a vector or an array), so a
``Pipeline`` of assembler, scaler and classifier can be fitted, tuned with a
``CrossValidator``, saved and loaded as a whole.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, \
    MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.ml.network import hidden_widths
from flowlab.ml.trainer import build_network, fit_networks, pack, unpack
from flowlab.session import ship_package

REPLICA_ROWS = 50_000


def _features(df: DataFrame, name: str) -> Column:
    """A feature column as an array of doubles."""
    return vector_to_array(F.col(name)) if isinstance(df.schema[name].dataType, VectorUDT) else F.col(name)


class _ScoreParams(HasFeaturesCol, HasLabelCol):
    scoreCol = Param(Params._dummy(), "scoreCol", "column for the probability of class 1", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(scoreCol="score")


class DenseClassifier(Estimator, _ScoreParams, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Binary classifier with 1 to 5 hidden layers, trained by Adam on replicas of the network that are averaged.

    ``keyCol`` names a column that tells rows apart; it deals and orders them, so
    that a fit repeats. Rows where ``validationCol`` is true are not learned from:
    their loss decides when training stops and which epoch's weights are kept.
    Without that column all epochs are run.
    """

    keyCol = Param(Params._dummy(), "keyCol", "column that identifies a row", TypeConverters.toString)
    validationCol = Param(Params._dummy(), "validationCol", "column that is true for validation rows", TypeConverters.toString)
    layers = Param(Params._dummy(), "layers", "hidden layers, 1 to 5", TypeConverters.toInt)
    dropout = Param(Params._dummy(), "dropout", "share of values dropped between hidden layers", TypeConverters.toFloat)
    learningRate = Param(Params._dummy(), "learningRate", "step size of Adam", TypeConverters.toFloat)
    weightDecay = Param(Params._dummy(), "weightDecay", "decoupled weight penalty", TypeConverters.toFloat)
    batchSize = Param(Params._dummy(), "batchSize", "rows per step", TypeConverters.toInt)
    epochs = Param(Params._dummy(), "epochs", "most passes over the rows", TypeConverters.toInt)
    patience = Param(Params._dummy(), "patience", "passes without a lower validation loss before training stops", TypeConverters.toInt)

    def __init__(self, **params):
        super().__init__()
        self._setDefault(keyCol="row_id", layers=3, dropout=0.1, learningRate=0.01, weightDecay=0.0, batchSize=64, epochs=1000,
                         patience=15, seed=1337)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "DenseClassifierModel":
        get = self.getOrDefault
        hidden_widths(get("layers"))
        label, key = F.col(get("labelCol")).cast("int"), F.col(get("keyCol"))
        held = F.col(get("validationCol")) if self.isDefined("validationCol") else F.lit(False)
        rows = dataset.select(key.alias("__key"), _features(dataset, get("featuresCol")).alias("features"), label.alias("label"),
                              F.coalesce(held, F.lit(False)).alias("held"))
        first = rows.first()
        if first is None:
            raise ValueError("no rows to learn from")
        spec = {"kind": "dense", "inputs": len(first["features"]), "layers": get("layers"), "dropout": get("dropout"),
                "rate": get("learningRate"), "decay": get("weightDecay"), "batch": get("batchSize"), "epochs": get("epochs"),
                "patience": get("patience"), "classes": 1, "seed": get("seed"), "shuffle": True, "replica_rows": REPLICA_ROWS}
        held_out = rows.where("held") if self.isDefined("validationCol") else None
        (weights, history), = fit_networks(dataset.sparkSession, [spec], rows.where("not held"), held_out)
        return self._copyValues(DenseClassifierModel(spec, weights, history))


class DenseClassifierModel(Model, _ScoreParams, MLReadable, MLWritable):
    """A fitted classifier. ``history`` has the loss and accuracy of each epoch."""

    def __init__(self, spec: dict | None = None, weights: list[np.ndarray] | None = None, history: list[dict] | None = None):
        super().__init__()
        self.spec, self.weights, self.history = spec, weights, history

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        spec, sent = self.spec, dataset.sparkSession.sparkContext.broadcast(pack(self.weights))

        @F.pandas_udf("double")
        def probability(features: pd.Series) -> pd.Series:
            known = features.notna()
            out = pd.Series(np.nan, index=features.index)
            if known.any():
                x = np.stack(features[known]).astype(np.float32)
                out[known] = build_network(spec).probabilities(unpack(sent.value), x).astype(float)
            return out

        return dataset.withColumn(self.getOrDefault("scoreCol"), probability(_features(dataset, self.getOrDefault("featuresCol"))))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: DenseClassifierModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        row = (json.dumps(self.model.spec), json.dumps(self.model.history), bytearray(pack(self.model.weights)))
        self.sparkSession.createDataFrame([row], "spec string, history string, weights binary").coalesce(1).write.parquet(path + "/data")


class _ModelReader(MLReader):
    def load(self, path: str) -> DenseClassifierModel:
        row = self.sparkSession.read.parquet(path + "/data").first()
        model = DenseClassifierModel(json.loads(row["spec"]), unpack(bytes(row["weights"])), json.loads(row["history"]))
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
