"""The classifier as a stage of a Spark pipeline: fitted, saved, loaded and tuned."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from flowlab.ml.estimators import DenseClassifier


@pytest.fixture(scope="module")
def flows(spark):
    """Made-up flows: an attack sends more packets than its duration suggests."""
    x = np.random.default_rng(2).normal(size=(600, 2)) * [100, 3]
    return spark.createDataFrame([(i, float(a), float(b), int(b > a / 50), i % 6 == 0) for i, (a, b) in enumerate(x)],
                                 "row_id long, duration double, packets double, label int, held boolean")


def test_pipeline_is_fitted_saved_and_loaded(flows, tmp_path):
    classifier = DenseClassifier(featuresCol="scaled", validationCol="held", layers=1, epochs=6, patience=3)
    stages = [VectorAssembler(inputCols=["duration", "packets"], outputCol="raw"), StandardScaler(inputCol="raw", outputCol="scaled"),
              classifier]
    pipeline = Pipeline(stages=stages)
    pipeline.write().save(str(tmp_path / "pipeline"))
    assert Pipeline.load(str(tmp_path / "pipeline")).getStages()[2].getOrDefault("epochs") == 6
    model = pipeline.fit(flows)
    scored = model.transform(flows)
    assert scored.columns == [*flows.columns, "raw", "scaled", "score"]
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored) > 0.95
    model.write().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    want = {r.row_id: r.score for r in scored.collect()}
    assert {r.row_id: r.score for r in again.transform(flows).collect()} == want
    assert again.stages[2].history == model.stages[2].history and 1 <= len(again.stages[2].history) <= 6


def test_depth_is_tuned(flows):
    assembled = VectorAssembler(inputCols=["duration", "packets"], outputCol="features").transform(flows)
    classifier = DenseClassifier(epochs=1)
    grid = ParamGridBuilder().addGrid(classifier.layers, [1, 2]).build()
    tuned = TrainValidationSplit(estimator=classifier, estimatorParamMaps=grid, seed=1,
                                 evaluator=BinaryClassificationEvaluator(rawPredictionCol="score")).fit(assembled)
    assert len(tuned.validationMetrics) == 2 and tuned.bestModel.spec["layers"] in (1, 2)
    with pytest.raises(ValueError):
        DenseClassifier(layers=6).fit(assembled)
    with pytest.raises(ValueError):
        classifier.fit(assembled.limit(0))
