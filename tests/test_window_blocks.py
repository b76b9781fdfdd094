"""Test the perceptron trained on blocks of daily rows against MLlib's on materialized windows."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from tests.support import day
from tests.test_scale import settings
from tickertone.models.window_blocks import WindowBlocks
from tickertone.plans.pooled_sequences import train_pooled_sequence


def test_window_blocks_loss_and_gradient_match_mllib(spark):
    rng = np.random.default_rng(0)
    layers = [6, 4, 3, 2]
    input_scales = np.arange(1.0, 7.0)
    features = rng.normal(size=(3, 20, 2))
    labels = rng.integers(2, size=(3, 20))
    weights = rng.normal(size=51)
    splits = [None] * 3 + ["train"] * 12 + ["test"] * 5
    rows = [
        (str(s), day(d), *features[s, d].tolist(), int(labels[s, d]), splits[d])
        for s, d in np.ndindex(3, 20)
    ]
    daily_df = spark.createDataFrame(
        rows,
        "symbol string, trade_date date, x double, y double, label int, split string",
    )
    dummy_df = spark.createDataFrame(
        [(0, Vectors.dense([0] * 6))], ["label", "features"]
    ).coalesce(1)

    def compute_mllib_loss(weights):
        model = MultilayerPerceptronClassifier(
            layers=layers, maxIter=0, initialWeights=weights
        ).fit(dummy_df)
        windows = {
            (s, d + 3): Vectors.dense(features[s, d : d + 3].ravel() * input_scales)
            for s, d in np.ndindex(3, 12)
        }
        return -np.mean(
            [
                np.log(model.predictProbability(x)[labels[index]])
                for index, x in windows.items()
            ]
        )

    with settings(spark, execution_arrow_maxRecordsPerBatch=7):
        with WindowBlocks(daily_df, ["x", "y"], input_scales, layers, 2) as blocks:
            loss, gradient = blocks.loss(weights, "train")
    step = 1e-5 * rng.normal(size=51)
    assert loss == pytest.approx(compute_mllib_loss(weights), rel=1e-5)
    assert 2 * gradient @ step == pytest.approx(
        compute_mllib_loss(weights + step) - compute_mllib_loss(weights - step),
        rel=1e-3,
    )
