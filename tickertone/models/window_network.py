"""An MLlib multilayer perceptron trained on daily lookback windows pooled across all symbols.

Unlike a linear model, its hidden layer can learn interactions between days. Daily moves are mostly noise, which a
network quickly overfits, so it is trained in short stages with early stopping, using each symbol's most recent
training windows as the validation set.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import TypeVar

import numpy as np
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    flatten,
    lit,
    log,
    row_number,
    tanh,
    when,
)

from tickertone.cluster import materialize, repartition_by_keys
from tickertone.models.pooled import Training, count_labels, with_score
from tickertone.models.store import ModelStore, ModelVersion
from tickertone.models.window_blocks import WindowBlocks
from tickertone.operators.labels import split_by_time, with_history
from tickertone.operators.sampling import SEED
from tickertone.operators.scaling import fit_robust_scaler, scale_per_symbol
from tickertone.sources.tables import BAR_KEY

# Scaled values saturate at _SATURATION interquartile ranges and are then weighted by _LATEST_STEP_WEIGHT / age in days.
_SATURATION = 2.0
_LATEST_STEP_WEIGHT = 4.0
_MIN_LOSS_IMPROVEMENT = 1e-4

# MLlib materializes every window as a vector. Above this many windows, training uses blocks of daily rows instead.
MAX_MATERIALISED_WINDOWS = 250_000

Start = TypeVar("Start")


@dataclass(frozen=True)
class NetworkConfig:
    """The ``hidden`` layer sizes and early stopping settings.

    Training runs up to ``stages`` stages of ``steps`` iterations, holding out the last ``validation_share`` of each
    symbol's training windows. It stops after ``patience`` consecutive stages without a better validation loss. The
    best checkpoint is then trained for one more stage on all windows.
    """

    hidden: tuple[int, ...] = (16,)
    steps: int = 15
    stages: int = 30
    patience: int = 4
    validation_share: float = 0.15


@dataclass(frozen=True)
class WindowNetwork:
    """A fitted network with its per-symbol robust scalers, feature ``columns`` and window ``length``.

    ``training`` holds the training metadata, including the validation loss after each stage.
    """

    scalers: DataFrame
    columns: Sequence[str]
    length: int
    perceptron: MultilayerPerceptronClassificationModel
    training: dict

    @classmethod
    def fit(
        cls,
        days: DataFrame,
        columns: Sequence[str],
        length: int,
        config: NetworkConfig = NetworkConfig(),
        settings: Training = Training(),
    ) -> "WindowNetwork | None":
        """Fit on imputed daily rows with a binary ``label``. Return None unless the windows contain both classes."""
        scalers = materialize(fit_robust_scaler(days, columns))
        scaled_days = _scale_steps(days, scalers, columns)
        windows = _build_window_vectors(scaled_days, columns, length).select(
            *BAR_KEY, "label", "features"
        )
        n_windows, n_positives = count_labels(windows)
        if not 0 < n_positives < n_windows:
            return None
        settings = settings.sized_for_passes(n_windows, length * len(columns))
        layers = [length * len(columns), *config.hidden, 2]
        estimator = MultilayerPerceptronClassifier(
            layers=layers, maxIter=config.steps, seed=SEED
        )
        if n_windows > MAX_MATERIALISED_WINDOWS:
            perceptron, losses = _fit_on_blocks(
                estimator, scaled_days, columns, length, config, settings
            )
        else:
            perceptron, losses = _fit_on_vectors(estimator, windows, config, settings)
        training = asdict(config) | {
            "windows": n_windows,
            "partitions": settings.partitions,
            "losses": losses,
        }
        return cls(scalers, list(columns), length, perceptron, training)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> "WindowNetwork":
        """Load the given ``version`` of the model from ``model_dir``, defaulting to the latest."""
        _, artifact_dir, metadata = ModelStore(spark, model_dir).open(version)
        perceptron = MultilayerPerceptronClassificationModel.load(
            f"{artifact_dir}/network"
        )
        return cls(
            scalers=spark.read.parquet(f"{artifact_dir}/scalers"),
            perceptron=perceptron,
            **metadata,
        )

    def save(self, model_dir: str) -> ModelVersion:
        """Publish a new version in ``model_dir``, with the scalers as Parquet and the network in MLlib's format."""

        def write_artifacts(artifact_dir: str) -> None:
            self.scalers.write.parquet(f"{artifact_dir}/scalers")
            self.perceptron.save(f"{artifact_dir}/network")

        store = ModelStore(self.scalers.sparkSession, model_dir)
        return store.publish(
            write_artifacts,
            columns=self.columns,
            length=self.length,
            training=self.training,
        )

    def score(self, days: DataFrame) -> DataFrame:
        """Replace the unscaled feature columns with ``prob_up`` and ``prediction`` for days with a full lookback.

        If the input has a ``split`` column, windows never cross split boundaries. Symbols without a scaler are dropped.
        """
        windows = _build_window_vectors(
            _scale_steps(days, self.scalers, self.columns), self.columns, self.length
        )
        return (
            with_score(windows, self.perceptron)
            .drop("features")
            .withColumnRenamed("score", "prob_up")
        )


def _scale_steps(
    days: DataFrame, scalers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Scale the features and soft-clip them with tanh, because later prices may lie far outside the training range."""
    soft_clipped = {
        name: _SATURATION * tanh(col(name) / _SATURATION) for name in columns
    }
    # Repartition by symbol while the rows are still narrow, so later per-symbol operations need no shuffle.
    return repartition_by_keys(
        scale_per_symbol(days, scalers, columns), "symbol"
    ).withColumns(soft_clipped)


def _emphasis(columns: Sequence[str], length: int) -> np.ndarray:
    """Return recency weights, so the network relies on older days only where the data supports it."""
    return np.repeat(_LATEST_STEP_WEIGHT / np.arange(length, 0, -1), len(columns))


def _build_window_vectors(
    scaled_days: DataFrame, columns: Sequence[str], length: int
) -> DataFrame:
    """Replace ``columns`` with ``features``: recency-weighted values of the previous ``length`` days, oldest first."""
    recency_weights = Vectors.dense(_emphasis(columns, length))
    weighting = ElementwiseProduct(
        scalingVec=recency_weights, inputCol="history", outputCol="features"
    )
    flattened = with_history(scaled_days, columns, length).withColumn(
        "history", array_to_vector(flatten("history"))
    )
    return weighting.transform(flattened).drop("history", *columns)


def _fit_on_vectors(
    base_estimator: MultilayerPerceptronClassifier,
    windows: DataFrame,
    config: NetworkConfig,
    settings: Training,
) -> tuple[MultilayerPerceptronClassificationModel, list[float]]:
    """Train with MLlib on materialized window vectors. Return the model and the validation loss after each stage."""
    windows = settings.in_fixed_order(
        split_by_time(windows, "label", 1 - config.validation_share), BAR_KEY
    )
    train_df, validation_df = (
        windows.filter(col("split") == split) for split in ("train", "test")
    )
    if train_df.isEmpty() or validation_df.isEmpty():
        return base_estimator.fit(windows), []
    validation_df = materialize(validation_df)
    likelihood = when(col("label") == 1, col("score")).otherwise(1 - col("score"))

    def train_stage(
        estimator: MultilayerPerceptronClassifier,
    ) -> tuple[MultilayerPerceptronClassifier, float]:
        model = estimator.fit(train_df)
        loss = (
            with_score(validation_df, model)
            .agg(avg(-log(likelihood + 1e-15)))
            .first()[0]
        )
        return (
            estimator.copy().setInitialWeights(
                Vectors.dense(_round_weights(model.weights.toArray()))
            ),
            loss,
        )

    best_estimator, losses = _train_with_early_stopping(
        base_estimator, train_stage, config
    )
    return best_estimator.fit(windows), losses


def _fit_on_blocks(
    base_estimator: MultilayerPerceptronClassifier,
    df: DataFrame,
    columns: Sequence[str],
    length: int,
    config: NetworkConfig,
    settings: Training,
) -> tuple[MultilayerPerceptronClassificationModel, list[float]]:
    """Train with the same initial weights and windows as ``_fit_on_vectors``, without materializing the windows."""
    window_spec = Window.partitionBy(
        *[key for key in ("symbol", "split") if key in df.columns]
    ).orderBy("trade_date")
    labelled = df.withColumn(
        "label", when(row_number().over(window_spec) > length, col("label"))
    )
    days = split_by_time(labelled, "label", 1 - config.validation_share)
    layers = base_estimator.getLayers()
    splits = {split for (split,) in days.select("split").distinct().collect()}
    # With maxIter=0, MLlib only initializes the weights, or wraps the supplied weights in a model.
    initializer = base_estimator.copy().setMaxIter(0)
    zeros = array_to_vector(array_repeat(lit(0.0), layers[0]))
    dummy_df = df.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label"), zeros.alias("features")
    )
    best_weights = initializer.fit(dummy_df).weights.toArray()
    losses = []
    with WindowBlocks(
        days, columns, _emphasis(columns, length), layers, settings.partitions
    ) as blocks:

        def train_stage(initial_weights: np.ndarray) -> tuple[np.ndarray, float]:
            weights = blocks.descend(initial_weights, config.steps, "train")
            return _round_weights(weights), float(blocks.loss(weights, "test")[0])

        if {"train", "test"} <= splits:
            best_weights, losses = _train_with_early_stopping(
                best_weights, train_stage, config
            )
        final_weights = blocks.descend(best_weights, config.steps, "train", "test")
    return (
        initializer.setInitialWeights(Vectors.dense(final_weights)).fit(dummy_df),
        losses,
    )


def _round_weights(weights: np.ndarray) -> np.ndarray:
    """Round the weights so noise from nondeterministic gradient summation order does not grow across stages."""
    return weights.round(5)


def _train_with_early_stopping(
    state: Start,
    train_stage: Callable[[Start], tuple[Start, float]],
    config: NetworkConfig,
) -> tuple[Start, list[float]]:
    """Run ``train_stage`` with early stopping. Return the best state and the validation loss after each stage."""
    best_state = state
    best_loss = math.inf
    stalled_stages = 0
    losses = []
    while (
        len(losses) < config.stages
        and stalled_stages < config.patience
        and best_loss > _MIN_LOSS_IMPROVEMENT
    ):
        state, loss = train_stage(state)
        losses.append(loss)
        stalled_stages += 1
        if loss < best_loss - _MIN_LOSS_IMPROVEMENT:
            best_state = state
            best_loss = loss
            stalled_stages = 0
    return best_state, losses
