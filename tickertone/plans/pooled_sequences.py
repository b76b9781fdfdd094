"""A non-linear model of next-day price direction, trained on daily sequences pooled across all symbols."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, desc, greatest, lit, row_number, when

from tickertone.cluster import (
    materialize,
    resolve_output_dir,
    repartition_by_keys,
    run_concurrently,
)
from tickertone.models.pooled import Training
from tickertone.models.store import ModelStore
from tickertone.models.window_network import NetworkConfig, WindowNetwork
from tickertone.operators import metrics
from tickertone.operators.feature_sets import advanced_features, get_feature_columns
from tickertone.operators.feature_table import DAILY_VALUE_COLUMNS
from tickertone.operators.indicators import fill_gaps
from tickertone.operators.labels import split_by_time, with_next_day_labels
from tickertone.plans.datasets import STEP_COLUMNS
from tickertone.plans.inputs import read_trading_days
from tickertone.sources.sinks import write_json, write_parquet
from tickertone.sources.tables import BAR_KEY, create_literal_table

_PREDICTION_SCHEMA = (
    "symbol string, trade_date date, label int, prob_up double, prediction int"
)


def build_sequence_steps(daily_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the gap-filled feature ``columns`` per trading day and a ``label`` for whether the next close is higher."""
    if set(columns) <= set(DAILY_VALUE_COLUMNS):
        steps = fill_gaps(repartition_by_keys(daily_df, "symbol"), list(columns))
    else:
        steps = advanced_features(daily_df)
    if not columns or len(set(columns) & set(get_feature_columns(steps))) < len(
        columns
    ):
        raise ValueError(
            f"The step columns must be distinct advanced features, unlike {list(columns)}."
        )
    return with_next_day_labels(steps).select(
        *BAR_KEY, *columns, col("up").alias("label")
    )


def train_pooled_sequence(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    symbols: list[str] | None = None,
    window: int = 30,
    columns: Sequence[str] | None = None,
    network: NetworkConfig = NetworkConfig(),
    settings: Training = Training(),
    daily_path: str | None = None,
) -> DataFrame:
    """Train a single neural network on the lookback windows of all symbols and return its test set predictions.

    Each window covers the preceding ``window`` days within one symbol and split. ``columns`` can be any advanced
    features (default: close, volume and sentiment) and are scaled per symbol. The network and its scalers are saved
    under ``model``. Per-symbol status, window counts and metrics are written as JSON to ``results``, and symbols with
    no test windows to ``skipped_symbols``. The result is empty unless the training windows contain both classes.
    """
    if window < 1:
        raise ValueError("A window needs at least one day.")
    folder = resolve_output_dir(spark, model_dir, "pooled-sequence")
    columns = STEP_COLUMNS if columns is None else columns
    steps = build_sequence_steps(
        read_trading_days(spark, data_dir, symbols, daily_path), columns
    )
    split_df = materialize(split_by_time(steps, "label"))
    train_df, test_df = (
        split_df.filter(col("split") == split) for split in ("train", "test")
    )
    predictions = create_literal_table(spark, _PREDICTION_SCHEMA)
    if model := WindowNetwork.fit(train_df, columns, window, network, settings):
        score_test_set = partial(
            materialize, model.score(test_df).select(*predictions.columns)
        )
        predictions, _ = run_concurrently(
            spark, [score_test_set, partial(model.save, f"{folder}/model")]
        )

    sample_counts = [
        greatest(count_if(col("split") == split) - window, lit(0)).alias(
            f"{split}_samples"
        )
        for split in ("train", "test")
    ]
    status = when(col("test_samples") == 0, "insufficient_sequences").otherwise(
        "ok" if model else "untrained"
    )
    eval_df = predictions.repartition("symbol").toDF(
        *BAR_KEY, "y_true", "score", "y_pred"
    )
    results = materialize(
        split_df.groupBy("symbol")
        .agg(*sample_counts)
        .withColumn("status", status)
        .join(metrics.classifier_summary(eval_df, ["symbol"]), "symbol", "left")
        .join(
            metrics.area_under_roc(eval_df, ["symbol"], small_groups=True).drop(
                "n_rows"
            ),
            "symbol",
            "left",
        )
    )
    outputs = {
        "results": results,
        "skipped_symbols": results.filter(col("test_samples") == 0).select("symbol"),
    }
    run_concurrently(
        spark,
        [partial(write_json, df, f"{folder}/{name}") for name, df in outputs.items()],
    )
    return predictions


def predict_pooled_sequence(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    symbols: list[str] | None = None,
    daily_path: str | None = None,
) -> DataFrame:
    """Predict the direction after each symbol's latest day using the network saved by ``train_pooled_sequence``.

    If ``model_dir`` is omitted, the network is first trained on all symbols, reading the posts once for both training
    and inference. Symbols with no fitted scaler or too few days for a full window are excluded.
    """
    folder = resolve_output_dir(spark, model_dir, "pooled-sequence")
    if model_dir is None:
        if daily_path is None:
            daily_path = f"{folder}/daily"
            write_parquet(read_trading_days(spark, data_dir), daily_path)
        train_pooled_sequence(spark, data_dir, folder, daily_path=daily_path)
        if not ModelStore(spark, f"{folder}/model").history():
            return create_literal_table(spark, _PREDICTION_SCHEMA).drop("label")
    model = WindowNetwork.load(spark, f"{folder}/model")
    steps = build_sequence_steps(
        read_trading_days(spark, data_dir, symbols, daily_path), model.columns
    )
    recency_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("trade_date"))
    )
    latest_steps = steps.withColumn("age", recency_rank).filter(
        col("age") <= model.length + 1
    )
    return model.score(latest_steps).select(*BAR_KEY, "prob_up", "prediction")
