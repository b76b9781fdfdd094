"""Per-symbol recursive feature elimination and walk-forward validation, which repeatedly refit a logistic model."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tickertone.cluster import repartition_by_keys
from tickertone.functions.numbers import TOLERANCE
from tickertone.models.linear import fit_logistic, margin
from tickertone.models.symbol.fitting import robust_scaler
from tickertone.operators.labels import with_walk_forward_blocks
from tickertone.operators.metrics import with_fold_summary

# Takes training features, training labels and new features, and returns the predicted class of each new row.
ArrayClassifier = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_COEFFICIENT_TIE_TOLERANCE = 1e-6


def eliminate_features(
    train_df: DataFrame, candidates: Sequence[str], n_selected: int
) -> DataFrame:
    """Run recursive feature elimination per symbol on robust-scaled inputs until ``n_selected`` features remain.

    Each round drops the feature with the smallest absolute coefficient, or the last by name in a tie. Returns one row
    per symbol and candidate, with the round in which it was dropped.
    """

    def eliminate(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[list(candidates)].astype(float)
        y = pdf["label"].to_numpy(float)
        centres, scales = robust_scaler(x.to_numpy())
        remaining, dropped = (x - centres) / scales, {}
        while remaining.shape[1] > n_selected:
            importances = np.abs(fit_logistic(remaining.to_numpy(), y)[:-1])
            least_important = max(
                remaining.columns[
                    importances <= importances.min() + _COEFFICIENT_TIE_TOLERANCE
                ]
            )
            dropped[least_important] = len(dropped) + 1
            remaining = remaining.drop(columns=least_important)
        rounds = pd.array([dropped.get(name) for name in candidates], "Int32")
        return pd.DataFrame(
            {
                "symbol": pdf["symbol"].iloc[0],
                "feature": candidates,
                "dropped_round": rounds,
            }
        )

    return (
        repartition_by_keys(train_df.select("symbol", "label", *candidates), "symbol")
        .groupBy("symbol")
        .applyInPandas(eliminate, "symbol string, feature string, dropped_round int")
        .withColumn("selected", col("dropped_round").isNull())
    )


def standardised_logistic(
    x: np.ndarray, y: np.ndarray, x_new: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression and classify ``x_new``, standardising inputs with the training statistics.

    If ``y`` contains a single class, predict that class for every row.
    """
    if y.min() == y.max():
        return np.full(len(x_new), y[0])
    mean = x.mean(axis=0)
    std = np.where(x.std(axis=0) < TOLERANCE, 1, x.std(axis=0))
    return margin(fit_logistic((x - mean) / std, y), (x_new - mean) / std) > 0


def walk_forward_validate(
    df: DataFrame,
    features: Sequence[str],
    classifier: ArrayClassifier = standardised_logistic,
    n_folds: int = 5,
    min_rows: int = 200,
) -> DataFrame:
    """Evaluate ``classifier`` on each symbol's last ``n_folds`` blocks of labelled rows, training on earlier blocks."""

    def evaluate_folds(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        x = pdf[list(features)].to_numpy(float)
        y = pdf["label"].to_numpy(float)
        block = pdf["block"].to_numpy()
        preds = [
            classifier(x[block < fold], y[block < fold], x[block == fold])
            for fold in range(1, n_folds + 1)
        ]
        test = pdf.loc[block > 0, ["symbol", "trade_date", "block"]]
        return test.assign(
            n_train=np.searchsorted(block, test["block"]),
            hit=np.concatenate(preds) == y[block > 0],
        )

    scores = (
        with_walk_forward_blocks(
            df.select("symbol", "trade_date", "label", *features), n_folds, min_rows
        )
        .groupBy("symbol")
        .applyInPandas(
            evaluate_folds,
            "symbol string, trade_date date, block int, n_train bigint, hit boolean",
        )
        .groupBy("symbol", col("block").alias("fold"), "n_train")
        .agg(
            count("*").alias("n_test"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            avg(col("hit").cast("int")).alias("accuracy"),
        )
    )
    return with_fold_summary(scores, ["symbol"])
