"""Comparison of training run results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

TARGET_ACCURACY = 0.8


def build_leaderboard(
    runs: DataFrame, target_accuracy: float = TARGET_ACCURACY
) -> DataFrame:
    """Rank model types by mean accuracy over each symbol's latest run, excluding failed runs from the metrics."""
    succeeded = col("accuracy").isNotNull() & coalesce("status", lit("ok")).isin(
        "ok", "success"
    )
    latest_runs = (
        runs.dropna(subset=["model_type", "symbol"])
        .groupBy("model_type", "symbol")
        .agg(
            max_by(
                when(succeeded, struct("accuracy", "auc")),
                struct("written_at", "report_id"),
            ).alias("run")
        )
    )
    best_run = F.min(
        when(col("run").isNotNull(), struct(-col("run.accuracy"), "symbol"))
    )
    metrics_by_type = latest_runs.groupBy("model_type").agg(
        count("*").alias("runs"),
        count("run").alias("successful_runs"),
        avg("run.accuracy").alias("mean_accuracy"),
        F.max("run.accuracy").alias("best_accuracy"),
        F.min("run.accuracy").alias("worst_accuracy"),
        best_run["symbol"].alias("best_symbol"),
        avg("run.auc").alias("mean_auc"),
    )
    rank = F.rank().over(Window.orderBy(F.round("mean_accuracy", 9).desc()))
    return metrics_by_type.select(
        "*",
        coalesce(col("best_accuracy") >= target_accuracy, lit(False)).alias(
            "target_reached"
        ),
        when(col("mean_accuracy").isNotNull(), rank).alias("model_rank"),
    )


def select_most_accurate(candidates: DataFrame, key: str) -> DataFrame:
    """Select the ``model`` with the highest positive accuracy per ``key``, breaking ties by lowest ``position``."""
    best = F.max(struct("accuracy", -col("position"), "model")).alias("best")
    return (
        candidates.filter(col("accuracy") > 0)
        .groupBy(key)
        .agg(best)
        .select(key, "best.model", "best.accuracy")
    )


def select_top_features(runs: DataFrame, k: int = 5) -> DataFrame:
    """Return each run's top ``k`` features by signed importance, one per row, breaking ties by name."""
    ranked = sort_array(
        transform("importances", lambda x: struct(-x["importance"], x.alias("entry")))
    )
    return (
        runs.select(
            "*", posexplode(F.slice(ranked["entry"], 1, k)).alias("position", "entry")
        )
        .withColumn("feature_rank", col("position") + 1)
        .select(
            "report_id",
            "symbol",
            "model_type",
            "entry.feature",
            "entry.importance",
            "feature_rank",
        )
    )


def compute_scorer_agreement(
    messages: DataFrame, labels: tuple[str, ...], scorer_a: str, scorer_b: str
) -> DataFrame:
    """Compute prediction counts and accuracy per label for two scorer columns, plus a final overall 'all' row."""

    def build_label_metrics(label: str) -> Column:
        def matches_label(column: str) -> Column:
            return lit(True) if label == "all" else col(column) == label

        def accuracy(scorer: str) -> Column:
            return avg(
                when(matches_label("label"), (col(scorer) == col("label")).cast("int"))
            )

        return struct(
            lit(label).alias("label"),
            count_if(matches_label("label")).alias("true_rows"),
            *[
                count_if(matches_label(scorer)).alias(f"{scorer}_rows")
                for scorer in (scorer_a, scorer_b)
            ],
            *[
                accuracy(scorer).alias(f"{scorer}_accuracy")
                for scorer in (scorer_a, scorer_b)
            ],
            (accuracy(scorer_a) - accuracy(scorer_b)).alias("improvement"),
        )

    return messages.agg(
        array(*map(build_label_metrics, (*labels, "all"))).alias("tallies")
    ).select(inline("tallies"))


def with_best_flag(results: DataFrame, models: Sequence[str]) -> DataFrame:
    """Add ``is_best`` to per-model results, flagging the highest ``accuracy`` and breaking ties by ``models`` order."""
    rank_window = Window.orderBy(
        desc("accuracy"), array_position(lit(list(models)), col("model"))
    )
    return results.withColumn("is_best", row_number().over(rank_window) == 1)
