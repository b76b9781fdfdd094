"""Model evaluation metrics. Each function takes predictions and grouping keys, and evaluates all groups at once.

Predictions have the ground truth in ``y_true``, and the model output in ``y_pred`` or, for ranking, in ``score``.
Groups may be of any size. If every group is known to fit in one task, set ``small_groups`` to skip range partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from tickertone.operators.ranking import with_previous_row, with_running_sums

Keys = Sequence[str]
CLASS_METRICS = ("precision", "recall", "f1")


def confusion_counts(predictions: DataFrame, keys: Keys) -> DataFrame:
    """Return each group's confusion matrix in long format over its observed classes, including zero counts."""
    pair_counts = predictions.groupBy(*keys, "y_true", "y_pred").count()
    matrices = pair_counts.groupBy(*keys).agg(
        array_union(collect_set("y_true"), collect_set("y_pred")).alias("classes"),
        map_from_entries(
            collect_list(struct(array("y_true", "y_pred"), "count"))
        ).alias("counts"),
    )
    row_count = coalesce(
        try_element_at("counts", array("true_class", "predicted_class")), lit(0)
    )
    return (
        matrices.withColumn("true_class", explode("classes"))
        .withColumn("predicted_class", explode("classes"))
        .select(*keys, "true_class", "predicted_class", row_count.alias("row_count"))
    )


def class_report(predictions: DataFrame, keys: Keys) -> DataFrame:
    """Compute per-class support, precision, recall and F1 (0 if undefined), plus group accuracy and averages."""
    group_window = Window.partitionBy(*keys)
    class_value = col("class_value")
    is_actual = col("y_true").eqNullSafe(class_value)
    is_predicted = col("y_pred").eqNullSafe(class_value)
    conditions = {
        "support": is_actual,
        "called": is_predicted,
        "hits": col("y_true") == col("y_pred"),
    }
    class_counts = (
        predictions.groupBy(*keys, "y_true", "y_pred")
        .count()
        .withColumn("class_value", explode(array_distinct(array("y_true", "y_pred"))))
        .groupBy(*keys, "class_value")
        .agg(
            *[
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ]
        )
    )
    support, n_predicted, true_positives = map(col, conditions)
    metrics = {
        "precision": coalesce(try_divide(true_positives, n_predicted), lit(0)),
        "recall": coalesce(try_divide(true_positives, support), lit(0)),
        "f1": 2 * true_positives / (n_predicted + support),
    }
    n_rows = F.sum(support).over(group_window)
    return class_counts.withColumns(metrics).select(
        *keys,
        "class_value",
        "support",
        *CLASS_METRICS,
        (F.sum(true_positives).over(group_window) / n_rows).alias("accuracy"),
        *[
            avg(name).over(group_window).alias(f"macro_{name}")
            for name in CLASS_METRICS
        ],
        *[
            (F.sum(col(name) * support).over(group_window) / n_rows).alias(
                f"weighted_{name}"
            )
            for name in CLASS_METRICS
        ],
    )


def classifier_summary(predictions: DataFrame, keys: Keys) -> DataFrame:
    """Return one row per group: accuracy, weighted precision, recall and F1, and per-class metrics in ``classes``."""
    return (
        class_report(predictions, keys)
        .groupBy(*keys)
        .agg(
            F.max("accuracy").alias("accuracy"),
            *[F.max(f"weighted_{name}").alias(name) for name in CLASS_METRICS],
            sort_array(
                collect_list(struct("class_value", "support", *CLASS_METRICS))
            ).alias("classes"),
        )
    )


def _cumulative_counts_by_score(
    predictions: DataFrame, keys: Keys, small_groups: bool = False
) -> DataFrame:
    score_counts = predictions.groupBy(*keys, "score").agg(
        count_if(col("y_true") == 1).alias("positives"),
        count_if(col("y_true") == 0).alias("negatives"),
    )
    return with_running_sums(
        score_counts,
        keys,
        [desc("score")],
        "positives",
        "negatives",
        small_groups=small_groups,
    )


def roc_points(predictions: DataFrame, keys: Keys) -> DataFrame:
    """Return one ROC curve point per distinct score. ``y_true`` must be 0 or 1."""
    return _cumulative_counts_by_score(predictions, keys).select(
        *keys,
        col("score").alias("threshold"),
        col("running_positives").alias("true_positives"),
        col("running_negatives").alias("false_positives"),
        try_divide("running_positives", "total_positives").alias("tpr"),
        try_divide("running_negatives", "total_negatives").alias("fpr"),
    )


def area_under_roc(
    predictions: DataFrame, keys: Keys, small_groups: bool = False
) -> DataFrame:
    """Compute ROC AUC per group, counting tied pairs as half. The AUC is null if only one class is present."""
    positives = col("positives")
    negatives = col("negatives")
    concordant_pairs = F.sum(negatives * (col("running_positives") - positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        _cumulative_counts_by_score(predictions, keys, small_groups)
        .groupBy(*keys)
        .agg(
            F.sum(positives + negatives).alias("n_rows"),
            try_divide(concordant_pairs, total_pairs).alias("auc"),
        )
    )


def one_vs_rest_auc(
    predictions: DataFrame, keys: Keys, small_groups: bool = False
) -> DataFrame:
    """Compute macro-averaged one-vs-rest AUC over the observed classes from ``scores``, skipping null entries."""
    binary_predictions = (
        predictions.select(
            *keys, "y_true", posexplode("scores").alias("class_value", "score")
        )
        .filter(col("score").isNotNull())
        .withColumn("y_true", (col("y_true") == col("class_value")).cast("int"))
    )
    class_aucs = area_under_roc(
        binary_predictions, [*keys, "class_value"], small_groups
    )
    return class_aucs.groupBy(*keys).agg(
        F.max("n_rows").alias("n_rows"), avg("auc").alias("auc")
    )


def _regression_metric_columns() -> list[Column]:
    error = col("y_true") - col("y_pred")
    mse = avg(F.pow(error, 2))
    r2 = (
        when(count("*") == 1, None)
        .when(F.min("y_true") == F.max("y_true"), (mse == 0).cast("double"))
        .otherwise(1 - try_divide(mse, var_pop("y_true")))
    )
    return [
        count("*").alias("n_rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        (100 * avg(F.abs(try_divide(error, "y_true")))).alias("mape"),
        r2.alias("r2"),
    ]


def regression_errors(predictions: DataFrame, keys: Keys) -> DataFrame:
    """Compute MSE, RMSE, MAE, MAPE (in percent, excluding rows where ``y_true`` is 0) and R squared."""
    return predictions.groupBy(*keys).agg(*_regression_metric_columns())


def forecast_errors(
    predictions: DataFrame, keys: Keys, order_by: Sequence[str]
) -> DataFrame:
    """Compute ``regression_errors`` plus directional accuracy (increase vs. no increase from the previous step)."""
    actual_up, predicted_up = (
        col(name) > col("previous")[name] for name in ("y_true", "y_pred")
    )
    direction_accuracy = avg((actual_up == predicted_up).cast("int")).alias(
        "direction_accuracy"
    )
    lagged = with_previous_row(
        predictions.select(*keys, *order_by, "y_true", "y_pred"),
        keys,
        order_by,
        "y_true",
        "y_pred",
    )
    return lagged.groupBy(*keys).agg(*_regression_metric_columns(), direction_accuracy)


def with_fold_summary(fold_metrics: DataFrame, keys: Keys = ()) -> DataFrame:
    """Add the mean, population standard deviation, min and max of ``accuracy`` across each group's folds."""
    aggregates = {
        "cv_mean": avg,
        "cv_std": stddev_pop,
        "cv_min": F.min,
        "cv_max": F.max,
    }
    group_window = Window.partitionBy(*keys)
    return fold_metrics.withColumns(
        {
            name: agg_fn("accuracy").over(group_window)
            for name, agg_fn in aggregates.items()
        }
    )
