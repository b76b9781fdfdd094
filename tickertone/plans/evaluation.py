"""Evaluate logged predictions and compare the result files of training runs."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    forall,
    greatest,
    inline,
    lit,
    map_entries,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from tickertone.cluster import materialize, resolve_output_dir, run_concurrently
from tickertone.functions.arrays import last_per_key
from tickertone.functions.json import (
    is_json_array,
    is_json_object,
    json_member,
    json_number,
    json_string,
    parse_strict_json,
)
from tickertone.functions.numbers import finite_or_null
from tickertone.operators import comparison, metrics
from tickertone.plans.features import daily_features
from tickertone.plans.forecasts import backtest_arimax
from tickertone.plans.inputs import read_buckets
from tickertone.plans.pooled_models import train_direction_suite
from tickertone.plans.sentiment import train_bayes_sentiment
from tickertone.plans.symbol_models import (
    train_sequence_with_sentiment,
    train_symbol_logistic,
)
from tickertone.sources import folders
from tickertone.sources.sinks import write_csv, write_json, write_parquet
from tickertone.sources.tables import (
    PREDICTIONS_SCHEMA,
    RUN_REPORTS_SCHEMA,
    create_literal_table,
)

METRICS = ("accuracy", "precision", "recall", "f1", "cv_mean", "cv_std", "rmse")

_REPORT_SCHEMAS = {
    "classification": "results map<string, variant>",
    "text_model": ", ".join(f"{name} variant" for name in (*METRICS, "f1_weighted")),
    "forecast": "array<variant>",
    "symbol_model": """
        symbol variant, model_type variant, status variant, accuracy variant, auc_score variant,
        feature_importance map<string, variant>""",
}

_MODEL_SYMBOL_KEY = ("model", "task", "symbol")

# Training runs to compare: run subdirectory -> (job, task, results subdirectory).
TRAINING_RUNS = {
    "direction_suite": (train_direction_suite, "direction", "results"),
    "symbol_logistic": (train_symbol_logistic, "direction", "results"),
    "symbol_sequence": (train_sequence_with_sentiment, "direction", "results"),
    "naive_bayes_sentiment": (train_bayes_sentiment, "sentiment", "metrics"),
    "arima": (backtest_arimax, "forecast", "summary"),
}


def _is_parsable_report(kind: str) -> Column:
    return (col("kind") == kind) & (
        is_json_array("body") if kind == "forecast" else is_json_object("body")
    )


def _parse_report_bodies(reports: DataFrame, kind: str) -> DataFrame:
    return reports.filter(_is_parsable_report(kind)).withColumn(
        "body", parse_strict_json("body", _REPORT_SCHEMAS[kind])
    )


def unreadable_reports(reports: DataFrame) -> DataFrame:
    """Return reports of a known kind whose body is missing, malformed or of the wrong JSON type."""
    is_parsable = greatest(*map(_is_parsable_report, _REPORT_SCHEMAS))
    reason = (
        when(col("body").isNull(), "missing").otherwise("malformed").alias("reason")
    )
    return reports.filter(col("kind").isin(*_REPORT_SCHEMAS) & ~is_parsable).select(
        "report_id", "kind", "written_at", reason
    )


def classifier_results(reports: DataFrame) -> DataFrame:
    """Return the metrics of each candidate model per classification report, with its ``position`` in the report."""

    def build_candidate(entry: Column, position: Column) -> Column:
        return struct(
            entry["key"].alias("model"),
            position.alias("position"),
            entry["value"].alias("result"),
        )

    candidate_array = transform(map_entries("body.results"), build_candidate)
    candidates = _parse_report_bodies(reports, "classification").select(
        "report_id", candidate_array.alias("candidates")
    )
    return candidates.select(
        "report_id", inline(last_per_key(col("candidates"), "model"))
    ).select("report_id", "model", "position", *_extract_metrics("result"))


def text_model_results(reports: DataFrame) -> DataFrame:
    """Return the metrics of each sentiment model run, with its weighted F1 as ``f1``."""
    metric_columns = [
        json_number(f"body.{'f1_weighted' if name == 'f1' else name}").alias(name)
        for name in METRICS
    ]
    return _parse_report_bodies(reports, "text_model").select(
        "report_id", *metric_columns
    )


def forecast_results(reports: DataFrame) -> DataFrame:
    """Return per-symbol metrics for each forecast run, keeping the last entry for duplicate symbols."""

    def with_symbol(result: Column) -> Column:
        symbol = coalesce(try_variant_get(result, "$.symbol", "string"), lit("Unknown"))
        return struct(symbol.alias("symbol"), result.alias("result"))

    entries = inline(last_per_key(transform("body", with_symbol), "symbol"))
    results = _parse_report_bodies(reports, "forecast").select("report_id", entries)
    return results.select("report_id", "symbol", *_extract_metrics("result"))


def parse_symbol_model_results(reports: DataFrame) -> DataFrame:
    """Return one row per run of a per-symbol model, with its numeric feature importances as an array."""

    def parse_importance(entry: Column) -> Column:
        return struct(
            entry["key"].alias("feature"),
            json_number(entry["value"]).alias("importance"),
        )

    importances = last_per_key(
        transform(map_entries("body.feature_importance"), parse_importance), "feature"
    )
    return _parse_report_bodies(reports, "symbol_model").select(
        "report_id",
        "written_at",
        json_string("body.symbol").alias("symbol"),
        json_string("body.model_type").alias("model_type"),
        try_variant_get("body.status", "$", "string").alias("status"),
        json_number("body.accuracy").alias("accuracy"),
        json_number("body.auc_score").alias("auc"),
        F.filter(importances, lambda entry: entry["importance"].isNotNull()).alias(
            "importances"
        ),
    )


def _extract_metrics(result_column: str) -> list[Column]:
    return [
        json_number(json_member(result_column, name)).alias(name) for name in METRICS
    ]


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, *tasks: str
) -> DataFrame:
    """Read the logged predictions for ``tasks`` with finite ``y_true`` and ``y_pred``. Rows are not deduplicated."""
    predictions = spark.read.schema(PREDICTIONS_SCHEMA).parquet(
        f"{data_dir}/predictions.parquet"
    )
    predictions = predictions.filter(col("task").isin(*tasks))
    return predictions.filter(
        finite_or_null("y_true").isNotNull() & finite_or_null("y_pred").isNotNull()
    )


def _has_direction_score() -> Column:
    return (
        (col("task") == "direction")
        & col("y_true").isin(0, 1)
        & finite_or_null("y_proba").isNotNull()
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each classifier and symbol, including zero-count cells."""
    return metrics.confusion_counts(
        _read_labelled_predictions(spark, data_dir, "direction", "five_class"),
        _MODEL_SYMBOL_KEY,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each classifier and symbol, plus accuracy and averages."""
    return metrics.class_report(
        _read_labelled_predictions(spark, data_dir, "direction", "five_class"),
        _MODEL_SYMBOL_KEY,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each direction model's ROC curve over all symbols, with one point per distinct probability."""
    predictions = spark.read.schema(PREDICTIONS_SCHEMA).parquet(
        f"{data_dir}/predictions.parquet"
    )
    scored = predictions.filter(_has_direction_score())
    return metrics.roc_points(scored.withColumnRenamed("y_proba", "score"), ["model"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per model and symbol: binary for direction, macro-averaged over observed classes for five-class."""
    all_finite = forall(
        "class_probs", lambda probability: finite_or_null(probability).isNotNull()
    )
    is_five_class = (col("task") == "five_class") & col("y_true").isin(0, 1, 2, 3, 4)
    has_five_scores = is_five_class & (size("class_probs") == 5) & all_finite
    predictions = spark.read.schema(PREDICTIONS_SCHEMA).parquet(
        f"{data_dir}/predictions.parquet"
    )
    scored = predictions.filter(_has_direction_score() | has_five_scores)
    scores = when(col("task") == "direction", array(lit(None), "y_proba")).otherwise(
        col("class_probs")
    )
    return metrics.one_vs_rest_auc(
        scored.withColumn("scores", scores), _MODEL_SYMBOL_KEY
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors and directional accuracy for each price model and symbol."""
    price_predictions = _read_labelled_predictions(spark, data_dir, "close")
    return metrics.forecast_errors(
        price_predictions, ["model", "symbol"], ["predicted_for", "prediction_id"]
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, target: float = comparison.TARGET_ACCURACY
) -> DataFrame:
    """Rank the per-symbol model types by mean accuracy and flag whether any symbol reached ``target``."""
    reports = spark.read.schema(RUN_REPORTS_SCHEMA).parquet(
        f"{data_dir}/run_reports.parquet"
    )
    return comparison.build_leaderboard(parse_symbol_model_results(reports), target)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate model of each classification report for deployment. Ties go to the first listed."""
    reports = spark.read.schema(RUN_REPORTS_SCHEMA).parquet(
        f"{data_dir}/run_reports.parquet"
    )
    candidates = classifier_results(reports)
    return comparison.select_most_accurate(candidates, "report_id")


def top_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most important features for each run of a per-symbol model."""
    reports = spark.read.schema(RUN_REPORTS_SCHEMA).parquet(
        f"{data_dir}/run_reports.parquet"
    )
    runs = parse_symbol_model_results(reports)
    return comparison.select_top_features(runs, k)


def evaluate_all_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the classifier, text model and forecast results into one table.

    Writes the table as JSON to ``evaluation`` and lists missing or malformed reports in ``unreadable_reports``.
    """
    output_path = resolve_output_dir(spark, output_dir, "evaluation")
    reports = spark.read.schema(RUN_REPORTS_SCHEMA).parquet(
        f"{data_dir}/run_reports.parquet"
    )
    report_specs = [
        (classifier_results, concat("model", lit("_classification")), "classification"),
        (text_model_results, lit("naive_bayes_sentiment"), "classification"),
        (forecast_results, concat(lit("arima_"), "symbol"), "regression"),
    ]
    results = reduce(
        DataFrame.unionByName,
        [
            parse(reports).select(
                "report_id",
                model_name.alias("model"),
                lit(task).alias("task"),
                *METRICS,
            )
            for parse, model_name, task in report_specs
        ],
    )
    run_concurrently(
        spark,
        [
            partial(write_json, results, f"{output_path}/evaluation"),
            partial(
                write_json,
                unreadable_reports(reports),
                f"{output_path}/unreadable_reports",
            ),
        ],
    )
    return results


def _run_training_jobs(
    spark: SparkSession, data_dir: str, runs_dir: str, inputs_dir: str
) -> None:
    """Run the ``TRAINING_RUNS`` concurrently. Post-derived inputs are computed once and shared via ``inputs_dir``."""
    jobs = {
        name: partial(job, spark, data_dir, f"{runs_dir}/{name}")
        for name, (job, *_) in TRAINING_RUNS.items()
    }
    features_path = f"{inputs_dir}/buckets"
    daily_path = f"{inputs_dir}/daily"
    dependent_jobs = [
        partial(jobs.pop("symbol_logistic"), daily_path=daily_path),
        partial(jobs.pop("symbol_sequence"), daily_path=daily_path),
        partial(jobs.pop("arima"), features_path=features_path),
    ]

    def prepare_and_run() -> None:
        write_parquet(read_buckets(spark, data_dir), features_path)
        write_parquet(
            daily_features(spark, data_dir, features_path=features_path), daily_path
        )
        run_concurrently(spark, dependent_jobs)

    run_concurrently(spark, [*jobs.values(), prepare_and_run])


def compare_trained_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs_dir: str | None = None,
) -> DataFrame:
    """Build a leaderboard of the direction, sentiment and forecast models from their result files.

    ``runs_dir`` has one subdirectory per entry in ``TRAINING_RUNS``. If omitted, all five jobs run first and write to
    ``runs``. A run is one evaluated model, pooled or per-symbol. Writes the runs as JSON to ``merged_results`` and
    the ``leaderboard`` as CSV, and lists missing or malformed result files in ``unreadable_results``.
    """
    output_path = resolve_output_dir(spark, output_dir, "model-comparison")
    if runs_dir is None:
        runs_dir = f"{output_path}/runs"
        _run_training_jobs(spark, data_dir, runs_dir, f"{output_path}/inputs")

    lines = create_literal_table(
        spark, "run string, task string, path string, line string"
    )
    missing = []
    for name, (_, task, results_subdir) in TRAINING_RUNS.items():
        path = f"{runs_dir}/{name}/{results_subdir}"
        if folders.exists(spark, path):
            lines = lines.union(
                spark.read.text(path).select(
                    lit(name), lit(task), "_metadata.file_path", "value"
                )
            )
        else:
            missing.append({"path": path, "reason": "missing"})
    malformed = (
        lines.filter(~is_json_object("line"))
        .select("path", lit("malformed").alias("reason"))
        .distinct()
    )
    unreadable = malformed.unionByName(
        create_literal_table(spark, "path string, reason string", missing)
    )
    write_json(unreadable, f"{output_path}/unreadable_results")

    record = parse_strict_json(
        "line",
        "model string, symbol string, status string, accuracy double, auc double, rmse double",
    )
    model_type = coalesce(concat("record.model", lit("_classification")), "run")
    is_comparable = col("record.accuracy").isNotNull() | (col("task") == "forecast")
    runs = materialize(
        lines.filter(is_json_object("line"))
        .withColumn("record", record)
        .filter((coalesce("record.status", lit("ok")) == "ok") & is_comparable)
        .select(
            model_type.alias("model_type"),
            "task",
            "record.symbol",
            "record.accuracy",
            "record.auc",
            "record.rmse",
        )
    )
    write_json(runs, f"{output_path}/merged_results")

    best_run = F.min(
        when(col("accuracy").isNotNull(), struct(-col("accuracy"), "symbol"))
    )
    rank = F.rank().over(
        Window.partitionBy("task").orderBy(F.round("mean_accuracy", 9).desc())
    )
    leaderboard = (
        runs.groupBy("model_type", "task")
        .agg(
            count("*").alias("runs"),
            avg("accuracy").alias("mean_accuracy"),
            F.max("accuracy").alias("best_accuracy"),
            F.min("accuracy").alias("worst_accuracy"),
            best_run["symbol"].alias("best_symbol"),
            avg("auc").alias("mean_auc"),
            avg("rmse").alias("mean_rmse"),
        )
        .withColumn("model_rank", when(col("mean_accuracy").isNotNull(), rank))
    )
    return write_csv(leaderboard, f"{output_path}/leaderboard")
