"""Tests for training run comparisons against a pure Python reference, and for metrics against known values."""

from statistics import mean

from tests.parsers import document, number
from tests.support import assert_same_rows, read_json, read_rows
from tickertone.operators.metrics import area_under_roc
from tickertone.plans import evaluation
from tickertone.plans.evaluation import METRICS


def read_report_bodies(data_dir, kind, body_type=dict):
    reports = sorted(
        read_rows(data_dir, "run_reports"),
        key=lambda report: (report["written_at"], report["report_id"]),
    )
    parsed = [
        (report["report_id"], document(report["body"], body_type))
        for report in reports
        if report["kind"] == kind
    ]
    return [(report_id, body) for report_id, body in parsed if body is not None]


def members(value):
    return value if isinstance(value, dict) else {}


def text(value):
    return value if isinstance(value, str) else None


def test_auc_gives_tied_scores_half_credit(spark):
    df = spark.createDataFrame(
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y_true int, score double"
    )
    assert area_under_roc(df, []).first().auc == 0.875


def test_leaderboard_uses_latest_run_per_symbol(spark, data_dir):
    latest_runs = {
        (text(run.get("model_type")), text(run.get("symbol"))): run
        for _, run in read_report_bodies(data_dir, "symbol_model")
    }
    latest_runs = {key: run for key, run in latest_runs.items() if None not in key}
    expected = []
    for model_type in {model_type for model_type, _ in latest_runs}:
        runs = [run for run in latest_runs.values() if run["model_type"] == model_type]
        successful_runs = [
            run
            for run in runs
            if number(run.get("accuracy")) is not None
            and run.get("status") in (None, "ok", "success")
        ]
        accuracies = [run["accuracy"] for run in successful_runs]
        aucs = [
            run["auc_score"]
            for run in successful_runs
            if number(run.get("auc_score")) is not None
        ]
        expected.append(
            {
                "model_type": model_type,
                "runs": len(runs),
                "successful_runs": len(successful_runs),
                "mean_accuracy": mean(accuracies) if successful_runs else None,
                "best_accuracy": max(accuracies, default=None),
                "worst_accuracy": min(accuracies, default=None),
                "best_symbol": min(
                    (
                        run["symbol"]
                        for run in successful_runs
                        if run["accuracy"] == max(accuracies)
                    ),
                    default=None,
                ),
                "mean_auc": mean(aucs) if aucs else None,
                "target_reached": max(accuracies, default=0) >= 0.8,
            }
        )
    mean_accuracies = sorted(
        (round(row["mean_accuracy"], 9) for row in expected if row["successful_runs"]),
        reverse=True,
    )
    for row in expected:
        row["model_rank"] = (
            mean_accuracies.index(round(row["mean_accuracy"], 9)) + 1
            if row["successful_runs"]
            else None
        )
    assert_same_rows(evaluation.model_leaderboard(spark, data_dir), expected)


def test_best_model_selects_first_candidate_on_tie(spark, data_dir):
    expected = []
    for report_id, body in read_report_bodies(data_dir, "classification"):
        scores = {
            name: number(members(result).get("accuracy")) or 0
            for name, result in members(body.get("results")).items()
        }
        if max(scores.values(), default=0) > 0:
            expected.append(
                {
                    "report_id": report_id,
                    "model": max(scores, key=scores.get),
                    "accuracy": max(scores.values()),
                }
            )
    assert_same_rows(evaluation.best_model(spark, data_dir), expected)


def test_features_rank_by_signed_importance(spark, data_dir):
    expected = []
    for report_id, body in read_report_bodies(data_dir, "symbol_model"):
        importances = members(body.get("feature_importance"))
        ranked = sorted(
            (-value, name)
            for name, value in importances.items()
            if number(value) is not None
        )
        run = {
            "report_id": report_id,
            "symbol": text(body.get("symbol")),
            "model_type": text(body.get("model_type")),
        }
        for rank, (_, name) in enumerate(ranked[:5], 1):
            expected.append(
                run
                | {
                    "feature": name,
                    "importance": number(importances[name]),
                    "feature_rank": rank,
                }
            )
    assert_same_rows(evaluation.top_features(spark, data_dir), expected)


def test_evaluate_all_models_merges_and_writes_results(spark, data_dir, tmp_path):
    results = {}
    for report_id, body in read_report_bodies(data_dir, "classification"):
        results |= {
            (report_id, f"{name}_classification"): result
            for name, result in members(body.get("results")).items()
        }
    for report_id, body in read_report_bodies(data_dir, "text_model"):
        results[report_id, "naive_bayes_sentiment"] = body | {
            "f1": body.get("f1_weighted")
        }
    for report_id, body in read_report_bodies(data_dir, "forecast", list):
        results |= {
            (report_id, f"arima_{entry.get('symbol') or 'Unknown'}"): entry
            for entry in body
        }
    expected = [
        {
            "report_id": report_id,
            "model": model,
            "task": "regression" if model.startswith("arima_") else "classification",
        }
        | {name: number(members(result).get(name)) for name in METRICS}
        for (report_id, model), result in results.items()
    ]
    assert_same_rows(
        evaluation.evaluate_all_models(spark, data_dir, tmp_path), expected
    )
    assert_same_rows(read_json(tmp_path / "evaluation"), expected)


def test_unreadable_reports_are_recorded_with_reason(spark, odd_dir, tmp_path):
    evaluation.evaluate_all_models(spark, odd_dir, tmp_path)
    reasons = {
        row["report_id"]: row["reason"]
        for row in read_json(tmp_path / "unreadable_reports")
    }
    assert reasons == {3: "malformed", 6: "malformed", 8: "malformed", 10: "missing"}
