"""Test that jobs running multiple trainers read their largest input only once."""

from unittest.mock import Mock

from tests.support import assert_same_rows, read_json
from tickertone.plans import evaluation, inputs


def test_compare_trained_models_reads_posts_once(spark, odd_dir, tmp_path, monkeypatch):
    direction_suite = Mock()
    read_posts_spy = Mock(wraps=inputs.read_posts)
    monkeypatch.setitem(
        evaluation.TRAINING_RUNS,
        "direction_suite",
        (direction_suite, "direction", "results"),
    )
    monkeypatch.setattr(inputs, "read_posts", read_posts_spy)
    evaluation.compare_trained_models(spark, odd_dir, tmp_path)
    assert (direction_suite.call_count, read_posts_spy.call_count) == (1, 1)
    columns = ["symbol", "status", "rmse"]
    summary_rows = [
        {name: row.get(name) for name in columns}
        for row in read_json(tmp_path / "runs" / "arima" / "summary")
    ]
    assert_same_rows(
        evaluation.backtest_arimax(spark, odd_dir).select(*columns), summary_rows
    )
