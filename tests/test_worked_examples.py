"""Test jobs on small datasets against hand-computed results."""

from math import sqrt

import pytest

from tests.support import day, parse_utc, write_tables
from tickertone.plans import dashboard, evaluation, sentiment


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    direction_predictions = [
        (1, 1, 0.9),
        (1, 1, 0.8),
        (1, 0, 0.4),
        (0, 0, 0.4),
        (0, 0, 0.1),
    ]
    close_predictions = [(10, 11), (12, 10), (8, 8)]
    predictions = [("direction", *row) for row in direction_predictions] + [
        ("close", *row) for row in close_predictions
    ]
    posts = [
        (1, "A", "good", "2022-01-01 10:00:00", "en", 4, 1),
        (2, "A", "not very good", "2022-01-01 10:01:00", None, None, 2),
        (3, "A", "very bad day", "2022-01-03 09:00:00", "en", 2, None),
        (4, "A", "not at all a good day", "2022-01-03 09:04:00", "de", 2, 1),
    ]
    bars = [
        (1, "A", day(0), 1, 3, 1, 9, 10),
        (2, "A", day(0), 1, 3, 1, 2, 10),
        (3, "A", day(2), 2, 5, 2, 4, 30),
    ]
    return write_tables(
        tmp_path_factory.mktemp("small"),
        predictions=[
            (n, "m", task, "A", parse_utc(f"2022-01-01T0{n}"), *values)
            for n, (task, *values) in enumerate(predictions)
        ],
        posts=posts,
        post_labels=[(1, "A", "positive"), (2, "A", "positive"), (3, "A", "negative")],
        daily_bars=bars,
        quotes=[
            ("B", parse_utc("2022-01-01T10:00"), 7, 8, 6, 6.5, 5, 99),
            ("B", parse_utc("2022-01-01T10:01"), None),
        ],
        watchlist=[("A", None), ("QUIET", None)],
        lexicon=[
            ("good", 2.0, None, False, False),
            ("bad", -2.0, None, False, False),
            ("very", None, 0.5, False, False),
            ("not", None, None, True, False),
            ("the", None, None, False, True),
        ],
        labelled_corpus=[
            {"row_id": 1, "target": 4, "text": "the red fox fox"},
            {"row_id": 2, "target": 4, "text": "Red fox"},
            {"row_id": 3, "target": 0, "text": "blue owl"},
        ],
    )


def assert_rows(actual_df, columns, expected):
    rows = sorted(actual_df.select(columns.split()).collect())
    assert len(rows) == len(expected)
    for row, expected_row in zip(rows, expected):
        assert row == tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected_row
        )


def test_classification_metrics(spark, small_dir):
    confusion_cells = [(0, 0, 2), (0, 1, 0), (1, 0, 1), (1, 1, 2)]
    assert_rows(
        evaluation.confusion_matrix(spark, small_dir),
        "true_class predicted_class row_count",
        confusion_cells,
    )
    assert_rows(
        evaluation.classification_report(spark, small_dir),
        "class_value support precision recall f1 accuracy macro_precision weighted_precision",
        [
            (0, 2, 2 / 3, 1.0, 0.8, 0.8, 5 / 6, 13 / 15),
            (1, 3, 1.0, 2 / 3, 0.8, 0.8, 5 / 6, 13 / 15),
        ],
    )
    roc_points = [
        (0.1, 1.0, 1.0),
        (0.4, 1.0, 0.5),
        (0.8, 2 / 3, 0.0),
        (0.9, 1 / 3, 0.0),
    ]
    assert_rows(evaluation.roc_curve(spark, small_dir), "threshold tpr fpr", roc_points)


def test_regression_metrics(spark, small_dir):
    expected = (3, 5 / 3, 1.0, 100 * (1 / 10 + 2 / 12) / 3, 1 - 5 / 8, 0.5)
    actual_df = evaluation.regression_metrics(spark, small_dir)
    assert_rows(actual_df, "n_rows mse mae mape r2 direction_accuracy", [expected])


def test_dashboard_metrics(spark, small_dir):
    quotes = [("A", "bar", 4, 2, 2), ("B", "quote", 7, 5, 2)]
    assert_rows(
        dashboard.latest_quotes(spark, small_dir),
        "symbol source price previous_close daily_change",
        quotes,
    )
    assert_rows(
        dashboard.bar_statistics(spark, small_dir),
        "symbol bar_count first_date last_date avg_close std_close max_volume",
        [(symbol, 2, day(0), day(2), 3.0, sqrt(2), 30.0) for symbol in ("", "A")],
    )
    languages = ["de", "en", "unknown"]
    assert_rows(
        dashboard.post_statistics(spark, small_dir),
        "symbol symbol_count post_count avg_likes avg_retweets languages",
        [
            ("", 2, 4, 2.0, 1.0, languages),
            ("A", 1, 4, 2.0, 1.0, languages),
            ("QUIET", 1, 0, 0.0, 0.0, []),
        ],
    )
    assert_rows(
        dashboard.symbol_overview(spark, small_dir),
        "symbol bucket_count mean_sentiment min_close max_close std_close",
        [("A", 2, 0.25, 2.0, 4.0, sqrt(2))],
    )


def test_boosters_and_negators_apply_to_next_three_tokens(spark, small_dir):
    valence_sums = {1: 2, 2: -0.74 * 2.5, 3: -2.5, 4: 2}
    expected = [
        (post_id, total / sqrt(total**2 + 15))
        for post_id, total in valence_sums.items()
    ]
    assert_rows(
        sentiment.score_posts_lexicon(spark, small_dir), "post_id compound", expected
    )
