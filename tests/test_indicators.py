"""Test indicator tables and feature sets against pandas reference implementations."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import formulas
from tests.support import assert_same_rows, day, to_records, run_sql
from tickertone.operators import indicators as ind
from tickertone.operators.feature_sets import (
    DIRECTION_FEATURES,
    filter_complete_cases,
    get_feature_columns,
)
from tickertone.plans import indicators as jobs
from tickertone.sources.tables import OHLCV_COLUMNS

BAR_INPUT_JOBS = [
    jobs.moving_averages,
    jobs.macd_signals,
    jobs.rsi_signals,
    jobs.bollinger_bands,
    jobs.rolling_volatility,
    jobs.returns_momentum,
    jobs.volume_profile,
    jobs.range_oscillators,
    jobs.channel_index_true_range,
    jobs.candle_patterns,
]
DAILY_INPUT_JOBS = [jobs.market_regimes, jobs.sentiment_dynamics, jobs.lag_features]
NULL_FREE_JOBS = {
    jobs.features_compact: 48,
    jobs.features_hybrid: 71,
    jobs.features_advanced: 179,
    jobs.features_wide: 183,
}


def compute_indicators_from_closes(spark, closes, *indicators, columns):
    rows = [
        ("A", day(i), None if close is None else float(close), 1.0)
        for i, close in enumerate(closes)
    ]
    bars_df = spark.createDataFrame(
        rows, "symbol string, trade_date date, close double, volume double"
    )
    records = sorted(
        to_records(ind.add_indicators(bars_df, *indicators)),
        key=lambda row: row["trade_date"],
    )
    return [[row[name] for row in records] for name in columns.split()]


@pytest.mark.parametrize("job", BAR_INPUT_JOBS, ids=lambda job: job.__name__)
def test_price_indicators(spark, data_dir, job):
    actual_df = job(spark, data_dir)
    assert_same_rows(
        actual_df, formulas.table(run_sql("current_bars", data_dir), actual_df.columns)
    )


@pytest.mark.parametrize("job", DAILY_INPUT_JOBS, ids=lambda job: job.__name__)
def test_sentiment_indicators(spark, data_dir, job):
    actual_df = job(spark, data_dir)
    assert_same_rows(
        actual_df, formulas.table(run_sql("trading_days", data_dir), actual_df.columns)
    )


def test_basic_features_preserve_sign_of_price_change_abs(spark, data_dir):
    actual_df = jobs.features_basic(spark, data_dir)
    bars = run_sql("current_bars", data_dir)
    assert_same_rows(
        actual_df,
        formulas.table(bars, actual_df.columns, price_change_abs="close_difference"),
    )


def test_direction_features_are_labelled_before_rows_are_dropped(spark, data_dir):
    columns = ["symbol", "trade_date", *DIRECTION_FEATURES, "direction"]
    expected = formulas.table(run_sql("current_bars", data_dir), columns).dropna(
        subset=DIRECTION_FEATURES
    )
    labelled_groups = expected.dropna().groupby("symbol")
    is_train = (
        labelled_groups.cumcount()
        < 4 * labelled_groups["direction"].transform("size") // 5
    )
    expected["split"] = is_train.map({True: "train", False: "test"})
    assert_same_rows(jobs.features_direction(spark, data_dir), expected)


def test_tabular_features_are_complete_cases(spark, data_dir):
    actual_df = jobs.features_tabular(spark, data_dir)
    aliases = {f"volatility_{n}": f"close_std_{n}" for n in (3, 5, 10)}
    aliases |= {"bb_width": "bb_span_close_ratio", "bb_squeeze": "bb_width"}
    assert_same_rows(
        actual_df,
        formulas.table(
            run_sql("trading_days", data_dir), actual_df.columns, **aliases
        ).dropna(),
    )


@pytest.mark.parametrize("job", NULL_FREE_JOBS, ids=lambda job: job.__name__)
def test_null_free_feature_sets(spark, data_dir, job):
    actual_df = job(spark, data_dir)
    assert len(set(get_feature_columns(actual_df))) == NULL_FREE_JOBS[job]
    assert_same_rows(
        actual_df,
        formulas.fill_nulls(
            formulas.table(run_sql("trading_days", data_dir), actual_df.columns)
        ),
    )


def test_fill_bar_gaps_counts_filled_values(spark, data_dir):
    bars = formulas.table(
        run_sql("current_bars", data_dir), ["symbol", "trade_date", *OHLCV_COLUMNS]
    )
    expected = formulas.fill_nulls(bars.assign(filled_count=bars.isna().sum(axis=1)))
    assert_same_rows(jobs.fill_bar_gaps(spark, data_dir), expected)


def test_sma_ema_and_rsi_match_hand_computed_values(spark):
    sma, ema, rsi = compute_indicators_from_closes(
        spark,
        [10, 11, 10, 12, 12],
        ind.moving_average(3),
        ind.rsi(3),
        columns="sma_3 ema_3 rsi_3",
    )
    assert sma == pytest.approx([None, None, 10.3333, 11, 11.3333], abs=1e-4)
    assert ema == pytest.approx([10, 10.6667, 10.2857, 11.2, 11.6129], abs=1e-4)
    assert rsi == pytest.approx([None, None, 50, 75, 66.6667], abs=1e-4)


def test_exponential_average_matches_pandas_over_long_series_and_gaps(spark):
    closes = (
        100 * np.exp(np.random.default_rng(1).normal(0, 0.05, 9_000).cumsum())
    ).tolist()
    closes[:3], closes[1_500:6_000] = [None] * 3, [None] * 4_500
    spans = (2, 12, 200)
    averages = [ind.exponential_average(f"e{span}", "close", span) for span in spans]
    for span, actual in zip(
        spans,
        compute_indicators_from_closes(spark, closes, *averages, columns="e2 e12 e200"),
    ):
        np.testing.assert_allclose(
            np.array(actual, float), pd.Series(closes).ewm(span=span).mean(), rtol=1e-12
        )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.integers(0, 500), min_size=8, max_size=40))
def test_indicators_have_no_lookahead_bias(spark, closes):
    indicators = (
        ind.macd(),
        ind.rsi(3),
        ind.bollinger(3, squeeze_rows=2),
        ind.volatility_rank(2, history=3),
    )
    columns = "rsi_3 macd_signal bb_squeeze volatility_2_rank"
    full_result, prefix_result = (
        compute_indicators_from_closes(spark, series, *indicators, columns=columns)
        for series in (closes, closes[:-3])
    )
    assert prefix_result == [column[:-3] for column in full_result]
    assert all(rsi is None or 0 <= rsi <= 100 for rsi in full_result[0])


def test_bins_are_right_closed_and_can_be_fitted_on_subset(spark):
    full_bins = ind.equal_width_bins("whole", "close", 3)
    subset_bins = ind.equal_width_bins(
        "early", "close", 3, fitted_on=col("trade_date") < day(2)
    )
    assert compute_indicators_from_closes(
        spark, [0, 1, 2, 3], full_bins, subset_bins, columns="whole early"
    ) == [[0, 0, 1, 2], [0, 2, 2, 2]]
    assert compute_indicators_from_closes(
        spark, [2, 2], full_bins, columns="whole"
    ) == [[1, 1]]


def test_key_and_time_columns_are_configurable(spark):
    ticks_df = spark.createDataFrame(
        [("A", 2, 3.0), ("A", 1, 1.0), ("B", 1, 9.0)],
        "ticker string, minute int, close double",
    )
    sma_df = ind.add_indicators(
        ticks_df, ind.close_level(2), key="ticker", time="minute"
    )
    filled_df = ind.fill_gaps(
        sma_df, ["sma_2"], backward=False, key="ticker", time="minute"
    )
    assert sorted(filled_df.select("ticker", "minute", "sma_2").collect()) == [
        ("A", 1, 0),
        ("A", 2, 2),
        ("B", 1, 0),
    ]


def test_conflicting_column_definitions_are_rejected(spark):
    with pytest.raises(ValueError, match="different meanings"):
        compute_indicators_from_closes(
            spark, [1], ind.bollinger(10), ind.bollinger(20), columns="bb_upper"
        )


def test_filter_complete_cases_ignores_missing_columns_and_supports_threshold(spark):
    df = spark.createDataFrame(
        [(1, 1, 1), (1, 1, None), (1, None, None)], "a int, b int, c int"
    )
    assert filter_complete_cases(df, ["a", "b", "c", "absent"]).count() == 1
    assert filter_complete_cases(df, ["a", "b", "c"], share=0.5).count() == 2
