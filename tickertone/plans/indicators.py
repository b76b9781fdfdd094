"""Indicator tables and model feature sets, each with one row per symbol and trading day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickertone.operators import feature_sets
from tickertone.operators import indicators as ind
from tickertone.operators.feature_sets import names
from tickertone.operators.labels import TRAIN_SHARE, split_by_time
from tickertone.plans.inputs import read_bars, read_trading_days
from tickertone.sources.tables import BAR_KEY, OHLCV_COLUMNS

Lengths = tuple[int, ...]


def moving_averages(
    spark: SparkSession, data_dir: str, lengths: Lengths = (5, 10, 20, 50)
) -> DataFrame:
    """Compute SMAs and EMAs of the close, with price ratios, slopes and crossovers against the 5-day average."""
    return ind.add_indicators(
        read_bars(spark, data_dir), *map(ind.moving_average, lengths)
    ).select(
        *BAR_KEY,
        *names(
            "sma_# ema_# price_sma_#_ratio price_ema_#_ratio sma_#_slope ema_#_slope",
            lengths,
        ),
        *names("sma_#_crossover ema_#_crossover", [n for n in lengths if n > 5]),
    )


def macd_signals(
    spark: SparkSession, data_dir: str, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute MACD with its signal line, histogram, daily change and bullish/bearish (above/below signal) flags."""
    return ind.add_indicators(
        read_bars(spark, data_dir), ind.macd(fast, slow, signal)
    ).select(
        *BAR_KEY,
        *names(
            "macd macd_signal macd_histogram macd_momentum macd_bullish macd_bearish"
        ),
    )


def rsi_signals(
    spark: SparkSession, data_dir: str, lengths: Lengths = (7, 14, 21)
) -> DataFrame:
    """Compute the relative strength index with overbought (above 70), oversold (below 30) and neutral flags."""
    return ind.add_indicators(
        read_bars(spark, data_dir), *map(ind.rsi, lengths)
    ).select(
        *BAR_KEY,
        *names("rsi_# rsi_#_normalized rsi_#_momentum", lengths),
        *names("rsi_#_overbought rsi_#_oversold rsi_#_neutral", lengths),
    )


def bollinger_bands(
    spark: SparkSession, data_dir: str, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands, the close's position within them, band width and a squeeze flag."""
    return ind.add_indicators(
        read_bars(spark, data_dir), ind.bollinger(length, deviations)
    ).select(
        *BAR_KEY, *names("bb_middle bb_upper bb_lower bb_position bb_width bb_squeeze")
    )


def rolling_volatility(
    spark: SparkSession, data_dir: str, lengths: Lengths = (5, 10, 20, 30)
) -> DataFrame:
    """Compute the rolling volatility of returns, its 50-day rank and short- to long-term volatility ratios."""
    return ind.add_indicators(
        read_bars(spark, data_dir),
        *map(ind.volatility, lengths),
        *map(ind.volatility_rank, lengths),
        ind.volatility_ratio(5, 20),
        ind.volatility_ratio(10, 30),
    ).select(
        *BAR_KEY,
        *names("volatility_# volatility_#_normalized volatility_#_rank", lengths),
        *names("volatility_ratio_5_20 volatility_ratio_10_30"),
    )


def returns_momentum(
    spark: SparkSession, data_dir: str, lengths: Lengths = (3, 5, 10, 20)
) -> DataFrame:
    """Compute daily price and volume changes, momentum over several horizons and price acceleration."""
    bars = read_bars(spark, data_dir)
    return ind.add_indicators(
        bars, ind.returns(), *map(ind.momentum, lengths), ind.acceleration()
    ).select(
        *BAR_KEY,
        *names("price_change price_change_abs volume_change volume_price_trend"),
        *names("momentum_# roc_# price_acceleration_#", lengths),
        *names("price_acceleration price_jerk"),
    )


def volume_profile(
    spark: SparkSession, data_dir: str, lengths: Lengths = (5, 10, 20)
) -> DataFrame:
    """Compute relative volume, volume-close correlation and flags for volume spikes and low-volume days."""
    return ind.add_indicators(
        read_bars(spark, data_dir),
        *map(ind.volume_level, (*lengths, 20)),
        *map(ind.volume_price_correlation, lengths),
        ind.volume_dynamics(),
    ).select(
        *BAR_KEY,
        *names("volume_sma_# volume_ratio_# volume_price_correlation_#", lengths),
        *names("volume_momentum volume_volatility"),
        col("volume_spike_20").alias("volume_spike"),
        col("volume_dry_20").alias("volume_dry"),
    )


def range_oscillators(
    spark: SparkSession, data_dir: str, lengths: Lengths = (14, 21)
) -> DataFrame:
    """Compute stochastic oscillators and Williams %R, which locate the close within its recent trading range."""
    bars = read_bars(spark, data_dir)
    return ind.add_indicators(
        bars, *map(ind.stochastic, lengths), *map(ind.close_stochastic, lengths)
    ).select(*BAR_KEY, *names("stoch_k_# stoch_d_# williams_r_# stoch_#", lengths))


def channel_index_true_range(
    spark: SparkSession, data_dir: str, lengths: Lengths = (14, 20)
) -> DataFrame:
    """Compute the commodity channel index (CCI), average true range (ATR) and ATR normalized by the close."""
    bars = read_bars(spark, data_dir)
    return ind.add_indicators(
        bars, *map(ind.channel_index, lengths), *map(ind.true_range, lengths)
    ).select(*BAR_KEY, *names("cci_# atr_# atr_normalized_#", lengths))


def candle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price ratios and flag doji and hammer candles, higher highs and lower lows."""
    return ind.add_indicators(
        read_bars(spark, data_dir), ind.price_ratios(), ind.patterns()
    ).drop(*OHLCV_COLUMNS)


def market_regimes(
    spark: SparkSession, data_dir: str, daily_path: str | None = None
) -> DataFrame:
    """Compute daily trend flags, plus volatility and sentiment regimes relative to each symbol's history."""
    days = read_trading_days(spark, data_dir, daily_path=daily_path)
    return ind.add_indicators(
        days, ind.trend(), ind.volatility_regime(), ind.sentiment_regime()
    ).select(
        *BAR_KEY,
        *names(
            "trend_short trend_medium trend_long trend_consensus volatility_regime sentiment_regime"
        ),
    )


def sentiment_dynamics(
    spark: SparkSession,
    data_dir: str,
    lengths: Lengths = (3, 5, 10, 20),
    daily_path: str | None = None,
) -> DataFrame:
    """Compute the moving average, momentum and volatility of daily sentiment, and the positive/negative post balance."""
    days = read_trading_days(spark, data_dir, daily_path=daily_path)
    return ind.add_indicators(
        days, *map(ind.sentiment_level, (*lengths, 5)), ind.sentiment_balance()
    ).select(
        *BAR_KEY,
        *names("sentiment_ma_# sentiment_momentum_# sentiment_volatility_#", lengths),
        col("sentiment_acceleration_5").alias("sentiment_acceleration"),
        *names("sentiment_bias sentiment_strength sentiment_ratio"),
    )


def lag_features(
    spark: SparkSession,
    data_dir: str,
    lags: Lengths = (1, 2, 3, 5, 10),
    daily_path: str | None = None,
) -> DataFrame:
    """Compute lagged close, volume, return and sentiment features for each trading day."""
    days = read_trading_days(spark, data_dir, daily_path=daily_path)
    return ind.add_indicators(
        days, *[ind.lags(k, **feature_sets.LAG_SOURCE_COLUMNS) for k in lags]
    ).select(
        *BAR_KEY,
        *[f"{name}_lag_{k}" for k in lags for name in feature_sets.LAG_SOURCE_COLUMNS],
    )


def fill_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null OHLCV values by forward fill, then backward fill, then 0, counting them in ``filled_count``."""
    null_count = sum(col(name).isNull().cast("int") for name in OHLCV_COLUMNS)
    return ind.fill_gaps(
        read_bars(spark, data_dir).withColumn("filled_count", null_count),
        list(OHLCV_COLUMNS),
    )


def features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history with 14 standard indicators."""
    return feature_sets.build_basic_features(read_bars(spark, data_dir))


def features_direction(
    spark: SparkSession,
    data_dir: str,
    symbols: list[str] | None = None,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Build the 18 features and the label for the next-day direction classifiers, split chronologically per symbol."""
    features = feature_sets.build_direction_features(
        read_bars(spark, data_dir, symbols)
    )
    return split_by_time(features, "direction", train_share)


def features_tabular(
    spark: SparkSession, data_dir: str, daily_path: str | None = None
) -> DataFrame:
    """Build the 49 features for the random forest and logistic regression models, dropping incomplete rows."""
    days = read_trading_days(spark, data_dir, daily_path=daily_path)
    return feature_sets.build_tabular_features(days)


def features_compact(
    spark: SparkSession, data_dir: str, daily_path: str | None = None
) -> DataFrame:
    """Build 48 non-null price and sentiment features for the five-class and 30-day sequence models."""
    days = read_trading_days(spark, data_dir, daily_path=daily_path)
    return feature_sets.compact_features(days)


def features_hybrid(
    spark: SparkSession, data_dir: str, daily_path: str | None = None
) -> DataFrame:
    """Build 71 non-null price and sentiment features for the sequence model that predicts large price gains."""
    days = read_trading_days(spark, data_dir, daily_path=daily_path)
    return feature_sets.hybrid_features(days)


def features_advanced(
    spark: SparkSession, data_dir: str, daily_path: str | None = None
) -> DataFrame:
    """Build 179 non-null price and sentiment features for the 60-day direction and price models."""
    days = read_trading_days(spark, data_dir, daily_path=daily_path)
    return feature_sets.advanced_features(days)


def features_wide(
    spark: SparkSession, data_dir: str, daily_path: str | None = None
) -> DataFrame:
    """Build 183 non-null price and sentiment features for the class-balanced 90-day sequence model."""
    days = read_trading_days(spark, data_dir, daily_path=daily_path)
    return feature_sets.wide_features(days)
