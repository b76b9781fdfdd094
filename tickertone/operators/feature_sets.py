"""Named feature sets used to train the models.

Each takes one row per symbol and trading day and needs one shuffle. A few names, such as ``price_change_abs``,
``volatility_5`` and ``bb_width``, have different definitions in different sets; see the aliases below.
"""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lead, lit

from tickertone.functions.arrays import evaluate_once
from tickertone.functions.series import in_order, safe_divide
from tickertone.operators import indicators as ind
from tickertone.operators.feature_table import DAILY_VALUE_COLUMNS
from tickertone.sources.tables import BAR_KEY, OHLCV_COLUMNS


def names(templates: str, values: Iterable = ("",)) -> list[str]:
    """Expand space-separated column templates: ``names("sma_# ema_#", [5, 10])`` gives sma_5, ema_5, sma_10, ..."""
    return [
        template.replace("#", str(value))
        for value in values
        for template in templates.split()
    ]


def get_feature_columns(features: DataFrame) -> list[str]:
    """Return the non-key columns of a feature set."""
    return [name for name in features.columns if name not in BAR_KEY]


def all_not_null(df: DataFrame, columns: Iterable[str]) -> Column:
    """Build a predicate that is true when all ``columns`` of ``df`` are non-null."""
    return reduce(
        and_,
        [col(name).isNotNull() for name in columns if df.schema[name].nullable],
        lit(True),
    )


def filter_complete_cases(
    df: DataFrame, columns: Iterable[str], share: float = 1.0
) -> DataFrame:
    """Keep rows where the non-null fraction of ``columns`` is at least ``share``. Columns not in ``df`` are ignored.

    This avoids ``dropna``, which creates a single predicate over all columns. The optimizer copies that constraint
    for every combination of downstream aliases, so renaming the columns of a wide result would hang query planning.
    """
    present = [name for name in columns if name in df.columns]
    if share == 1 or not present:
        return df.filter(all_not_null(df, present))
    with_counts = df.withColumn(
        "_filled",
        evaluate_once(sum(df[name].isNotNull().cast("int") for name in present)),
    )
    return with_counts.filter(col("_filled") >= math.ceil(share * len(present))).drop(
        "_filled"
    )


BASIC_FEATURES = [
    *names("sma_5 sma_20 sma_50 ema_12 ema_26 macd macd_signal macd_histogram rsi"),
    *names("bb_middle bb_upper bb_lower price_change price_change_abs"),
]

_DIRECTION_LAGS = (1, 2, 3, 5)
DIRECTION_FEATURES = [
    *names(
        "price_change price_change_abs high_low_ratio volume_change sma_5 sma_20 rsi bollinger_position"
    ),
    *names("volatility_5 volatility_20"),
    *names("price_change_lag_# volume_change_lag_#", _DIRECTION_LAGS),
]

LAG_SOURCE_COLUMNS = {
    "close": "close",
    "volume": "volume",
    "price_change": "price_change",
    "sentiment": "avg_sentiment",
}

_BASIC_PRICE_COLUMNS = names(
    "price_change price_change_abs high_low_ratio close_open_ratio volume_price_trend"
)
_MOVING_AVERAGE_TEMPLATES = (
    "sma_# ema_# price_sma_#_ratio price_ema_#_ratio sma_#_slope ema_#_slope"
)
_TREND_COLUMNS = names("trend_short trend_medium trend_long")
_PRICE_DYNAMICS_COLUMNS = ["price_momentum", "price_acceleration", "price_volatility"]
_SENTIMENT_DYNAMICS_COLUMNS = ["sentiment_momentum", "sentiment_volatility"]

# Maps output column names in the imputed feature sets to their source indicator columns.
_ALIASES = {
    "improved_sentiment": "avg_sentiment",
    "price_momentum": "roc_5",
    "price_volatility": "volatility_10",
    "sentiment_acceleration": "sentiment_acceleration_5",
    "sentiment_confidence": "sentiment_strength",
    "sentiment_momentum": "sentiment_ma_5",
    "sentiment_trend": "sentiment_ma_20",
    "sentiment_volatility": "sentiment_volatility_10",
    "volume_price_correlation": "volume_price_correlation_20",
    "volume_ratio": "volume_ratio_20",
}


def build_basic_features(bars: DataFrame) -> DataFrame:
    """Append ``BASIC_FEATURES``, the indicators included with every collected price history."""
    close_levels = map(ind.close_level, (5, 50))
    return (
        ind.add_indicators(
            bars, *close_levels, ind.macd(), ind.rsi(), ind.bollinger(), ind.returns()
        )
        .withColumns(
            {"rsi": col("rsi_14"), "price_change_abs": col("close_difference")}
        )
        .select(*bars.columns, *BASIC_FEATURES)
    )


def build_direction_features(
    bars: DataFrame, with_next_date: bool = False
) -> DataFrame:
    """Return days with complete ``DIRECTION_FEATURES`` and a ``direction`` label: whether the next bar closes higher.

    If ``with_next_date`` is set, also add the next bar's date as ``next_date``.
    """
    label_columns = {
        "direction": (lead("close").over(in_order()) > col("close")).cast("int")
    }
    if with_next_date:
        label_columns["next_date"] = lead("trade_date").over(in_order())
    features = ind.add_indicators(
        bars,
        ind.returns(),
        ind.price_ratios(),
        ind.close_level(5),
        ind.rsi(),
        ind.bollinger(),
        *map(ind.volatility, (5, 20)),
        *[
            ind.lags(k, price_change="price_change", volume_change="volume_change")
            for k in _DIRECTION_LAGS
        ],
        [label_columns],
    ).withColumnsRenamed({"rsi_14": "rsi", "bb_position": "bollinger_position"})
    return filter_complete_cases(
        features.select(*BAR_KEY, *DIRECTION_FEATURES, *label_columns),
        DIRECTION_FEATURES,
    )


def build_tabular_features(days: DataFrame) -> DataFrame:
    """Compute ``tabular_columns`` and drop rows with any null."""
    features = tabular_columns(days)
    return filter_complete_cases(features, features.columns)


def tabular_columns(days: DataFrame) -> DataFrame:
    """Compute the 49 input features for the pooled forest and the per-symbol logistic models."""
    periods = (3, 5, 10)
    prefix_aliases = {"close_std": "volatility", "sma": "trend"}
    return ind.add_indicators(
        days,
        ind.returns(),
        ind.price_ratios(),
        ind.rsi(),
        ind.macd(),
        ind.bollinger(),
        ind.volume_level(),
        *map(ind.momentum, (1, *periods)),
        *map(ind.close_level, periods),
    ).select(
        *BAR_KEY,
        *OHLCV_COLUMNS,
        *names(
            "avg_sentiment rsi_14 macd macd_signal bb_upper bb_lower bb_middle sma_20 ema_12 ema_26"
        ),
        col("volume_sma_20").alias("volume_sma"),
        *names(
            "price_change high_low_ratio close_open_ratio volume_price_ratio high_close_ratio low_close_ratio"
        ),
        safe_divide(col("sma_20"), col("ema_12")).alias("sma_ema_ratio"),
        safe_divide(col("close"), col("sma_20")).alias("price_sma_ratio"),
        safe_divide(col("close"), col("ema_12")).alias("price_ema_ratio"),
        "bb_position",
        safe_divide(col("bb_upper") - col("bb_lower"), col("close")).alias("bb_width"),
        col("bb_width").alias("bb_squeeze"),
        col("rsi_14_momentum").alias("rsi_momentum"),
        "macd_momentum",
        col("macd_histogram").alias("macd_signal_diff"),
        col("volume_ratio_20").alias("volume_ratio"),
        *[col(f"momentum_{n}").alias(f"price_momentum_{n}") for n in (1, *periods)],
        *[
            col(f"{old}_{n}").alias(f"{new}_{n}")
            for n in periods
            for old, new in prefix_aliases.items()
        ],
        *[
            col(f"rsi_14_{zone}").alias(f"rsi_{zone}")
            for zone in ("overbought", "oversold", "neutral")
        ],
        *names("macd_bullish macd_bearish"),
        col("volume_spike_20").alias("volume_spike"),
        col("volume_dry_20").alias("volume_dry"),
    )


_COMPACT_MA_PERIODS = (5, 10, 20, 50)
_COMPACT_COLUMNS = [
    *_BASIC_PRICE_COLUMNS,
    *names("sma_# ema_# price_sma_#_ratio", _COMPACT_MA_PERIODS),
    *names("volatility_# volatility_#_normalized", (5, 20)),
    *names("rsi_14 rsi_14_normalized macd macd_signal macd_histogram"),
    *names("bb_middle bb_upper bb_lower bb_position volume_sma_20"),
    "volume_ratio",
    *names("momentum_10 roc_10"),
    *_SENTIMENT_DYNAMICS_COLUMNS,
    *_TREND_COLUMNS,
]


def _compact_indicators() -> list[ind.Stages]:
    return [
        *map(ind.moving_average, _COMPACT_MA_PERIODS),
        *map(ind.volatility, (5, 20)),
        *map(ind.sentiment_level, (5, 10)),
        ind.rsi(),
        ind.macd(),
        ind.bollinger(),
        ind.volume_level(),
        ind.momentum(10),
    ]


def _build_imputed_features(
    days: DataFrame, indicators: list[ind.Stages], columns: list[str]
) -> DataFrame:
    """Return the base daily values and ``columns``, imputing nulls only after all indicators are computed."""
    df = ind.add_indicators(
        days, ind.returns(), ind.price_ratios(), ind.trend(), *indicators
    )
    df = df.select(
        *BAR_KEY,
        *DAILY_VALUE_COLUMNS,
        *[col(_ALIASES.get(name, name)).alias(name) for name in columns],
    )
    return ind.fill_gaps(df, [name for name, dtype in df.dtypes if dtype == "double"])


def compact_features(days: DataFrame) -> DataFrame:
    """Return the nine base daily values and 39 price and sentiment features, with nulls imputed."""
    return _build_imputed_features(days, _compact_indicators(), _COMPACT_COLUMNS)


def hybrid_features(days: DataFrame) -> DataFrame:
    """Return the compact set plus 23 features: slopes, additional momentum, price swings and sentiment confidence."""
    indicators = [
        *_compact_indicators(),
        ind.acceleration(),
        ind.volatility(10),
        ind.volume_dynamics(),
        ind.momentum(20),
        ind.sentiment_level(20),
        ind.sentiment_balance(),
        ind.patterns(),
    ]
    columns = [
        *_COMPACT_COLUMNS,
        *_PRICE_DYNAMICS_COLUMNS,
        *names("price_ema_#_ratio sma_#_slope ema_#_slope", _COMPACT_MA_PERIODS),
        *names("bb_width volume_momentum momentum_20 higher_high lower_low"),
        "improved_sentiment",
        "sentiment_confidence",
        "sentiment_trend",
    ]
    return _build_imputed_features(days, indicators, columns)


def advanced_features(days: DataFrame) -> DataFrame:
    """Return the nine base daily values and 170 imputed features: lags and all indicator types at several periods."""
    ma_periods = (3, 5, 7, 10, 14, 20, 30, 50)
    volatility_periods = (3, 5, 10, 20, 30)
    rsi_periods = (7, 14, 21)
    bollinger_periods = (10, 20, 30)
    volume_periods = (5, 10, 20)
    horizons = (3, 5, 10, 20)
    lags = (1, 2, 3, 5, 10)
    stochastic_periods = (14, 21)
    range_periods = (14, 20)
    macd_params = {
        f"_{fast}_{slow}": (fast, slow) for fast, slow in ((12, 26), (8, 21), (5, 13))
    }
    indicators = [
        *map(ind.moving_average, ma_periods),
        *map(ind.volatility, volatility_periods),
        ind.volatility_ratio(5, 20),
        ind.volatility_ratio(10, 30),
        *map(ind.rsi, rsi_periods),
        *[ind.macd(*spans, suffix=suffix) for suffix, spans in macd_params.items()],
        *[ind.bollinger(n, suffix=f"_{n}") for n in bollinger_periods],
        *map(ind.volume_level, volume_periods),
        *map(ind.volume_price_correlation, volume_periods),
        *map(ind.momentum, horizons),
        *map(ind.stochastic, stochastic_periods),
        *map(ind.channel_index, range_periods),
        *map(ind.true_range, range_periods),
        *map(ind.sentiment_level, horizons),
        ind.sentiment_balance(),
        *[ind.lags(k, **LAG_SOURCE_COLUMNS) for k in lags],
        ind.volatility_regime(),
        ind.patterns(),
    ]
    columns = [
        *_BASIC_PRICE_COLUMNS,
        *names(_MOVING_AVERAGE_TEMPLATES, ma_periods),
        *names("volatility_# volatility_#_normalized", volatility_periods),
        *names("volatility_ratio_5_20 volatility_ratio_10_30"),
        *names("rsi_# rsi_#_normalized", rsi_periods),
        *names("macd# macd_signal# macd_histogram#", macd_params),
        *names(
            "bb_middle_# bb_upper_# bb_lower_# bb_width_# bb_position_#",
            bollinger_periods,
        ),
        *names(
            "volume_sma_# volume_ratio_# volume_price_correlation_#", volume_periods
        ),
        *names("momentum_# roc_# price_acceleration_#", horizons),
        *names("stoch_k_# stoch_d_# williams_r_#", stochastic_periods),
        *names("cci_# atr_# atr_normalized_#", range_periods),
        *names("sentiment_ma_# sentiment_momentum_# sentiment_volatility_#", horizons),
        *names("sentiment_bias sentiment_strength sentiment_ratio"),
        *names("close_lag_# volume_lag_# price_change_lag_# sentiment_lag_#", lags),
        *_TREND_COLUMNS,
        *names("volatility_regime higher_high lower_low doji"),
    ]
    return _build_imputed_features(days, indicators, columns)


def wide_features(days: DataFrame) -> DataFrame:
    """Return the nine base daily values and 174 imputed features: long-term averages, crossovers, ranks and regimes."""
    ma_periods = (3, 5, 8, 10, 13, 20, 21, 34, 50, 55, 89)
    volatility_periods = (3, 5, 10, 20, 30)
    rsi_periods = (7, 14, 21)
    horizons = (3, 5, 10, 15, 20, 30)
    macd_params = {
        f"_{spans[0]}_{spans[1]}": spans
        for spans in ((12, 26, 9), (5, 35, 5), (19, 39, 9))
    }
    bollinger_params = {
        f"_{n}_{width}".replace(".", "_"): (n, width)
        for n, width in ((10, 1.5), (20, 2.0), (20, 2.5))
    }
    indicators = [
        ind.acceleration(),
        *map(ind.moving_average, ma_periods),
        *map(ind.volatility, volatility_periods),
        *map(ind.volatility_rank, volatility_periods),
        *map(ind.rsi, rsi_periods),
        *[ind.macd(*spans, suffix=suffix) for suffix, spans in macd_params.items()],
        *[
            ind.bollinger(*params, suffix=suffix)
            for suffix, params in bollinger_params.items()
        ],
        ind.volume_level(),
        ind.volume_dynamics(),
        ind.volume_price_correlation(20),
        *map(ind.momentum, horizons),
        *map(ind.close_stochastic, horizons),
        *map(ind.sentiment_level, (5, 10, 20)),
        ind.sentiment_regime(),
        ind.patterns(),
    ]
    columns = [
        *_BASIC_PRICE_COLUMNS,
        *_PRICE_DYNAMICS_COLUMNS,
        "price_jerk",
        *names(_MOVING_AVERAGE_TEMPLATES, ma_periods),
        *names("sma_#_crossover ema_#_crossover", [n for n in ma_periods if n > 5]),
        *names(
            "volatility_# volatility_#_normalized volatility_#_rank", volatility_periods
        ),
        *names("rsi_# rsi_#_normalized rsi_#_overbought rsi_#_oversold", rsi_periods),
        *names("macd# macd_signal# macd_histogram#", macd_params),
        *names("bb_position# bb_width# bb_squeeze#", bollinger_params),
        *names("volume_sma_20 volume_momentum volume_volatility"),
        "volume_ratio",
        "volume_price_correlation",
        *names("momentum_# roc_# stoch_#", horizons),
        *_SENTIMENT_DYNAMICS_COLUMNS,
        "sentiment_trend",
        "sentiment_acceleration",
        "sentiment_regime",
        *_TREND_COLUMNS,
        *names("trend_consensus higher_high lower_low doji hammer"),
    ]
    return _build_imputed_features(days, indicators, columns)


# Feature sets for the per-symbol models, keyed by the name persisted with each model.
DAILY_FEATURE_SETS = {
    "tabular": tabular_columns,
    "compact": compact_features,
    "hybrid": hybrid_features,
    "advanced": advanced_features,
    "wide": wide_features,
}
