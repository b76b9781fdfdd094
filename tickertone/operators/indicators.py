"""Technical and sentiment indicators implemented as window functions.

A window function cannot reference another one's result within the same ``select``, so each indicator is a list of
stages. A stage maps column names to expressions, which may reference earlier stages. ``add_indicators`` computes any
number of indicators with a single shuffle. Columns prefixed with an underscore are intermediate and are dropped.
"""

import math
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_samp,
    floor,
    greatest,
    lag,
    last,
    lit,
    row_number,
    signum,
    stddev_samp,
    try_divide,
    when,
)

from tickertone.cluster import repartition_by_keys
from tickertone.functions.numbers import TOLERANCE
from tickertone.functions.series import (
    above,
    unbounded_window,
    forward_fill,
    difference,
    to_flag,
    pct_change,
    in_order,
    trailing_window,
    safe_divide,
    rolling,
    rolling_mean,
    rolling_min,
    rolling_sum_by,
)

Stage = dict[str, Column]
Stages = list[Stage]

_BLOCK_ROWS = 512
_NEGLIGIBLE_WEIGHT = 1e-18


def add_indicators(
    df: DataFrame, *indicators: Stages, key: str = "symbol", time: str = "trade_date"
) -> DataFrame:
    """Add the columns of ``indicators`` to a DataFrame with one row per ``key`` and ``time``.

    Indicators are aligned on their last stage, so the longest chains start first, while the rows are still narrow.
    A column shared by several indicators is computed once.
    """
    rename_map = {"symbol": key, "trade_date": time, key: "symbol", time: "trade_date"}
    df = repartition_by_keys(
        df.toDF(*[rename_map.get(name, name) for name in df.columns]), "symbol"
    )
    depth, definitions = max(map(len, indicators)), {}
    for stages in zip(
        *[[{}] * (depth - len(indicator)) + indicator for indicator in indicators]
    ):
        computed = set(definitions)
        for name, column in (entry for stage in stages for entry in stage.items()):
            if definitions.setdefault(name, column) is not column and str(
                definitions[name]
            ) != str(column):
                raise ValueError(f"Two indicators give {name} different meanings.")
        df = df.withColumns(
            {
                name: column
                for name, column in definitions.items()
                if name not in computed
            }
        )
    df = df.drop(*[name for name in definitions if name.startswith("_")])
    return df.toDF(*[rename_map.get(name, name) for name in df.columns])


def fill_gaps(
    df: DataFrame,
    columns: list[str],
    backward: bool = True,
    key: str = "symbol",
    time: str = "trade_date",
) -> DataFrame:
    """Fill nulls in each series by forward fill, then backward fill, then with 0.

    Backward fill leaks future values into the warm-up rows; set ``backward=False`` to fill them with 0 instead.
    """
    series_window = Window.partitionBy(key).orderBy(time)
    zero = lit(0)
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # All aggregates share a range frame; with a row frame, Spark builds a separate, costly frame for each first().
    full_window = series_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def fill_column(name: str) -> Column:
        fallback = (
            F.first(name, ignorenulls=True).over(full_window) if backward else zero
        )
        return coalesce(
            last(name, ignorenulls=True).over(cumulative_window), fallback, zero
        )

    return df.withColumns({name: fill_column(name) for name in columns})


@cache
def _forward_fill_stage() -> Stage:
    return {"_close": forward_fill("close"), "_volume": forward_fill("volume")}


@cache
def _changes() -> Stage:
    return {
        "price_change": pct_change("_close"),
        "volume_change": pct_change("_volume"),
    }


def returns() -> Stages:
    """Compute one-row relative changes in forward-filled close and volume, and the difference of the unfilled close."""
    return [
        _forward_fill_stage(),
        _changes(),
        {
            "price_change_abs": F.abs("price_change"),
            "close_difference": difference("close"),
            "volume_price_trend": col("volume") * col("price_change"),
        },
    ]


def momentum(n: int) -> Stages:
    """Compute the ``n``-row change in close, without (momentum) and with (roc) forward fill, and the mean return."""
    return [
        _forward_fill_stage(),
        _changes() | {f"roc_{n}": pct_change("_close", n)},
        {
            f"momentum_{n}": pct_change("close", n),
            f"price_acceleration_{n}": rolling_mean("price_change", n),
        },
    ]


def acceleration(n: int = 5) -> Stages:
    """Compute the first and second differences of the ``n``-row rate of change."""
    return [
        _forward_fill_stage(),
        {f"roc_{n}": pct_change("_close", n)},
        {"price_acceleration": difference(f"roc_{n}")},
        {"price_jerk": difference("price_acceleration")},
    ]


def lags(offset: int, **columns: str) -> Stages:
    """Lag input or change columns. For example, ``lags(2, sentiment="avg_sentiment")`` adds ``sentiment_lag_2``."""
    lagged = {
        f"{name}_lag_{offset}": lag(column, offset).over(in_order())
        for name, column in columns.items()
    }
    return [_forward_fill_stage(), _changes(), lagged]


@cache
def _sma(n: int) -> Stage:
    return {f"sma_{n}": rolling_mean("close", n)}


@cache
def _close_stddev(n: int) -> Stage:
    return {f"close_std_{n}": rolling(stddev_samp, "close", n)}


def close_level(n: int) -> Stages:
    """Compute the mean and sample standard deviation of the last ``n`` closes."""
    return [_sma(n) | _close_stddev(n)]


@cache
def _blocks() -> Stage:
    row_index = row_number().over(in_order()) - 1
    return {"_block": floor(row_index / _BLOCK_ROWS), "_place": row_index % _BLOCK_ROWS}


def exponential_average(name: str, column: str, span: int) -> Stages:
    """Compute an exponential moving average (EMA) with weights ``decay ** lag``. Null rows count towards the lag.

    The EMA is a ratio of two running sums with the growing weights ``decay ** -row``. To avoid overflow, the weights
    restart in each block of rows, and the totals of earlier blocks are carried over until they are negligible at
    double precision. The cost per row is constant.
    """
    if span < 2:
        raise ValueError("The span of an exponential average must be at least 2.")
    decay = (span - 1) / (span + 1)
    lookback_blocks = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay) / _BLOCK_ROWS)
    block_window = Window.partitionBy("symbol", "_block").orderBy("trade_date")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_value = col(column).isNotNull()
    weight = F.pow(decay, -col("_place"))
    terms = {
        f"_{name}_sum": coalesce(column, lit(0)) * weight,
        f"_{name}_weight": has_value.cast("int") * weight,
    }

    def add_previous_blocks(term_name: str) -> Column:
        offsets = [
            _BLOCK_ROWS * block_lag for block_lag in range(1, lookback_blocks + 1)
        ]
        decayed_totals = [
            decay**offset * lag(f"{term_name}_total", offset, 0.0).over(in_order())
            for offset in offsets
        ]
        return sum(decayed_totals, col(term_name))

    weighted_sum, total_weight = map(add_previous_blocks, terms)
    return [
        _blocks(),
        {
            term_name: F.sum(term).over(cumulative_window)
            for term_name, term in terms.items()
        }
        | {
            f"{term_name}_total": F.sum(term).over(full_block_window)
            for term_name, term in terms.items()
        },
        {f"_{name}": when(has_value, weighted_sum / total_weight)},
        {name: forward_fill(f"_{name}")},
    ]


@cache
def _ema(span: int) -> Stages:
    return exponential_average(f"ema_{span}", "close", span)


def _merge_stages(first: Stages, second: Stages) -> Stages:
    return [left | right for left, right in zip(first, second, strict=True)]


def moving_average(n: int, short: int = 5) -> Stages:
    """Compute simple and exponential moving averages of close, with price ratios and slopes.

    If ``n`` exceeds ``short``, also add a crossover flag that is 1 whenever the long average is above the short one.
    """
    *setup_stages, averages = _merge_stages(_ema(n), _ema(short))
    derived = {}
    for kind in ("sma", "ema"):
        average = col(f"{kind}_{n}")
        derived[f"price_{kind}_{n}_ratio"] = safe_divide(col("close"), average)
        derived[f"{kind}_{n}_slope"] = difference(f"{kind}_{n}")
        if n > short:
            derived[f"{kind}_{n}_crossover"] = to_flag(
                above(average, col(f"{kind}_{short}"))
            )
    return [*setup_stages, averages | _sma(n) | _sma(short), derived]


def macd(fast: int = 12, slow: int = 26, signal: int = 9, suffix: str = "") -> Stages:
    """Compute the MACD line (fast minus slow EMA), its EMA as the signal line, and their difference (histogram)."""
    macd_name = f"macd{suffix}"
    signal_name = f"macd_signal{suffix}"
    macd_line = col(macd_name)
    signal_line = col(signal_name)
    block_stage, *smoothing_stages = exponential_average(signal_name, macd_name, signal)
    return [
        *_merge_stages(_ema(fast), _ema(slow)),
        block_stage | {macd_name: col(f"ema_{fast}") - col(f"ema_{slow}")},
        *smoothing_stages,
        {
            f"macd_histogram{suffix}": macd_line - signal_line,
            f"macd_momentum{suffix}": difference(macd_name),
            f"macd_bullish{suffix}": to_flag(above(macd_line, signal_line)),
            f"macd_bearish{suffix}": to_flag(above(signal_line, macd_line)),
        },
    ]


def rsi(n: int = 14, oversold: float = 30, overbought: float = 70) -> Stages:
    """Compute the unsmoothed relative strength index: gains as a percentage of absolute changes over ``n`` rows."""
    name, rsi_value = f"rsi_{n}", col(f"rsi_{n}")
    gains = rolling(F.sum, greatest("_move", lit(0)), n)
    total_abs_change = F.sum(F.abs("_move")).over(trailing_window(n))
    is_overbought = above(rsi_value, overbought)
    is_oversold = above(oversold, rsi_value)
    return [
        {"_move": coalesce(difference("close"), lit(0))},
        {name: 100 * try_divide(gains, total_abs_change)},
        {
            f"{name}_normalized": (rsi_value - 50) / 50,
            f"{name}_momentum": difference(name),
            f"{name}_overbought": to_flag(is_overbought),
            f"{name}_oversold": to_flag(is_oversold),
            f"{name}_neutral": to_flag(~is_overbought & ~is_oversold),
        },
    ]


def bollinger(
    n: int = 20, num_std: float = 2.0, suffix: str = "", squeeze_rows: int = 20
) -> Stages:
    """Compute Bollinger Bands. The squeeze flag is set when the standard deviation is below its rolling mean."""
    middle = col(f"sma_{n}")
    stddev = col(f"close_std_{n}")
    upper = middle + num_std * stddev
    lower = middle - num_std * stddev
    return [
        *close_level(n),
        {
            f"bb_middle{suffix}": middle,
            f"bb_upper{suffix}": upper,
            f"bb_lower{suffix}": lower,
            f"bb_position{suffix}": safe_divide(col("close") - lower, upper - lower),
            f"bb_width{suffix}": safe_divide(upper - lower, middle),
            f"bb_squeeze{suffix}": to_flag(
                above(rolling_mean(stddev, squeeze_rows), stddev)
            ),
        },
    ]


@cache
def _volatility(n: int) -> Stage:
    return {f"volatility_{n}": rolling(stddev_samp, "price_change", n)}


def volatility(n: int) -> Stages:
    """Compute the sample standard deviation of the last ``n`` returns, both raw and normalized by the close."""
    normalized = {
        f"volatility_{n}_normalized": safe_divide(col(f"volatility_{n}"), col("close"))
    }
    return [_forward_fill_stage(), _changes(), _volatility(n), normalized]


def volatility_ratio(short: int, long: int) -> Stages:
    """Compute the ratio of short-term to long-term volatility."""
    ratio = {
        f"volatility_ratio_{short}_{long}": safe_divide(
            col(f"volatility_{short}"), col(f"volatility_{long}")
        )
    }
    return [
        _forward_fill_stage(),
        _changes(),
        _volatility(short) | _volatility(long),
        ratio,
    ]


@cache
def volatility_rank(n: int, history: int = 50) -> Stages:
    """Compute the percentile rank of volatility among its last ``history`` values. Ties get their average rank."""
    name = f"volatility_{n}"

    def compare_to_current(past: Column) -> Column:
        return when(F.abs(col(name) - past) <= TOLERANCE, 0.0).otherwise(
            signum(col(name) - past)
        )

    smaller_minus_greater = rolling_sum_by(compare_to_current, name, history)
    rank = {f"{name}_rank": (history + 1 + smaller_minus_greater) / (2 * history)}
    return [_forward_fill_stage(), _changes(), _volatility(n), rank]


def volume_level(n: int = 20, spike: float = 1.5, dry: float = 0.5) -> Stages:
    """Compute the ratio of volume to its ``n``-row mean, with flags for unusually high and low volume."""
    ratio = safe_divide(col("volume"), col(f"volume_sma_{n}"))
    return [
        {f"volume_sma_{n}": rolling_mean("volume", n)},
        {
            f"volume_ratio_{n}": ratio,
            f"volume_spike_{n}": to_flag(above(ratio, spike)),
            f"volume_dry_{n}": to_flag(above(dry, ratio)),
        },
    ]


def volume_dynamics(momentum_rows: int = 5, volatility_rows: int = 10) -> Stages:
    """Compute the relative change and rolling sample standard deviation of volume."""
    return [
        _forward_fill_stage(),
        {
            "volume_momentum": pct_change("_volume", momentum_rows),
            "volume_volatility": rolling(stddev_samp, "volume", volatility_rows),
        },
    ]


def volume_price_correlation(n: int) -> Stages:
    """Compute the Pearson correlation of volume and close over ``n`` rows; null if either is constant in the window."""
    covariance_name = f"_covariance_{n}"
    volume_std_name = f"_volume_std_{n}"
    moments = {
        volume_std_name: rolling(stddev_samp, "volume", n),
        covariance_name: covar_samp("volume", "close").over(trailing_window(n)),
    }
    correlation = safe_divide(
        safe_divide(col(covariance_name), col(volume_std_name)), col(f"close_std_{n}")
    )
    return [_close_stddev(n) | moments, {f"volume_price_correlation_{n}": correlation}]


def stochastic(n: int, smoothing: int = 3) -> Stages:
    """Compute the stochastic oscillator (%K and %D) and Williams %R from the ``n``-row high-low range."""
    close = col("close")
    highest = col(f"_highest_{n}")
    lowest = col(f"_lowest_{n}")
    return [
        {
            f"_highest_{n}": rolling(F.max, "high", n),
            f"_lowest_{n}": rolling_min("low", n),
        },
        {
            f"stoch_k_{n}": safe_divide(100 * (close - lowest), highest - lowest),
            f"williams_r_{n}": safe_divide(100 * (close - highest), highest - lowest),
        },
        {f"stoch_d_{n}": rolling_mean(f"stoch_k_{n}", smoothing)},
    ]


def close_stochastic(n: int) -> Stages:
    """Min-max scale the close to [0, 1] over the last ``n`` closes."""
    highest = col(f"_highest_close_{n}")
    lowest = col(f"_lowest_close_{n}")
    return [
        {
            f"_highest_close_{n}": rolling(F.max, "close", n),
            f"_lowest_close_{n}": rolling_min("close", n),
        },
        {f"stoch_{n}": safe_divide(col("close") - lowest, highest - lowest)},
    ]


@cache
def channel_index(n: int) -> Stages:
    """Compute the commodity channel index (CCI) from the typical price's rolling mean and mean absolute deviation."""
    mean_name = f"_typical_mean_{n}"
    deviation_name = f"_typical_distance_{n}"
    return [
        {"_typical": (col("high") + col("low") + col("close")) / 3},
        {mean_name: rolling_mean("_typical", n)},
        {
            deviation_name: rolling_sum_by(
                lambda past: F.abs(past - col(mean_name)), "_typical", n
            )
            / n
        },
        {
            f"cci_{n}": safe_divide(
                col("_typical") - col(mean_name), col(deviation_name)
            )
            / 0.015
        },
    ]


def true_range(n: int) -> Stages:
    """Compute the average true range (ATR): the mean high-low range, extended to include the previous close."""
    high = col("high")
    low = col("low")
    previous_close = col("_previous_close")
    max_range = greatest(
        high - low, F.abs(high - previous_close), F.abs(low - previous_close)
    )
    return [
        {"_previous_close": lag("close").over(in_order())},
        {"_true_range": when((high + low + previous_close).isNotNull(), max_range)},
        {f"atr_{n}": rolling_mean("_true_range", n)},
        {f"atr_normalized_{n}": safe_divide(col(f"atr_{n}"), col("close"))},
    ]


def price_ratios() -> Stages:
    """Compute ratios between the OHLCV values of each bar."""
    open_price, high, low, close, volume = map(
        col, ("open", "high", "low", "close", "volume")
    )
    return [
        {
            "high_low_ratio": safe_divide(high, low),
            "close_open_ratio": safe_divide(close, open_price),
            "volume_price_ratio": safe_divide(volume, close),
            "high_close_ratio": safe_divide(high, close),
            "low_close_ratio": safe_divide(low, close),
        }
    ]


def patterns() -> Stages:
    """Flag candlestick patterns: doji, hammer, and two consecutive higher highs or lower lows."""
    open_price, high, low, close = map(col, ("open", "high", "low", "close"))
    high_1, high_2, low_1, low_2 = (
        lag(price, offset).over(in_order())
        for price in (high, low)
        for offset in (1, 2)
    )
    return [
        {
            "doji": to_flag(
                above(0.1, safe_divide(F.abs(close - open_price), high - low))
            ),
            "hammer": to_flag(
                above(close, open_price)
                & above(open_price - low, 2 * (close - open_price))
            ),
            "higher_high": to_flag(above(high, high_1) & above(high_1, high_2)),
            "lower_low": to_flag(above(low_1, low) & above(low_2, low_1)),
        }
    ]


def trend(short: int = 10, medium: int = 20, long: int = 50) -> Stages:
    """Flag whether the close is above each of three moving averages, and sum the flags as the consensus."""
    horizons = {"trend_short": short, "trend_medium": medium, "trend_long": long}
    flags = {
        name: to_flag(above(col("close"), col(f"sma_{n}")))
        for name, n in horizons.items()
    }
    return [
        _sma(short) | _sma(medium) | _sma(long),
        flags | {"trend_consensus": sum(flags.values())},
    ]


def equal_width_bins(
    name: str, column: str, bins: int, fitted_on: Column | None = None
) -> Stages:
    """Discretize ``column`` into equal-width, right-closed bins per series, numbered from 0.

    Nulls and constant series get the middle bin. The range is fitted on all rows, or on those matching ``fitted_on``;
    restrict it to training rows to avoid leaking future values into the bin edges.
    """
    value = col(column)
    lowest = col(f"_{name}_lowest")
    highest = col(f"_{name}_highest")
    fit_value = value if fitted_on is None else when(fitted_on, value)
    bin_index = sum(
        to_flag(above(value, lowest + (highest - lowest) * edge / bins))
        for edge in range(1, bins)
    )
    return [
        {
            f"_{name}_lowest": F.min(fit_value).over(unbounded_window()),
            f"_{name}_highest": F.max(fit_value).over(unbounded_window()),
        },
        {
            name: when(value.isNotNull() & above(highest, lowest), bin_index).otherwise(
                bins // 2
            )
        },
    ]


def volatility_regime(n: int = 20, bins: int = 3) -> Stages:
    """Bin volatility into regimes from low to high, using each symbol's own range."""
    return [
        _forward_fill_stage(),
        _changes(),
        _volatility(n),
        *equal_width_bins("volatility_regime", f"volatility_{n}", bins),
    ]


def sentiment_regime(bins: int = 5) -> Stages:
    """Bin sentiment into regimes from low to high, using each symbol's own range."""
    return equal_width_bins("sentiment_regime", "avg_sentiment", bins)


def sentiment_level(n: int) -> Stages:
    """Compute sentiment's ``n``-row mean, sample standard deviation, offset from the mean, and change in the mean."""
    mean_name = f"sentiment_ma_{n}"
    return [
        {mean_name: rolling_mean("avg_sentiment", n)},
        {
            f"sentiment_volatility_{n}": rolling(stddev_samp, "avg_sentiment", n),
            f"sentiment_momentum_{n}": col("avg_sentiment") - col(mean_name),
            f"sentiment_acceleration_{n}": difference(mean_name),
        },
    ]


def sentiment_balance() -> Stages:
    """Compute the difference, sum and ratio of each row's positive and negative post rates."""
    positive = col("pos_rate")
    negative = col("neg_rate")
    return [
        {
            "sentiment_bias": positive - negative,
            "sentiment_strength": positive + negative,
            "sentiment_ratio": try_divide(positive, negative + 1e-8),
        }
    ]
