"""Reference pandas implementations of every indicator, computed per symbol and looked up by column name."""

import re
from functools import cache

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

NOISE = 1e-9

# Maps each alias to its canonical column name.
COLUMN_ALIASES = {
    "rsi": "rsi_14",
    "price_change": "roc_1",
    "price_momentum": "roc_5",
    "price_volatility": "volatility_10",
    "bollinger_position": "bb_position",
    "macd_signal_diff": "macd_histogram",
    "volume_sma": "volume_sma_20",
    "volume_ratio": "volume_ratio_20",
    "volume_price_correlation": "volume_price_correlation_20",
    "price": "close",
    "sma": "sma_20",
    "ema": "ema_12",
    "sentiment": "avg_sentiment",
    "improved_sentiment": "avg_sentiment",
    "sentiment_confidence": "sentiment_strength",
    "sentiment_momentum": "sentiment_ma_5",
    "sentiment_volatility": "sentiment_volatility_10",
    "sentiment_trend": "sentiment_ma_20",
} | {
    f"rsi_{suffix}": f"rsi_14_{suffix}"
    for suffix in ("momentum", "overbought", "oversold", "neutral")
}


def over(a, b):
    return a / b.where(b.abs() >= NOISE)


def exceeds(a, b):
    return (a - b > NOISE).astype(int)


def rolling_apply(n, agg_func, *series):
    """Apply ``agg_func`` independently to each complete ``n``-row window. Windows are passed as an array's columns."""
    result = np.full(len(series[0]), np.nan)
    if len(result) >= n:
        windows = np.array(
            [sliding_window_view(values.to_numpy(float), n).T for values in series]
        )
        is_complete = ~np.isnan(windows).any(axis=(0, 1))
        result[n - 1 :][is_complete] = agg_func(*windows[:, :, is_complete])
    return pd.Series(result, series[0].index)


def varies(windows):
    return np.ptp(windows, axis=0) > 0


def mean(series, n):
    return rolling_apply(n, lambda windows: windows.mean(axis=0), series)


def rolling_std(series, n):
    return rolling_apply(
        n,
        lambda windows: np.where(varies(windows), windows.std(axis=0, ddof=1), 0),
        series,
    )


def pct_change(series, n):
    return over(series, series.shift(n)) - 1


def bucketize(series, n_buckets):
    min_value, max_value = series.min(), series.max()
    if not max_value - min_value > NOISE:
        return pd.Series(n_buckets // 2, series.index)
    edges = [
        -np.inf,
        *np.linspace(min_value, max_value, n_buckets + 1)[1:-1] + NOISE,
        np.inf,
    ]
    return pd.cut(series, edges, labels=False).fillna(n_buckets // 2).astype(int)


def make_column_resolver(symbol_df: pd.DataFrame, overrides: dict[str, str]):
    """Return a function that computes a column by name. ``overrides`` remaps the names a feature set redefines."""
    symbol_df = symbol_df.astype(
        {name: float for name in symbol_df.columns.drop(["symbol", "trade_date"])}
    )
    close, high, low, open_, volume = (
        symbol_df[name] for name in ("close", "high", "low", "open", "volume")
    )

    def rsi(n):
        deltas = close.diff().fillna(0)
        gains = mean(deltas.clip(lower=0), n)
        losses = mean(-deltas.clip(upper=0), n)
        return 100 * over(gains, gains + losses)

    def macd(component, fast=12, slow=26):
        line = col(f"ema_{fast}") - col(f"ema_{slow}")
        signal = line.ewm(span=5 if slow == 35 else 9).mean()
        components = {
            "_signal": signal,
            "_histogram": line - signal,
            "_momentum": line.diff(),
            "": line,
        }
        return (
            components
            | {"_bullish": exceeds(line, signal), "_bearish": exceeds(signal, line)}
        )[component]

    def bollinger_bands(component, n=20, n_std_whole=2, n_std_tenths=0):
        middle = col(f"sma_{n}")
        std = col(f"close_std_{n}")
        upper, lower = (
            middle + sign * (n_std_whole + n_std_tenths / 10) * std for sign in (1, -1)
        )
        components = {
            "middle": middle,
            "upper": upper,
            "lower": lower,
            "squeeze": exceeds(mean(std, 20), std),
        }
        span = upper - lower
        return (
            components
            | {
                "position": over(close - lower, span),
                "width": over(span, middle),
                "span": span,
            }
        )[component]

    def cci(windows):
        centred = windows - windows.mean(axis=0)
        mean_abs_dev = np.abs(centred).mean(axis=0)
        return centred[-1] / np.where(
            mean_abs_dev >= NOISE, 0.015 * mean_abs_dev, np.nan
        )

    def percentile_rank(windows):
        is_smaller = windows < windows[-1] - NOISE
        is_tied = abs(windows - windows[-1]) <= NOISE
        return (is_smaller.sum(axis=0) + (is_tied.sum(axis=0) + 1) / 2) / 50

    def stochastic(n, highs, lows):
        return over(
            close - lows.rolling(n).min(),
            highs.rolling(n).max() - lows.rolling(n).min(),
        )

    def correlation(a, b):
        covariance = ((a - a.mean(axis=0)) * (b - b.mean(axis=0))).mean(axis=0)
        return covariance / np.where(
            varies(a) & varies(b), a.std(axis=0) * b.std(axis=0), np.nan
        )

    true_range = pd.concat(
        [high - low, (high - close.shift()).abs(), (low - close.shift()).abs()], axis=1
    )
    formulas = {
        r"sma_(\d+)": lambda n: mean(close, n),
        r"ema_(\d+)": lambda n: close.ewm(span=n).mean(),
        r"close_std_(\d+)": lambda n: rolling_std(close, n),
        r"close_difference": close.diff,
        r"(\w+)_slope": lambda name: col(name).diff(),
        r"(sma|ema)_(\d+)_crossover": lambda kind, n: exceeds(
            col(f"{kind}_{n}"), col(f"{kind}_5")
        ),
        r"macd(|_[a-z]+)(?:_(\d+)_(\d+))?": macd,
        r"rsi_(\d+)": rsi,
        r"(rsi_\d+)_normalized": lambda name: col(name) / 50 - 1,
        r"(rsi_\d+)_momentum": lambda name: col(name).diff(),
        r"(rsi_\d+)_overbought": lambda name: exceeds(col(name), 70),
        r"(rsi_\d+)_oversold": lambda name: exceeds(30, col(name)),
        r"(rsi_\d+)_neutral": lambda name: col(name)
        .between(30 - NOISE, 70 + NOISE)
        .astype(int),
        r"bb_([a-z]+)(?:_(\d+))?(?:_(\d)_(\d))?": bollinger_bands,
        r"roc_(\d+)": lambda n: pct_change(close.ffill(), n),
        r"(?:price_)?momentum_(\d+)": lambda n: pct_change(close, n),
        r"price_change_abs": lambda: col("price_change").abs(),
        r"price_acceleration_(\d+)": lambda n: mean(col("price_change"), n),
        r"price_acceleration": lambda: col("roc_5").diff(),
        r"price_jerk": lambda: col("roc_5").diff().diff(),
        r"volatility_(\d+)": lambda n: rolling_std(col("price_change"), n),
        r"(volatility_\d+)_normalized": lambda name: over(col(name), close),
        r"(volatility_\d+)_rank": lambda name: rolling_apply(
            50, percentile_rank, col(name)
        ),
        r"volatility_ratio_(\d+)_(\d+)": lambda a, b: over(
            col(f"volatility_{a}"), col(f"volatility_{b}")
        ),
        r"volatility_regime": lambda: bucketize(col("volatility_20"), 3),
        r"volume_change": lambda: pct_change(volume.ffill(), 1),
        r"volume_momentum": lambda: pct_change(volume.ffill(), 5),
        r"volume_volatility": lambda: rolling_std(volume, 10),
        r"volume_price_trend": lambda: volume * col("price_change"),
        r"volume_sma_(\d+)": lambda n: mean(volume, n),
        r"volume_ratio_(\d+)": lambda n: over(volume, mean(volume, n)),
        r"volume_spike": lambda: exceeds(col("volume_ratio"), 1.5),
        r"volume_dry": lambda: exceeds(0.5, col("volume_ratio")),
        r"volume_price_correlation_(\d+)": lambda n: rolling_apply(
            n, correlation, volume, close
        ),
        r"stoch_(\d+)": lambda n: stochastic(n, close, close),
        r"stoch_k_(\d+)": lambda n: 100 * stochastic(n, high, low),
        r"stoch_d_(\d+)": lambda n: mean(col(f"stoch_k_{n}"), 3),
        r"williams_r_(\d+)": lambda n: col(f"stoch_k_{n}") - 100,
        r"cci_(\d+)": lambda n: rolling_apply(n, cci, (high + low + close) / 3),
        r"atr_(\d+)": lambda n: mean(true_range.max(axis=1, skipna=False), n),
        r"atr_normalized_(\d+)": lambda n: over(col(f"atr_{n}"), close),
        r"doji": lambda: exceeds(0.1, over((close - open_).abs(), high - low)),
        r"hammer": lambda: exceeds(close, open_)
        & exceeds(open_ - low, 2 * (close - open_)),
        r"higher_high": lambda: exceeds(high.diff(), 0)
        & exceeds(high.diff().shift(), 0),
        r"lower_low": lambda: exceeds(0, low.diff()) & exceeds(0, low.diff().shift()),
        r"trend_(\d+)": lambda n: col(f"sma_{n}"),
        r"trend_short": lambda: exceeds(close, col("sma_10")),
        r"trend_medium": lambda: exceeds(close, col("sma_20")),
        r"trend_long": lambda: exceeds(close, col("sma_50")),
        r"trend_consensus": lambda: col("trend_short")
        + col("trend_medium")
        + col("trend_long"),
        r"sentiment_ma_(\d+)": lambda n: mean(col("sentiment"), n),
        r"sentiment_momentum_(\d+)": lambda n: col("sentiment")
        - mean(col("sentiment"), n),
        r"sentiment_volatility_(\d+)": lambda n: rolling_std(col("sentiment"), n),
        r"sentiment_acceleration": lambda: col("sentiment_ma_5").diff(),
        r"sentiment_regime": lambda: bucketize(col("sentiment"), 5),
        r"sentiment_bias": lambda: col("pos_rate") - col("neg_rate"),
        r"sentiment_strength": lambda: col("pos_rate") + col("neg_rate"),
        r"sentiment_ratio": lambda: col("pos_rate") / (col("neg_rate") + 1e-8),
        r"(\w+)_lag_(\d+)": lambda name, k: col(name).shift(k),
        r"(bb_span|[a-z]+)_(\w+)_ratio": lambda a, b: over(col(a), col(b)),
        r"direction": lambda: (close.shift(-1) > close)
        .astype(float)
        .where(close.diff(-1).notna()),
    }

    @cache
    def col(name):
        name = COLUMN_ALIASES.get(name, name)
        if name in symbol_df:
            return symbol_df[name]
        for pattern, formula in formulas.items():
            if match := re.fullmatch(pattern, name):
                return formula(
                    *[
                        int(arg) if arg.isdigit() else arg
                        for arg in match.groups()
                        if arg is not None
                    ]
                )
        raise KeyError(name)

    return lambda name: col(overrides.get(name, name))


def table(rows: list[dict], columns: list[str], **overrides: str) -> pd.DataFrame:
    """Compute the requested columns for each symbol in ``rows``."""
    resolvers = [
        make_column_resolver(symbol_df, overrides)
        for _, symbol_df in pd.DataFrame(rows)
        .sort_values("trade_date")
        .groupby("symbol")
    ]
    return pd.concat(
        [
            pd.DataFrame({name: resolve(name) for name in columns})
            for resolve in resolvers
        ]
    )


def fill_nulls(df: pd.DataFrame) -> pd.DataFrame:
    """Forward-fill, then backward-fill, then zero-fill nulls within each symbol."""
    return pd.concat(
        [symbol_df.ffill().bfill().fillna(0) for _, symbol_df in df.groupby("symbol")]
    )
