"""Deduplication of daily bars across reloads and providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, max_by, struct

from tickertone.functions.numbers import finite_or_null
from tickertone.sources.tables import BAR_KEY, OHLCV_COLUMNS


def current_bars(
    bars: DataFrame, order_by: str = "load_id", keys: tuple[str, ...] = BAR_KEY
) -> DataFrame:
    """Return the latest bar per symbol and day according to ``order_by``, replacing NaN and infinities with null.

    Reloads are partially aggregated before the shuffle. The result has at most one row per day for a symbol,
    regardless of input size, so downstream steps can process each symbol's series in a single task.
    """
    latest = bars.groupBy(*keys).agg(
        *[max_by(name, order_by).alias(name) for name in OHLCV_COLUMNS]
    )
    return latest.withColumns({name: finite_or_null(name) for name in OHLCV_COLUMNS})


def select_preferred_series(bars: DataFrame, providers: tuple[str, ...]) -> DataFrame:
    """Select each symbol's bars from a single response: the latest fetch from the first of ``providers`` with data.

    Providers disagree slightly, so mixing them would introduce spurious price moves. ``bars`` must also contain
    ``provider``, ``fetched_at``, ``response_id`` and ``entry_no``. Duplicate days keep the highest ``entry_no``.
    """
    priority = struct(
        -array_position(lit(list(providers)), col("provider")),
        "fetched_at",
        "response_id",
    )
    preferred_responses = bars.groupBy("symbol").agg(
        F.max(priority)["response_id"].alias("response_id")
    )
    preferred_bars = bars.join(
        preferred_responses.select("response_id"), "response_id", "left_semi"
    )
    return current_bars(preferred_bars, "entry_no", (*BAR_KEY, "provider"))
