"""Next-trading-day labels and chronological train/test splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lead,
    lit,
    row_number,
    try_divide,
    when,
)

from tickertone.functions.numbers import floor_fraction, round_for_comparison

TRAIN_SHARE = 0.8


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date. Aggregates over it are cumulative."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def full_series_window() -> WindowSpec:
    """Return ``symbol_date_window`` with an unbounded frame. The shared order lets Spark compute both in one pass."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_next_day_labels(
    daily_df: DataFrame,
    up_thresholds: tuple[float, ...] = (0.015, 0.012),
    strong_move: float = 0.02,
) -> DataFrame:
    """Add labels derived from the next row's close. Labels are null when it is unknown, as on a symbol's last day.

    ``up`` flags a higher close. ``up_1_5`` and similar columns flag returns above each of ``up_thresholds``.
    ``five_class`` ranges from 0 (a loss of at least ``strong_move``) to 4 (a gain above ``strong_move``), with the
    inner class boundaries at plus and minus half that value.
    """

    def return_exceeds(threshold: float) -> Column:
        return (round_for_comparison("next_return") > threshold).cast("int")

    close = col("close")
    next_close = col("next_close")
    class_edges = (-strong_move, -strong_move / 2, strong_move / 2, strong_move)
    labels = {
        "up": (next_close > close).cast("int"),
        **{
            f"up_{100 * threshold:g}".replace(".", "_"): return_exceeds(threshold)
            for threshold in up_thresholds
        },
        "five_class": sum(map(return_exceeds, class_edges)),
    }
    return (
        daily_df.withColumn("next_close", lead(close).over(symbol_date_window()))
        .withColumn("next_return", try_divide(next_close - close, close))
        .withColumns(labels)
    )


def assign_split(position: Column, n_train: Column) -> Column:
    """Return 'train' for the first ``n_train`` positions (1-based) and 'test' for the rest."""
    return when(position <= n_train, "train").otherwise("test")


def split_by_time(
    df: DataFrame, label: str, train_fraction: float = TRAIN_SHARE
) -> DataFrame:
    """Add ``split``: 'train' for each symbol's earliest labelled rows, 'test' for the rest, and null if unlabelled."""
    position = count(label).over(symbol_date_window())
    n_train = floor_fraction(count(label).over(full_series_window()), train_fraction)
    return df.withColumn(
        "split", when(col(label).isNotNull(), assign_split(position, n_train))
    )


def with_history(
    daily_df: DataFrame, columns: Sequence[str], lookback: int
) -> DataFrame:
    """Add ``history``: the values of ``columns`` for the previous ``lookback`` rows, oldest first.

    The window is partitioned by symbol, and by ``split`` if present. Rows without a full history are dropped.
    """
    series_window = Window.partitionBy(
        *[key for key in ("symbol", "split") if key in daily_df.columns]
    ).orderBy("trade_date")
    features = array(*[col(name).cast("double") for name in columns])
    history = collect_list(features).over(series_window.rowsBetween(-lookback, -1))
    # Filter on the row number so that counting the result does not have to compute the history column.
    numbered = daily_df.withColumns(
        {"history": history, "_position": row_number().over(series_window)}
    )
    return numbered.filter(col("_position") > lookback).drop("_position")


def with_walk_forward_blocks(
    df: DataFrame, n_folds: int = 5, min_rows: int = 200
) -> DataFrame:
    """Add ``block``: 1 to ``n_folds`` for the equal-sized test blocks that end each series, and 0 for earlier rows.

    Each fold trains on all lower-numbered blocks. Symbols with fewer than ``min_rows`` rows are dropped.
    """
    n_rows = col("_n_rows")
    blocks_after = floor((n_rows - col("_position")) / floor(n_rows / (n_folds + 1)))
    return (
        df.withColumns(
            {
                "_position": row_number().over(symbol_date_window()),
                "_n_rows": count("*").over(full_series_window()),
            }
        )
        .filter(n_rows >= max(min_rows, n_folds + 1))
        .withColumn("block", greatest(n_folds - blocks_after, lit(0)).cast("int"))
        .drop("_position", "_n_rows")
    )
