"""Time series window expressions, partitioned by ``symbol`` and ordered by ``trade_date`` (unique per symbol).

All functions follow the same conventions: rolling windows are row-based and require a full window of values, null
operands and zero divisors return null, and comparisons with null are treated as false.
"""

import math
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lag,
    last,
    lit,
    nanvl,
    row_number,
    when,
)

from tickertone.functions.numbers import TOLERANCE


@cache
def in_order() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def unbounded_window() -> WindowSpec:
    """Return a window over all rows of a symbol."""
    return in_order().rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing_window(n: int) -> WindowSpec:
    """Return a window over the last ``n`` rows, including the current row."""
    return in_order().rowsBetween(1 - n, Window.currentRow)


def _null_to_nan(values: Column | str) -> Column:
    # Spark rescans a sliding frame for each row and aggregate, so propagate nulls as NaN to avoid an extra count.
    return coalesce(values, lit(math.nan))


def _require_full_window(result: Column, n: int) -> Column:
    return when(row_number().over(in_order()) >= n, nanvl(result, lit(None)))


def rolling(
    agg_func: Callable[[Column], Column], values: Column | str, n: int
) -> Column:
    """Aggregate the last ``n`` values. ``agg_func`` must propagate NaN, as sum, max and stddev do."""
    return _require_full_window(
        agg_func(_null_to_nan(values)).over(trailing_window(n)), n
    )


def rolling_mean(values: Column | str, n: int) -> Column:
    """Return the mean of the last ``n`` values."""
    return rolling(F.sum, values, n) / n


def rolling_min(column: str, n: int) -> Column:
    """Return the minimum of the last ``n`` values. Uses a negated max, as NaN sorts highest and min would skip it."""
    return -rolling(F.max, -col(column), n)


def rolling_sum_by(func: Callable[[Column], Column], column: str, n: int) -> Column:
    """Apply ``func`` to each of the last ``n`` values and sum the results.

    ``func`` may also reference the current row. It must propagate NaN, as plain arithmetic does.
    """
    values = collect_list(_null_to_nan(column)).over(trailing_window(n))
    return _require_full_window(
        aggregate(values, lit(0.0), lambda acc, x: acc + func(x)), n
    )


def difference(column: str) -> Column:
    """Return the change from the previous row."""
    return col(column) - lag(column).over(in_order())


def pct_change(column: str, periods: int = 1) -> Column:
    """Return the relative change from ``periods`` rows earlier."""
    return safe_divide(col(column), lag(column, periods).over(in_order())) - 1


def forward_fill(column: str) -> Column:
    """Fill nulls with the most recent non-null value."""
    return last(column, ignorenulls=True).over(
        in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or null if the divisor is zero within floating-point tolerance."""
    return when(F.abs(divisor) >= TOLERANCE, dividend / divisor)


def above(left: Column | float, right: Column | float) -> Column:
    """Check whether ``left`` exceeds ``right`` by more than the floating-point tolerance."""
    return left - right > TOLERANCE


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
