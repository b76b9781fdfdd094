"""Numeric parsing and rounding expressions. Parsed values are either finite or null."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, nanvl, regexp_extract

# Values within this tolerance are treated as equal, so floating-point error never flips a flag or becomes a divisor.
TOLERANCE = 1e-9
DECIMALS = 9

_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    # Infinity times zero is NaN. Using ``when`` would evaluate an expensive value for both the condition and the result.
    return nanvl(value * 0 + value, lit(None))


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, returning null for any other input."""
    return finite_or_null(regexp_extract(text, _DECIMAL_NUMBER, 0).try_cast("double"))


def round_for_comparison(value: Column | str) -> Column:
    """Round ``value`` for a threshold comparison, so that a move of exactly 2% equals a 2% threshold."""
    return F.round(value, DECIMALS)


def floor_fraction(total: Column, fraction: float) -> Column:
    """Compute ``floor(fraction * total)`` for a count, using integer arithmetic to avoid floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not at {fraction}.")
    ratio = Fraction(fraction).limit_denominator(10_000)
    return call_function(
        "div", total.cast("bigint") * ratio.numerator, lit(ratio.denominator)
    )
