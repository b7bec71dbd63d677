"""Lenient number parsing and arithmetic helpers shared by several reports."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
ZERO_TOLERANCE = 1e-6

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_WHOLE_NUMBER_PATTERN = r"\A *[+-]?\d+(?:\.0+)? *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer, returning null for invalid or out-of-range input."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse like `parse_integer`, but also accept ids exported as floats, such as `42.0`."""
    return F.when(
        text.rlike(_WHOLE_NUMBER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def is_decimal(text: Column) -> Column:
    """Check whether a string is a decimal number, with optional sign, point and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_money(text: Column) -> Column:
    """Parse to two decimals, rounding half away from zero. Return null if invalid or too large."""
    # Skip the decimal cast for near-zero amounts, since its cost grows with the exponent.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    amount = F.when(is_near_zero, F.lit(0).cast(MONEY)).otherwise(text.try_cast(MONEY))
    return F.when(is_decimal(text), amount)


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def meets_min_ratio(count: Column, total: Column, min_ratio: float) -> Column:
    """Check `count >= total * min_ratio` using integer arithmetic, so the boundary case passes."""
    ratio = Fraction(min_ratio).limit_denominator(10_000)
    return count * ratio.denominator >= total * ratio.numerator


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with 0.0 to remove floating-point error."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
