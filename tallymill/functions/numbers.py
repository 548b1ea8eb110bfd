"""Strict number parsing and safe arithmetic.

Casts alone are too lenient for dirty text: they accept padding, 'NaN', '1d' and a leading '+'.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, try_divide, when

from tallymill.functions.text import is_full_match

# Digits with an optional minus sign, fraction and exponent, as in -1.5e-2.
DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"


def is_finite(value: Column) -> Column:
    """Check that a number is neither infinite nor NaN (which Spark orders above infinity). Nulls propagate."""
    return F.abs(value) < float("inf")


def parse_bigint(text: Column, max_digits: int) -> Column:
    """Parse 1 to ``max_digits`` (at most 18) ASCII digits as a bigint; return null for other input."""
    return when(
        is_full_match(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast("bigint")
    )


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double; return null if it is malformed or not finite."""
    value = text.try_cast("double")
    return when(is_full_match(text, DECIMAL_PATTERN) & is_finite(value), value)


def rank_key(score: Column) -> Column:
    """Return a sort key that treats scores equal to nine decimal places as ties, regardless of summation order.

    It sorts like ``round(score, 9)`` but avoids that function's conversion through a decimal string.
    """
    return floor(score * 1e9 + 0.5)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if the divisor is 0 or either operand is null."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))
