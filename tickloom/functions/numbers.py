"""Numeric parsing, validation and rounding."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column

# Stricter than Spark's cast, which also accepts "NaN", "1.5d" and hexadecimal floats.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_COUNT_PATTERN = r"\A[0-9]{1,9}\z"
_MAX_DOUBLE = sys.float_info.max


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a double is finite, using a range predicate that can be pushed down to Parquet.

    Spark sorts NaN above infinity, so the upper bound excludes both. Nulls propagate.
    """
    return to_column(value).between(-_MAX_DOUBLE, _MAX_DOUBLE)


def is_positive(value: ColumnOrName) -> Column:
    """Check whether a double is finite and greater than zero. Nulls propagate."""
    value = to_column(value)
    return (value > 0) & (value <= _MAX_DOUBLE)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = to_column(value)
    return F.when(is_finite(value), value)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal with optional sign, exponent and space padding; null if invalid."""
    text = to_column(text)
    return finite_or_null(F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a string of one to nine digits as a long; null if invalid."""
    text = to_column(text)
    return F.when(text.rlike(_COUNT_PATTERN), text.try_cast("long"))


def floor_divide(value: ColumnOrName, divisor: int) -> Column:
    """Divide longs without precision loss, rounding toward negative infinity."""
    value = to_column(value)
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def round_half_up(value: Column) -> Column:
    """Round a non-negative double to a long, avoiding the decimal conversion in Spark's `round`."""
    integer_part = F.floor(value)
    return integer_part + (value - integer_part >= 0.5).cast("long")


def median_of_sorted(values: ColumnOrName, size: Column) -> Column:
    """Return the median of the first `size` elements of a sorted array."""
    return midpoint(
        F.get(values, F.shiftright(size - 1, 1)), F.get(values, F.shiftright(size, 1))
    )


def midpoint(lower: Column, upper: Column) -> Column:
    """Return the mean of two doubles without overflowing."""
    return lower / 2 + upper / 2
