"""Numeric column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS_PATTERN = "[0-9]++(?:_[0-9]++)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"


def to_number(text: Column) -> Column:
    """Parse a number using Python's ``float`` syntax (ASCII digits only); null if invalid.

    A plain cast would accept ``1d`` and ``0x1p3`` and reject ``1_000``.
    """
    is_number = text.rlike(rf"(?i)\A[+-]?(?:{_DECIMAL_PATTERN}|inf|infinity)\z")
    return F.when(is_number, F.replace(text, F.lit("_")).try_cast("double")).when(
        text.rlike(r"(?i)\A[+-]?nan\z"), math.nan
    )


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < math.inf


def is_positive(number: Column) -> Column:
    """Return a predicate for finite, positive numbers that supports Parquet filter pushdown."""
    return (number > 0) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(denominator > 0, numerator / denominator)
