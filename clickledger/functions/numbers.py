"""Numeric helpers that safely handle nulls, NaN and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nanvl,
    try_divide,
    zeroifnull,
)

# Compare monetary sums at this precision so floating-point summation order cannot affect results.
MONEY_DECIMALS = 4


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def null_or_nan_to_zero(value: Column | str) -> Column:
    """Replace null and NaN with 0."""
    return coalesce(nan_to_null(value), lit(0.0))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN (ordered above infinity). Nulls propagate."""
    return F.abs(value) < float("inf")


def is_positive_finite(col_name: str) -> Column:
    return (col(col_name) > 0) & (col(col_name) < float("inf"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_money(amount: Column | str) -> Column:
    return F.round(amount, MONEY_DECIMALS)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Null bounds are ignored."""
    return least(greatest(value, lit(low)), lit(high))


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in col_names]


def fill_nulls_with_zero(*col_names: str) -> dict[str, Column]:
    """Build a ``withColumns`` map to zero-fill outer join nulls. Unlike ``fillna``, preserves NaN."""
    return {name: zeroifnull(name) for name in col_names}
