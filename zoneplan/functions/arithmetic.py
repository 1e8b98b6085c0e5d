"""Ratios, means and integer arithmetic. Division by zero returns null instead of raising."""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullifzero,
    try_divide,
    when,
)

# Differences smaller than this are floating-point noise.
EPSILON = 1e-9


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Divide the sum of ``numerator`` by the sum of ``denominator``, treating nulls as 0."""
    return try_divide(total(numerator), F.sum(denominator))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Compute a column's weighted mean. Null values are treated as 0 and keep their weight."""
    return try_divide(total(col(value_col) * col(weight_col)), F.sum(weight_col))


def clip(
    value: Column, low: Column | None = None, high: Column | None = None
) -> Column:
    """Clamp ``value`` to the bounds, applying ``high`` before ``low``. Nulls are preserved."""
    clipped = value if high is None else least(value, high)
    clipped = clipped if low is None else greatest(clipped, low)
    return when(value.isNotNull(), clipped)


def percent_change(old: Column, new: Column) -> Column:
    """Return the percentage change from ``old`` to ``new``."""
    return try_divide(new - old, old) * 100


def exceeds_tolerance(value: Column, tolerance: float) -> Column:
    """Return whether ``abs(value)`` exceeds ``tolerance`` plus ``EPSILON``; false for null."""
    return coalesce(F.abs(value) > tolerance + EPSILON, lit(False))


def orders_per_rider_hour(utilisation: Column, minutes_per_order: Column) -> Column:
    """Compute throughput as utilised minutes per hour divided by minutes per order."""
    return try_divide(utilisation * 60, minutes_per_order)


def exact_integer_divide(
    dividend: Sequence[Column | int], divisor: Sequence[Column | int]
) -> Column:
    """Divide one product of integers by another using exact arithmetic, truncating towards zero.

    With doubles, an integer quotient can come out slightly too low and undercount riders by one.
    """

    def product(factors: Sequence[Column | int]) -> Column:
        return reduce(mul, (lit(factor).cast("decimal(38,0)") for factor in factors))

    return call_function("div", product(dividend), nullifzero(product(divisor)))
