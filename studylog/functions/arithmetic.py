"""Exact integer arithmetic and null-safe ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncating_divide(value: Column, divisor: int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return F.call_function("div", value, F.lit(divisor))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding down, without converting to floating point."""
    return truncating_divide(value, divisor) - (value % divisor < 0).cast("long")


def whole_units_between(
    start: Column, end: Column, unit: int, start_scale: int = 1
) -> Column:
    """Return ``(end - start * start_scale) / unit``, truncated toward zero.

    Falls back to decimals on 64-bit overflow, so one extreme timestamp cannot fail a job.
    """
    long_diff = F.try_subtract(end, F.try_multiply(start, F.lit(start_scale)))
    decimal_diff = end - start.cast("decimal(20, 0)") * start_scale
    return F.coalesce(
        truncating_divide(long_diff, unit), truncating_divide(decimal_diff, unit)
    )


def power_of_two_floor(value: Column) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(value)) - 1
    )


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("long")


def share(condition: Column) -> Column:
    """Aggregate: return the fraction of a group's rows that meet the condition."""
    return F.avg(indicator(condition))


def total(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Aggregate: return the `total` of each column, aliased to the column's name."""
    return [total(name).alias(name) for name in names]


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Aggregate: return ``sum(numerator) / sum(denominator)``, or null on division by zero."""
    return F.try_divide(F.sum(numerator), F.sum(denominator))
