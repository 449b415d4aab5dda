"""Exact quantiles from value counts.

Spark's ``percentile`` buffers every distinct value of a group in one task's memory. This module
counts values first, then ranks them with a window that distributes large groups across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylog.operators.measures import Measure, group_sum, running_sum
from studylog.operators.windows import Windows


def rank_values(
    rows: DataFrame, keys: Sequence[str], column: str, windows: Windows
) -> DataFrame:
    """Count the occurrences of each non-null value per group, then apply `rank_counts`."""
    counts_df = (
        rows.filter(F.col(column).isNotNull())
        .groupBy(*keys, F.col(column).alias("value"))
        .agg(F.count("*").alias("frequency"))
    )
    return rank_counts(windows.settle(counts_df), keys, windows)


def rank_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    **extra_measures: Measure
) -> DataFrame:
    """Add the columns `quantile` needs to a table of each distinct ``value`` and its ``frequency``.

    ``cumulative`` is the cumulative frequency in value order, and ``population`` is the group's
    total frequency. Any ``extra_measures`` are evaluated over the same window.
    """
    return windows.add(
        counts_df,
        keys,
        ["value"],
        cumulative=running_sum("frequency"),
        population=group_sum("frequency"),
        **extra_measures,
    )


def quantile(q: float) -> Column:
    """Aggregate `rank_counts` output to the interpolated value at 0-based rank q * (n - 1)."""

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("cumulative") > rank, F.col("value"))).cast("double")

    rank = (F.col("population") - 1) * q
    lower = value_at_rank(F.floor(rank))
    upper = value_at_rank(F.ceil(rank))
    return lower + (upper - lower) * F.max(rank - F.floor(rank))


def median_by(
    rows: DataFrame, keys: Sequence[str], column: str, name: str, windows: Windows
) -> DataFrame:
    """Return each group's keys and its exact median, aliased as ``name``."""
    return (
        rank_values(rows, keys, column, windows)
        .groupBy(*keys)
        .agg(quantile(0.5).alias(name))
    )
