"""Exact quantiles of entire integer columns, without sorting or shuffling their distinct values.

A quantile sketch estimates a value range, or *bracket*, around each target rank. One pass then
builds a histogram with a bounded number of narrow buckets per bracket and one bucket per gap
between brackets. The counts identify the bucket containing each rank. If that bucket holds one
distinct value, the result is exact; otherwise it becomes the bracket for the next pass. An
inaccurate sketch therefore costs extra passes but never affects correctness, and both task output
and the data collected to the driver are bounded regardless of table size.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from studylog.functions.sketches import estimate_quantiles

# Bracket half-width as a fraction of the rows: five times the sketch's typical rank error.
_BRACKET_MARGIN = 0.001

# Each bracket has at most about 2**_CELL_BITS buckets, which limits a search to seven passes.
_CELL_BITS = 12

Bracket = tuple[int, int]


class ValueBucket(NamedTuple):
    """A histogram bucket: the minimum, maximum and row count of a contiguous value range."""

    least: int
    greatest: int
    n_rows: int


def sketch_brackets(column: str, probabilities: Sequence[float]) -> Column:
    """Aggregate a column to its non-null count, ``n_values``, and bracket ``edges`` per quantile."""
    edge_probs = [
        min(1.0, max(0.0, q + offset))
        for q in probabilities
        for offset in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    edges = estimate_quantiles(column, edge_probs)
    return F.struct(F.count(column).alias("n_values"), edges.alias("edges"))


def exact_quantiles(
    rows: DataFrame, sketches: Mapping[str, Row], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles for each column from its `sketch_brackets` result.

    Each quantile is the linearly interpolated value at 0-based rank q * (n - 1).
    """
    brackets = {
        (column, round_fn(q * (n_values - 1))): (edges[2 * i], edges[2 * i + 1])
        for column, (n_values, edges) in sketches.items()
        for i, q in enumerate(probabilities)
        for round_fn in (math.floor, math.ceil)
        if n_values
    }
    values = values_at_ranks(rows, brackets)

    def interpolate(column: str, rank: float) -> float:
        lower, upper = (
            float(values[column, round_fn(rank)])
            for round_fn in (math.floor, math.ceil)
        )
        return lower + (upper - lower) * (rank % 1)

    return {
        column: [
            interpolate(column, q * (n_values - 1)) if n_values else None
            for q in probabilities
        ]
        for column, (n_values, _) in sketches.items()
    }


def values_at_ranks(
    rows: DataFrame, brackets: Mapping[tuple[str, int], Bracket]
) -> dict[tuple[str, int], int]:
    """Find the exact value for each (column, 0-based rank), starting from an estimated bracket."""
    resolved_values = {}
    while brackets:
        brackets_by_column = {}
        for (column, _), bracket in brackets.items():
            brackets_by_column.setdefault(column, set()).add(bracket)
        buckets, next_brackets = count_cells(rows, brackets_by_column), {}
        for column, rank in brackets:
            cumulative_counts = list(
                accumulate(bucket.n_rows for bucket in buckets[column])
            )
            min_value, max_value, _ = buckets[column][
                bisect_right(cumulative_counts, rank)
            ]
            if min_value == max_value:
                resolved_values[column, rank] = min_value
            else:
                next_brackets[column, rank] = min_value, max_value
        brackets = next_brackets
    return resolved_values


def count_cells(
    rows: DataFrame, brackets: Mapping[str, set[Bracket]]
) -> dict[str, list[ValueBucket]]:
    """Build a sorted histogram of each column's non-null values in a single scan."""
    bucketed_values = F.posexplode(
        F.array(*(_place(column, ranges) for column, ranges in brackets.items()))
    )
    histogram_df = (
        rows.select(bucketed_values.alias("column_no", "placed"))
        .select("column_no", "placed.*")
        .dropna(subset="value")
        .groupBy("column_no", "stretch", "cell")
        .agg(F.min("value"), F.max("value"), F.count("*"))
    )
    buckets = [[] for _ in brackets]
    for column_no, _, _, *bucket_stats in histogram_df.collect():
        buckets[column_no].append(ValueBucket(*bucket_stats))
    return dict(zip(brackets, map(sorted, buckets)))


def _place(column: str, brackets: set[Bracket]) -> Column:
    """Build a struct of the value, its bracket or gap (``stretch``) and its bucket (``cell``)."""
    value_sql = f"CAST(`{column}` AS long)"
    range_cases = []
    bucket_cases = []
    for i, (low, high) in enumerate(sorted(brackets)):
        shift = max(0, (high - low).bit_length() - _CELL_BITS)
        when_below = f"WHEN {value_sql} < {low}L THEN"
        when_inside = f"WHEN {value_sql} <= {high}L THEN"
        range_cases.append(f"{when_below} {2 * i} {when_inside} {2 * i + 1}")
        bucket_cases.append(
            f"{when_below} 0L {when_inside} shiftright({value_sql}, {shift})"
        )
    return F.expr(
        f"struct({value_sql} AS value, CASE {' '.join(range_cases)} ELSE -1 END AS stretch,"
        f" CASE {' '.join(bucket_cases)} ELSE 0L END AS cell)"
    )
