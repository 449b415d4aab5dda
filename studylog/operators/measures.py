"""Window functions that can be evaluated on a group one slice at a time.

Pass them to `studylog.operators.windows.Windows.add`. On an unsliced group, each is equivalent to
the corresponding built-in window function.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

Value = Column | str


@dataclass(frozen=True)
class Measure:
    """A window function and the logic to carry its state across the slices of a group.

    Attributes:
        within: Evaluates the function over an ordered window.
        summary: Builds a slice's partial aggregate, given the ordering column.
        carry: Computes the state carried into a slice, given a window over the partial aggregates.
        resume: Evaluates one slice, given its carried state (null in unsliced groups).
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    resume: Callable[[WindowSpec, Column], Column]


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _additive_measure(
    within: Callable[[WindowSpec], Column], slice_total: Column
) -> Measure:
    return Measure(
        within=within,
        summary=lambda sort_key: slice_total,
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        resume=lambda window, state: within(window) + F.coalesce(state, F.lit(0)),
    )


def position() -> Measure:
    """Return the 1-based row number within the group."""
    return _additive_measure(
        lambda window: F.row_number().over(window).cast("long"), F.count("*")
    )


def running_sum(value: Value) -> Measure:
    """Return the cumulative sum through the current row. The value must not be null."""
    return _additive_measure(
        lambda window: F.sum(value).over(_running_frame(window)), F.sum(value)
    )


def running_count(condition: Column) -> Measure:
    """Return the cumulative count of rows matching the condition, through the current row."""
    match_count = F.count_if(condition)
    return _additive_measure(
        lambda window: match_count.over(_running_frame(window)), match_count
    )


def running_xor(value: Value) -> Measure:
    """Return the cumulative bitwise XOR through the current row. Requires non-null integers."""

    def within(window: WindowSpec) -> Column:
        return F.bit_xor(value).over(_running_frame(window))

    return Measure(
        within=within,
        summary=lambda sort_key: F.bit_xor(value),
        carry=lambda summary, window: F.bit_xor(summary).over(_preceding_frame(window)),
        resume=lambda window, state: within(window).bitwiseXOR(
            F.coalesce(state, F.lit(0))
        ),
    )


def lag_value(value: Value) -> Measure:
    """Return the previous row's value, or null for the first row of a group."""

    def within(window: WindowSpec) -> Column:
        return F.lag(value).over(window)

    def resume(window: WindowSpec, state: Column) -> Column:
        return F.when(F.row_number().over(window) == 1, state).otherwise(within(window))

    return Measure(
        within=within,
        summary=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
        resume=resume,
    )


def previous_non_null(value: Column) -> Measure:
    """Return the last non-null value before the current row."""

    def within(window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(_preceding_frame(window))

    return Measure(
        within=within,
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        resume=lambda window, state: F.coalesce(within(window), state),
    )


def _group_measure(agg_func: Callable[[Value], Column], value: Value) -> Measure:
    def within(window: WindowSpec) -> Column:
        return agg_func(value).over(_unbounded_frame(window))

    return Measure(
        within=within,
        summary=lambda sort_key: agg_func(value),
        carry=lambda summary, window: agg_func(summary).over(_unbounded_frame(window)),
        resume=lambda window, state: F.coalesce(state, within(window)),
    )


def group_min(value: Value) -> Measure:
    """Return the minimum over the entire group."""
    return _group_measure(F.min, value)


def group_max(value: Value) -> Measure:
    """Return the maximum over the entire group."""
    return _group_measure(F.max, value)


def group_sum(value: Value) -> Measure:
    """Return the sum over the entire group."""
    return _group_measure(F.sum, value)
