"""Range-partition hot (skewed) groups into slices and evaluate a window per slice.

1. Sample the rows to find the slice boundaries of each hot group.
2. Aggregate each slice to one summary row, then run a window over those few rows to compute the
   state carried into each slice, such as the running count or last value.
3. Evaluate the requested window per slice, resuming from the carried state.

Sampling only affects the boundaries; the result is exact wherever they fall. Boundaries and carried
state amount to a few values per ``threshold`` rows and are embedded in the query plan as literals,
so the input needs no join and a retried task sees the same slices.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from studylog.operators.measures import Measure

SLICES_PER_THRESHOLD = 8
SAMPLING_SEED = 17

_SAMPLES_PER_SLICE = 16
_EXACT_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


class SliceBoundaries(NamedTuple):
    """The slice boundaries of all hot groups.

    Attributes:
        groups: An array literal sorted by key. Each entry holds a group's keys and an array of
            boundary values for each ordering column.
        counts: The number of boundaries in each group.
    """

    groups: Column
    counts: list[int]


def find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], threshold: int
) -> SliceBoundaries:
    """Find boundaries that split groups of over ``threshold`` rows into roughly equal slices."""
    stride = min(_SAMPLES_PER_SLICE, max(1, threshold // SLICES_PER_THRESHOLD))
    min_hot_samples = min(threshold, stride * SLICES_PER_THRESHOLD)
    boundary_cols = [F.col("_cuts")[name].alias(name) for name in order]
    groups_df = (
        rows.select(*keys, *order)
        .dropna(subset=list(keys))
        .sample(min_hot_samples / threshold, SAMPLING_SEED)
        .withColumn(
            "_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(F.col("_place") % stride == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        .filter(F.size("_cuts") * stride >= min_hot_samples)
        .select(F.struct(*keys, *boundary_cols).alias("group"))
    )
    serialised_groups = F.transform(
        F.sort_array(F.collect_list("group")),
        lambda group: F.struct(_to_json(group), F.size(group[order[0]])),
    )
    (collected_groups,) = groups_df.agg(serialised_groups).first()
    groups_literal = _array_literal(
        _json_array(text for text, _ in collected_groups),
        groups_df.schema["group"].dataType,
    )
    return SliceBoundaries(groups_literal, [count for _, count in collected_groups])


def add_measures_by_slice(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
    boundaries: SliceBoundaries,
    hot_key_filter: Column,
) -> DataFrame:
    """Add the measures. ``hot_key_filter`` is a cheap predicate that keeps all sliced groups' rows."""
    sliced_df = _assign_slices(rows, keys, order, boundaries)
    state = _carried_values(
        sliced_df.filter(hot_key_filter), order, measures, boundaries
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    measure_cols = {
        name: measure.resume(window, state[name]) for name, measure in measures.items()
    }
    return sliced_df.withColumns(measure_cols).drop("_group", "_slice")


def _assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: SliceBoundaries,
) -> DataFrame:
    """Add a 1-based ``_group`` index (null if unsliced) and a 0-based ``_slice`` index within it."""
    rows = _binary_search(
        rows, "_group", boundaries.groups, keys, len(boundaries.counts)
    )
    candidate = F.nullifzero("_group")
    key_matches = [
        F.try_element_at(boundaries.groups[key], candidate) == F.col(key)
        for key in keys
    ]
    rows = rows.withColumn(
        "_group", F.when(reduce(operator.and_, key_matches), candidate)
    )
    rows = rows.withColumn("_cuts", F.try_element_at(boundaries.groups, "_group"))
    return _binary_search(
        rows, "_slice", F.col("_cuts"), order, max(boundaries.counts)
    ).drop("_cuts")


def _binary_search(
    rows: DataFrame, name: str, entries: Column, columns: Sequence[str], size: int
) -> DataFrame:
    """Add the number of sorted entries that are <= the row, comparing ``columns`` lexicographically.

    The loop is unrolled and compares scalar values, so it compiles to efficient generated code.
    """
    rows = rows.withColumn(name, F.lit(0))
    for bit in reversed(range(size.bit_length())):
        probe_index = F.col(name).bitwiseOR(1 << bit)
        entry = {
            column: F.try_element_at(entries[column], probe_index) for column in columns
        }
        should_advance = entry[columns[-1]] <= F.col(columns[-1])
        for column in reversed(columns[:-1]):
            should_advance = (entry[column] < F.col(column)) | (
                (entry[column] == F.col(column)) & should_advance
            )
        rows = rows.withColumn(
            name, F.when(should_advance, probe_index).otherwise(F.col(name))
        )
    return rows


def _carried_values(
    sliced_df: DataFrame,
    order: Sequence[str],
    measures: Mapping[str, Measure],
    boundaries: SliceBoundaries,
) -> Column:
    """Return a struct of each measure's carried state for the row's slice, or null if unsliced."""
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    window = Window.partitionBy("_group").orderBy("_slice")
    state = F.struct(
        *(m.carry(F.col(name), window).alias(name) for name, m in measures.items())
    )
    state_df = (
        sliced_df.groupBy("_group", "_slice")
        .agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(F.struct("_group", "_slice").alias("slice"), state.alias("carry"))
    )
    state_by_slice = dict(state_df.select("slice", _to_json(F.col("carry"))).collect())
    lookup_json = _json_array(
        _json_array(
            state_by_slice.get((group, slice_index), "{}")
            for slice_index in range(count + 1)
        )
        for group, count in enumerate(boundaries.counts, start=1)
    )
    state_by_group = _array_literal(
        lookup_json, ArrayType(state_df.schema["carry"].dataType)
    )
    return F.get(F.try_element_at(state_by_group, "_group"), "_slice")


def _to_json(value: Column) -> Column:
    return F.to_json(value, _EXACT_TIMESTAMPS)


def _json_array(items: Iterable[str]) -> str:
    return f"[{','.join(items)}]"


def _array_literal(json_array: str, element_type: DataType) -> Column:
    """Build an array of any nested type that the optimiser constant-folds into a single literal."""
    return F.from_json(F.lit(json_array), ArrayType(element_type), _EXACT_TIMESTAMPS)
