"""Skew-aware ordered windows that stay parallel when one user or card dominates the data.

Spark sends an entire window partition to one task, so `plan_windows` first detects *hot* groups,
those too large for a single task. If there are none, native Spark windows are used. Otherwise
`studylog.operators.slices` distributes the hot groups across tasks, with identical results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.operators.measures import Measure
from studylog.operators.slices import (
    SAMPLING_SEED,
    SliceBoundaries,
    add_measures_by_slice,
    find_slice_boundaries,
)
from studylog.operators.stacking import union_all
from studylog.schemas import USER_KEY
from studylog.scratch import stage
from studylog.session import get_core_count, num_partitions_for_sort

# Session config key that overrides the hot-group threshold otherwise derived from the cluster.
HOT_GROUP_SETTING = "spark.studylog.hotGroupRows"

# A group is hot when it exceeds the average row count per core, clamped to this range.
# The upper bound is what one task can sort repeatedly in about a gigabyte of memory.
MIN_HOT_GROUP_ROWS = 250_000
MAX_HOT_GROUP_ROWS = 2_000_000

# On very large input the threshold rises so that at most this many groups can reach it. With a
# fixed number of slices per threshold, this bounds the data collected or sent to every task.
MAX_HOT_GROUPS = 10_000

_SAMPLES_PER_THRESHOLD = 1_000


@dataclass(frozen=True)
class Windows:
    """Evaluates windows over a source table, or rows derived from it, based on its measured skew.

    Attributes:
        keys: The grouping keys profiled for skew. Windows may use these or any finer grouping.
        threshold: The row count above which a group is hot.
        maybe_hot: A predicate on the first key that matches all hot groups; None if there are none.
    """

    keys: tuple[str, ...]
    threshold: int
    maybe_hot: Column | None = None
    _cuts: dict[tuple, SliceBoundaries] = field(default_factory=dict)

    @property
    def has_hot_groups(self) -> bool:
        """Whether any group is too large for one task."""
        return self.maybe_hot is not None

    def add(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        **measures: Measure,
    ) -> DataFrame:
        """Add one column per measure, partitioned by ``keys`` and sorted ascending by ``order``.

        The ordering must have no ties within a group, and a group with a null key is never split.
        With hot groups ``rows`` is read up to three times, so pass it through `settle` first if it
        is expensive to compute or non-deterministic.
        """
        if self.has_hot_groups:
            spec = (tuple(keys), tuple(order))
            if spec not in self._cuts:
                self._cuts[spec] = find_slice_boundaries(
                    rows.filter(self.maybe_hot), *spec, self.threshold
                )
            if self._cuts[spec].counts:
                return add_measures_by_slice(
                    rows, *spec, measures, self._cuts[spec], self.maybe_hot
                )
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: m.within(window) for name, m in measures.items()}
        )

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialise the rows if `add` would read them more than once."""
        return stage(rows) if self.has_hot_groups else rows

    def remeasure(self, staged_df: DataFrame) -> "Windows":
        """Replan for `settle` output that is much smaller than the source and may not be skewed."""
        return plan_windows(staged_df, self.keys) if self.has_hot_groups else self

    def split(self, rows: DataFrame) -> list[tuple[DataFrame, "Windows"]]:
        """Split rows into regular groups followed by any hot groups, each with its `Windows`.

        Regular groups are repartitioned by the keys, so subsequent windows and aggregations within
        them need no further shuffle. Only the hot groups incur a shuffle per step.
        """
        regular_df = rows.filter(~self.maybe_hot) if self.has_hot_groups else rows
        regular_df = regular_df.repartition(num_partitions_for_sort(rows), *self.keys)
        parts = [(regular_df, Windows(self.keys, self.threshold))]
        return (
            [*parts, (rows.filter(self.maybe_hot), self)]
            if self.has_hot_groups
            else parts
        )

    def chain(
        self, rows: DataFrame, transform: Callable[[DataFrame, "Windows"], DataFrame]
    ) -> DataFrame:
        """Apply a transform to each part returned by `split` and union the results."""
        return union_all(transform(*part) for part in self.split(rows))


def plan_windows(source_df: DataFrame, keys: Sequence[str]) -> Windows:
    """Detect hot groups from a sample of the key columns. The source should be cheap to scan."""
    min_threshold, _ = _threshold_range(source_df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_THRESHOLD / min_threshold)
    sample_df = source_df.select(*keys).sample(fraction, SAMPLING_SEED)
    return plan_from_sizes(
        sample_df.groupBy(*keys).agg((F.count("*") / fraction).alias("n_rows")), keys
    )


def plan_by_user(*tables: DataFrame) -> Windows:
    """Detect hot users from their combined row counts across all the tables."""
    return plan_windows(
        union_all(table.select(*USER_KEY) for table in tables), USER_KEY
    )


def plan_from_sizes(sizes_df: DataFrame, keys: Sequence[str]) -> Windows:
    """Detect hot groups, given one row per group with its keys and ``n_rows``."""
    spark = sizes_df.sparkSession
    min_threshold, max_threshold = _threshold_range(spark)
    n_rows, max_group_size = (
        int(n or 0) for n in sizes_df.agg(F.sum("n_rows"), F.max("n_rows")).first()
    )
    rows_per_core = n_rows // get_core_count(spark)
    threshold = max(
        min_threshold, min(rows_per_core, max_threshold), n_rows // MAX_HOT_GROUPS
    )
    if max_group_size <= threshold:
        return Windows(tuple(keys), threshold)
    hot_groups_df = sizes_df.filter(F.col("n_rows") > threshold)
    return Windows(tuple(keys), threshold, _build_key_filter(hot_groups_df, keys[0]))


def add_windows(
    source_df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Plan and evaluate a single window. The source should be cheap to scan."""
    return plan_windows(source_df, keys).add(source_df, keys, order, **measures)


def _threshold_range(spark: SparkSession) -> tuple[int, int]:
    override = spark.conf.get(HOT_GROUP_SETTING, None)
    return (
        (int(override), int(override))
        if override
        else (MIN_HOT_GROUP_ROWS, MAX_HOT_GROUP_ROWS)
    )


def _build_key_filter(groups_df: DataFrame, key: str) -> Column:
    """Build a non-nullable, pushdown-friendly predicate matching the groups' key values or null."""
    values = [value for (value,) in groups_df.select(key).dropna().collect()]
    return F.col(key).isNull() | F.col(key).isin(values)
