"""Exact summary statistics for integer columns, computed from single-pass value counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylog.operators.measures import group_sum
from studylog.operators.quantiles import quantile, rank_counts
from studylog.operators.windows import Windows

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("n_values", "mean", "std", "min_value", *QUARTILES, "max_value")


def count_column_values(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, ``column_no`` and distinct ``value``, including nulls."""
    values = F.posexplode(F.array(*columns)).alias("column_no", "value")
    return rows.select(*keys, values).groupBy(*keys, "column_no", "value").count()


def describe_counts(
    counts_df: DataFrame,
    columns: Sequence[str],
    windows: Windows,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows`` and `STATISTICS` per group and ``column_name`` from value counts.

    Pass the counts through `Windows.settle` first. The statistics ignore nulls. ``std`` is the
    sample standard deviation, computed around the exact mean.
    """
    group_keys = [*keys, "column_no"]
    value = F.col("value")
    frequency = F.col("frequency")
    ranked_df = rank_counts(
        counts_df.withColumn(
            "frequency", F.when(value.isNull(), 0).otherwise(F.col("count"))
        ),
        group_keys,
        windows,
        value_sum=group_sum(value.cast("double") * frequency),
    )
    mean = F.try_divide("value_sum", "population")
    variance = F.try_divide(
        F.sum(frequency * (value - mean) ** 2), F.sum(frequency) - 1
    )
    stats_df = ranked_df.groupBy(*group_keys).agg(
        F.sum("count").alias("n_rows"),
        F.sum(frequency).alias("n_values"),
        F.max(mean).alias("mean"),
        F.sqrt(variance).alias("std"),
        F.min(value).alias("min_value"),
        *(quantile(q).alias(name) for name, q in QUARTILES.items()),
        F.max(value).alias("max_value"),
    )
    column_name = F.get(F.lit(list(columns)), "column_no").alias("column_name")
    return stats_df.select(*keys, column_name, "n_rows", *STATISTICS)
