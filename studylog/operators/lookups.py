"""Key lookup helpers for filtering stored tables and joining rows to group aggregates."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys in an IN list; larger key sets use a join.
MAX_IN_LIST_KEYS = 1_000


def collect_distinct_if_small(rows: DataFrame, column: str) -> list | None:
    """Return a column's distinct non-null values, or None if there are too many for an IN list."""
    values = rows.select(column).dropna().distinct().take(MAX_IN_LIST_KEYS + 1)
    return [value for (value,) in values] if len(values) <= MAX_IN_LIST_KEYS else None


def is_in_values(column: str, values: Iterable[int | date]) -> Column:
    """Build an IN predicate for a long list, avoiding the per-value JVM calls of `Column.isin`."""
    literals = [
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}L"
        for value in values
    ]
    return (
        F.expr(f"`{column}` IN ({', '.join(literals)})") if literals else F.lit(False)
    )


def semi_join_with_pushdown(
    source_df: DataFrame, keys_df: DataFrame, column: str
) -> DataFrame:
    """Semi-join on ``column``, using a filter for small key sets so Parquet can skip row groups."""
    values = collect_distinct_if_small(keys_df, column)
    if values is None:
        return source_df.join(keys_df.select(column).distinct(), column, "left_semi")
    return source_df.filter(is_in_values(column, values))


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, without sending a hot key to one task.

    Spark would run such a join in the aggregate's own stage, where it cannot split a skewed
    partition. Rebalancing the aggregate gives the join its own shuffles, so adaptive execution can
    split skewed partitions, or broadcast the aggregate if it turns out to be small.
    """
    return rows.join(aggregate_df.hint("rebalance"), on, how)


def join_without_broadcast(
    rows: DataFrame, other_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that grow with the input, avoiding a broadcast via the driver.

    Spark chooses a broadcast by on-disk size, and tables of small codes are tens of times larger
    in memory than in Parquet.
    """
    return rows.join(other_df.hint("merge"), on, how)
