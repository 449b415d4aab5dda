"""Shapes and exact or approximate summary statistics of the published tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylog.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    estimate_quantiles,
)
from studylog.operators.profiles import QUARTILES, STATISTICS
from studylog.operators.selection import exact_quantiles, sketch_brackets
from studylog.operators.stacking import create_small_df, stack_tables
from studylog.schemas import PUBLISHED_COLUMNS
from studylog.session import run_concurrently
from studylog.sources.release import Release
from studylog.sources.tables import (
    count_published,
    open_release,
    read_published,
    read_table,
)

_PROFILE_SCHEMA = (
    "column_name string, n_rows long, n_values long, mean double, std double, min_value long,"
    " p25 double, p50 double, p75 double, max_value long"
)


def get_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published table's ``n_rows`` and ``n_columns``, reading only file footers."""

    def get_shape(table: str) -> DataFrame:
        return count_published(spark, data_dir, table).select(
            "n_rows", _column_count(table)
        )

    return stack_tables({table: get_shape(table) for table in PUBLISHED_COLUMNS})


def describe_table(table: str, rows: DataFrame) -> DataFrame:
    """Return a table's shape and exact summary statistics for each data column.

    One scan computes the moments and a quantile sketch. Exact quartiles usually need one more scan,
    which only counts values near each quartile (see `studylog.operators.selection`).
    """
    columns = PUBLISHED_COLUMNS[table]
    probs = list(QUARTILES.values())
    agg_exprs = (
        F.struct(
            sketch_brackets(name, probs),
            F.avg(name),
            F.std(name),
            F.min(name),
            F.max(name),
        )
        for name in columns
    )
    n_rows, *stats = rows.agg(F.count("*"), *agg_exprs).collect()[0]
    quartiles = exact_quantiles(
        rows, {name: stat[0] for name, stat in zip(columns, stats)}, probs
    )
    profile_rows = [
        (
            name,
            n_rows,
            sketch.n_values,
            mean,
            std,
            min_value,
            *quartiles[name],
            max_value,
        )
        for name, (sketch, mean, std, min_value, max_value) in zip(columns, stats)
    ]
    profile = create_small_df(
        rows.sparkSession, StructType.fromDDL(_PROFILE_SCHEMA), profile_rows
    )
    return profile.select("column_name", "n_rows", _column_count(table), *STATISTICS)


def profile_dataset(release: Release) -> DataFrame:
    """Run `describe_table` on all three tables of a stored release."""

    def profile_table(table: str) -> DataFrame:
        return describe_table(table, release.read(table))

    profiles = run_concurrently(release.spark, profile_table, PUBLISHED_COLUMNS)
    return stack_tables(dict(zip(PUBLISHED_COLUMNS, profiles)))


def approx_profile_dataset(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact count, min and max, and approximate quartiles and distinct count.

    Each table is scanned once, and only fixed-size sketches are shuffled.
    """
    return stack_tables(
        {table: _sketch_columns(table, df) for table, df in tables.items()}
    )


def _column_count(table: str) -> Column:
    """Count the data columns plus ``user_id``, excluding any stored ordering column."""
    return F.lit(len(PUBLISHED_COLUMNS[table]) + 1).cast("long").alias("n_columns")


def _sketch_columns(table: str, rows: DataFrame) -> DataFrame:
    agg_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            estimate_quantiles(name, QUARTILES.values()).alias("cuts"),
            F.max(name).alias("max_value"),
            estimate_distinct_count(distinct_sketch(name)).alias("n_distinct"),
        )
        for name in PUBLISHED_COLUMNS[table]
    ]
    quartiles = [
        F.get("cuts", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        rows.agg(F.array(*agg_exprs).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "column_name",
            "n_values",
            "min_value",
            *quartiles,
            "max_value",
            "n_distinct"
        )
    )


def table_shape_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the three published tables."""
    return get_table_shapes(spark, data_dir)


def describe_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each data column of the published reviews."""
    return describe_table("revlogs", read_table(spark, data_dir, "pub_revlogs"))


def profile_dataset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a stored release with exact table sizes and per-column moments and quartiles."""
    return profile_dataset(open_release(spark, data_dir))


def approx_profile_dataset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the published tables using sketches, for when exact quartiles are too expensive."""
    return approx_profile_dataset(read_published(spark, data_dir))
