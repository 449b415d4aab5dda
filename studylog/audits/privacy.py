"""Audit of user re-identification risk in the published tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.functions.arithmetic import total, sum_columns
from studylog.operators.lookups import join_aggregate
from studylog.sources.tables import read_table

WINDOW_DAYS = (1, 3, 7)


def reidentification_risk(revlogs: DataFrame) -> DataFrame:
    """Count the windows of daily review counts that are unique to each user, by window length.

    A window starts on each day with a review. ``crowd`` is its anonymity set size: the number of
    users with the same counts in any window. Knowing a window with a set size of 1 is enough to
    re-identify the user.
    """
    day_window = Window.partitionBy("user_id").orderBy("day_offset")
    counts = [
        F.sum("count").over(day_window.rangeBetween(n, n))
        for n in range(max(WINDOW_DAYS))
    ]
    patterns = (
        revlogs.groupBy("user_id", "day_offset")
        .count()
        .withColumn("counts", F.array(*map(F.zeroifnull, counts)))
        .withColumn(
            "pattern",
            F.explode(F.array(*(F.slice("counts", 1, n) for n in WINDOW_DAYS))),
        )
        .groupBy("user_id", "pattern")
        .agg(F.count("*").alias("n_windows"))
    )
    anonymity_set_sizes = patterns.groupBy("pattern").agg(F.count("*").alias("crowd"))
    return (
        join_aggregate(patterns, anonymity_set_sizes, "pattern")
        .groupBy("user_id", F.size("pattern").cast("long").alias("window_days"))
        .agg(
            *sum_columns("n_windows"),
            total(F.when(F.col("crowd") == 1, F.col("n_windows"))).alias("n_unique"),
            F.min("crowd").alias("smallest_crowd"),
        )
    )


def reidentification_risk_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a few days of review counts uniquely identify a user, before publishing."""
    return reidentification_risk(read_table(spark, data_dir, "pub_revlogs"))
