"""Audits of which entries the build's cleaning rules retain or drop, and why."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.functions.arithmetic import sum_columns
from studylog.functions.entries import is_failed, is_practice, is_rated
from studylog.operators.measures import running_count
from studylog.operators.sequences import (
    is_last_start,
    locate_last_starts,
    number_sequences,
    transform_valid_reviews,
    survives,
)
from studylog.operators.stacking import union_all
from studylog.operators.windows import Windows
from studylog.schemas import RAW_CARD_KEY
from studylog.sources.tables import read_table

_FUNNEL_COLUMNS = (
    "n_entries",
    "n_unrated",
    "n_practice",
    "n_no_start",
    "n_before_start",
    "n_kept",
    "cards_seen",
    "cards_kept",
)


def label_learning_sequences(raw_reviews: DataFrame) -> DataFrame:
    """Return each valid review with the sequence labels that determine whether it is retained."""
    return transform_valid_reviews(raw_reviews, number_sequences).select(
        "user_id",
        "pos",
        "cid",
        "card_index",
        "is_learn_start",
        "sequence_group",
        "last_learn_start",
        survives().alias("kept"),
    )


def label_learning_sequences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid review's learning sequence labels and whether it is published."""
    return label_learning_sequences(read_table(spark, data_dir, "raw_reviews"))


def cleaning_funnel(raw_reviews: DataFrame) -> DataFrame:
    """Count retained and dropped entries per user, attributing drops to the first matching rule."""
    entry_counts = raw_reviews.groupBy("user_id").agg(
        F.count("*").alias("n_entries"),
        F.count_if(~is_rated()).alias("n_unrated"),
        F.count_if(is_rated() & is_practice()).alias("n_practice"),
        F.count_distinct("cid").alias("cards_seen"),
    )
    valid_counts = (
        transform_valid_reviews(raw_reviews, locate_last_starts)
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("history_pos").isNull()).alias("n_no_start"),
            F.count_if(F.col("pos") < F.col("history_pos")).alias("n_before_start"),
            F.count_if(F.col("pos") >= F.col("history_pos")).alias("n_kept"),
            F.count_if(F.col("pos") == F.col("history_pos")).alias("cards_kept"),
        )
    )
    return (
        union_all([entry_counts, valid_counts])
        .groupBy("user_id")
        .agg(*sum_columns(*_FUNNEL_COLUMNS))
    )


def cleaning_funnel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per user where entries are dropped between the export and the review table."""
    return cleaning_funnel(read_table(spark, data_dir, "raw_reviews"))


def learning_episodes(raw_reviews: DataFrame) -> DataFrame:
    """Return one row per learning start, aggregating the card's reviews until its next start.

    Only the episode marked ``is_last`` is published.
    """

    def aggregate_episodes(reviews: DataFrame, windows: Windows) -> DataFrame:
        with_starts = locate_last_starts(reviews, windows)
        return (
            windows.add(
                with_starts,
                RAW_CARD_KEY,
                ["pos"],
                episode=running_count(F.col("is_learn_start")),
            )
            .filter(F.col("episode") > 0)
            .groupBy(*RAW_CARD_KEY, "episode")
            .agg(
                F.count("*").alias("n_entries"),
                F.count_if(is_failed()).alias("n_failed"),
                F.min("id").alias("first_ms"),
                F.max("id").alias("last_ms"),
                F.bool_or(is_last_start()).alias("is_last"),
            )
        )

    return transform_valid_reviews(raw_reviews, aggregate_episodes)


def learning_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each card's learning episodes, including those superseded by a reset."""
    return learning_episodes(read_table(spark, data_dir, "raw_reviews"))
