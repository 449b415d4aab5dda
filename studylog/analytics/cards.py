"""Card-level reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.functions.arithmetic import truncating_divide, share, sum_columns
from studylog.functions.entries import AGAIN, time_ordered_struct, is_failed
from studylog.functions.reviews import (
    is_lapse,
    is_passed_recall_test,
    is_recalled,
    is_recall_test,
)
from studylog.operators.measures import position, running_count
from studylog.operators.sequences import valid_reviews
from studylog.operators.windows import add_windows
from studylog.schemas import CARD_KEY, RAW_CARD_KEY
from studylog.sources.tables import read_table, read_tables

HARDEST_PER_USER = 10
HISTORY_PAGE_SIZE = 64

_HISTORY_COLUMNS = ("day_offset", "rating", "state", "duration")


def card_summaries(revlogs: DataFrame) -> DataFrame:
    """Aggregate counts, first and last review, longest passed interval and time spent by card."""
    return revlogs.groupBy(*CARD_KEY).agg(
        F.count("*").alias("n_reviews"),
        F.count_if(is_recall_test()).alias("n_tests"),
        F.count_if(is_lapse()).alias("n_lapses"),
        F.min("day_offset").alias("first_day"),
        F.max("day_offset").alias("last_day"),
        F.min_by("rating", "row_pos").alias("first_rating"),
        F.max_by("rating", "row_pos").alias("last_rating"),
        F.max(F.when(is_passed_recall_test(), F.col("elapsed_days"))).alias(
            "longest_passed_days"
        ),
        F.sum("duration").alias("total_ms"),
    )


def card_summaries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each reviewed card's counts, first and last ratings, and time spent in one row."""
    return card_summaries(read_table(spark, data_dir, "pub_revlogs"))


def card_histories(revlogs: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each reviewed card's history as parallel arrays in review order, plus its deck ids.

    ``deck_ids`` is empty for a deleted card. Row size grows with the card's history; use
    `card_history_pages` if a history may be too large for one row.
    """
    decks = cards.groupBy(*CARD_KEY).agg(
        F.sort_array(F.collect_set("deck_id")).alias("deck_ids")
    )
    return (
        revlogs.groupBy(*CARD_KEY)
        .agg(_collect_sorted_history())
        .join(decks, list(CARD_KEY), "left")
        .select(
            *CARD_KEY,
            *_history_array_columns(),
            F.coalesce("deck_ids", F.array()).alias("deck_ids"),
        )
    )


def card_histories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each card's reviews into ordered arrays, suitable as input to sequence models."""
    return card_histories(*read_tables(spark, data_dir, "pub_revlogs", "pub_cards"))


def card_history_pages(
    revlogs: DataFrame, page_size: int = HISTORY_PAGE_SIZE
) -> DataFrame:
    """Return the `card_histories` arrays in zero-indexed pages, so each row fits in task memory."""
    page_no = truncating_divide(F.col("place") - 1, page_size).alias("page_no")
    reviews = add_windows(revlogs, CARD_KEY, ["row_pos"], place=position())
    pages = reviews.groupBy(*CARD_KEY, page_no).agg(_collect_sorted_history())
    return pages.select(*CARD_KEY, "page_no", *_history_array_columns())


def card_history_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each card's reviews into ordered arrays of bounded length."""
    return card_history_pages(read_table(spark, data_dir, "pub_revlogs"))


def _collect_sorted_history() -> Column:
    return F.sort_array(F.collect_list(F.struct("row_pos", *_HISTORY_COLUMNS))).alias(
        "log"
    )


def _history_array_columns() -> list[Column]:
    return [F.col(f"log.{name}").alias(f"{name}s") for name in _HISTORY_COLUMNS]


def hardest_cards(
    revlogs: DataFrame, cards: DataFrame, top_n: int = HARDEST_PER_USER
) -> DataFrame:
    """Return each user's ``top_n`` cards by lapse count, considering only those in ``cards``.

    Ties are broken by fewest recall tests, then lowest card id.
    """
    recall_tests = revlogs.filter(is_recall_test())
    # Consecutive lapses share the same running pass count, which identifies their run.
    lapse_runs = (
        add_windows(
            recall_tests, CARD_KEY, ["row_pos"], run=running_count(is_recalled())
        )
        .groupBy(*CARD_KEY, "run")
        .agg(
            F.count_if(~is_recalled()).alias("n_lapses"), F.count("*").alias("n_tests")
        )
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        F.desc("n_lapses"), "n_tests", "card_id"
    )
    return (
        lapse_runs.groupBy(*CARD_KEY)
        .agg(
            F.max("n_lapses").alias("longest_lapse_run"),
            *sum_columns("n_lapses", "n_tests"),
        )
        .filter(F.col("n_lapses") > 0)
        .join(cards, list(CARD_KEY), "left_semi")
        .withColumn("card_rank", F.row_number().over(rank_window))
        .filter(F.col("card_rank") <= top_n)
        .select(
            "user_id",
            F.col("card_rank").cast("long"),
            "card_id",
            "n_lapses",
            "n_tests",
            "longest_lapse_run",
        )
    )


def hardest_cards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's top ten cards by lapses, as candidates for rewriting or suspending."""
    return hardest_cards(*read_tables(spark, data_dir, "pub_revlogs", "pub_cards"))


def shared_card_difficulty(raw_reviews: DataFrame) -> DataFrame:
    """Compute failure rates of raw card ids answered by multiple users, weighting users equally."""
    user_card_stats = (
        valid_reviews(raw_reviews)
        .groupBy(*RAW_CARD_KEY)
        .agg(
            F.count("*").alias("n_reviews"),
            F.min(time_ordered_struct("button_chosen")).alias("first"),
            share(is_failed()).alias("fail_rate"),
        )
    )
    return (
        user_card_stats.groupBy("cid")
        .agg(
            F.count("*").alias("n_users"),
            *sum_columns("n_reviews"),
            share(F.col("first.button_chosen") == AGAIN).alias("first_fail_rate"),
            F.avg("fail_rate").alias("mean_fail_rate"),
        )
        .filter(F.col("n_users") > 1)
    )


def shared_card_difficulty_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure rates for cards shared by multiple users."""
    return shared_card_difficulty(read_table(spark, data_dir, "raw_reviews"))
