"""Retention metrics and the factors that affect card recall.

A *recall test* is a review at least one day after the previous review. It is a *lapse* if the user
rated it "again", and *passed* otherwise.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.functions.arithmetic import (
    power_of_two_floor,
    ratio_of_sums,
    share,
    total,
)
from studylog.functions.reviews import (
    MATURE_DAYS,
    is_first_step,
    is_lapse,
    is_recalled,
    is_recall_test,
)
from studylog.operators.measures import previous_non_null, position, lag_value
from studylog.operators.windows import add_windows, plan_windows
from studylog.schemas import CARD_KEY, NOTE_KEY, USER_KEY
from studylog.sources.tables import read_table, read_tables

# Inclusive bounds of each reporting period, in days before the user's latest study day.
PERIODS = {
    "today": (0, 0),
    "yesterday": (1, 1),
    "week": (0, 6),
    "month": (0, 29),
    "year": (0, 364),
    "all_time": (0, 2**63 - 1),
}


def true_retention(revlogs: DataFrame) -> DataFrame:
    """Count passes and lapses per user and period, for short (young) and long (mature) intervals."""
    is_mature = F.col("elapsed_days") >= MATURE_DAYS
    is_young = is_recall_test() & ~is_mature
    outcomes = {
        "young_passed": is_young & is_recalled(),
        "young_failed": is_young & ~is_recalled(),
        "mature_passed": is_mature & is_recalled(),
        "mature_failed": is_mature & ~is_recalled(),
    }
    latest_day = F.max("day_offset").over(Window.partitionBy("user_id"))
    periods = [
        F.struct(
            F.lit(name).alias("period_name"),
            F.col("age").between(*bounds).alias("within"),
        )
        for name, bounds in PERIODS.items()
    ]
    return (
        revlogs.groupBy("user_id", "day_offset")
        .agg(*(F.count_if(outcome).alias(name) for name, outcome in outcomes.items()))
        .withColumn("age", latest_day - F.col("day_offset"))
        .select("user_id", F.inline(F.array(*periods)), *outcomes)
        .groupBy("user_id", "period_name")
        .agg(
            *(
                total(F.when(F.col("within"), F.col(name))).alias(name)
                for name in outcomes
            )
        )
    )


def true_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report young and mature recall test counts per user, for periods from today to all time."""
    return true_retention(read_table(spark, data_dir, "pub_revlogs"))


def forgetting_curve(revlogs: DataFrame) -> DataFrame:
    """Compute retention by per-card test number and elapsed days, in power-of-two buckets.

    ``retention`` pools all tests, while ``mean_user_retention`` weights each user equally.
    """
    tests = add_windows(
        revlogs.filter(is_recall_test()), CARD_KEY, ["row_pos"], test_no=position()
    )
    gap_floor = power_of_two_floor(F.col("elapsed_days")).alias("gap_floor")
    user_stats = tests.groupBy("test_no", gap_floor, "user_id").agg(
        F.count("*").alias("tests"),
        F.count_if(is_recalled()).alias("passes"),
        F.sum(F.col("elapsed_days").cast("double")).alias("gap_days"),
    )
    return user_stats.groupBy("test_no", "gap_floor").agg(
        F.sum("tests").alias("n_tests"),
        F.count("*").alias("n_users"),
        ratio_of_sums("gap_days", "tests").alias("mean_gap"),
        ratio_of_sums("passes", "tests").alias("retention"),
        F.avg(F.col("passes") / F.col("tests")).alias("mean_user_retention"),
    )


def forgetting_curve_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention by elapsed days for each successive recall test."""
    return forgetting_curve(read_table(spark, data_dir, "pub_revlogs"))


def first_rating_retention(revlogs: DataFrame) -> DataFrame:
    """Compute first-test retention by first rating, prior review count and elapsed days.

    Only cards whose history starts with a first learning step are included.
    """
    numbered_reviews = add_windows(revlogs, CARD_KEY, ["row_pos"], place=position())
    is_valid_start = (F.col("place") == 1) & is_first_step()
    test_position = F.when(is_recall_test() & (F.col("place") > 1), F.col("place"))
    return (
        numbered_reviews.groupBy(*CARD_KEY)
        .agg(
            F.max(F.when(is_valid_start, F.col("rating"))).alias("first_rating"),
            (F.min(test_position) - 1).alias("n_steps"),
            F.min_by("elapsed_days", test_position).alias("gap_days"),
            F.min_by(is_recalled(), test_position).alias("passed"),
        )
        .dropna(subset=["first_rating", "n_steps"])
        .groupBy("first_rating", "n_steps", "gap_days")
        .agg(F.count("*").alias("n_cards"), share(F.col("passed")).alias("retention"))
    )


def first_rating_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well a card's initial learning history predicts its first recall test."""
    return first_rating_retention(read_table(spark, data_dir, "pub_revlogs"))


def time_to_first_lapse(revlogs: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for time to first lapse, one per first rating.

    A card that has not lapsed is censored at its last review.
    """
    card_stats = revlogs.groupBy(*CARD_KEY).agg(
        F.min_by("rating", "row_pos").alias("first_rating"),
        F.min("day_offset").alias("first_day"),
        F.max("day_offset").alias("last_day"),
        F.min(F.when(is_lapse(), F.col("day_offset"))).alias("lapse_day"),
    )
    age_days = (F.coalesce("lapse_day", "last_day") - F.col("first_day")).alias(
        "age_days"
    )
    counts_by_age = card_stats.groupBy("first_rating", age_days).agg(
        F.count("*").alias("n_cards"), F.count("lapse_day").alias("n_lapsed")
    )
    rating_window = Window.partitionBy("first_rating")
    at_risk = F.sum("n_cards").over(rating_window.orderBy(F.desc("age_days")))
    conditional_survival = 1 - F.col("n_lapsed") / F.col("n_at_risk")
    return counts_by_age.withColumn("n_at_risk", at_risk).select(
        "first_rating",
        "age_days",
        "n_at_risk",
        "n_lapsed",
        (F.col("n_cards") - F.col("n_lapsed")).alias("n_censored"),
        F.product(conditional_survival)
        .over(rating_window.orderBy("age_days"))
        .alias("survival"),
    )


def time_to_first_lapse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survival curves for time to first lapse, one per first rating."""
    return time_to_first_lapse(read_table(spark, data_dir, "pub_revlogs"))


def sibling_interference(revlogs: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute retention by time since the user last reviewed another card of the same note.

    Window functions avoid a self-join: when ``card_id`` changes within a note's log, the previous
    row is the latest sibling review, and its day is forward-filled until the next change.
    """
    windows = plan_windows(revlogs, USER_KEY)
    note_lookup = cards.groupBy(*CARD_KEY).agg(F.min("note_id").alias("note_id"))
    reviews = revlogs.select(
        *CARD_KEY, "row_pos", "day_offset", "rating", "elapsed_days"
    )
    note_reviews = windows.add(
        windows.settle(reviews.join(note_lookup, list(CARD_KEY))),
        NOTE_KEY,
        ["row_pos"],
        previous_card=lag_value("card_id"),
        previous_day=lag_value("day_offset"),
    )
    switch_day = F.when(
        F.col("previous_card") != F.col("card_id"), F.col("previous_day")
    )
    note_reviews = windows.add(
        note_reviews,
        NOTE_KEY,
        ["row_pos"],
        last_switch_day=previous_non_null(switch_day),
    )

    days_since_sibling = F.col("day_offset") - F.coalesce(switch_day, "last_switch_day")
    recency_bucket = (
        F.when(days_since_sibling.isNull(), "none")
        .when(days_since_sibling <= 0, "same_day")
        .when(days_since_sibling <= 7, "within_week")
        .otherwise("older")
    )
    return (
        note_reviews.filter(is_recall_test())
        .groupBy(recency_bucket.alias("sibling_gap"))
        .agg(
            F.count("*").alias("n_tests"),
            F.count_distinct("user_id").alias("n_users"),
            share(is_recalled()).alias("retention"),
        )
    )


def sibling_interference_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether retention is higher after a recent review of a sibling card."""
    return sibling_interference(
        *read_tables(spark, data_dir, "pub_revlogs", "pub_cards")
    )
