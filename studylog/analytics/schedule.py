"""Reports on the application's review schedule and how actual reviews compare with it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.functions.arithmetic import indicator, ratio_of_sums, share, sum_columns
from studylog.functions.entries import (
    REVIEW,
    due_day,
    time_ordered_struct,
    is_correct,
    rollover_day,
)
from studylog.functions.memory import clamp, recall_probability
from studylog.functions.reviews import MATURE_DAYS
from studylog.operators.measures import lag_value, running_sum
from studylog.operators.sequences import valid_reviews
from studylog.operators.windows import Windows, plan_windows
from studylog.schemas import RAW_CARD_KEY, USER_KEY
from studylog.sources.tables import read_table, read_tables

# Clamp predicted probabilities so that a single misprediction cannot dominate the log loss.
FORECAST_RANGE = (0.001, 0.999)


def get_cards_with_latest_entry(
    raw_reviews: DataFrame, raw_cards: DataFrame
) -> DataFrame:
    """Left join each distinct card to its latest entry of any kind, with nulls if it has none."""
    latest_entries = raw_reviews.groupBy(*RAW_CARD_KEY).agg(
        F.max(time_ordered_struct("new_interval", "ease_factor", "next_day_at")).alias(
            "latest"
        )
    )
    card_keys = raw_cards.select("user_id", F.col("id").alias("cid")).distinct()
    return card_keys.join(latest_entries, list(RAW_CARD_KEY), "left").select(
        *RAW_CARD_KEY, "latest.*"
    )


def future_due(raw_reviews: DataFrame, raw_cards: DataFrame) -> DataFrame:
    """Count cards due per user and day; day 0 is the export day and negative days are overdue."""
    day_window = Window.partitionBy("user_id").orderBy("due_day")
    return (
        get_cards_with_latest_entry(raw_reviews, raw_cards)
        .filter(F.col("new_interval") != 0)
        .groupBy("user_id", due_day().alias("due_day"))
        .agg(F.count("*").alias("n_cards"))
        .withColumn("due_so_far", F.sum("n_cards").over(day_window))
    )


def future_due_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's overdue and upcoming cards by day, as of the export time."""
    return future_due(*read_tables(spark, data_dir, "raw_reviews", "raw_cards"))


def replay_collections(raw_reviews: DataFrame, raw_cards: DataFrame) -> DataFrame:
    """Compute end-of-day stage and backlog counts of ``raw_cards`` per user and day with entries.

    Running sums over deltas avoid generating a row per card per day. A card's last entry of a day
    emits at most three deltas: on that day, on its due day, and on the day of its next entry.
    """
    card_keys = raw_cards.select("user_id", F.col("id").alias("cid"))
    next_day = F.lead("day").over(Window.partitionBy(*RAW_CARD_KEY).orderBy("day"))
    daily_states = (
        raw_reviews.groupBy(*RAW_CARD_KEY, rollover_day().alias("day"))
        .agg(F.max(time_ordered_struct("new_interval"))["new_interval"].alias("wait"))
        .join(card_keys, list(RAW_CARD_KEY), "left_semi")
        .withColumn("next_day", next_day)
    )
    interval = F.col("wait")
    due_on = F.col("day") + F.col("wait")
    stages = {
        "n_learning": interval < 0,
        "n_young": interval.between(1, MATURE_DAYS - 1),
        "n_mature": interval >= MATURE_DAYS,
    }
    enters_backlog = (interval > 0) & F.coalesce(
        due_on < F.col("next_day"), F.lit(True)
    )

    def build_delta(day: Column, stage_delta: int, backlog_delta: int) -> Column:
        return F.struct(
            day.alias("log_day"),
            F.lit(stage_delta > 0).alias("has_entries"),
            *(
                (stage_delta * indicator(in_stage)).alias(name)
                for name, in_stage in stages.items()
            ),
            (backlog_delta * indicator(enters_backlog)).alias("n_backlog"),
        )

    deltas = F.array(
        build_delta(F.col("day"), 1, 0),
        build_delta(due_on, 0, 1),
        build_delta(F.col("next_day"), -1, -1),
    )
    count_columns = [*stages, "n_backlog"]
    day_window = Window.partitionBy("user_id").orderBy("log_day")
    return (
        daily_states.select("user_id", F.inline(deltas))
        .dropna(subset=["log_day"])
        .groupBy("user_id", "log_day")
        .agg(
            *sum_columns(*count_columns), F.bool_or("has_entries").alias("has_entries")
        )
        .withColumns({name: F.sum(name).over(day_window) for name in count_columns})
        .filter("has_entries")
        .drop("has_entries")
    )


def replay_collections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct snapshots of each user's collection and backlog at the end of every study day."""
    return replay_collections(*read_tables(spark, data_dir, "raw_reviews", "raw_cards"))


def card_maturity_counts(raw_reviews: DataFrame, raw_cards: DataFrame) -> DataFrame:
    """Count cards in ``raw_cards`` per user and stage, based on their latest scheduled interval."""
    interval = F.col("new_interval")
    ease = F.col("ease_factor")
    stage = (
        F.when(interval >= MATURE_DAYS, "mature")
        .when(interval > 0, "young")
        .when(interval < 0, "learning")
        .otherwise("new")
    )
    return (
        get_cards_with_latest_entry(raw_reviews, raw_cards)
        .groupBy("user_id", stage.alias("stage"))
        .agg(
            F.count("*").alias("n_cards"),
            F.avg(F.when(interval > 0, interval)).alias("mean_interval_days"),
            F.avg(F.when(ease > 0, ease)).alias("mean_ease"),
        )
    )


def card_maturity_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's card counts by maturity stage, from new to mature."""
    return card_maturity_counts(
        *read_tables(spark, data_dir, "raw_reviews", "raw_cards")
    )


def _get_scheduled_reviews(raw_reviews: DataFrame, windows: Windows) -> DataFrame:
    """Return reviews scheduled with an interval in days, adding actual elapsed days as ``wait``."""
    reviews = valid_reviews(raw_reviews).withColumn("day", rollover_day())
    return (
        windows.add(reviews, RAW_CARD_KEY, ["id", "pos"], previous_day=lag_value("day"))
        .withColumn("wait", F.col("day") - F.col("previous_day"))
        .filter((F.col("review_kind") == REVIEW) & (F.col("last_interval") > 0))
        .filter(F.col("wait").isNotNull())
    )


def review_lateness(raw_reviews: DataFrame) -> DataFrame:
    """Compute counts and retention of early, on-time and late scheduled reviews per user."""
    days_late = F.col("wait") - F.col("last_interval")
    timing = (
        F.when(days_late < 0, "early").when(days_late > 0, "late").otherwise("on_time")
    )
    return (
        _get_scheduled_reviews(raw_reviews, plan_windows(raw_reviews, RAW_CARD_KEY))
        .groupBy("user_id", timing.alias("timing"))
        .agg(
            F.count("*").alias("n_reviews"),
            F.sum(days_late).alias("total_days_late"),
            share(is_correct()).alias("retention"),
        )
    )


def review_lateness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's schedule adherence and retention by review timing."""
    return review_lateness(read_table(spark, data_dir, "raw_reviews"))


def score_scheduler(raw_reviews: DataFrame) -> DataFrame:
    """Compute log loss and AUC per user, treating the schedule as predicting 90% recall when due.

    Reviews are aggregated by the ratio of actual to scheduled interval. The AUC is computed from
    running sums over those ratios, which avoids a pairwise self-join.
    """
    windows = plan_windows(raw_reviews, USER_KEY)
    ratio_counts = (
        _get_scheduled_reviews(raw_reviews, windows)
        .groupBy("user_id", (F.col("wait") / F.col("last_interval")).alias("ratio"))
        .agg(
            F.count_if(is_correct()).alias("passed"),
            F.count_if(~is_correct()).alias("failed"),
        )
    )
    ratio_counts = windows.add(
        windows.settle(ratio_counts), USER_KEY, ["ratio"], so_far=running_sum("passed")
    )

    passed, failed = F.col("passed"), F.col("failed")
    n_reviews = passed + failed
    forecast = clamp(recall_probability(F.col("ratio")), *FORECAST_RANGE)
    loss = -(passed * F.log(forecast) + failed * F.log(1 - forecast))
    concordant_pairs = F.sum(failed * (F.col("so_far") - passed / 2))
    return ratio_counts.groupBy("user_id").agg(
        F.sum(n_reviews).alias("n_reviews"),
        ratio_of_sums(passed, n_reviews).alias("retention"),
        ratio_of_sums(forecast * n_reviews, n_reviews).alias("mean_forecast"),
        ratio_of_sums(loss, n_reviews).alias("log_loss"),
        F.try_divide(
            concordant_pairs, F.sum(passed).cast("double") * F.sum(failed)
        ).alias("auc"),
    )


def score_scheduler_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate per user how well the application's intervals predict passes and lapses."""
    return score_scheduler(read_table(spark, data_dir, "raw_reviews"))
