"""User activity reports: study timing, volume and consistency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.functions.arithmetic import ratio_of_sums, sum_columns
from studylog.functions.entries import hour_of_day, is_correct, is_failed, utc_date
from studylog.functions.reviews import (
    FIRST_STEP,
    LEARNING_STEP,
    RELEARNING,
    REVIEWING,
    is_passed_recall_test,
    is_recall_test,
)
from studylog.functions.sketches import estimate_distinct_count, distinct_sketch
from studylog.operators.quantiles import median_by
from studylog.operators.sequences import transform_valid_reviews, valid_reviews
from studylog.operators.sessions import merge_spans, sessionise_answers
from studylog.operators.windows import Windows, plan_windows
from studylog.schemas import USER_KEY
from studylog.sources.tables import read_table

_STATE_COUNTS = {
    "n_new": FIRST_STEP,
    "n_learning": LEARNING_STEP,
    "n_review": REVIEWING,
    "n_relearning": RELEARNING,
}


def user_summaries(revlogs: DataFrame) -> DataFrame:
    """Aggregate reviews, cards, study days, total and median answer time, and retention by user."""
    daily_totals = revlogs.groupBy("user_id", "day_offset").agg(
        F.count("*").alias("n_reviews"),
        F.sum("duration").alias("total_ms"),
        F.count_if(is_recall_test()).alias("n_tests"),
        F.count_if(is_passed_recall_test()).alias("n_passed"),
    )
    user_totals = daily_totals.groupBy("user_id").agg(
        *sum_columns("n_reviews", "total_ms", "n_tests"),
        F.count("*").alias("active_days"),
        (F.max("day_offset") - F.min("day_offset") + 1).alias("span_days"),
        ratio_of_sums("n_passed", "n_tests").alias("retention"),
    )
    card_counts = revlogs.groupBy("user_id").agg(
        F.count_distinct("card_id").alias("n_cards")
    )
    medians = median_by(
        revlogs, USER_KEY, "duration", "median_ms", plan_windows(revlogs, USER_KEY)
    )
    return (
        user_totals.join(card_counts, "user_id")
        .join(medians, "user_id")
        .select(
            "user_id",
            "n_reviews",
            "n_cards",
            "active_days",
            "span_days",
            "total_ms",
            "median_ms",
            "n_tests",
            "retention",
        )
    )


def user_summaries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's study volume, frequency, answer time and retention in one row."""
    return user_summaries(read_table(spark, data_dir, "pub_revlogs"))


def daily_activity(revlogs: DataFrame) -> DataFrame:
    """Compute review counts by state, time spent and rolling totals per user and study day.

    The windows run over one row per day, so partition size is bounded by the number of days
    regardless of a user's review count.
    """
    state = F.col("state")
    daily_totals = revlogs.groupBy("user_id", "day_offset").agg(
        *(
            F.count_if(state == value).alias(name)
            for name, value in _STATE_COUNTS.items()
        ),
        F.count_if(~state.isin(*_STATE_COUNTS.values())).alias("n_other"),
        F.sum("duration").alias("total_ms"),
        F.count("*").alias("n_reviews"),
    )
    day_window = Window.partitionBy("user_id").orderBy("day_offset")
    return daily_totals.withColumns(
        {
            "reviews_7d": F.sum("n_reviews").over(day_window.rangeBetween(-6, 0)),
            "reviews_30d": F.sum("n_reviews").over(day_window.rangeBetween(-29, 0)),
            "new_so_far": F.sum("n_new").over(day_window),
        }
    ).drop("n_reviews")


def daily_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's daily activity with rolling 7-day and 30-day review counts."""
    return daily_activity(read_table(spark, data_dir, "pub_revlogs"))


def study_streaks(revlogs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive study days, with the gap since the previous one."""
    daily_counts = revlogs.groupBy("user_id", "day_offset").agg(
        F.count("*").alias("n_reviews")
    )
    # Gaps and islands: day minus rank is constant within a streak, so it serves as the streak id.
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("day_offset"))
    streaks = (
        daily_counts.withColumn("streak", F.col("day_offset") - rank)
        .groupBy("user_id", "streak")
        .agg(
            F.min("day_offset").alias("first_day"),
            F.max("day_offset").alias("last_day"),
            F.count("*").alias("n_days"),
            *sum_columns("n_reviews"),
        )
    )
    previous_end = F.lag("last_day").over(
        Window.partitionBy("user_id").orderBy("first_day")
    )
    gap_days = F.col("first_day") - previous_end - 1
    return streaks.withColumn("days_off_before", gap_days).drop("streak")


def study_streaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's streaks of consecutive study days and the gaps between them."""
    return study_streaks(read_table(spark, data_dir, "pub_revlogs"))


def study_sessions(raw_reviews: DataFrame) -> DataFrame:
    """Return one row per session, splitting on gaps of more than 30 minutes between answers."""

    def aggregate_sessions(answers: DataFrame, windows: Windows) -> DataFrame:
        sessionised = sessionise_answers(answers, by_slot=windows.has_hot_groups)
        return merge_spans(
            sessionised,
            F.count("*").alias("n_reviews"),
            F.count_distinct("cid").alias("n_cards"),
            F.count_if(is_failed()).alias("n_failed"),
            F.sum("taken_millis").alias("total_ms"),
        )

    return transform_valid_reviews(raw_reviews, aggregate_sessions)


def study_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each study session's start, end, time spent, and review and card counts."""
    return study_sessions(read_table(spark, data_dir, "raw_reviews"))


def hourly_breakdown(raw_reviews: DataFrame) -> DataFrame:
    """Count answers per user and hour, with hours relative to the user's daily rollover."""
    user_total = F.sum("n_reviews").over(Window.partitionBy("user_id"))
    return (
        valid_reviews(raw_reviews)
        .groupBy("user_id", hour_of_day().alias("day_hour"))
        .agg(
            F.count("*").alias("n_reviews"), F.count_if(is_correct()).alias("n_correct")
        )
        .withColumn("review_share", F.col("n_reviews") / user_total)
    )


def hourly_breakdown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each user's answers by hour of day to find their best time to study."""
    return hourly_breakdown(read_table(spark, data_dir, "raw_reviews"))


def monthly_cohorts(raw_reviews: DataFrame) -> DataFrame:
    """Count monthly active users per cohort, defined by each user's first active UTC month.

    Entries with out-of-range timestamps are counted under a null ``months_since``.
    """
    user_months = (
        valid_reviews(raw_reviews)
        .groupBy("user_id", F.trunc(utc_date(), "month").alias("month"))
        .agg(F.count("*").alias("n_reviews"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    month_idx, start_idx = (
        12 * F.year(name) + F.month(name) for name in ("month", "cohort_month")
    )
    months_since = (month_idx - start_idx).cast("long").alias("months_since")
    # Every user in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_month"))
    return (
        user_months.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("n_users"), *sum_columns("n_reviews"))
        .withColumn("active_share", F.col("n_users") / cohort_size)
    )


def monthly_cohorts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cohort retention: the share of each month's new users active in later months."""
    return monthly_cohorts(read_table(spark, data_dir, "raw_reviews"))


def approx_active_counts(raw_reviews: DataFrame) -> DataFrame:
    """Count answers and approximate distinct users and cards per UTC month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    Entries with out-of-range timestamps count towards the total and under a null ``period_name``.
    """
    monthly_sketches = (
        valid_reviews(raw_reviews)
        .groupBy(F.trunc(utc_date(), "month").alias("month"))
        .agg(
            F.count("*").alias("n_reviews"),
            distinct_sketch("user_id").alias("users"),
            distinct_sketch(F.xxhash64("user_id", "cid")).alias("cards"),
        )
    )
    year = F.format_string("%04d", F.year("month"))
    labels = F.array(
        F.format_string("%s-%02d", year, F.month("month")), year, F.lit("all")
    )
    periods = F.when(F.isnull("month"), F.array(F.lit(None), F.lit("all"))).otherwise(
        labels
    )
    return (
        monthly_sketches.withColumn("period_name", F.explode(periods))
        .groupBy("period_name")
        .agg(
            *sum_columns("n_reviews"),
            estimate_distinct_count(F.hll_union_agg("users")).alias("n_users"),
            estimate_distinct_count(F.hll_union_agg("cards")).alias("n_cards"),
        )
    )


def approx_active_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users and cards by month, by year and overall using HyperLogLog sketches."""
    return approx_active_counts(read_table(spark, data_dir, "raw_reviews"))
