"""Reports on answer button usage and the outcomes of each rating."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.functions.arithmetic import ratio_of_sums, sum_columns
from studylog.functions.reviews import is_recall_test
from studylog.operators.measures import position, lag_value, running_xor
from studylog.operators.quantiles import median_by, quantile, rank_values
from studylog.operators.windows import add_windows, plan_windows
from studylog.schemas import CARD_KEY, USER_KEY
from studylog.scratch import stage
from studylog.sources.tables import read_table

DURATION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Minimum fraction of all cards that must start with a rating pattern for it to be frequent.
MIN_PATTERN_SUPPORT = 0.01


def answer_button_counts(revlogs: DataFrame) -> DataFrame:
    """Compute pooled and mean per-user review share and median answer time by state and rating."""
    keys = ("state", "rating")
    user_state_window = Window.partitionBy("user_id", "state")
    user_shares = (
        revlogs.groupBy("user_id", *keys)
        .agg(F.count("*").alias("n_reviews"))
        .withColumn(
            "user_share",
            F.col("n_reviews") / F.sum("n_reviews").over(user_state_window),
        )
    )
    # Each user's shares sum to 1 within a state, so the state's total equals its user count.
    state_window = Window.partitionBy("state")
    shares = (
        user_shares.groupBy(*keys)
        .agg(*sum_columns("n_reviews", "user_share"), F.count("*").alias("n_users"))
        .withColumn(
            "review_share", F.col("n_reviews") / F.sum("n_reviews").over(state_window)
        )
        .withColumn(
            "mean_user_share",
            F.col("user_share") / F.sum("user_share").over(state_window),
        )
        .drop("user_share")
    )
    medians = median_by(
        revlogs, keys, "duration", "median_ms", plan_windows(revlogs, keys)
    )
    return shares.join(medians, list(keys))


def answer_button_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report answer button usage by state, both pooled and with users weighted equally."""
    return answer_button_counts(read_table(spark, data_dir, "pub_revlogs"))


def approx_duration_quantiles(revlogs: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of answer time per user and rating."""
    approx = F.percentile_approx(
        "duration", list(DURATION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        revlogs.groupBy("user_id", "rating")
        .agg(F.count("*").alias("n_reviews"), approx.alias("cuts"))
        .withColumns(
            {
                name: F.get("cuts", index)
                for index, name in enumerate(DURATION_QUANTILES)
            }
        )
        .drop("cuts")
    )


def approx_duration_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate p50, p90 and p99 answer times for each user and rating."""
    return approx_duration_quantiles(read_table(spark, data_dir, "pub_revlogs"))


def state_transitions(revlogs: DataFrame) -> DataFrame:
    """Compute next-state counts, probabilities and mean wait in days for each state and rating."""
    transitions = add_windows(
        revlogs,
        CARD_KEY,
        ["row_pos"],
        from_state=lag_value("state"),
        from_rating=lag_value("rating"),
        from_day=lag_value("day_offset"),
    ).filter(F.col("from_state").isNotNull())
    keys = ("from_state", "from_rating")
    probability = F.col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy(*keys))
    return (
        transitions.groupBy(*keys, F.col("state").alias("to_state"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(F.col("day_offset") - F.col("from_day")).alias("mean_wait_days"),
        )
        .select(
            *keys,
            "to_state",
            "n_pairs",
            probability.alias("probability"),
            "mean_wait_days",
        )
    )


def state_transitions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Markov chain of card states by rating, with the mean wait per transition."""
    return state_transitions(read_table(spark, data_dir, "pub_revlogs"))


def interval_growth(revlogs: DataFrame) -> DataFrame:
    """Compute the geometric mean and median of interval growth per user and rating.

    Growth is the ratio of the next recall test's interval to the current test's interval.
    """
    recall_tests = revlogs.filter(is_recall_test())
    windows = plan_windows(recall_tests, USER_KEY)
    growth_ratios = windows.add(
        recall_tests,
        CARD_KEY,
        ["row_pos"],
        earlier_gap=lag_value("elapsed_days"),
        earlier_rating=lag_value("rating"),
    ).select(
        "user_id",
        F.col("earlier_rating").alias("rating"),
        (F.col("elapsed_days") / F.col("earlier_gap")).alias("growth"),
    )
    mean_log = ratio_of_sums(F.log("value") * F.col("frequency"), "frequency")
    return (
        rank_values(growth_ratios, ["user_id", "rating"], "growth", windows)
        .groupBy("user_id", "rating")
        .agg(
            F.sum("frequency").alias("n_pairs"),
            F.exp(mean_log).alias("typical_growth"),
            quantile(0.5).alias("median_growth"),
        )
    )


def interval_growth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each rating scales the next review interval for each user."""
    return interval_growth(read_table(spark, data_dir, "pub_revlogs"))


def frequent_rating_patterns(
    revlogs: DataFrame, support: float = MIN_PATTERN_SUPPORT
) -> DataFrame:
    """Return rating prefixes of any length shared by at least a ``support`` fraction of all cards.

    Materialising every prefix would take time quadratic in a card's history length. Prefixes are
    counted by a running 64-bit fingerprint instead. Only the frequent ones, at most ``1 / support``
    per length, are then reconstructed from a representative card.
    """
    windows = plan_windows(revlogs, CARD_KEY)
    reviews = windows.add(revlogs, CARD_KEY, ["row_pos"], pattern_length=position())
    review_hash = F.xxhash64("pattern_length", "rating")
    reviews = windows.add(
        reviews, CARD_KEY, ["row_pos"], fingerprint=running_xor(review_hash)
    )

    card_hash = F.xxhash64(*CARD_KEY)
    n_cards = revlogs.select(*CARD_KEY).distinct().count()
    frequent_patterns = stage(
        reviews.groupBy("pattern_length", "fingerprint")
        .agg(
            F.count("*").alias("n_cards"),
            *(F.min_by(name, card_hash).alias(name) for name in CARD_KEY),
            F.min_by("row_pos", card_hash).alias("last_pos"),
        )
        .filter(F.try_divide("n_cards", F.lit(n_cards)) >= support)
    )
    example_cards = frequent_patterns.groupBy(*CARD_KEY).agg(
        F.max("last_pos").alias("last_pos")
    )
    prefixes = (
        revlogs.join(example_cards, list(CARD_KEY))
        .filter(F.col("row_pos") <= F.col("last_pos"))
        .groupBy(*CARD_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("row_pos", "rating"))).alias("opening")
        )
    )
    ratings = F.slice("opening.rating", 1, F.col("pattern_length").cast("int"))
    return frequent_patterns.join(prefixes, list(CARD_KEY)).select(
        F.array_join(ratings.cast("array<string>"), ",").alias("rating_pattern"),
        "pattern_length",
        "n_cards",
    )


def frequent_rating_patterns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rating history prefixes shared by at least 1% of cards."""
    return frequent_rating_patterns(read_table(spark, data_dir, "pub_revlogs"))
