"""Fit a per-user memory model and estimate the current memory state of each card.

A card's state after any review has three components:

difficulty
    From 1 to 10: the average distance of the card's ratings so far from "easy".
stability
    Days until the recall probability falls to 90%. Log stability is a weighted sum of the card's
    difficulty, pass and fail counts, and last passed interval. These weights are the fitted
    parameters.
recall
    After t days, ``1 / (1 + t / (9 * stability))``. The curve is heavy-tailed, so a single bad
    timestamp cannot distort a fit, and its log-odds are linear in the weights.

Global weights are fitted first on all users' recall tests. Per-user weights are then regularised
toward them, so a user with few tests stays close to the global model.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.functions.arithmetic import sum_columns
from studylog.functions.memory import RECALL_AT_STABILITY, STABILITY_RANGE, clamp
from studylog.functions.reviews import is_recalled, is_recall_test
from studylog.models.history import with_card_history
from studylog.models.logistic import fit_logistic_by_group, weighted_sum
from studylog.operators.stacking import union_all
from studylog.operators.windows import plan_windows
from studylog.schemas import CARD_KEY
from studylog.scratch import stage
from studylog.sources.tables import read_table

# Starting weights for the global fit, and the fallback if there are no recall tests.
INITIAL_WEIGHTS = {
    "constant": 0.0,
    "extra_difficulty": -0.1,
    "log_passes": 1.0,
    "log_fails": -1.0,
    "log_proven_days": 0.5,
}
USER_PRIOR_STRENGTH = 25.0

# Target retention levels, in percent, at which a user might schedule reviews.
RETENTION_TARGETS = (80, 85, 90, 95)

_FEATURES = tuple(INITIAL_WEIGHTS)
_ODDS_AT_STABILITY = RECALL_AT_STABILITY / (1 - RECALL_AT_STABILITY)
_DIFFICULTY_OF_GOOD = 4
_END_OF_HISTORY_SENTINEL = 2**63 - 1


def fit_memory_states(revlogs: DataFrame) -> DataFrame:
    """Estimate each reviewed card's stability, difficulty and recall on its user's latest day."""
    states = stage(_states(revlogs))
    training_counts = stage(
        states.filter(~F.col("is_current"))
        .withColumn("offset", math.log(_ODDS_AT_STABILITY) - F.log("elapsed_days"))
        .groupBy("user_id", "offset", *_FEATURES)
        .agg(F.count("*").alias("n_cases"), F.count_if(is_recalled()).alias("n_passed"))
    )
    global_weights = _fit_global_weights(training_counts)
    user_weights = fit_logistic_by_group(
        training_counts, "user_id", _FEATURES, global_weights, USER_PRIOR_STRENGTH
    )

    latest_days = revlogs.groupBy("user_id").agg(F.max("day_offset").alias("today"))
    stability = clamp(F.exp(weighted_sum(_FEATURES)), *STABILITY_RANGE)
    days_since_review = F.col("today") - F.col("day_offset")
    return (
        states.filter("is_current")
        .join(latest_days.join(user_weights, "user_id", "left"), "user_id")
        .withColumn("weights", F.coalesce("weights", F.lit(global_weights)))
        .select(
            *CARD_KEY,
            "n_reviews",
            F.col("day_offset").alias("last_day"),
            days_since_review.alias("days_since_review"),
            stability.alias("stability_days"),
            (F.col("extra_difficulty") + _DIFFICULTY_OF_GOOD).alias("difficulty"),
            (1 / (1 + days_since_review / (_ODDS_AT_STABILITY * stability))).alias(
                "p_recall"
            ),
        )
    )


def _fit_global_weights(training_counts: DataFrame) -> list[float]:
    """Fit weights across all users, pooling their counts first to keep the training set small."""
    initial_weights = list(INITIAL_WEIGHTS.values())
    pooled = stage(
        training_counts.groupBy(
            F.lit(True).alias("everyone"), "offset", *_FEATURES
        ).agg(*sum_columns("n_cases", "n_passed"))
    )
    fitted = fit_logistic_by_group(
        pooled, "everyone", _FEATURES, initial_weights, 1.0
    ).collect()
    return fitted[0].weights if fitted else initial_weights


def _states(revlogs: DataFrame) -> DataFrame:
    """Return card features before each recall test and after the last review (``is_current``)."""
    sentinel_rows = revlogs.groupBy(*CARD_KEY).agg(
        F.max("day_offset").alias("day_offset"),
        F.lit(_END_OF_HISTORY_SENTINEL).alias("row_pos"),
    )
    windows = plan_windows(revlogs, CARD_KEY)
    is_current = F.col("rating").isNull()
    return (
        with_card_history(windows.settle(union_all([revlogs, sentinel_rows])), windows)
        .filter(is_current | is_recall_test())
        .select(
            *CARD_KEY,
            "day_offset",
            "elapsed_days",
            "rating",
            is_current.alias("is_current"),
            (F.col("passes") + F.col("fails")).alias("n_reviews"),
            F.lit(1.0).alias("constant"),
            (_difficulty() - _DIFFICULTY_OF_GOOD).alias("extra_difficulty"),
            F.log1p("passes").alias("log_passes"),
            F.log1p("fails").alias("log_fails"),
            F.log1p("proven_days").alias("log_proven_days"),
        )
    )


def _difficulty() -> Column:
    """Average the ratings as easy 1, good 4, hard 7 and again 10, with a prior of one "good"."""
    return 1 + 3 * (F.col("effort") + 1) / (F.col("passes") + F.col("fails") + 1)


def fit_memory_states_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's current memory state from a model fitted to its user."""
    return fit_memory_states(read_table(spark, data_dir, "pub_revlogs"))


def retention_workload(
    states: DataFrame, targets: Sequence[int] = RETENTION_TARGETS
) -> DataFrame:
    """Estimate each user's workload if cards are reviewed when recall falls to a target percent.

    ``n_due`` counts the cards that are already due, and ``reviews_per_day`` is the review rate at
    the cards' current stabilities. No card is reviewed more than once a day.
    """
    target = F.col("target_percent")
    days_to_target = (
        F.col("stability_days") * _ODDS_AT_STABILITY * (100 - target) / target
    )
    interval_days = F.greatest(days_to_target, F.lit(1.0))
    return (
        states.withColumn("target_percent", F.explode(F.lit(list(targets))))
        .groupBy("user_id", "target_percent")
        .agg(
            F.count("*").alias("n_cards"),
            F.count_if(F.col("days_since_review") >= interval_days).alias("n_due"),
            F.sum(1 / interval_days).alias("reviews_per_day"),
        )
    )


def retention_workload_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's backlog and daily reviews at several target levels of retention."""
    return retention_workload(
        fit_memory_states(read_table(spark, data_dir, "pub_revlogs"))
    )
