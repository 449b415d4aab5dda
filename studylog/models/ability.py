"""A Rasch model that separates user ability from the difficulty of shared cards.

The log-odds of a correct first answer are the user's ability minus the card's difficulty, with a
unit ridge penalty on both. Neither set of estimates is collected to the driver: both are
DataFrames, updated alternately with a join and an aggregation.

Answers are partitioned once into a grid of user-by-card blocks, which also mitigates skew from hot
keys. Each update only shuffles estimates to the blocks that need them and aggregates the results.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import cycle, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.functions.arithmetic import indicator, total
from studylog.functions.entries import AGAIN, time_ordered_struct
from studylog.functions.memory import clamp, sigmoid
from studylog.models import ConvergenceError
from studylog.operators.sequences import valid_reviews
from studylog.operators.stacking import stack_tables
from studylog.schemas import RAW_CARD_KEY
from studylog.scratch import IterationStore, stage
from studylog.session import num_partitions_for_shuffle, temporary_defaults
from studylog.sources.tables import read_table

# The objective's Hessian is the identity plus a graph Laplacian, so the largest absolute gradient
# bounds every estimate's error. The fit stops once that bound is within this tolerance.
TOLERANCE = 0.04

# Safety limit: fits normally converge much sooner. Reaching it raises `ConvergenceError`.
MAX_UPDATES = 2_000


class _ParameterGroup(NamedTuple):
    """The key column, estimate column and sign in the log-odds for either users or cards."""

    key: str
    estimate: str
    sign: int


_PARAMETER_GROUPS = {
    "user": _ParameterGroup("user_id", "ability", 1),
    "card": _ParameterGroup("cid", "difficulty", -1),
}


class _BlockGrid(NamedTuple):
    """Answers partitioned by ``block``, with a key-to-block routing table per parameter group."""

    answers: DataFrame
    routes: dict[_ParameterGroup, DataFrame]
    width: int


def get_shared_card_first_answers(raw_reviews: DataFrame) -> DataFrame:
    """Return whether each user's first answer was ``right``, for cards with multiple users."""
    first_answers = (
        valid_reviews(raw_reviews)
        .groupBy(*RAW_CARD_KEY)
        .agg(F.min(time_ordered_struct("button_chosen")).alias("first"))
        .select(
            *RAW_CARD_KEY,
            indicator(F.col("first.button_chosen") > AGAIN).alias("right"),
        )
    )
    shared_cards = (
        valid_reviews(raw_reviews)
        .groupBy("cid")
        .agg((F.min("user_id") < F.max("user_id")).alias("is_shared"))
        .filter("is_shared")
    )
    return first_answers.join(shared_cards, "cid", "left_semi")


def fit_ability_difficulty(
    raw_reviews: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Fit the model and return the answer count and ``estimate`` for each user and shared card."""
    with _cached_block_grid(stage(get_shared_card_first_answers(raw_reviews))) as grid:
        return _fit_alternating(grid, tolerance)


@contextmanager
def _cached_block_grid(answers: DataFrame) -> Iterator[_BlockGrid]:
    n_partitions = num_partitions_for_shuffle(answers)
    n_buckets = math.isqrt(8 * n_partitions)
    user_bucket, card_bucket = (
        F.pmod(F.xxhash64(group.key), F.lit(n_buckets))
        for group in _PARAMETER_GROUPS.values()
    )
    blocked_answers = answers.withColumn("block", user_bucket * n_buckets + card_bucket)
    routes = {
        group: stage(blocked_answers.select("block", group.key).distinct())
        for group in _PARAMETER_GROUPS.values()
    }
    cached_answers = blocked_answers.repartition(n_partitions, "block").persist()
    # Allow joins on (block, key) to reuse the existing partitioning by block.
    spark_conf = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    try:
        with temporary_defaults(answers.sparkSession, spark_conf):
            cached_answers.count()
            yield _BlockGrid(cached_answers, routes, n_partitions)
    finally:
        cached_answers.unpersist()


def _fit_alternating(grid: _BlockGrid, tolerance: float) -> DataFrame:
    stores = {group: IterationStore() for group in _PARAMETER_GROUPS.values()}
    tables: dict[_ParameterGroup, DataFrame] = {}
    group_totals: dict[_ParameterGroup, tuple[float, int]] = {}
    centre, gradient_bound = 0.0, float("inf")

    for group in islice(cycle(_PARAMETER_GROUPS.values()), MAX_UPDATES):
        tables[group] = stores[group].stage(_newton_update(grid, tables, group, centre))
        stats = (
            tables[group]
            .agg(
                total(group.estimate).alias("estimates"),
                F.count("*").alias("subjects"),
                F.max(F.abs("gradient")).alias("gradient"),
                F.max(F.col("gradient") ** 2 / F.col("curvature")).alias("leftover"),
            )
            .first()
        )
        # After a Newton update, that group's residual gradient is at most curvature * step ** 2.
        error_bound = max(gradient_bound, stats["gradient"] or 0.0)
        if error_bound <= tolerance:
            break
        gradient_bound = stats["leftover"] or 0.0
        # A uniform shift changes only the penalty, and alternating updates converge slowest in that
        # direction. Centring the penalty on the current mean applies the optimal shift in one step.
        group_totals[group] = stats["estimates"], stats["subjects"]
        if len(group_totals) == len(_PARAMETER_GROUPS):
            estimate_sum, n_subjects = map(sum, zip(*group_totals.values()))
            gradient_bound += abs(estimate_sum / n_subjects - centre)
            centre = estimate_sum / n_subjects
    else:
        raise ConvergenceError(
            f"Abilities and difficulties may still be off by {error_bound:.3f}."
        )

    return stack_tables(
        {
            subject: tables[group].select(
                F.col(group.key).alias("subject_id"),
                "n_answers",
                (F.col(group.estimate) - centre).alias("estimate"),
            )
            for subject, group in _PARAMETER_GROUPS.items()
        },
        label="subject",
    )


def _newton_update(
    grid: _BlockGrid,
    tables: dict[_ParameterGroup, DataFrame],
    target: _ParameterGroup,
    centre: float,
) -> DataFrame:
    """Apply one Newton step to the target parameter group, holding the other fixed."""
    answers = grid.answers
    for group in _PARAMETER_GROUPS.values():
        if group in tables:
            # Without the hint, Spark would collect and broadcast the estimates on every update.
            estimates = tables[group].select(group.key, group.estimate).hint("merge")
            block_estimates = (
                grid.routes[group]
                .join(estimates, group.key)
                .repartition(grid.width, "block")
            )
            answers = answers.join(
                block_estimates.hint("shuffle_hash"), ["block", group.key]
            )
        else:
            answers = answers.withColumn(group.estimate, F.lit(0.0))
    probability = sigmoid(F.col("ability") - F.col("difficulty"))
    current_estimate = F.max(target.estimate)
    derivatives = answers.groupBy(target.key).agg(
        F.count("*").alias("n_answers"),
        current_estimate.alias(target.estimate),
        (
            target.sign * F.sum(probability - F.col("right"))
            + current_estimate
            - centre
        ).alias("gradient"),
        (F.sum(probability * (1 - probability)) + 1).alias("curvature"),
    )
    # Clip to [-1, 1]: a Newton step of that size never increases the logistic loss.
    step = clamp(F.col("gradient") / F.col("curvature"), -1.0, 1.0)
    return derivatives.withColumn(target.estimate, F.col(target.estimate) - step)


def fit_ability_difficulty_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user ability and shared card difficulty on a common scale."""
    return fit_ability_difficulty(read_table(spark, data_dir, "raw_reviews"))
