"""Forecast expected daily reviews, including all repeats after passes and failures.

A card that keeps passing follows one sequence of growing intervals. Each failure restarts the
sequence at an interval of one day, and the restarted sequence is the same for all of a user's cards
with the same ease. The outcome tree therefore reduces to a renewal equation, which is solved
exactly, day by day. The equation is linear in the cards, so any subset can be forecast
independently and a large user can be split across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.analytics.schedule import get_cards_with_latest_entry
from studylog.functions.arithmetic import share
from studylog.functions.entries import REVIEW, due_day, is_correct, is_rated
from studylog.operators.lookups import join_aggregate
from studylog.session import pickle_module_by_value, num_partitions_for_shuffle
from studylog.sources.tables import read_tables

pickle_module_by_value(__name__)

FORECAST_DAYS = 365

# Ease factors are in thousandths. The default ease replaces any ease that would shrink intervals,
# and the default pass rate applies to users with no recall tests.
UNIT_EASE, DEFAULT_EASE = 1000, 2500
DEFAULT_PASS_RATE = 0.9

_CARD_GROUP_BATCH_SIZE = 4096


def forecast_workload(
    raw_reviews: DataFrame, raw_cards: DataFrame, n_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast daily reviews for each user with scheduled cards, starting on the export day.

    ``n_first`` counts the cards due that day; overdue cards count on day 0. Each review passes at
    the user's historical pass rate. A pass multiplies the interval by the card's ease, rounded up,
    and a failure resets it to one day. ``expected_reviews`` includes all these repeats.
    """
    # Values beyond the forecast horizon are equivalent, so cap them to keep products small.
    ease = F.when(F.col("ease_factor") < UNIT_EASE, DEFAULT_EASE).otherwise(
        F.col("ease_factor")
    )
    cards = get_cards_with_latest_entry(raw_reviews, raw_cards).filter(
        F.col("new_interval") != 0
    )
    card_groups = cards.groupBy(
        "user_id",
        F.least(ease, F.lit(UNIT_EASE * n_days)).alias("ease"),
        F.least(F.greatest(due_day(), F.lit(0)), F.lit(n_days)).alias("day"),
        F.least(F.greatest("new_interval", F.lit(1)), F.lit(n_days))
        .cast("long")
        .alias("interval"),
    ).agg(F.count("*").alias("n_cards"))
    tests = raw_reviews.filter((F.col("review_kind") == REVIEW) & is_rated())
    pass_rates = tests.groupBy("user_id").agg(share(is_correct()).alias("rate"))

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CARD_GROUP_BATCH_SIZE):
                yield _forecast_batch(
                    batch.slice(start, _CARD_GROUP_BATCH_SIZE), n_days
                )

    partial_forecasts = (
        join_aggregate(card_groups, pass_rates, "user_id", "left")
        .fillna({"rate": DEFAULT_PASS_RATE})
        .repartition(
            num_partitions_for_shuffle(raw_cards),
            "user_id",
            F.floor(F.col("ease") / UNIT_EASE),
        )
        .sortWithinPartitions("user_id", "ease")
        .mapInArrow(
            forecast_partition,
            "user_id long, forecast_day long, n_first long, expected double",
        )
    )
    return partial_forecasts.groupBy("user_id", "forecast_day").agg(
        F.sum("n_first").alias("n_first"), F.sum("expected").alias("expected_reviews")
    )


def _forecast_batch(card_groups: pa.RecordBatch, n_days: int) -> pa.RecordBatch:
    """Forecast daily reviews per user for a batch of card groups sorted by user and ease."""
    names = ("user_id", "ease", "rate", "day", "interval", "n_cards")
    user, ease, pass_rate, day, interval, n_cards = (
        card_groups[name].to_numpy() for name in names
    )
    is_user_start = np.append(True, user[1:] != user[:-1])
    is_group_start = is_user_start | np.append(True, ease[1:] != ease[:-1])
    group = np.cumsum(is_group_start) - 1
    group_starts = np.flatnonzero(is_group_start)

    # Rows are days and columns are (user, ease) groups.
    due, reviews, after_failure = np.zeros((3, n_days + 1, len(group_starts)))
    np.add.at(due, (day, group), n_cards)
    _accumulate_expected_reviews(
        reviews[:n_days], group, day, interval, ease, pass_rate, n_cards
    )
    ones = np.ones_like(group_starts)
    pass_rate = pass_rate[group_starts]
    _accumulate_expected_reviews(
        after_failure[:n_days],
        group[group_starts],
        ones,
        ones,
        ease[group_starts],
        pass_rate,
        1 - pass_rate,
    )
    for forecast_day in range(1, n_days):
        reviews[forecast_day] += np.einsum(
            "dg,dg->g", reviews[:forecast_day], after_failure[forecast_day:0:-1]
        )

    n_first, expected = (
        np.add.reduceat(counts[:n_days], group[is_user_start], axis=1).T.ravel()
        for counts in (due, reviews)
    )
    return pa.record_batch(
        {
            "user_id": np.repeat(user[is_user_start], n_days),
            "forecast_day": np.tile(np.arange(n_days), is_user_start.sum()),
            "n_first": n_first.astype(np.int64),
            "expected": expected,
        }
    )


def _accumulate_expected_reviews(
    counts: np.ndarray, group, day, interval, ease, pass_rate, weight
) -> None:
    """Add ``weight`` to ``counts`` on each review day, scaling by ``pass_rate`` after each pass."""
    while len(day):
        in_horizon = day < len(counts)
        group, day, interval, ease, pass_rate, weight = (
            column[in_horizon]
            for column in (group, day, interval, ease, pass_rate, weight)
        )
        np.add.at(counts, (day, group), weight)
        interval = -(-interval * ease // UNIT_EASE)
        day, weight = day + interval, weight * pass_rate


def forecast_workload_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each user's reviews for every day of the coming year, repeats included."""
    return forecast_workload(*read_tables(spark, data_dir, "raw_reviews", "raw_cards"))
