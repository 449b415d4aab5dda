"""Learning sequences: where a card's history starts, and which part of it is published.

A card that is reset is learned again, and only its latest learning sequence reflects the user's
current memory state. All ordering is by ``pos``, the position in the export, not by timestamp.

Functions that take a `Windows` are transforms for `Windows.chain` and expect it to be keyed by user.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylog.functions.entries import (
    UNKNOWN_KIND,
    LEARNING,
    is_valid_review,
    is_learning,
)
from studylog.operators.measures import (
    group_max,
    group_min,
    position,
    lag_value,
    running_count,
)
from studylog.operators.windows import Windows, plan_windows
from studylog.schemas import RAW_CARD_KEY, USER_KEY


def valid_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Filter out unrated and practice entries, so they never count as a previous review."""
    return raw_reviews.filter(is_valid_review())


def transform_valid_reviews(
    raw_reviews: DataFrame, transform: Callable[[DataFrame, Windows], DataFrame]
) -> DataFrame:
    """Apply a per-user transform to the valid reviews."""
    reviews = valid_reviews(raw_reviews)
    return plan_windows(raw_reviews, USER_KEY).chain(reviews, transform)


def locate_last_starts(reviews: DataFrame, windows: Windows) -> DataFrame:
    """Add ``card_index``, ``is_learn_start`` and the ``last_start_pos`` of the review's card.

    A learning review starts a sequence if it is its card's first review, or if the user's
    previous review, on any card, was not a learning review. ``last_start_pos`` is null for
    a card that has no start. ``history_pos`` is where the card's published history begins: at its
    last start or, if it has none and its first review is of the unknown kind -1, at that review.
    """
    df = windows.add(
        _mark_candidates(reviews, windows),
        RAW_CARD_KEY,
        ["pos"],
        card_index=position(),
        first_pos=group_min("pos"),
        first_learning_pos=group_min("learning_pos"),
        first_kindless_pos=group_min("kindless_pos"),
        last_restart_pos=group_max("restart_pos"),
    )
    is_initial_start = is_learning() & (F.col("pos") == F.col("first_pos"))
    is_learn_start = is_initial_start | F.col("restart_pos").isNotNull()
    position_cols = {"last_start_pos": _last_start_pos(), "history_pos": _history_pos()}
    return df.withColumns({"is_learn_start": is_learn_start, **position_cols})


def history_starts(reviews: DataFrame, windows: Windows) -> DataFrame:
    """Return one row per retained card, with the ``pos`` of its first retained review."""
    cards_df = (
        _mark_candidates(reviews, windows)
        .groupBy(*RAW_CARD_KEY)
        .agg(
            F.min("pos").alias("first_pos"),
            F.min("learning_pos").alias("first_learning_pos"),
            F.min("kindless_pos").alias("first_kindless_pos"),
            F.max("restart_pos").alias("last_restart_pos"),
        )
    )
    return cards_df.select(*RAW_CARD_KEY, _history_pos().alias("pos")).dropna()


def _mark_candidates(reviews: DataFrame, windows: Windows) -> DataFrame:
    """Copy ``pos`` into marker columns for learning, restart and unknown-kind reviews.

    A restart is a learning review that follows a review of another kind.
    """
    df = windows.add(reviews, USER_KEY, ["pos"], previous_kind=lag_value("review_kind"))
    learning_pos = F.when(is_learning(), F.col("pos"))
    restart_pos = F.when(F.col("previous_kind") != LEARNING, learning_pos)
    unknown_kind_pos = F.when(F.col("review_kind") == UNKNOWN_KIND, F.col("pos"))
    return df.withColumns(
        {
            "learning_pos": learning_pos,
            "restart_pos": restart_pos,
            "kindless_pos": unknown_kind_pos,
        }
    )


def _last_start_pos() -> Column:
    initial_pos = F.when(
        F.col("first_learning_pos") == F.col("first_pos"), F.col("first_pos")
    )
    return F.coalesce("last_restart_pos", initial_pos)


def _history_pos() -> Column:
    initial_pos = F.when(
        F.col("first_kindless_pos") == F.col("first_pos"), F.col("first_pos")
    )
    return F.coalesce(_last_start_pos(), initial_pos)


def survives() -> Column:
    """Check if a review is in its card's latest learning sequence. Needs `locate_last_starts`."""
    return F.coalesce(F.col("pos") >= F.col("last_start_pos"), F.lit(False))


def is_last_start() -> Column:
    """Check if a review starts its card's latest learning sequence. Needs `locate_last_starts`."""
    return F.col("pos") == F.col("last_start_pos")


def surviving_reviews(reviews: DataFrame, windows: Windows) -> DataFrame:
    """Keep each card's reviews from ``history_pos`` onward, dropping cards where it is null."""
    return locate_last_starts(reviews, windows).filter(
        F.col("pos") >= F.col("history_pos")
    )


def number_sequences(reviews: DataFrame, windows: Windows) -> DataFrame:
    """Locate sequence starts and number them across the user's entire export.

    ``sequence_group`` is the running count of the user's starts. ``last_learn_start`` is that count
    at the card's last start, or 0 if it has none.
    """
    df = windows.settle(locate_last_starts(reviews, windows))
    df = windows.add(
        df, USER_KEY, ["pos"], sequence_group=running_count(F.col("is_learn_start"))
    )
    group_at_start = F.when(F.col("is_learn_start"), F.col("sequence_group")).otherwise(
        0
    )
    return windows.add(
        df, RAW_CARD_KEY, ["pos"], last_learn_start=group_max(group_at_start)
    )
