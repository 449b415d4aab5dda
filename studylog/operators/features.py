"""The published review table: relative times, states and card codes instead of raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylog.functions.arithmetic import whole_units_between
from studylog.functions.entries import SECOND_MS, rollover_day
from studylog.functions.reviews import FIRST_STEP, NO_GAP, is_first_step
from studylog.operators.measures import group_min, position, lag_value, running_count
from studylog.operators.sequences import (
    is_last_start,
    transform_valid_reviews,
    surviving_reviews,
)
from studylog.operators.windows import Windows
from studylog.schemas import RAW_CARD_KEY, REVLOG_COLUMNS, USER_KEY


def build_revlogs(raw_reviews: DataFrame) -> DataFrame:
    """Build the review table from raw entries, removing absolute timestamps and raw ids.

    Each card keeps its latest learning sequence, and ``review_th`` numbers a user's rows in time
    order. Non-skewed users need only one shuffle.
    """
    reviews = transform_valid_reviews(raw_reviews, derive_features)
    return reviews.select("user_id", *REVLOG_COLUMNS, "review_th")


def derive_features(reviews: DataFrame, windows: Windows) -> DataFrame:
    """Return the retained reviews with the published columns, plus ``pos`` and ``cid``.

    Gaps are measured from the user's previous retained review in export order, regardless of card.
    If the export is ordered by card, this is the same card's previous review.
    """
    df = surviving_reviews(reviews, windows).select(
        *review_fields(),
        (F.col("pos") == F.col("history_pos")).alias("is_start"),
        published_state().alias("state"),
        rollover_day().alias("day"),
    )
    df = windows.add(
        windows.settle(df),
        USER_KEY,
        ["pos"],
        first_day=group_min("day"),
        previous_day=lag_value("day"),
        previous_time=lag_value("review_time"),
        cards_so_far=running_count(F.col("is_start")),
    )
    # A card's start is its first retained row, so the running count there is the card's rank.
    df = windows.add(df, RAW_CARD_KEY, ["pos"], card_rank=group_min("cards_so_far"))
    df = windows.add(df, USER_KEY, ["review_time", "pos"], review_th=position())

    seconds = whole_units_between(
        F.col("previous_time"), F.col("review_time"), SECOND_MS
    )
    gap_seconds = F.zeroifnull(seconds)
    gap_days = F.zeroifnull(F.col("day") - F.col("previous_day"))
    return df.withColumns(
        {
            "card_id": F.col("card_rank") - 1,
            "day_offset": F.col("day") - F.col("first_day"),
            "gap_days": gap_days,
            "gap_seconds": gap_seconds,
            "elapsed_days": mask_first_step_gap(gap_days),
            "elapsed_seconds": mask_first_step_gap(gap_seconds),
        }
    )


def review_fields() -> list[Column]:
    """Return the raw entry columns that pass through the build, under their published names."""
    return [
        F.col("user_id"),
        F.col("pos"),
        F.col("cid"),
        F.col("id").alias("review_time"),
        F.col("button_chosen").alias("rating"),
        F.col("taken_millis").alias("duration"),
    ]


def published_state() -> Column:
    """Return 0 for a card's last learning start, otherwise the review kind plus 1."""
    return F.when(is_last_start(), FIRST_STEP).otherwise(
        F.col("review_kind").cast("long") + 1
    )


def mask_first_step_gap(gap: Column) -> Column:
    """Return the published gap: -1 where the state is 0, otherwise ``gap``."""
    return F.when(is_first_step(), NO_GAP).otherwise(gap)
