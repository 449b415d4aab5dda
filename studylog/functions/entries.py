"""Column expressions for raw review entries.

An entry's ``id`` is its timestamp in epoch milliseconds, and ``next_day_at`` is the time, in epoch
seconds, at which the user's day rolls over. Nothing here depends on the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from studylog.functions.arithmetic import floor_divide, whole_units_between

SECOND_MS = 1_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
DAY_SECONDS = 86_400

# Dates are 32-bit day counts. The margin avoids overflow when truncating to the start of a month.
_MAX_EPOCH_DAY = 2**31 - 32

# Inactivity timeout: a longer gap between two answers ends a study session.
SESSION_GAP_MS = 1_800_000

# Values of review_kind that need special handling.
LEARNING = 0
REVIEW = 1
FILTERED = 3

# An unknown kind whose published state (review_kind + 1) collides with the first learning step.
UNKNOWN_KIND = -1

# The button that means "forgotten". Lower is unrated; higher is hard, good or easy.
AGAIN = 1


def is_rated() -> Column:
    """Return whether the user pressed an answer button."""
    return F.col("button_chosen") >= AGAIN


def is_practice() -> Column:
    """Return whether the entry is filtered-deck practice that does not reschedule the card."""
    return (F.col("review_kind") == FILTERED) & (F.col("ease_factor") == 0)


def is_valid_review() -> Column:
    """Return whether the entry is rated and is not a practice entry."""
    return is_rated() & ~is_practice()


def is_failed() -> Column:
    """Return whether the user failed to recall the card."""
    return F.col("button_chosen") == AGAIN


def is_correct() -> Column:
    """Return whether the user recalled the card."""
    return F.col("button_chosen") > AGAIN


def is_learning() -> Column:
    """Return whether the card was in the learning phase, as opposed to review or relearning."""
    return F.col("review_kind") == LEARNING


def has_rated_entry(entries_col: str, kind: int) -> Column:
    """Return whether an array column contains a rated entry of the given kind."""
    return F.exists(
        entries_col,
        lambda e: (e["button_chosen"] >= AGAIN) & (e["review_kind"] == kind),
    )


def is_after_rollover() -> Column:
    """Return whether the entry is at or after the user's rollover, and so postdates its export."""
    return floor_divide(F.col("id"), SECOND_MS) >= F.col("next_day_at")


def hour_of_day() -> Column:
    """Return the whole hours from the user's preceding daily rollover to the entry."""
    return floor_divide(
        F.pmod(_rollover_adjusted_seconds(), F.lit(DAY_SECONDS)), HOUR_MS // SECOND_MS
    )


def due_day() -> Column:
    """Return the entry's scheduled due day: 0 for the export day, negative if earlier."""
    due_seconds = _rollover_adjusted_seconds() + floor_divide(
        scheduled_wait_ms(), SECOND_MS
    )
    return (
        floor_divide(due_seconds, DAY_SECONDS)
        - floor_divide(F.col("next_day_at"), DAY_SECONDS)
        + 1
    )


def _rollover_adjusted_seconds() -> Column:
    """Return the entry's epoch seconds, shifted so days start at the rollover. Cannot overflow."""
    return floor_divide(F.col("id"), SECOND_MS) - F.pmod(
        "next_day_at", F.lit(DAY_SECONDS)
    )


def rollover_day() -> Column:
    """Return the whole days from the rollover time to the entry.

    Published days truncate toward zero, so day 0 spans both sides of the rollover.
    """
    return whole_units_between(
        F.col("next_day_at"), F.col("id"), DAY_MS, start_scale=SECOND_MS
    )


def utc_date() -> Column:
    """Return the entry's UTC date, or null if its timestamp is outside the supported range."""
    epoch_day = floor_divide(F.col("id"), DAY_MS)
    return F.date_from_unix_date(
        F.when(F.abs(epoch_day) <= _MAX_EPOCH_DAY, epoch_day).cast("int")
    )


def scheduled_wait_ms() -> Column:
    """Convert ``new_interval`` (days if positive, seconds if negative) to milliseconds."""
    interval = F.col("new_interval").cast("long")
    return F.when(interval > 0, interval * DAY_MS).otherwise(-interval * SECOND_MS)


def time_ordered_struct(*columns: str) -> Column:
    """Wrap the columns in a struct whose min and max are a group's earliest and latest entry."""
    return F.struct("id", "pos", *columns)
