"""Column expressions for published reviews."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from studylog.functions.entries import AGAIN

# Published states. Every state except FIRST_STEP is the raw review_kind + 1.
FIRST_STEP = 0
LEARNING_STEP = 1
REVIEWING = 2
RELEARNING = 3

# Sentinel for elapsed_days and elapsed_seconds on a card's first step.
NO_GAP = -1

# A card is mature once its review interval reaches this many days.
MATURE_DAYS = 21


def is_first_step() -> Column:
    """Return whether the review is the first step in its card's published history."""
    return F.col("state") == FIRST_STEP


def is_recall_test() -> Column:
    """Return whether the review tests long-term recall: on a later day than the previous one."""
    return F.col("elapsed_days") >= 1


def is_recalled() -> Column:
    """Return whether the user recalled the card, even if the review was not a recall test."""
    return F.col("rating") > AGAIN


def is_passed_recall_test() -> Column:
    """Return whether the review is a recall test in which the user recalled the card."""
    return is_recall_test() & is_recalled()


def is_lapse() -> Column:
    """Return whether the review is a recall test in which the user failed to recall the card."""
    return is_recall_test() & ~is_recalled()
