"""Point-in-time card history features and per-user holdout splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylog.functions.arithmetic import truncating_divide, indicator
from studylog.functions.memory import clamp
from studylog.functions.reviews import is_lapse, is_passed_recall_test, is_recalled
from studylog.operators.measures import group_sum, previous_non_null, running_sum
from studylog.operators.windows import Windows
from studylog.schemas import CARD_KEY, USER_KEY

# The last 1 / HOLDOUT_DIVISOR of each user's rows is held out for evaluation.
HOLDOUT_DIVISOR = 5

_EASY_RATING = 4


def with_card_history(revlogs: DataFrame, windows: Windows) -> DataFrame:
    """Add features from the card's prior reviews, excluding the current one to avoid label leakage.

    ``passes`` and ``fails`` count successful and failed recalls, and ``tests_passed`` counts passes
    after an interval of at least a day. ``effort`` sums each rating's distance below "easy".
    ``proven_days`` is the interval of the latest recall test if it was passed, otherwise 0.
    """
    increments = {
        "passes": indicator(is_recalled()),
        "fails": indicator(~is_recalled()),
        "tests_passed": indicator(is_passed_recall_test()),
        "effort": _EASY_RATING - clamp(F.col("rating"), 1, _EASY_RATING),
    }
    passed_interval = F.when(is_passed_recall_test(), F.col("elapsed_days")).when(
        is_lapse(), 0
    )
    running_sums = {name: running_sum(value) for name, value in increments.items()}
    return (
        windows.add(
            revlogs,
            CARD_KEY,
            ["row_pos"],
            **running_sums,
            proven_days=previous_non_null(passed_interval)
        )
        .withColumns({name: F.col(name) - value for name, value in increments.items()})
        .fillna(0, ["proven_days"])
    )


def with_holdout(rows: DataFrame, windows: Windows, **sum_exprs: Column) -> DataFrame:
    """Add a ``held_out`` flag marking the last fifth of each user's rows, rounded down.

    ``n_earlier`` counts the user's preceding rows, and each of ``sum_exprs`` is summed over them.
    """
    increments = {"n_earlier": F.lit(1), **sum_exprs}
    running_sums = {name: running_sum(value) for name, value in increments.items()}
    n_rows = F.col("n_rows")
    n_train = n_rows - truncating_divide(n_rows, HOLDOUT_DIVISOR)
    return (
        windows.add(
            rows, USER_KEY, ["row_pos"], **running_sums, n_rows=group_sum(F.lit(1))
        )
        .withColumns({name: F.col(name) - value for name, value in increments.items()})
        .withColumn("held_out", F.col("n_earlier") >= n_train)
    )
