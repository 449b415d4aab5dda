"""Process new reviews incrementally, using state saved from earlier entries.

The build rules need only one state row per user and one per card:

====  ==========================================================================================
user  last valid entry's position and kind, last retained review's time and day, card count
card  whether it has been seen, and its code if it is retained
====  ==========================================================================================

This state is sufficient unless an entry is *late* (positioned before one already processed) or
*resets* a previously retained card. Both cases change earlier rows, and are flagged in ``breaks``
as invalidating the user's history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylog.functions.arithmetic import whole_units_between
from studylog.functions.entries import (
    UNKNOWN_KIND,
    LEARNING,
    SECOND_MS,
    is_learning,
    rollover_day,
)
from studylog.operators.features import (
    published_state,
    review_fields,
    mask_first_step_gap,
)
from studylog.operators.lookups import join_aggregate
from studylog.operators.measures import (
    group_max,
    group_min,
    previous_non_null,
    lag_value,
    running_count,
)
from studylog.operators.windows import Windows, plan_by_user
from studylog.schemas import RAW_CARD_KEY, USER_KEY, long_schema
from studylog.session import num_partitions_for_sort

# Allow a join on user and card to reuse a partitioning by user alone.
COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

USER_STATE_SCHEMA = long_schema(
    "user_id", "last_pos", "last_kind", "last_time", "last_day", "n_cards"
)
CARD_STATE_SCHEMA = long_schema("user_id", "cid", "code")

# Columns of a retained review that are final unless a later entry invalidates the user's history.
FINALISED_COLUMNS = (
    *("user_id", "pos", "review_time", "day", "card_id"),
    *("rating", "state", "duration", "elapsed_days", "elapsed_seconds"),
)


def process_incremental_reviews(
    reviews: DataFrame, user_states: DataFrame, card_states: DataFrame
) -> DataFrame:
    """Derive `FINALISED_COLUMNS`, ``survives`` and ``breaks`` for a batch of stored, valid reviews.

    With empty state, the retained reviews match a full build over this batch alone. Under
    `COPARTITION_SETTINGS`, the reviews of non-skewed users need only one shuffle.
    """
    seen_cards = card_states.withColumn("was_seen", F.lit(True))
    n_partitions = num_partitions_for_sort(reviews)

    def join_state_and_derive(rows: DataFrame, windows: Windows) -> DataFrame:
        for state, join_keys in (
            (seen_cards, list(RAW_CARD_KEY)),
            (user_states, list(USER_KEY)),
        ):
            if windows.has_hot_groups:
                rows = join_aggregate(
                    rows, state.filter(windows.maybe_hot), join_keys, "left"
                )
            else:
                rows = rows.join(
                    state.repartition(n_partitions, *USER_KEY).hint("merge"),
                    join_keys,
                    "left",
                )
        return _derive_review_columns(
            windows.settle(_flag_retained_reviews(windows.settle(rows), windows)),
            windows,
        )

    derived = plan_by_user(reviews).chain(reviews, join_state_and_derive)
    state_columns = [
        "cid",
        "review_kind",
        "was_seen",
        "code",
        *user_states.drop("user_id").columns,
    ]
    return derived.select(*FINALISED_COLUMNS, "survives", "breaks", *state_columns)


def _flag_retained_reviews(rows: DataFrame, windows: Windows) -> DataFrame:
    pos = F.col("pos")
    rows = windows.add(rows, USER_KEY, ["pos"], previous_kind=lag_value("review_kind"))
    is_restart = is_learning() & (F.coalesce("previous_kind", "last_kind") != LEARNING)
    rows = windows.add(
        rows.withColumn("restart_pos", F.when(is_restart, pos)),
        RAW_CARD_KEY,
        ["pos"],
        opening=group_min(F.when(F.isnull("was_seen"), F.struct("pos", "review_kind"))),
        last_restart_pos=group_max("restart_pos"),
    )
    first_pos_by_kind = {
        kind: F.when(F.col("opening.review_kind") == kind, F.col("opening.pos"))
        for kind in (LEARNING, UNKNOWN_KIND)
    }
    last_start_pos = F.coalesce("last_restart_pos", first_pos_by_kind[LEARNING])
    history_pos = F.coalesce(last_start_pos, first_pos_by_kind[UNKNOWN_KIND])
    is_late = pos <= F.col("last_pos")
    is_reset = F.isnotnull("restart_pos") & F.isnotnull("code")
    return rows.withColumns(
        {
            "last_start_pos": last_start_pos,
            "is_start": pos.eqNullSafe(history_pos),
            "survives": F.coalesce(pos >= history_pos, F.isnotnull("code")),
            "breaks": F.coalesce(is_late, F.lit(False)) | is_reset,
            "day": rollover_day(),
        }
    )


def _derive_review_columns(rows: DataFrame, windows: Windows) -> DataFrame:
    rows = windows.add(
        rows,
        USER_KEY,
        ["pos"],
        before=previous_non_null(F.when(F.col("survives"), F.struct("id", "day"))),
        new_cards=running_count(F.col("is_start")),
    )
    new_code = F.when(
        F.col("is_start"), F.zeroifnull("n_cards") + F.col("new_cards") - 1
    )
    rows = windows.add(rows, RAW_CARD_KEY, ["pos"], new_code=group_max(new_code))
    seconds = whole_units_between(
        F.coalesce("before.id", "last_time"), F.col("id"), SECOND_MS
    )
    days = F.col("day") - F.coalesce("before.day", "last_day")
    return rows.select(
        *rows.drop("user_id", "pos", "cid").columns,
        *review_fields(),
        published_state().alias("state"),
        F.coalesce("new_code", "code").alias("card_id"),
    ).withColumns(
        {
            "elapsed_days": mask_first_step_gap(F.zeroifnull(days)),
            "elapsed_seconds": mask_first_step_gap(F.zeroifnull(seconds)),
        }
    )


def get_user_states(
    processed_reviews: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Aggregate `process_incremental_reviews` output into `USER_STATE_SCHEMA` rows.

    Any ``passthrough_columns`` are included as well, and must be constant per user.
    """
    retained_pos = F.when(F.col("survives"), F.col("pos"))
    return processed_reviews.groupBy("user_id", *passthrough_columns).agg(
        F.max("pos").alias("last_pos"),
        F.max_by("review_kind", "pos").cast("long").alias("last_kind"),
        F.coalesce(F.max_by("review_time", retained_pos), F.max("last_time")).alias(
            "last_time"
        ),
        F.coalesce(F.max_by("day", retained_pos), F.max("last_day")).alias("last_day"),
        F.zeroifnull(F.greatest(F.max("card_id") + 1, F.max("n_cards"))).alias(
            "n_cards"
        ),
    )


def get_changed_card_states(processed_reviews: DataFrame) -> DataFrame:
    """Return `CARD_STATE_SCHEMA` rows for cards that are new or were newly assigned a code.

    Expects the output of `process_incremental_reviews`.
    """
    changed = processed_reviews.filter(
        F.isnull("was_seen") | ~F.col("card_id").eqNullSafe(F.col("code"))
    )
    return changed.select(*RAW_CARD_KEY, F.col("card_id").alias("code")).distinct()
