"""Data quality checks for published tables, and a rebuild dry run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.functions.arithmetic import indicator, total, sum_columns
from studylog.functions.reviews import NO_GAP, is_first_step
from studylog.operators.measures import lag_value
from studylog.operators.sequences import transform_valid_reviews, surviving_reviews
from studylog.operators.stacking import stack_tables, union_all
from studylog.operators.windows import add_windows
from studylog.schemas import CARD_KEY, DECK_KEY, USER_KEY
from studylog.sources.exports import RawTables
from studylog.sources.tables import read_published, read_raw, read_table

VALID_RATINGS = (1, 4)

_LINK_COUNT_COLUMNS = (
    "n_reviews",
    "n_cards",
    "n_decks",
    "orphan_reviews",
    "orphan_cards",
    "unreviewed_cards",
    "repeated_card_ids",
    "repeated_deck_ids",
    "view_rows",
)
_CARD_VIOLATION_COLUMNS = ("bad_start_cards", "late_start_cards")
_ROW_VIOLATION_COLUMNS = ("bad_sentinels", "negative_gaps", "bad_ratings", "day_drops")


def audit_references(
    revlogs: DataFrame, cards: DataFrame, decks: DataFrame
) -> DataFrame:
    """Count rows, orphaned records, duplicate keys and expected joined view rows per user.

    The view's row count is derived by multiplying per-key counts, without materialising the view.
    """
    deck_counts = decks.groupBy(*DECK_KEY).agg(F.count("*").alias("n_decks"))
    card_counts = (
        cards.groupBy(*DECK_KEY, "card_id")
        .agg(F.count("*").alias("listings"))
        .join(deck_counts, list(DECK_KEY), "left")
        .groupBy(*CARD_KEY)
        .agg(
            F.sum("listings").alias("n_cards"),
            total(F.when(F.col("n_decks").isNull(), F.col("listings"))).alias(
                "orphan_cards"
            ),
            F.sum(F.col("listings") * F.coalesce("n_decks", F.lit(1))).alias("matches"),
        )
    )
    review_counts = revlogs.groupBy(*CARD_KEY).agg(F.count("*").alias("n_reviews"))
    card_stats = review_counts.join(card_counts, list(CARD_KEY), "full").withColumns(
        {
            "orphan_reviews": F.when(F.col("n_cards").isNull(), F.col("n_reviews")),
            "unreviewed_cards": F.when(F.col("n_reviews").isNull(), F.col("n_cards")),
            "repeated_card_ids": indicator(F.col("n_cards") > 1),
            "view_rows": F.col("n_reviews") * F.coalesce("matches", F.lit(1)),
        }
    )
    deck_stats = deck_counts.withColumn(
        "repeated_deck_ids", indicator(F.col("n_decks") > 1)
    )
    return (
        union_all([card_stats, deck_stats])
        .groupBy("user_id")
        .agg(*sum_columns(*_LINK_COUNT_COLUMNS))
    )


def audit_references_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity and key uniqueness across each user's published tables."""
    return audit_references(**read_published(spark, data_dir))


def audit_published_revlogs(revlogs: DataFrame) -> DataFrame:
    """Count violations of the review table's invariants per user.

    Consumers expect each card to start with its only first step, the only row with elapsed times
    of -1; ratings to range from 1 to 4; and day offsets to start at 0 and never decrease.
    """
    days = F.col("elapsed_days")
    seconds = F.col("elapsed_seconds")
    card_stats = (
        add_windows(
            revlogs, USER_KEY, ["row_pos"], previous_day=lag_value("day_offset")
        )
        .groupBy(*CARD_KEY)
        .agg(
            F.count_if(is_first_step()).alias("n_starts"),
            F.min_by(is_first_step(), "row_pos").alias("opens_with_start"),
            F.count_if(
                is_first_step() & ((days != NO_GAP) | (seconds != NO_GAP))
            ).alias("bad_sentinels"),
            F.count_if(~is_first_step() & (F.least(days, seconds) < 0)).alias(
                "negative_gaps"
            ),
            F.count_if(~F.col("rating").between(*VALID_RATINGS)).alias("bad_ratings"),
            F.count_if(F.col("day_offset") < F.col("previous_day")).alias("day_drops"),
            F.count("*").alias("n_reviews"),
            F.min("day_offset").alias("first_day"),
        )
    )
    user_stats = card_stats.groupBy("user_id").agg(
        *sum_columns("n_reviews"),
        F.count_if(F.col("n_starts") != 1).alias("bad_start_cards"),
        F.count_if(~F.col("opens_with_start")).alias("late_start_cards"),
        *sum_columns(*_ROW_VIOLATION_COLUMNS),
        F.min("first_day").alias("first_day"),
    )
    has_no_violations = (
        F.greatest(*_CARD_VIOLATION_COLUMNS, *_ROW_VIOLATION_COLUMNS) == 0
    )
    return user_stats.withColumn(
        "passed", has_no_violations & (F.col("first_day") == 0)
    )


def audit_published_revlogs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each user's published learning starts, elapsed times, ratings and day order."""
    return audit_published_revlogs(read_table(spark, data_dir, "pub_revlogs"))


def elapsed_corrections(revlogs: DataFrame) -> DataFrame:
    """Return reviews whose ``elapsed_days`` differs from the per-card value, ``own_days``.

    ``own_days`` is measured from the same card's previous review. The build measures from the
    previous entry in the export, which can belong to another card if the export is out of order.
    """
    expected_days = F.coalesce(
        F.col("day_offset") - F.col("previous_day"), F.lit(NO_GAP)
    )
    return (
        add_windows(
            revlogs, CARD_KEY, ["row_pos"], previous_day=lag_value("day_offset")
        )
        .withColumn("own_days", expected_days)
        .filter(F.col("elapsed_days") != F.col("own_days"))
        .select("user_id", "row_pos", "card_id", "state", "elapsed_days", "own_days")
    )


def elapsed_corrections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrections needed to match published ``elapsed_days`` to each card's history."""
    return elapsed_corrections(read_table(spark, data_dir, "pub_revlogs"))


def plan_rebuild(raw: RawTables, published: Mapping[str, DataFrame]) -> DataFrame:
    """Determine the action that a rebuild from the raw tables would take on each partition.

    The action is add, replace, keep or stale. Stale means the user is rebuilt but has no new rows
    in this table, so the old rows remain with encoded ids that no longer match the other tables.
    """
    retained_reviews = transform_valid_reviews(raw.reviews, surviving_reviews)
    sources = {
        "old_rows": published,
        "new_rows": {
            "revlogs": retained_reviews,
            "cards": raw.cards,
            "decks": raw.decks,
        },
        "raw_rows": {"revlogs": raw.reviews},
    }
    partition_keys = ("table_name", "user_id")
    counts = (
        union_all(
            stack_tables(tables).select(*partition_keys, F.lit(1).alias(count_column))
            for count_column, tables in sources.items()
        )
        .groupBy(*partition_keys)
        .agg(*sum_columns(*sources))
    )
    has_old = F.col("old_rows") > 0
    has_new = F.col("new_rows") > 0
    is_rebuilt = F.bool_or(has_new | (F.col("raw_rows") > 0)).over(
        Window.partitionBy("user_id")
    )
    action = (
        F.when(has_new & has_old, "replace")
        .when(has_new, "add")
        .when(is_rebuilt, "stale")
        .otherwise("keep")
    )
    return (
        counts.withColumn("action", action).filter(has_old | has_new).drop("raw_rows")
    )


def plan_rebuild_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of a rebuild on each partition, without writing anything."""
    return plan_rebuild(read_raw(spark, data_dir), read_published(spark, data_dir))
