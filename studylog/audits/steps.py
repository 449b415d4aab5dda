"""Debugging queries for the intermediate steps of the build and the review view.

Each query runs the production operators up to one step and returns that step's output with the
key of the source entry. Use them to trace how a value, such as a review's elapsed time, was
derived. Spark prunes unused work, so inspecting an early step does not run the later ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.functions.entries import rollover_day
from studylog.operators.features import build_revlogs, derive_features, review_fields
from studylog.operators.keys import (
    CARD_ID_COLUMNS,
    DECK_ID_COLUMNS,
    CARD_NOTE_ID,
    IdColumn,
    assign_first_seen_codes,
    rekey_cards,
    rekey_decks,
)
from studylog.operators.sequences import (
    is_last_start,
    locate_last_starts,
    number_sequences,
    transform_valid_reviews,
    surviving_reviews,
    valid_reviews,
)
from studylog.operators.views import attach_attributes, card_attributes, number_reviews
from studylog.operators.windows import plan_by_user
from studylog.sources.tables import read_table, read_tables

_ENTRY_KEY_COLUMNS = ("user_id", "pos", "cid")


def _read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_reviews")


def _select_review_features(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    reviews = transform_valid_reviews(
        _read_raw_reviews(spark, data_dir), derive_features
    )
    return reviews.select(*_ENTRY_KEY_COLUMNS, *columns)


def _rename_to_published_columns(
    entries: DataFrame, id_columns: tuple[IdColumn, ...]
) -> DataFrame:
    renamed = [
        F.col(column.raw_name).alias(column.published_name) for column in id_columns
    ]
    return entries.select("user_id", "pos", *renamed)


def filter_valid_reviews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out unrated and practice entries from the raw reviews."""
    return valid_reviews(_read_raw_reviews(spark, data_dir))


def project_reviews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns that the build uses from the valid reviews."""
    reviews = valid_reviews(_read_raw_reviews(spark, data_dir)).select(
        *review_fields(), "review_kind"
    )
    return reviews.withColumnsRenamed({"cid": "card_id", "review_kind": "state"})


def project_cards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the card columns to their published names, keeping the raw ids."""
    return _rename_to_published_columns(
        read_table(spark, data_dir, "raw_cards"), CARD_ID_COLUMNS
    )


def project_decks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the deck columns to their published names, keeping the raw ids."""
    return _rename_to_published_columns(
        read_table(spark, data_dir, "raw_decks"), DECK_ID_COLUMNS
    )


def card_review_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each card's valid reviews from 1, in export order."""
    reviews = transform_valid_reviews(
        _read_raw_reviews(spark, data_dir), locate_last_starts
    )
    return reviews.select(*_ENTRY_KEY_COLUMNS, "card_index")


def flag_learn_start_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the valid reviews that start a learning sequence."""
    reviews = transform_valid_reviews(
        _read_raw_reviews(spark, data_dir), locate_last_starts
    )
    return reviews.select(*_ENTRY_KEY_COLUMNS, "review_kind", "is_learn_start")


def sequence_group_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of learning starts over each user's valid reviews."""
    reviews = transform_valid_reviews(
        _read_raw_reviews(spark, data_dir), number_sequences
    )
    return reviews.select(*_ENTRY_KEY_COLUMNS, "sequence_group")


def last_learn_start_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and sequence number of each card's last learning start."""
    reviews = transform_valid_reviews(
        _read_raw_reviews(spark, data_dir), number_sequences
    )
    last_learn_start = F.col("sequence_group").alias("last_learn_start")
    return reviews.filter(is_last_start()).select(*_ENTRY_KEY_COLUMNS, last_learn_start)


def attach_last_learn_start_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid review with the sequence number of its card's last start, or 0 if none."""
    reviews = transform_valid_reviews(
        _read_raw_reviews(spark, data_dir), number_sequences
    )
    return reviews.select(*_ENTRY_KEY_COLUMNS, "last_learn_start")


def keep_last_sequence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews before each card's last start; cards without a start keep all their reviews."""
    reviews = transform_valid_reviews(
        _read_raw_reviews(spark, data_dir), number_sequences
    )
    return reviews.filter(F.col("sequence_group") >= F.col("last_learn_start")).select(
        *_ENTRY_KEY_COLUMNS
    )


def drop_incomplete_histories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews retained after also dropping cards without a learning start."""
    return transform_valid_reviews(
        _read_raw_reviews(spark, data_dir), surviving_reviews
    ).select(*_ENTRY_KEY_COLUMNS)


def recode_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each retained review's published state: 0 for the start, else review_kind + 1."""
    return _select_review_features(spark, data_dir, "state")


def rollover_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the whole days from the user's rollover to each entry, truncating toward zero."""
    return _read_raw_reviews(spark, data_dir).select(
        *_ENTRY_KEY_COLUMNS, rollover_day().alias("day")
    )


def rebase_day_offset_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retained review's day offset from the user's earliest retained review."""
    return _select_review_features(spark, data_dir, "day", "day_offset")


def elapsed_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the day boundaries since the user's previous retained review of any card."""
    return _select_review_features(spark, data_dir, "gap_days")


def elapsed_seconds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the whole seconds since the user's previous retained review of any card."""
    return _select_review_features(spark, data_dir, "gap_seconds")


def first_review_sentinel_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both elapsed columns as published, with the -1 sentinel at each card's first step."""
    return _select_review_features(
        spark, data_dir, "state", "elapsed_days", "elapsed_seconds"
    )


def rekey_review_cards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and encoded card id of each retained review."""
    return _select_review_features(spark, data_dir, "card_id")


def sort_reviews_by_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retained review's position in export order and in chronological order."""
    return _select_review_features(spark, data_dir, "review_time", "review_th")


def project_public_revlogs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the published review table (no raw ids or timestamps) without writing it."""
    return build_revlogs(_read_raw_reviews(spark, data_dir))


def factorize_first_seen_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the note ids of the raw cards in order of first appearance."""
    return assign_first_seen_codes(
        read_table(spark, data_dir, "raw_cards"), CARD_NOTE_ID
    )


def rekey_cards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded ids to publish for each raw card row."""
    tables = read_tables(spark, data_dir, "raw_reviews", "raw_cards")
    return rekey_cards(*tables, plan_by_user(*tables))


def rekey_decks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded ids to publish for each raw deck row."""
    tables = read_tables(spark, data_dir, "raw_cards", "raw_decks")
    return rekey_decks(*tables, plan_by_user(*tables))


def review_ordinal_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's published reviews from 1, in stored order."""
    return number_reviews(read_table(spark, data_dir, "pub_revlogs"))


def join_reviews_cards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each published review to its card's note and deck ids, null if the card was deleted."""
    return attach_attributes(*read_tables(spark, data_dir, "pub_revlogs", "pub_cards"))


def join_reviews_decks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each published review to its card's attributes and its deck's parent and preset."""
    revlogs, cards, decks = read_tables(
        spark, data_dir, "pub_revlogs", "pub_cards", "pub_decks"
    )
    return attach_attributes(revlogs, card_attributes(cards, decks))
