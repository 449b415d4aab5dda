"""Explicit schemas for all tables that the library reads or writes.

A *review* is one answer to a *card*. A card is generated from a *note* and belongs to a *deck*. A
deck has a parent deck and a settings *preset*. Their ids are unique only within a ``user_id``.

*Raw* tables hold the entries of decoded exports, where ``pos`` is the position within the user's
list. *Published* tables hold cleaned rows whose ids are replaced by per-user surrogate keys.
"""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def long_schema(*names: str) -> StructType:
    """Build a schema of 64-bit integer columns with the given names."""
    return StructType([StructField(name, LongType()) for name in names])


USER_KEY = ("user_id",)
CARD_KEY = ("user_id", "card_id")
NOTE_KEY = ("user_id", "note_id")
DECK_KEY = ("user_id", "deck_id")
RAW_CARD_KEY = ("user_id", "cid")

REVIEW_ENTRY_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("cid", LongType()),
        StructField("usn", IntegerType()),
        StructField("button_chosen", LongType()),
        StructField("new_interval", IntegerType()),
        StructField("last_interval", IntegerType()),
        StructField("ease_factor", LongType()),
        StructField("taken_millis", LongType()),
        StructField("review_kind", IntegerType()),
    ]
)
CARD_ENTRY_SCHEMA = long_schema("id", "note_id", "deck_id")
DECK_ENTRY_SCHEMA = long_schema("id", "parent_id", "preset_id")

# The three lists in an export. Each becomes the published table of the same name.
ENTRY_SCHEMAS = {
    "revlogs": REVIEW_ENTRY_SCHEMA,
    "cards": CARD_ENTRY_SCHEMA,
    "decks": DECK_ENTRY_SCHEMA,
}
TABLES = tuple(ENTRY_SCHEMAS)

# Data columns of the published tables, excluding the user id and row position.
REVLOG_COLUMNS = (
    "card_id",
    "day_offset",
    "rating",
    "state",
    "duration",
    "elapsed_days",
    "elapsed_seconds",
)
PUBLISHED_COLUMNS = {
    "revlogs": REVLOG_COLUMNS,
    "cards": ("card_id", "note_id", "deck_id"),
    "decks": ("deck_id", "parent_id", "preset_id"),
}

# Columns of a review enriched with its card and deck attributes.
ATTRIBUTE_COLUMNS = ("note_id", "deck_id", "parent_id", "preset_id")
VIEW_COLUMNS = (*REVLOG_COLUMNS, "review_th", *ATTRIBUTE_COLUMNS)

FLAT_TABLE_SCHEMAS = {
    "export_files": StructType(
        [
            StructField("file_path", StringType()),
            StructField("modified_at", TimestampType()),
            StructField("payload", BinaryType()),
        ]
    ),
    "raw_reviews": StructType(
        [
            *long_schema("user_id", "pos"),
            *REVIEW_ENTRY_SCHEMA,
            *long_schema("next_day_at"),
        ]
    ),
    "raw_cards": StructType([*long_schema("user_id", "pos"), *CARD_ENTRY_SCHEMA]),
    "raw_decks": StructType([*long_schema("user_id", "pos"), *DECK_ENTRY_SCHEMA]),
    "pub_revlogs": long_schema("user_id", "row_pos", *REVLOG_COLUMNS),
    "pub_cards": long_schema("user_id", *PUBLISHED_COLUMNS["cards"]),
    "pub_decks": long_schema("user_id", *PUBLISHED_COLUMNS["decks"]),
    "subset_requests": StructType(
        [
            StructField("request_id", LongType()),
            StructField("table_name", StringType()),
            StructField("user_id", LongType()),
        ]
    ),
}
