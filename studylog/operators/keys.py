"""Pseudonymous ids: sequential zero-based codes per user, in order of first occurrence.

Each kind of id shares one code sequence across tables, so that re-keyed tables still join. Codes
are assigned column by column, each in ``pos`` order:

======  ============================================================
card    the cards of retained reviews, then the card list
note    the notes in the card list
deck    the decks in the card list, the deck list, then its parents
preset  the presets in the deck list
======  ============================================================

Id columns are unpivoted to one row per *mention* (an occurrence of an id). All kinds are encoded in
the same two windows and then pivoted back, so no dictionary has to be joined or broadcast.

Any `Windows` argument must be planned by user over the raw tables passed to the same function.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylog.operators.measures import group_min, running_count
from studylog.operators.sequences import history_starts, valid_reviews
from studylog.operators.windows import Windows, plan_by_user
from studylog.schemas import USER_KEY


class IdColumn(NamedTuple):
    """A raw id column with its kind, encoding order in that kind (``turn``) and published name."""

    raw_name: str
    id_kind: str
    turn: int
    published_name: str


REVIEW_CARD_ID = IdColumn("cid", "card", 0, "card_id")
CARD_LIST_ID = IdColumn("id", "card", 1, "card_id")
CARD_NOTE_ID = IdColumn("note_id", "note", 0, "note_id")
CARD_DECK_ID = IdColumn("deck_id", "deck", 0, "deck_id")
DECK_LIST_ID = IdColumn("id", "deck", 1, "deck_id")
DECK_PARENT_ID = IdColumn("parent_id", "deck", 2, "parent_id")
DECK_PRESET_ID = IdColumn("preset_id", "preset", 0, "preset_id")

CARD_ID_COLUMNS = (CARD_LIST_ID, CARD_NOTE_ID, CARD_DECK_ID)
DECK_ID_COLUMNS = (DECK_LIST_ID, DECK_PARENT_ID, DECK_PRESET_ID)


def rekey_cards(
    raw_reviews: DataFrame, raw_cards: DataFrame, windows: Windows
) -> DataFrame:
    """Encode the ids of each card list entry by ``pos``, using the review table's card codes."""
    return rekey_cards_from_starts(
        _get_history_starts(raw_reviews, windows), raw_cards, windows
    )


def rekey_cards_from_starts(
    starts: DataFrame, raw_cards: DataFrame, windows: Windows
) -> DataFrame:
    """Like `rekey_cards`, but take the ``cid`` and ``pos`` of each card's first retained review."""
    mentions = _unpivot_ids(starts, [REVIEW_CARD_ID]).unionByName(
        _unpivot_ids(raw_cards, CARD_ID_COLUMNS)
    )
    return _rekey(windows.settle(mentions), CARD_ID_COLUMNS, windows)


def rekey_decks(
    raw_cards: DataFrame, raw_decks: DataFrame, windows: Windows
) -> DataFrame:
    """Encode the ids of each deck list entry by ``pos``, using the card table's deck codes.

    Raw id 0 is not special-cased, so a top-level deck's parent gets a code that matches no deck.
    """
    decks_in_use = raw_cards.groupBy("user_id", "deck_id").agg(
        F.min("pos").alias("pos")
    )
    mentions = _unpivot_ids(decks_in_use, [CARD_DECK_ID]).unionByName(
        _unpivot_ids(raw_decks, DECK_ID_COLUMNS)
    )
    return _rekey(windows.settle(mentions), DECK_ID_COLUMNS, windows)


def id_dictionary(
    raw_reviews: DataFrame, raw_cards: DataFrame, raw_decks: DataFrame
) -> DataFrame:
    """Map raw ids to codes per user and kind. Keep this private: it reverses pseudonymisation."""
    windows = plan_by_user(raw_reviews, raw_cards, raw_decks)
    mentions = windows.settle(
        _unpivot_ids(_get_history_starts(raw_reviews, windows), [REVIEW_CARD_ID])
        .unionByName(_unpivot_ids(raw_cards, CARD_ID_COLUMNS))
        .unionByName(_unpivot_ids(raw_decks, DECK_ID_COLUMNS))
    )
    encoded = windows.remeasure(mentions).chain(mentions, _assign_id_codes)
    return encoded.filter("is_first").select("user_id", "id_kind", "raw_id", "code")


def assign_first_seen_codes(rows: DataFrame, column: IdColumn) -> DataFrame:
    """Encode a single column, returning ``user_id``, ``pos``, ``raw_id`` and ``code`` per row."""
    encoded = plan_by_user(rows).chain(_unpivot_ids(rows, [column]), _assign_id_codes)
    return encoded.select("user_id", "pos", "raw_id", "code")


def _unpivot_ids(rows: DataFrame, columns: Sequence[IdColumn]) -> DataFrame:
    mentions = [
        F.struct(
            F.lit(column.id_kind).alias("id_kind"),
            F.lit(column.turn).alias("turn"),
            F.col(column.raw_name).alias("raw_id"),
        )
        for column in columns
    ]
    return rows.select("user_id", "pos", F.inline(F.array(*mentions)))


def _get_history_starts(raw_reviews: DataFrame, windows: Windows) -> DataFrame:
    return windows.chain(valid_reviews(raw_reviews), history_starts)


def _assign_id_codes(mentions: DataFrame, windows: Windows) -> DataFrame:
    sort_key = F.struct("turn", "pos")
    rows = windows.add(
        mentions,
        [*USER_KEY, "id_kind", "raw_id"],
        ["turn", "pos"],
        first_place=group_min(sort_key),
    )
    rows = windows.settle(rows.withColumn("is_first", sort_key == F.col("first_place")))
    rows = windows.add(
        rows,
        [*USER_KEY, "id_kind"],
        ["first_place", "turn", "pos"],
        ids_so_far=running_count(F.col("is_first")),
    )
    return rows.withColumn("code", F.col("ids_so_far") - 1)


def _rekey(
    mentions: DataFrame, columns: Sequence[IdColumn], windows: Windows
) -> DataFrame:
    """Encode the mentions and pivot those from ``columns`` back to one row per list entry."""
    column_filters = {
        column.published_name: (F.col("id_kind") == column.id_kind)
        & (F.col("turn") == column.turn)
        for column in columns
    }
    code_aggs = [
        F.max(F.when(condition, F.col("code"))).alias(name)
        for name, condition in column_filters.items()
    ]

    def encode_and_pivot(rows: DataFrame, windows: Windows) -> DataFrame:
        encoded = _assign_id_codes(rows, windows).filter(
            F.greatest(*column_filters.values())
        )
        return encoded.groupBy("user_id", "pos").agg(*code_aggs)

    return windows.remeasure(mentions).chain(mentions, encode_and_pivot)
