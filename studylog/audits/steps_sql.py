"""DuckDB reference SQL for the individual pipeline steps, used as expected results in tests."""

from studylog.plans.build_sql import LABELLED_REVIEWS, RETAINED_REVIEWS, VALID_REVIEWS

_LABELS = f"({LABELLED_REVIEWS})"
_SURVIVORS = f"({RETAINED_REVIEWS})"

PROJECTED_REVIEWS = f"""
SELECT user_id, pos, cid AS card_id, id AS review_time, button_chosen AS rating,
    taken_millis AS duration, review_kind AS state
FROM ({VALID_REVIEWS})
"""

PROJECTED_CARDS = "SELECT user_id, pos, id AS card_id, note_id, deck_id FROM raw_cards"

PROJECTED_DECKS = (
    "SELECT user_id, pos, id AS deck_id, parent_id, preset_id FROM raw_decks"
)

CARD_INDEXES = f"SELECT user_id, pos, cid, card_index FROM {_LABELS}"

LEARN_START_FLAGS = (
    f"SELECT user_id, pos, cid, review_kind, is_learn_start FROM {_LABELS}"
)

SEQUENCE_GROUPS = f"SELECT user_id, pos, cid, sequence_group FROM {_LABELS}"

LAST_LEARN_STARTS = f"""
SELECT user_id, max(pos) AS pos, cid, max(sequence_group) AS last_learn_start
FROM {_LABELS} WHERE is_learn_start GROUP BY user_id, cid
"""

REVIEWS_WITH_LAST_START = f"SELECT user_id, pos, cid, last_learn_start FROM {_LABELS}"

LAST_SEQUENCES = (
    f"SELECT user_id, pos, cid FROM {_LABELS} WHERE kept OR start_pos IS NULL"
)

COMPLETE_HISTORIES = f"SELECT user_id, pos, cid FROM {_SURVIVORS}"

PUBLISHED_STATES = f"SELECT user_id, pos, cid, state FROM {_SURVIVORS}"

ROLLOVER_DAYS = """
SELECT user_id, pos, cid, (id - next_day_at * 1000) // 86400000 AS day FROM raw_reviews
"""

DAY_OFFSETS = f"SELECT user_id, pos, cid, day, day_offset FROM {_SURVIVORS}"

DAY_GAPS = f"SELECT user_id, pos, cid, gap_days FROM {_SURVIVORS}"

SECOND_GAPS = f"SELECT user_id, pos, cid, gap_seconds FROM {_SURVIVORS}"

PUBLISHED_GAPS = (
    f"SELECT user_id, pos, cid, state, elapsed_days, elapsed_seconds FROM {_SURVIVORS}"
)

REVIEW_CARD_CODES = f"SELECT user_id, pos, cid, card_id FROM {_SURVIVORS}"

TIME_ORDER = f"SELECT user_id, pos, cid, review_time, review_th FROM {_SURVIVORS}"

NOTE_CODES = """
SELECT user_id, pos, note_id AS raw_id,
    dense_rank() OVER (PARTITION BY user_id ORDER BY first_pos) - 1 AS code
FROM (SELECT *, min(pos) OVER (PARTITION BY user_id, note_id) AS first_pos FROM raw_cards)
"""

REVIEWS_WITH_CARDS = """
SELECT r.*, note_id, deck_id FROM pub_revlogs r LEFT JOIN pub_cards USING (user_id, card_id)
"""

REVIEWS_WITH_DECKS = f"""
SELECT r.*, parent_id, preset_id
FROM ({REVIEWS_WITH_CARDS}) r LEFT JOIN pub_decks USING (user_id, deck_id)
"""
