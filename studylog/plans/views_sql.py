"""DuckDB reference queries for the joined review view, used as expected results in tests."""

from studylog.plans.build_sql import NUMBERED_REVIEWS
from studylog.plans.profile_sql import COLUMN_STATISTICS_SQL

REVIEW_VIEW_SQL = f"""
SELECT r.*, note_id, deck_id, parent_id, preset_id
FROM ({NUMBERED_REVIEWS}) r
LEFT JOIN pub_cards USING (user_id, card_id)
LEFT JOIN pub_decks USING (user_id, deck_id)
"""

PREVIEW_REVIEWS_SQL = f"SELECT * FROM ({REVIEW_VIEW_SQL}) WHERE review_th <= 5"

USER_REVIEW_VIEW_SQL = (
    f"SELECT * EXCLUDE (user_id) FROM ({REVIEW_VIEW_SQL}) WHERE user_id = 42"
)

JOINED_STATISTICS_SQL = f"""
SELECT user_id, column_name, {COLUMN_STATISTICS_SQL}
FROM ({REVIEW_VIEW_SQL}) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (user_id))))
GROUP BY user_id, column_name
"""
