"""DuckDB reference queries for the serving layer, used as expected results in tests."""

from studylog.plans.build_sql import NUMBERED_REVIEWS, REBUILT_RELEASE
from studylog.plans.views_sql import REVIEW_VIEW_SQL

REQUESTED_USERS_REVIEWS_SQL = f"""
SELECT user_id, review_th, * EXCLUDE (user_id, review_th) FROM ({NUMBERED_REVIEWS})
WHERE user_id IN (SELECT user_id FROM subset_requests)
"""

KNOWN_USERS_CARDS_SQL = """
SELECT user_id, card_id, note_id, deck_id FROM pub_cards
WHERE user_id IN (
    SELECT user_id FROM subset_requests
    UNION SELECT user_id FROM raw_cards
    UNION SELECT user_id FROM raw_decks
)
"""

WAREHOUSE_VIEW_SQL = f"SELECT user_id, review_th, * EXCLUDE (user_id, review_th) FROM ({REVIEW_VIEW_SQL})"

REFRESHED_WAREHOUSE_SQL = f"""
SELECT table_name, user_id, review_th, * EXCLUDE (table_name, user_id, review_th)
FROM ({REBUILT_RELEASE})
"""
