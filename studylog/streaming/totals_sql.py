"""DuckDB reference queries used by the tests to verify the final streaming aggregates."""

from studylog.analytics.activity_sql import STUDY_SESSIONS
from studylog.analytics.schedule_sql import LATEST_ENTRIES
from studylog.plans.build_sql import VALID_REVIEWS
from studylog.plans.profile_sql import REVLOGS_PROFILE_SQL

CARD_STATES = f"""
WITH answers AS (
    SELECT user_id, cid, last(button_chosen ORDER BY id, pos) AS last_rating, count(*) AS n,
        count(*) FILTER (review_kind = 1 AND button_chosen = 1) AS lapses
    FROM ({VALID_REVIEWS}) GROUP BY user_id, cid
)
SELECT user_id, cid, id AS last_ms, new_interval, ease_factor, last_rating,
    coalesce(n, 0) AS n_answers, coalesce(lapses, 0) AS n_lapses
FROM ({LATEST_ENTRIES}) LEFT JOIN answers USING (user_id, cid)
"""

DAILY_TOTALS = f"""
SELECT epoch_ms(id)::DATE AS review_date, review_kind, count(*) AS n_reviews,
    count(DISTINCT user_id) AS n_users, count(*) FILTER (button_chosen = 1) AS n_failed,
    sum(taken_millis)::BIGINT AS total_ms
FROM ({VALID_REVIEWS}) GROUP BY review_date, review_kind
"""

SESSION_SPANS = (
    f"SELECT user_id, start_ms, end_ms, n_reviews, total_ms FROM ({STUDY_SESSIONS})"
)

RUNNING_PROFILE = f"""
SELECT column_name, n_values, mean, std, min_value, max_value
FROM ({REVLOGS_PROFILE_SQL}) WHERE n_values > 0
"""
