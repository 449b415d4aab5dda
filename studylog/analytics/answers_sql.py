"""DuckDB reference queries for the answer reports, used to verify results in tests."""

ANSWER_BUTTON_COUNTS = """
WITH reviews AS (
    SELECT *,
        count(*) OVER (PARTITION BY state) AS state_rows,
        count(DISTINCT user_id) OVER (PARTITION BY state) AS state_users,
        count(*) OVER (PARTITION BY state, user_id) AS own_rows
    FROM pub_revlogs
)
SELECT state, rating, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
    count(*) / any_value(state_rows) AS review_share,
    sum(1 / own_rows) / any_value(state_users) AS mean_user_share,
    median(duration) AS median_ms
FROM reviews GROUP BY state, rating
"""

STATE_TRANSITIONS = """
WITH pairs AS (
    SELECT state AS from_state, rating AS from_rating, lead(state) OVER card AS to_state,
        lead(day_offset) OVER card - day_offset AS wait_days
    FROM pub_revlogs WINDOW card AS (PARTITION BY user_id, card_id ORDER BY row_pos)
)
SELECT from_state, from_rating, to_state, count(*) AS n_pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY from_state, from_rating) AS probability,
    avg(wait_days) AS mean_wait_days
FROM pairs WHERE to_state IS NOT NULL GROUP BY from_state, from_rating, to_state
"""

INTERVAL_GROWTH = """
WITH pairs AS (
    SELECT user_id, rating, lead(elapsed_days) OVER card / elapsed_days AS growth
    FROM pub_revlogs WHERE elapsed_days >= 1
    WINDOW card AS (PARTITION BY user_id, card_id ORDER BY row_pos)
)
SELECT user_id, rating, count(*) AS n_pairs, exp(avg(ln(growth))) AS typical_growth,
    median(growth) AS median_growth
FROM pairs WHERE growth IS NOT NULL GROUP BY user_id, rating
"""

FREQUENT_RATING_PATTERNS = """
WITH openings AS (
    SELECT list(rating) OVER (PARTITION BY user_id, card_id ORDER BY row_pos) AS ratings
    FROM pub_revlogs
)
SELECT array_to_string(ratings, ',') AS rating_pattern, len(ratings) AS pattern_length,
    count(*) AS n_cards
FROM openings GROUP BY ratings
HAVING 100 * count(*) >= (SELECT count(*) FROM openings WHERE len(ratings) = 1)
"""
