"""DuckDB reference queries for the activity reports, used to verify results in tests."""

from studylog.plans.build_sql import VALID_REVIEWS

USER_SUMMARIES = """
SELECT user_id, count(*) AS n_reviews, count(DISTINCT card_id) AS n_cards,
    count(DISTINCT day_offset) AS active_days,
    max(day_offset) - min(day_offset) + 1 AS span_days,
    sum(duration)::BIGINT AS total_ms, median(duration) AS median_ms,
    count(*) FILTER (elapsed_days >= 1) AS n_tests,
    avg((rating > 1)::INT) FILTER (elapsed_days >= 1) AS retention
FROM pub_revlogs GROUP BY user_id
"""

DAILY_ACTIVITY = """
SELECT user_id, day_offset,
    count(*) FILTER (state = 0) AS n_new,
    count(*) FILTER (state = 1) AS n_learning,
    count(*) FILTER (state = 2) AS n_review,
    count(*) FILTER (state = 3) AS n_relearning,
    count(*) FILTER (state NOT BETWEEN 0 AND 3) AS n_other,
    sum(duration)::BIGINT AS total_ms,
    (sum(count(*)) OVER (by_day RANGE 6 PRECEDING))::BIGINT AS reviews_7d,
    (sum(count(*)) OVER (by_day RANGE 29 PRECEDING))::BIGINT AS reviews_30d,
    (sum(n_new) OVER by_day)::BIGINT AS new_so_far
FROM pub_revlogs GROUP BY user_id, day_offset
WINDOW by_day AS (PARTITION BY user_id ORDER BY day_offset)
"""

STUDY_STREAKS = """
WITH reviews AS (
    SELECT *, day_offset - dense_rank() OVER (PARTITION BY user_id ORDER BY day_offset) AS streak
    FROM pub_revlogs
)
SELECT user_id, min(day_offset) AS first_day, max(day_offset) AS last_day,
    count(DISTINCT day_offset) AS n_days, count(*) AS n_reviews,
    streak - lag(streak) OVER (PARTITION BY user_id ORDER BY streak) AS days_off_before
FROM reviews GROUP BY user_id, streak
"""

STUDY_SESSIONS = f"""
WITH paused AS (
    SELECT *, id - lag(id) OVER (PARTITION BY user_id ORDER BY id, pos) AS pause
    FROM ({VALID_REVIEWS})
), numbered AS (
    SELECT *,
        1 + count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY id) AS session_no
    FROM paused
)
SELECT user_id, session_no, min(id) AS start_ms, max(id) AS end_ms, count(*) AS n_reviews,
    count(DISTINCT cid) AS n_cards, count(*) FILTER (button_chosen = 1) AS n_failed,
    sum(taken_millis)::BIGINT AS total_ms
FROM numbered GROUP BY user_id, session_no
"""

HOURLY_BREAKDOWN = f"""
SELECT user_id,
    (((id - next_day_at * 1000) % 86400000 + 86400000) % 86400000) // 3600000 AS day_hour,
    count(*) AS n_reviews, count(*) FILTER (button_chosen > 1) AS n_correct,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS review_share
FROM ({VALID_REVIEWS}) GROUP BY user_id, day_hour
"""

MONTHLY_COHORTS = f"""
WITH dated AS (
    SELECT user_id, date_trunc('month', epoch_ms(id))::DATE AS active_month,
        min(active_month) OVER (PARTITION BY user_id) AS cohort_month
    FROM ({VALID_REVIEWS})
), sizes AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, active_month) AS months_since,
    count(DISTINCT user_id) AS n_users, count(*) AS n_reviews,
    n_users / any_value(cohort_size) AS active_share
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since
"""

EXACT_ACTIVE_COUNTS = f"""
WITH dated AS (
    SELECT *, strftime(epoch_ms(id), '%Y-%m') AS month_name FROM ({VALID_REVIEWS})
)
SELECT period_name, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
    count(DISTINCT (user_id, cid)) AS n_cards
FROM (SELECT *, unnest([month_name, month_name[:4], 'all']) AS period_name FROM dated)
GROUP BY period_name
"""
