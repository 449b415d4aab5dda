"""DuckDB reference queries used to test the retention reports."""

TRUE_RETENTION = """
WITH aged AS (
    SELECT *, max(day_offset) OVER (PARTITION BY user_id) - day_offset AS age FROM pub_revlogs
), periods AS (
    SELECT *, unnest(['today', 'yesterday', 'week', 'month', 'year', 'all_time']) AS period_name,
        unnest([age = 0, age = 1, age < 7, age < 30, age < 365, true]) AS inside
    FROM aged
)
SELECT user_id, period_name,
    count(*) FILTER (inside AND elapsed_days BETWEEN 1 AND 20 AND rating > 1) AS young_passed,
    count(*) FILTER (inside AND elapsed_days BETWEEN 1 AND 20 AND rating <= 1) AS young_failed,
    count(*) FILTER (inside AND elapsed_days >= 21 AND rating > 1) AS mature_passed,
    count(*) FILTER (inside AND elapsed_days >= 21 AND rating <= 1) AS mature_failed
FROM periods GROUP BY user_id, period_name
"""

FORGETTING_CURVE = """
WITH tests AS (
    SELECT user_id, elapsed_days, (rating > 1)::INT AS outcome,
        row_number() OVER (PARTITION BY user_id, card_id ORDER BY row_pos) AS test_no,
        (2 ** floor(log2(elapsed_days)))::BIGINT AS gap_floor
    FROM pub_revlogs WHERE elapsed_days >= 1
), weighted AS (
    SELECT *, count(*) OVER (PARTITION BY test_no, gap_floor, user_id) AS own_tests FROM tests
)
SELECT test_no, gap_floor, count(*) AS n_tests, count(DISTINCT user_id) AS n_users,
    avg(elapsed_days) AS mean_gap, avg(outcome) AS retention,
    sum(outcome / own_tests) / n_users AS mean_user_retention
FROM weighted GROUP BY test_no, gap_floor
"""

FIRST_RATING_RETENTION = """
WITH reviews AS (
    SELECT *, row_number() OVER card - 1 AS n_steps,
        first(rating) OVER card AS first_rating, first(state) OVER card AS first_state
    FROM pub_revlogs WINDOW card AS (PARTITION BY user_id, card_id ORDER BY row_pos)
), first_tests AS (
    SELECT * FROM reviews WHERE first_state = 0 AND n_steps > 0 AND elapsed_days >= 1
    QUALIFY row_pos = min(row_pos) OVER (PARTITION BY user_id, card_id)
)
SELECT first_rating, n_steps, elapsed_days AS gap_days, count(*) AS n_cards,
    avg((rating > 1)::INT) AS retention
FROM first_tests GROUP BY ALL
"""

TIME_TO_FIRST_LAPSE = """
WITH cards AS (
    SELECT first(rating ORDER BY row_pos) AS first_rating,
        min(day_offset) FILTER (elapsed_days >= 1 AND rating <= 1) AS lapse_day,
        coalesce(lapse_day, max(day_offset)) - min(day_offset) AS age_days
    FROM pub_revlogs GROUP BY user_id, card_id
), ages AS (
    SELECT first_rating, age_days,
        (sum(count(*)) OVER (PARTITION BY first_rating ORDER BY age_days DESC))::BIGINT
            AS n_at_risk,
        count(lapse_day) AS n_lapsed, count(*) FILTER (lapse_day IS NULL) AS n_censored
    FROM cards GROUP BY first_rating, age_days
)
SELECT *,
    product(1 - n_lapsed / n_at_risk) OVER (PARTITION BY first_rating ORDER BY age_days) AS survival
FROM ages
"""

SIBLING_INTERFERENCE = """
WITH reviews AS (
    SELECT * FROM pub_revlogs
    JOIN (SELECT user_id, card_id, min(note_id) AS note_id FROM pub_cards GROUP BY ALL)
        USING (user_id, card_id)
), tests AS (
    SELECT t.user_id, t.rating, t.day_offset - arg_max(s.day_offset, s.row_pos) AS gap
    FROM reviews t
    LEFT JOIN reviews s ON s.user_id = t.user_id AND s.note_id = t.note_id
        AND s.card_id <> t.card_id AND s.row_pos < t.row_pos
    WHERE t.elapsed_days >= 1 GROUP BY t.user_id, t.row_pos, t.rating, t.day_offset
)
SELECT
    CASE WHEN gap <= 0 THEN 'same_day' WHEN gap <= 7 THEN 'within_week' WHEN gap > 7 THEN 'older'
        ELSE 'none' END AS sibling_gap,
    count(*) AS n_tests, count(DISTINCT user_id) AS n_users, avg((rating > 1)::INT) AS retention
FROM tests GROUP BY sibling_gap
"""
