"""DuckDB reference queries for the card reports, used to verify results in tests."""

from studylog.plans.build_sql import VALID_REVIEWS

CARD_SUMMARIES = """
SELECT user_id, card_id, count(*) AS n_reviews,
    count(*) FILTER (elapsed_days >= 1) AS n_tests,
    count(*) FILTER (elapsed_days >= 1 AND rating <= 1) AS n_lapses,
    min(day_offset) AS first_day, max(day_offset) AS last_day,
    first(rating ORDER BY row_pos) AS first_rating, last(rating ORDER BY row_pos) AS last_rating,
    max(elapsed_days) FILTER (elapsed_days >= 1 AND rating > 1) AS longest_passed_days,
    sum(duration)::BIGINT AS total_ms
FROM pub_revlogs GROUP BY user_id, card_id
"""

CARD_HISTORIES = """
WITH logs AS (
    SELECT user_id, card_id,
        list(day_offset ORDER BY row_pos) AS day_offsets, list(rating ORDER BY row_pos) AS ratings,
        list(state ORDER BY row_pos) AS states, list(duration ORDER BY row_pos) AS durations
    FROM pub_revlogs GROUP BY user_id, card_id
), homes AS (
    SELECT user_id, card_id, list_sort(list(DISTINCT deck_id)) AS decks
    FROM pub_cards GROUP BY user_id, card_id
)
SELECT logs.*, coalesce(decks, []) AS deck_ids FROM logs LEFT JOIN homes USING (user_id, card_id)
"""

CARD_HISTORY_PAGES = """
WITH paged AS (
    SELECT *,
        (row_number() OVER (PARTITION BY user_id, card_id ORDER BY row_pos) - 1) // 64 AS page_no
    FROM pub_revlogs
)
SELECT user_id, card_id, page_no,
    list(day_offset ORDER BY row_pos) AS day_offsets, list(rating ORDER BY row_pos) AS ratings,
    list(state ORDER BY row_pos) AS states, list(duration ORDER BY row_pos) AS durations
FROM paged GROUP BY user_id, card_id, page_no
"""

HARDEST_CARDS = """
WITH cards AS (
    SELECT user_id, card_id, count(*) FILTER (rating <= 1) AS n_lapses, count(*) AS n_tests,
        string_agg(CASE WHEN rating <= 1 THEN 'x' ELSE ' ' END, '' ORDER BY row_pos) AS outcomes
    FROM pub_revlogs SEMI JOIN pub_cards USING (user_id, card_id)
    WHERE elapsed_days >= 1 GROUP BY user_id, card_id
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY n_lapses DESC, n_tests, card_id) AS card_rank,
    card_id, n_lapses, n_tests,
    length(list_max(string_split(outcomes, ' '))) AS longest_lapse_run
FROM cards WHERE n_lapses > 0 QUALIFY card_rank <= 10
"""

SHARED_CARD_DIFFICULTY = f"""
WITH learners AS (
    SELECT cid, count(*) AS n, first(button_chosen ORDER BY id, pos) AS first_button,
        avg((button_chosen = 1)::INT) AS fail_rate
    FROM ({VALID_REVIEWS}) GROUP BY cid, user_id
)
SELECT cid, count(*) AS n_users, sum(n)::BIGINT AS n_reviews,
    avg((first_button = 1)::INT) AS first_fail_rate, avg(fail_rate) AS mean_fail_rate
FROM learners GROUP BY cid HAVING count(*) >= 2
"""
