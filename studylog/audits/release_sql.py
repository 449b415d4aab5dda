"""DuckDB reference SQL for the release audits, used as expected results in tests."""

from studylog.plans.build_sql import BUILT_REVLOGS
from studylog.plans.transfer_sql import PUBLISHED_ROWS_SQL
from studylog.plans.views_sql import REVIEW_VIEW_SQL

LINK_AUDIT = f"""
WITH facts(user_id, fact) AS (
    SELECT user_id, table_name FROM ({PUBLISHED_ROWS_SQL})
    UNION ALL SELECT user_id, 'no card' FROM pub_revlogs
        ANTI JOIN pub_cards USING (user_id, card_id)
    UNION ALL SELECT user_id, 'no deck' FROM pub_cards
        ANTI JOIN pub_decks USING (user_id, deck_id)
    UNION ALL SELECT user_id, 'no review' FROM pub_cards
        ANTI JOIN pub_revlogs USING (user_id, card_id)
    UNION ALL SELECT user_id, 'card twice' FROM pub_cards
        GROUP BY user_id, card_id HAVING count(*) > 1
    UNION ALL SELECT user_id, 'deck twice' FROM pub_decks
        GROUP BY user_id, deck_id HAVING count(*) > 1
    UNION ALL SELECT user_id, 'view' FROM ({REVIEW_VIEW_SQL})
)
SELECT user_id,
    count(*) FILTER (fact = 'revlogs') AS n_reviews,
    count(*) FILTER (fact = 'cards') AS n_cards,
    count(*) FILTER (fact = 'decks') AS n_decks,
    count(*) FILTER (fact = 'no card') AS orphan_reviews,
    count(*) FILTER (fact = 'no deck') AS orphan_cards,
    count(*) FILTER (fact = 'no review') AS unreviewed_cards,
    count(*) FILTER (fact = 'card twice') AS repeated_card_ids,
    count(*) FILTER (fact = 'deck twice') AS repeated_deck_ids,
    count(*) FILTER (fact = 'view') AS view_rows
FROM facts GROUP BY user_id
"""

PUBLISHED_REVLOGS_AUDIT = """
WITH reviews AS (
    SELECT *,
        count(*) FILTER (state = 0) OVER (PARTITION BY user_id, card_id) AS n_starts,
        row_number() OVER (PARTITION BY user_id, card_id ORDER BY row_pos) AS place,
        lag(day_offset) OVER (PARTITION BY user_id ORDER BY row_pos) AS previous_day
    FROM pub_revlogs
)
SELECT user_id, count(*) AS n_reviews,
    count(*) FILTER (place = 1 AND n_starts <> 1) AS bad_start_cards,
    count(*) FILTER (place = 1 AND state <> 0) AS late_start_cards,
    count(*) FILTER (state = 0 AND (elapsed_days <> -1 OR elapsed_seconds <> -1)) AS bad_sentinels,
    count(*) FILTER (state <> 0 AND (elapsed_days < 0 OR elapsed_seconds < 0)) AS negative_gaps,
    count(*) FILTER (rating NOT BETWEEN 1 AND 4) AS bad_ratings,
    count(*) FILTER (day_offset < previous_day) AS day_drops,
    min(day_offset) AS first_day,
    first_day = 0 AND bad_start_cards + late_start_cards + bad_sentinels + negative_gaps
        + bad_ratings + day_drops = 0 AS passed
FROM reviews GROUP BY user_id
"""

ELAPSED_CORRECTIONS = """
SELECT user_id, row_pos, card_id, state, elapsed_days,
    coalesce(day_offset - lag(day_offset) OVER card, -1) AS own_days
FROM pub_revlogs WINDOW card AS (PARTITION BY user_id, card_id ORDER BY row_pos)
QUALIFY elapsed_days <> own_days
"""

REBUILD_PLAN = f"""
WITH stored AS (
    SELECT table_name, user_id, count(*) AS n FROM ({PUBLISHED_ROWS_SQL}) GROUP BY ALL
), fresh(table_name, user_id, n) AS (
    SELECT 'revlogs', user_id, count(*) FROM ({BUILT_REVLOGS}) GROUP BY user_id
    UNION ALL SELECT 'cards', user_id, count(*) FROM raw_cards GROUP BY user_id
    UNION ALL SELECT 'decks', user_id, count(*) FROM raw_decks GROUP BY user_id
), rebuilt(rebuilt_id) AS (
    SELECT user_id FROM raw_reviews
    UNION SELECT user_id FROM raw_cards
    UNION SELECT user_id FROM raw_decks
)
SELECT table_name, user_id, coalesce(stored.n, 0) AS old_rows, coalesce(fresh.n, 0) AS new_rows,
    CASE
        WHEN stored.n IS NULL THEN 'add'
        WHEN fresh.n IS NOT NULL THEN 'replace'
        WHEN user_id IN (SELECT rebuilt_id FROM rebuilt) THEN 'stale'
        ELSE 'keep'
    END AS action
FROM stored FULL JOIN fresh USING (table_name, user_id)
"""
