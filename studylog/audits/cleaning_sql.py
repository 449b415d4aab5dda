"""DuckDB reference queries used to test the cleaning audits."""

from studylog.plans.build_sql import LABELLED_REVIEWS, RETAINED_REVIEWS

LEARNING_SEQUENCE_LABELS = f"""
SELECT user_id, pos, cid, card_index, is_learn_start, sequence_group, last_learn_start, kept
FROM ({LABELLED_REVIEWS})
"""

CLEANING_FUNNEL = f"""
SELECT r.user_id, count(*) AS n_entries,
    count(*) FILTER (r.button_chosen < 1) AS n_unrated,
    count(*) FILTER (r.button_chosen >= 1 AND l.pos IS NULL) AS n_practice,
    count(*) FILTER (l.last_learn_start = 0 AND s.pos IS NULL) AS n_no_start,
    count(*) FILTER (l.last_learn_start > 0 AND s.pos IS NULL) AS n_before_start,
    count(s.pos) AS n_kept,
    count(DISTINCT r.cid) AS cards_seen,
    count(DISTINCT s.cid) AS cards_kept
FROM raw_reviews r
LEFT JOIN ({LABELLED_REVIEWS}) l ON l.user_id = r.user_id AND l.pos = r.pos
LEFT JOIN ({RETAINED_REVIEWS}) s ON s.user_id = r.user_id AND s.pos = r.pos
GROUP BY r.user_id
"""

LEARNING_EPISODES = f"""
WITH entries AS (
    SELECT *,
        count(*) FILTER (is_learn_start) OVER (PARTITION BY user_id, cid ORDER BY pos) AS episode
    FROM ({LABELLED_REVIEWS})
)
SELECT user_id, cid, episode, count(*) AS n_entries,
    count(*) FILTER (button_chosen = 1) AS n_failed,
    min(id) AS first_ms, max(id) AS last_ms,
    episode = max(episode) OVER (PARTITION BY user_id, cid) AS is_last
FROM entries WHERE episode > 0 GROUP BY user_id, cid, episode
"""
