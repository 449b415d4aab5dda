"""DuckDB reference queries for the build logic, used to compute expected results in tests."""

VALID_REVIEWS = """
SELECT * FROM raw_reviews WHERE button_chosen >= 1 AND NOT (review_kind = 3 AND ease_factor = 0)
"""

LABELLED_REVIEWS = f"""
WITH indexed AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id, cid ORDER BY pos) AS card_index,
        lag(review_kind, 1, -1) OVER (PARTITION BY user_id ORDER BY pos) AS previous_kind
    FROM ({VALID_REVIEWS})
), flagged AS (
    SELECT *, review_kind = 0 AND (card_index = 1 OR previous_kind <> 0) AS is_learn_start
    FROM indexed
), numbered AS (
    SELECT *,
        (sum(is_learn_start::INT) OVER (PARTITION BY user_id ORDER BY pos))::BIGINT
            AS sequence_group
    FROM flagged
), starts AS (
    SELECT user_id, cid, max(pos) AS start_pos, max(sequence_group) AS start_group
    FROM numbered WHERE is_learn_start GROUP BY ALL
)
SELECT *, coalesce(start_group, 0) AS last_learn_start, coalesce(pos >= start_pos, false) AS kept
FROM numbered LEFT JOIN starts USING (user_id, cid)
"""

RETAINED_REVIEWS = f"""
WITH opened AS (
    SELECT *, arg_min(review_kind, pos) OVER (PARTITION BY user_id, cid) AS first_kind
    FROM ({LABELLED_REVIEWS})
), survivors AS (
    SELECT user_id, pos, cid, min(pos) OVER (PARTITION BY user_id, cid) AS first_pos,
        id AS review_time,
        button_chosen AS rating,
        taken_millis AS duration,
        CASE WHEN pos = start_pos THEN 0 ELSE review_kind::BIGINT + 1 END AS state,
        (id - next_day_at * 1000) // 86400000 AS day
    FROM opened WHERE kept OR (start_pos IS NULL AND first_kind = -1)
), gaps AS (
    SELECT *,
        coalesce(day - lag(day) OVER in_list, 0) AS gap_days,
        coalesce(review_time - lag(review_time) OVER in_list, 0) // 1000 AS gap_seconds
    FROM survivors WINDOW in_list AS (PARTITION BY user_id ORDER BY pos)
)
SELECT *,
    dense_rank() OVER (PARTITION BY user_id ORDER BY first_pos) - 1 AS card_id,
    day - min(day) OVER (PARTITION BY user_id) AS day_offset,
    CASE WHEN state = 0 THEN -1 ELSE gap_days END AS elapsed_days,
    CASE WHEN state = 0 THEN -1 ELSE gap_seconds END AS elapsed_seconds,
    row_number() OVER (PARTITION BY user_id ORDER BY review_time, pos) AS review_th
FROM gaps
"""

BUILT_REVLOGS = f"""
SELECT user_id, card_id, day_offset, rating, state, duration, elapsed_days, elapsed_seconds,
    review_th
FROM ({RETAINED_REVIEWS})
"""

SHARED_ID_DICTIONARY = f"""
WITH mentions(user_id, id_kind, turn, pos, raw_id) AS (
    SELECT user_id, 'card', 0, pos, cid FROM ({RETAINED_REVIEWS})
    UNION ALL SELECT user_id, 'card', 1, pos, id FROM raw_cards
    UNION ALL SELECT user_id, 'note', 0, pos, note_id FROM raw_cards
    UNION ALL SELECT user_id, 'deck', 0, pos, deck_id FROM raw_cards
    UNION ALL SELECT user_id, 'deck', 1, pos, id FROM raw_decks
    UNION ALL SELECT user_id, 'deck', 2, pos, parent_id FROM raw_decks
    UNION ALL SELECT user_id, 'preset', 0, pos, preset_id FROM raw_decks
), firsts AS (
    SELECT * FROM mentions
    QUALIFY row_number() OVER (PARTITION BY user_id, id_kind, raw_id ORDER BY turn, pos) = 1
)
SELECT user_id, id_kind, raw_id,
    row_number() OVER (PARTITION BY user_id, id_kind ORDER BY turn, pos) - 1 AS code
FROM firsts
"""

REKEYED_CARDS = f"""
WITH codes AS ({SHARED_ID_DICTIONARY})
SELECT r.user_id, r.pos, c.code AS card_id, n.code AS note_id, d.code AS deck_id
FROM raw_cards r
LEFT JOIN codes c ON c.user_id = r.user_id AND c.id_kind = 'card' AND c.raw_id = r.id
LEFT JOIN codes n ON n.user_id = r.user_id AND n.id_kind = 'note' AND n.raw_id = r.note_id
LEFT JOIN codes d ON d.user_id = r.user_id AND d.id_kind = 'deck' AND d.raw_id = r.deck_id
"""

REKEYED_DECKS = f"""
WITH codes AS ({SHARED_ID_DICTIONARY})
SELECT r.user_id, r.pos, d.code AS deck_id, p.code AS parent_id, s.code AS preset_id
FROM raw_decks r
LEFT JOIN codes d ON d.user_id = r.user_id AND d.id_kind = 'deck' AND d.raw_id = r.id
LEFT JOIN codes p ON p.user_id = r.user_id AND p.id_kind = 'deck' AND p.raw_id = r.parent_id
LEFT JOIN codes s ON s.user_id = r.user_id AND s.id_kind = 'preset' AND s.raw_id = r.preset_id
"""

BUILT_CARDS = f"SELECT * EXCLUDE (pos) FROM ({REKEYED_CARDS})"

BUILT_DECKS = f"SELECT * EXCLUDE (pos) FROM ({REKEYED_DECKS})"

NUMBERED_REVIEWS = """
SELECT user_id, card_id, day_offset, rating, state, duration, elapsed_days, elapsed_seconds,
    row_number() OVER (PARTITION BY user_id ORDER BY row_pos) AS review_th
FROM pub_revlogs
"""

REBUILT_RELEASE = f"""
WITH fresh AS (
    SELECT 'revlogs' AS table_name, * FROM ({BUILT_REVLOGS})
    UNION ALL BY NAME SELECT 'cards' AS table_name, * FROM ({BUILT_CARDS})
    UNION ALL BY NAME SELECT 'decks' AS table_name, * FROM ({BUILT_DECKS})
), stored AS (
    SELECT 'revlogs' AS table_name, * FROM ({NUMBERED_REVIEWS})
    UNION ALL BY NAME SELECT 'cards' AS table_name, * FROM pub_cards
    UNION ALL BY NAME SELECT 'decks' AS table_name, * FROM pub_decks
)
SELECT * FROM fresh
UNION ALL BY NAME SELECT * FROM stored ANTI JOIN fresh USING (table_name, user_id)
"""

OVERWRITTEN_DECK_PARTITIONS = """
SELECT user_id, count(*) AS n_rows, true AS is_new_file FROM raw_decks GROUP BY user_id
UNION ALL
SELECT user_id, count(*), false FROM pub_decks ANTI JOIN raw_decks USING (user_id) GROUP BY user_id
"""

SKIPPED_PARTITIONS = f"""
WITH written(table_name, user_id) AS (
    SELECT 'revlogs', user_id FROM ({BUILT_REVLOGS})
    UNION SELECT 'cards', user_id FROM raw_cards
    UNION SELECT 'decks', user_id FROM raw_decks
)
SELECT unnest(['revlogs', 'cards', 'decks']) AS table_name, user_id
FROM (SELECT user_id FROM raw_reviews UNION SELECT user_id FROM written)
EXCEPT SELECT * FROM written
"""
