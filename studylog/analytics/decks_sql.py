"""DuckDB reference queries for the deck reports, used to verify results in tests."""

DECK_SUMMARIES = """
WITH sizes AS (
    SELECT user_id, deck_id, count(DISTINCT card_id) AS n_cards, count(DISTINCT note_id) AS n_notes
    FROM pub_cards GROUP BY user_id, deck_id
), reviews AS (
    SELECT * FROM (SELECT DISTINCT user_id, deck_id, card_id FROM pub_cards)
    JOIN pub_revlogs USING (user_id, card_id)
)
SELECT user_id, deck_id, n_cards, n_notes, count(DISTINCT card_id) AS n_studied,
    count(row_pos) AS n_reviews, coalesce(sum(duration), 0)::BIGINT AS total_ms,
    avg((rating > 1)::INT) FILTER (elapsed_days >= 1) AS retention
FROM sizes LEFT JOIN reviews USING (user_id, deck_id) GROUP BY user_id, deck_id, n_cards, n_notes
"""

PRESET_SUMMARIES = """
WITH reviews AS (
    SELECT *, CASE WHEN elapsed_days >= 1 THEN (rating > 1)::INT END AS outcome,
        avg(outcome) OVER (PARTITION BY user_id) AS overall
    FROM pub_revlogs
), presets AS (
    SELECT DISTINCT user_id, card_id, preset_id
    FROM pub_cards JOIN pub_decks USING (user_id, deck_id)
)
SELECT user_id, preset_id, count(*) AS n_reviews, count(DISTINCT card_id) AS n_cards,
    count(outcome) AS n_tests, avg(outcome) AS retention, any_value(overall) AS user_retention
FROM reviews LEFT JOIN presets USING (user_id, card_id) GROUP BY user_id, preset_id
"""

_PARENTS = (
    "SELECT user_id, deck_id, min(parent_id) AS parent_id FROM pub_decks GROUP BY ALL"
)

DECK_ANCESTRY = f"""
WITH RECURSIVE decks AS ({_PARENTS}), paths AS (
    SELECT d.user_id, d.deck_id, [d.deck_id] AS deck_path
    FROM decks d ANTI JOIN decks p ON p.user_id = d.user_id AND p.deck_id = d.parent_id
    UNION ALL
    SELECT d.user_id, d.deck_id, list_append(p.deck_path, d.deck_id)
    FROM decks d JOIN paths p ON p.user_id = d.user_id AND p.deck_id = d.parent_id
)
SELECT user_id, deck_id, deck_path[1] AS root_id, len(deck_path) - 1 AS depth, deck_path,
    deck_path IS NULL AS cyclic
FROM decks LEFT JOIN paths USING (user_id, deck_id)
"""

DECK_SUBTREE_TOTALS = f"""
WITH RECURSIVE decks AS ({_PARENTS}), subtrees(user_id, top_id, deck_id) AS (
    SELECT user_id, deck_id, deck_id FROM decks
    UNION
    SELECT s.user_id, s.top_id, d.deck_id
    FROM subtrees s JOIN decks d ON d.user_id = s.user_id AND d.parent_id = s.deck_id
), sizes AS (
    SELECT user_id, top_id, count(*) AS n_decks FROM subtrees GROUP BY user_id, top_id
), cards AS (
    SELECT DISTINCT user_id, top_id, card_id FROM subtrees JOIN pub_cards USING (user_id, deck_id)
)
SELECT user_id, top_id AS deck_id, n_decks, count(DISTINCT card_id) AS n_cards,
    count(row_pos) AS n_reviews, coalesce(sum(duration), 0)::BIGINT AS total_ms
FROM sizes LEFT JOIN cards USING (user_id, top_id) LEFT JOIN pub_revlogs USING (user_id, card_id)
GROUP BY user_id, top_id, n_decks
"""

LINKED_DECK_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, a.deck_id, b.deck_id AS other_id
    FROM pub_cards a JOIN pub_cards b USING (user_id, note_id)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.user_id, r.deck_id, l.other_id
    FROM reach r JOIN links l ON l.user_id = r.user_id AND l.deck_id = r.other_id
)
SELECT r.user_id, r.deck_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_decks,
    count(DISTINCT note_id) AS group_notes
FROM reach r JOIN pub_cards c ON c.user_id = r.user_id AND c.deck_id = r.other_id
GROUP BY r.user_id, r.deck_id
"""
