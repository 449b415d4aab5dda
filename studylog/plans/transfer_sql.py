"""DuckDB reference queries for copies and subsets, used as expected results in tests."""

PUBLISHED_ROWS_SQL = """
SELECT 'revlogs' AS table_name, * FROM pub_revlogs
UNION ALL BY NAME SELECT 'cards' AS table_name, * FROM pub_cards
UNION ALL BY NAME SELECT 'decks' AS table_name, * FROM pub_decks
"""

USER_SUBSET_SQL = "SELECT * FROM pub_revlogs WHERE user_id BETWEEN 1 AND 10"

REQUESTED_SUBSET_SQL = f"""
SELECT * FROM ({PUBLISHED_ROWS_SQL}) p
WHERE EXISTS (
    SELECT 1 FROM subset_requests r
    WHERE r.user_id = p.user_id
        AND (r.table_name IS NULL OR lower(trim(r.table_name, ' ')) = p.table_name)
)
"""

_TABLE_USERS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, user_id FROM {table}"
    for table in (
        "raw_reviews",
        "raw_cards",
        "raw_decks",
        "pub_revlogs",
        "pub_cards",
        "pub_decks",
    )
)

WITHDRAWAL_RECEIPT_SQL = f"""
SELECT table_name, user_id, withdrawn, count(*) AS n_before,
    count(*) FILTER (NOT withdrawn) AS n_after
FROM (
    SELECT *, coalesce(user_id IN (SELECT user_id FROM subset_requests), false) AS withdrawn
    FROM ({_TABLE_USERS_SQL})
)
GROUP BY ALL
"""
