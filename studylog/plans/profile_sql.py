"""DuckDB reference queries for table profiles, used to compute expected results in tests."""

COLUMN_STATISTICS_SQL = """
count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
quantile_cont(v, 0.25::DOUBLE) AS p25,
quantile_cont(v, 0.5::DOUBLE) AS p50,
quantile_cont(v, 0.75::DOUBLE) AS p75,
max(v) AS max_value
"""

TABLE_SHAPES_SQL = """
SELECT 'revlogs' AS table_name, count(*) AS n_rows, 8::BIGINT AS n_columns FROM pub_revlogs
UNION ALL SELECT 'cards', count(*), 4 FROM pub_cards
UNION ALL SELECT 'decks', count(*), 4 FROM pub_decks
"""

_COLUMNS = {
    "revlogs": "card_id day_offset rating state duration elapsed_days elapsed_seconds".split(),
    "cards": "card_id note_id deck_id".split(),
    "decks": "deck_id parent_id preset_id".split(),
}

DATASET_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        {len(columns) + 1}::BIGINT AS n_columns, {COLUMN_STATISTICS_SQL}
    FROM (SELECT {column} AS v FROM pub_{table})
    """ for table, columns in _COLUMNS.items() for column in columns)

REVLOGS_PROFILE_SQL = f"""
SELECT * EXCLUDE (table_name) FROM ({DATASET_PROFILE_SQL}) WHERE table_name = 'revlogs'
"""
