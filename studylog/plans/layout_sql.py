"""DuckDB reference queries for a stored release, used to compute expected results in tests."""

from studylog.plans.transfer_sql import PUBLISHED_ROWS_SQL

PARTITION_SIZES_SQL = f"""
SELECT table_name, user_id, count(*) AS n_rows, 1::BIGINT AS n_files
FROM ({PUBLISHED_ROWS_SQL}) GROUP BY table_name, user_id
"""

STORED_REVIEWS_SQL = "SELECT * FROM pub_revlogs"
