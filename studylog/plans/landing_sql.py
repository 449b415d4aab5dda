"""DuckDB reference queries for export file metadata, used to compute expected results in tests."""

FIRST_DELIVERY_FILES = r"""
SELECT file_path[9:] AS file_name, octet_length(payload) AS n_bytes, sha256(payload) AS sha256
FROM export_files WHERE regexp_full_match(file_path, 'revlogs/[^/]*\.revlog')
"""

USER_IDS_FROM_PATHS = r"""
SELECT file_path,
    nullif(regexp_extract(file_path, '(?:^|/)([0-9]{1,18})\.revlog$', 1), '')::BIGINT AS user_id,
    regexp_full_match(file_path, 'revlogs/[^/]*') AS is_first_delivery
FROM export_files
"""

REEXPORTING_USERS_FILES = f"""
WITH owners AS ({USER_IDS_FROM_PATHS})
SELECT files.* FROM ({FIRST_DELIVERY_FILES}) files
JOIN owners ON file_path = 'revlogs/' || file_name
WHERE user_id IN (SELECT user_id FROM owners WHERE starts_with(file_path, 'updates/'))
"""
