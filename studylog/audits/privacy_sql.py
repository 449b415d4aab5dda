"""DuckDB reference query used to test the privacy audit."""

REIDENTIFICATION_RISK = """
WITH days AS (SELECT user_id, day_offset AS day, count(*) AS n FROM pub_revlogs GROUP BY ALL),
spans AS (
    SELECT user_id, day AS first_day, window_days, unnest(range(day, day + window_days)) AS day
    FROM (SELECT user_id, day, unnest([1, 3, 7])::BIGINT AS window_days FROM days)
), patterns AS (
    SELECT user_id, first_day, window_days, list(coalesce(n, 0) ORDER BY day) AS pattern
    FROM spans LEFT JOIN days USING (user_id, day) GROUP BY ALL
), crowds AS (SELECT pattern, count(DISTINCT user_id) AS crowd FROM patterns GROUP BY ALL)
SELECT user_id, window_days, count(*) AS n_windows, count(*) FILTER (crowd = 1) AS n_unique,
    min(crowd) AS smallest_crowd
FROM patterns JOIN crowds USING (pattern) GROUP BY ALL
"""
