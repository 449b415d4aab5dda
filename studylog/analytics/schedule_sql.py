"""DuckDB reference queries used to test the schedule reports."""

from studylog.plans.build_sql import VALID_REVIEWS

LATEST_ENTRIES = """
SELECT * FROM raw_reviews
QUALIFY row_number() OVER (PARTITION BY user_id, cid ORDER BY id DESC, pos DESC) = 1
"""

_LISTED_CARDS = f"""
SELECT * FROM (SELECT DISTINCT user_id, id AS cid FROM raw_cards)
LEFT JOIN ({LATEST_ENTRIES}) USING (user_id, cid)
"""

FUTURE_DUE = f"""
WITH due AS (
    SELECT user_id,
        id + new_interval::BIGINT * CASE WHEN new_interval > 0 THEN 86400000 ELSE -1000 END
            - next_day_at * 1000 AS due_ms
    FROM ({_LISTED_CARDS}) WHERE new_interval <> 0
)
SELECT user_id, due_ms // 86400000 - (due_ms % 86400000 < 0)::INT + 1 AS due_day,
    count(*) AS n_cards,
    (sum(count(*)) OVER (PARTITION BY user_id ORDER BY due_day))::BIGINT AS due_so_far
FROM due GROUP BY user_id, due_day
"""

CARD_MATURITY_COUNTS = f"""
SELECT user_id,
    CASE WHEN coalesce(new_interval, 0) = 0 THEN 'new' WHEN new_interval < 0 THEN 'learning'
        WHEN new_interval <= 20 THEN 'young' ELSE 'mature' END AS stage,
    count(*) AS n_cards,
    avg(new_interval) FILTER (new_interval > 0) AS mean_interval_days,
    avg(ease_factor) FILTER (ease_factor > 0) AS mean_ease
FROM ({_LISTED_CARDS}) GROUP BY user_id, stage
"""

_SCHEDULED_REVIEWS = f"""
SELECT *, day - lag(day) OVER (PARTITION BY user_id, cid ORDER BY id, pos) AS waited
FROM (SELECT *, (id - next_day_at * 1000) // 86400000 AS day FROM ({VALID_REVIEWS}))
QUALIFY review_kind = 1 AND last_interval > 0 AND waited IS NOT NULL
"""

REVIEW_LATENESS = f"""
SELECT user_id,
    CASE WHEN waited < last_interval THEN 'early' WHEN waited = last_interval THEN 'on_time'
        ELSE 'late' END AS timing,
    count(*) AS n_reviews, sum(waited - last_interval)::BIGINT AS total_days_late,
    avg((button_chosen > 1)::INT) AS retention
FROM ({_SCHEDULED_REVIEWS}) GROUP BY user_id, timing
"""

SCHEDULER_SCORES = f"""
WITH forecasts AS (
    SELECT user_id, button_chosen > 1 AS passed, waited / last_interval AS ratio,
        least(greatest(pow(0.9, greatest(ratio, 0)), 0.001), 0.999) AS forecast
    FROM ({_SCHEDULED_REVIEWS})
), pairs AS (
    SELECT user_id, avg((sign(f.ratio - p.ratio) + 1) / 2) AS auc
    FROM forecasts p JOIN forecasts f USING (user_id)
    WHERE p.passed AND NOT f.passed GROUP BY user_id
)
SELECT user_id, count(*) AS n_reviews, avg(passed::INT) AS retention,
    avg(forecast) AS mean_forecast,
    avg(-ln(CASE WHEN passed THEN forecast ELSE 1 - forecast END)) AS log_loss,
    any_value(auc) AS auc
FROM forecasts LEFT JOIN pairs USING (user_id) GROUP BY user_id
"""

REPLAYED_COLLECTIONS = """
WITH entries AS (
    SELECT *, (id - next_day_at * 1000) // 86400000 AS day FROM raw_reviews r
    WHERE EXISTS (FROM raw_cards c WHERE c.user_id = r.user_id AND c.id = r.cid)
), lasting AS (
    SELECT *, lead(day) OVER (PARTITION BY user_id, cid ORDER BY day, id, pos) AS until FROM entries
)
SELECT user_id, log_day,
    count(*) FILTER (new_interval < 0) AS n_learning,
    count(*) FILTER (new_interval BETWEEN 1 AND 20) AS n_young,
    count(*) FILTER (new_interval >= 21) AS n_mature,
    count(*) FILTER (new_interval > 0 AND day + new_interval <= log_day) AS n_backlog
FROM (SELECT DISTINCT user_id, day AS log_day FROM entries) JOIN lasting USING (user_id)
WHERE day <= log_day AND coalesce(log_day < until, true) GROUP BY ALL
"""
