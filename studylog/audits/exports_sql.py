"""DuckDB reference queries used to test the export audits."""

EXPORT_ORDER_AUDIT = """
WITH entries AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id ORDER BY pos) AS place,
        row_number() OVER (PARTITION BY user_id, cid, id ORDER BY pos) AS copy_no,
        lag(id) OVER (PARTITION BY user_id, cid ORDER BY pos) AS previous_id
    FROM raw_reviews
), marked AS (
    SELECT *, max(place) OVER card - min(place) OVER card >= count(*) OVER card AS is_split
    FROM entries WINDOW card AS (PARTITION BY user_id, cid)
)
SELECT user_id, count(*) AS n_entries, count(DISTINCT cid) AS n_cards,
    count(DISTINCT cid) FILTER (is_split) AS split_cards,
    count(*) FILTER (id < previous_id) AS backward_steps,
    count(*) FILTER (copy_no > 1) AS repeated_entries,
    count(*) FILTER (id >= next_day_at * 1000) AS after_rollover,
    split_cards = 0 AND backward_steps = 0 AS in_order
FROM marked GROUP BY user_id
"""

INTERVAL_CHAIN_BREAKS = """
WITH entries AS (
    SELECT * FROM raw_reviews QUALIFY pos = min(pos) OVER (PARTITION BY user_id, cid, id)
)
SELECT user_id, pos, cid, last_interval,
    lag(new_interval, 1, 0) OVER card AS expected_interval,
    id - lag(id) OVER card AS gap_ms
FROM entries WINDOW card AS (PARTITION BY user_id, cid ORDER BY id)
QUALIFY last_interval <> expected_interval
"""
