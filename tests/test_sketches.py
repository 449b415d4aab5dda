"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from studylog.analytics.activity import approx_active_counts_query
from studylog.analytics.activity_sql import EXACT_ACTIVE_COUNTS
from studylog.analytics.answers import approx_duration_quantiles_query
from studylog.plans.profile import approx_profile_dataset_query
from tests.support.comparison import fetch_sql_rows


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_close_rank(estimate, sorted_values, q, error):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = error * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= q * len(sorted_values) <= max_rank + tolerance


def test_active_counts(spark, data_dir):
    exact = {
        period: counts
        for period, *counts in fetch_sql_rows(EXACT_ACTIVE_COUNTS, data_dir)
    }
    estimates = approx_active_counts_query(spark, data_dir).collect()
    assert sorted(row.period_name for row in estimates) == sorted(exact)
    for row in estimates:
        n_reviews, n_users, n_cards = exact[row.period_name]
        assert row.n_reviews == n_reviews
        assert_close_count(row.n_users, n_users)
        assert_close_count(row.n_cards, n_cards)


def test_duration_quantiles(spark, data_dir):
    sql = "SELECT user_id, rating, list(duration ORDER BY duration) FROM pub_revlogs GROUP BY ALL"
    durations = {
        (user_id, rating): values
        for user_id, rating, values in fetch_sql_rows(sql, data_dir)
    }
    estimates = approx_duration_quantiles_query(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(durations)
    for row in estimates:
        assert row.n_reviews == len(durations[row[:2]])
        assert row.p50 <= row.p90 <= row.p99
        for estimate, q in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_close_rank(estimate, durations[row[:2]], q, error=0.005)


def test_dataset_profile(spark, data_dir):
    profile = approx_profile_dataset_query(spark, data_dir).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 13
    for row in profile:
        sql = f"SELECT {row.column_name} FROM pub_{row.table_name} ORDER BY 1"
        values = [value for (value,) in fetch_sql_rows(sql, data_dir)]
        if not values:
            assert row[2:] == (0, None, None, None, None, None, 0)
            continue
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert_close_count(row.n_distinct, len(set(values)))
        for estimate, q in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_close_rank(estimate, values, q, error=0.001)
