"""Tests the workload forecast against brute-force propagation of card state probabilities."""

from collections import Counter, defaultdict

from studylog.models.workload import forecast_workload, forecast_workload_query
from studylog.sources.tables import read_tables
from tests.support.comparison import assert_same_rows
from tests.support.tables import DAY_MS, raw_rows, read_rows, write_data_folder
from tests.support.wire import Card, Export, Review


def compute_expected_workload(data_dir, n_days=365):
    card_keys = {(user, card) for user, _, card, *_ in read_rows(data_dir, "raw_cards")}
    latest_reviews, passes = {}, defaultdict(list)
    sorted_reviews = sorted(
        read_rows(data_dir, "raw_reviews"), key=lambda row: (row[2], row[1])
    )
    for user, _, *fields, rollover in sorted_reviews:
        review = Review(*fields)
        latest_reviews[user, review.cid] = review, rollover
        if review.review_kind == 1 and review.button_chosen >= 1:
            passes[user].append(review.button_chosen > 1)

    state_weights = defaultdict(lambda: defaultdict(Counter))
    first_due_counts = Counter()
    for (user, card), (review, rollover) in latest_reviews.items():
        if (user, card) in card_keys and (new_interval := review.new_interval):
            due = review.id + (
                new_interval * DAY_MS if new_interval > 0 else -new_interval * 1000
            )
            day = max(0, (due - rollover * 1000) // DAY_MS + 1)
            ease = review.ease_factor if review.ease_factor >= 1000 else 2500
            state_weights[user][day][max(1, new_interval), ease] += 1
            first_due_counts[user, day] += 1

    for user, weights_by_day in state_weights.items():
        pass_rate = sum(passes[user]) / len(passes[user]) if passes[user] else 0.9
        for day in range(n_days):
            for (interval, ease), weight in weights_by_day[day].items():
                next_interval = -(-interval * ease // 1000)
                weights_by_day[day + next_interval][next_interval, ease] += (
                    weight * pass_rate
                )
                weights_by_day[day + 1][1, ease] += weight * (1 - pass_rate)
            yield user, day, first_due_counts[user, day], float(
                weights_by_day.pop(day).total()
            )


def test_forecast_matches_brute_force(spark, data_dir):
    forecast_df = forecast_workload_query(spark, data_dir)
    assert [dtype for _, dtype in forecast_df.dtypes] == ["bigint"] * 3 + ["double"]
    assert_same_rows(forecast_df, compute_expected_workload(data_dir))


def test_single_overdue_card_matches_hand_computed_forecast(spark, tmp_path):
    reviews = [Review(0, 7, 0, button, 1, 0, 2000, 0, 1) for button in (1, 3)]
    tables = raw_rows({1: Export(reviews, [Card(7, 1, 1)], [], 1_000_000)})
    raw_dfs = read_tables(
        spark, write_data_folder(tmp_path, **tables), "raw_reviews", "raw_cards"
    )
    expected = [(1, 0, 1, 1.0), (1, 1, 0, 0.5), (1, 2, 0, 0.75), (1, 3, 0, 0.625)]
    assert_same_rows(forecast_workload(*raw_dfs, n_days=4), expected)
