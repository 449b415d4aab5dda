"""Test reports, audits and streams on small synthetic inputs against hand-computed results."""

import math
from collections import Counter
from datetime import date

import pytest

from studylog.catalog import find_queries
from tests.support.comparison import assert_same_rows
from tests.support.tables import DAY_MS, MAX_UINT32, write_data_folder

HOUR_MS = 3_600_000
HALF_HOUR_MS = 1_800_000


def review(card=0, day=0, rating=3, state=2, ms=10, gap=0, seconds=0, user=1):
    """Build a published review row without the position column."""
    return (user, card, day, rating, state, ms, gap, seconds)


def entry(
    time=0,
    cid=1,
    button=3,
    kind=1,
    wait=0,
    last=0,
    ease=2500,
    ms=10,
    rollover=0,
    user=1,
):
    """Build a raw review row without the position column."""
    return (user, time, cid, 0, button, wait, last, ease, ms, kind, rollover)


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that adds non-contiguous positions and writes rows in reverse order."""

    def run_query(name, **tables):
        for table in tables.keys() - {"pub_cards", "pub_decks"}:
            tables[table] = [
                (row[0], 10 * i, *row[1:]) for i, row in enumerate(tables[table])
            ][::-1]
        return find_queries()[name](spark, write_data_folder(tmp_path / name, **tables))

    return run_query


@pytest.fixture
def check(run):
    return lambda name, expected, **tables: assert_same_rows(
        run(name, **tables), expected
    )


def test_user_and_card_summaries(check):
    rows = [
        review(card=0, day=2, rating=4, ms=1, gap=-1),
        review(card=0, day=9, rating=1, ms=4, gap=7),
        review(card=0, day=5, rating=2, ms=MAX_UINT32, gap=1),
        review(card=1, day=5, rating=1, ms=3),
        review(user=2),
    ]
    total_ms = MAX_UINT32 + 5
    users = [
        (1, 4, 2, 3, 8, total_ms + 3, 3.5, 2, 0.5),
        (2, 1, 1, 1, 1, 10, 10.0, 0, None),
    ]
    check("user_summaries", users, pub_revlogs=rows)
    cards = [
        (1, 0, 3, 2, 1, 2, 9, 4, 2, 1, total_ms),
        (1, 1, 1, 0, 0, 5, 5, 1, 1, None, 3),
        (2, 0, 1, 0, 0, 0, 0, 3, 3, None, 10),
    ]
    check("card_summaries", cards, pub_revlogs=rows)


def test_daily_activity_and_study_streaks(check):
    day_states = [(0, 0), (0, 0), (6, 1), (7, 3), (29, 7), (30, 2)]
    rows = [review(day=day, state=state) for day, state in day_states]
    activity = [
        (1, 0, 2, 0, 0, 0, 0, 20, 2, 2, 2),
        (1, 6, 0, 1, 0, 0, 0, 10, 3, 3, 2),
        (1, 7, 0, 0, 0, 1, 0, 10, 2, 4, 2),
        (1, 29, 0, 0, 0, 0, 1, 10, 1, 5, 2),
        (1, 30, 0, 0, 1, 0, 0, 10, 2, 4, 2),
    ]
    check("daily_activity", activity, pub_revlogs=rows)
    streaks = [(1, 0, 0, 1, 2, None), (1, 6, 7, 2, 2, 5), (1, 29, 30, 2, 2, 21)]
    check("study_streaks", streaks, pub_revlogs=rows)


def test_gap_of_exactly_thirty_minutes_does_not_split_session(check):
    late_ms = 2 * HALF_HOUR_MS + 1
    rows = [entry(late_ms), entry(0, button=1), entry(0, cid=2), entry(HALF_HOUR_MS)]
    rows += [entry(HALF_HOUR_MS + 5, button=0), entry(HALF_HOUR_MS + 5, kind=3, ease=0)]
    sessions = [
        (1, 1, 0, HALF_HOUR_MS, 3, 2, 1, 30),
        (1, 2, late_ms, late_ms, 1, 1, 0, 10),
    ]
    check("study_sessions", sessions, raw_reviews=rows)
    session_windows = [(1, 0, HALF_HOUR_MS, 3, 30), (1, late_ms, late_ms, 1, 10)]
    check("stream_study_sessions", session_windows, raw_reviews=rows)


def test_hourly_breakdown_is_relative_to_user_rollover(check):
    rollover = (9 * DAY_MS + 4 * HOUR_MS) // 1000
    answers = [
        (4 * HOUR_MS - 1, 3),
        (4 * HOUR_MS, 1),
        (5 * HOUR_MS - 1, 2),
        (20 * DAY_MS + 5 * HOUR_MS, 4),
    ]
    rows = [entry(time, button=button, rollover=rollover) for time, button in answers]
    expected = [(1, 23, 1, 1, 0.25), (1, 0, 2, 1, 0.5), (1, 1, 1, 1, 0.25)]
    check("hourly_breakdown", expected, raw_reviews=rows)


def test_monthly_cohorts_and_daily_totals_use_utc(check):
    rows = [
        entry(-1, button=1),
        entry(-1),
        entry(31 * DAY_MS),
        entry(-DAY_MS, user=2),
        entry(0, user=3),
    ]
    december = date(1969, 12, 1)
    january = date(1970, 1, 1)
    cohorts = [
        (december, 0, 2, 3, 1.0),
        (december, 2, 1, 1, 0.5),
        (january, 0, 1, 1, 1.0),
    ]
    check("monthly_cohorts", cohorts, raw_reviews=rows)
    daily_totals = [
        (date(1969, 12, 31), 1, 3, 2, 1, 30),
        (january, 1, 1, 1, 0, 10),
        (date(1970, 2, 1), 1, 1, 1, 0, 10),
    ]
    check("stream_daily_totals", daily_totals, raw_reviews=rows)


def test_answer_button_shares_pooled_and_averaged_per_user(check):
    rows = [review(ms=1), review(ms=2), review(rating=1, ms=7), review(ms=9, user=2)]
    rows.append(review(rating=5, state=7))
    expected = [
        (2, 3, 3, 2, 0.75, (2 / 3 + 1) / 2, 2.0),
        (2, 1, 1, 1, 0.25, (1 / 3 + 0) / 2, 7.0),
        (7, 5, 1, 1, 1.0, 1.0, 10.0),
    ]
    check("answer_button_counts", expected, pub_revlogs=rows)


def test_state_transitions_are_computed_per_card(check):
    rows = [
        review(0, 0, state=0),
        review(1, 0, state=0),
        review(0, 4),
        review(1, 1, state=1),
    ]
    rows += [review(0, 3), review(0, 5, state=0, user=2), review(0, 6, user=2)]
    expected = [
        (0, 3, 2, 2, 2 / 3, 2.5),
        (0, 3, 1, 1, 1 / 3, 1.0),
        (2, 3, 2, 1, 1.0, -1.0),
    ]
    check("state_transitions", expected, pub_revlogs=rows)


def test_interval_growth_skips_same_day_reviews(check):
    rows = [
        review(gap=1),
        review(rating=1),
        review(gap=2),
        review(gap=16, rating=1),
        review(gap=4),
    ]
    check(
        "interval_growth",
        [(1, 3, 2, 4.0, 5.0), (1, 1, 1, 0.25, 0.25)],
        pub_revlogs=rows,
    )


def test_rating_pattern_with_one_percent_support_is_frequent(check):
    rows = [review(card) for card in range(300)] + [
        review(card, rating=1) for card in range(3)
    ]
    rows += [review(0, rating=4), review(9, rating=2)]
    check("frequent_rating_patterns", [("3", 1, 300), ("3,1", 2, 3)], pub_revlogs=rows)


def test_card_histories_align_arrays_and_deduplicate_decks(check):
    rows = [review(0, 5, 1, 0, 7), review(1), review(0, 2, 4, 1, 8)]
    expected = [
        (1, 0, [5, 2], [1, 4], [0, 1], [7, 8], [3, 9]),
        (1, 1, [0], [3], [2], [10], []),
    ]
    cards = [(1, 0, 0, 9), (1, 0, 0, 3), (1, 0, 0, 9), (2, 1, 0, 4)]
    check("card_histories", expected, pub_revlogs=rows, pub_cards=cards)


def test_hardest_cards_tie_breaking(check):
    rows = [
        review(20, rating=rating, gap=gap)
        for rating, gap in [(1, 1), (3, 0), (1, 2), (3, 1), (1, 1)]
    ]
    rows += [review(card, rating=1, gap=1) for card in (*range(11), 99, 99, 99, 99)]
    rows.append(review(0, gap=1))
    expected = [
        (1, 1, 20, 3, 4, 2),
        *((1, card + 1, card, 1, 1, 1) for card in range(1, 10)),
    ]
    cards = [(1, card, 0, 0) for card in (*range(21), 20)]
    check("hardest_cards", expected, pub_revlogs=rows, pub_cards=cards)


def test_shared_card_difficulty_weights_users_equally(check):
    rows = [entry(9), entry(5, button=1), entry(5), entry(7), entry(1, user=2)]
    rows += [entry(cid=2), entry(cid=2, button=0, user=2)]
    check("shared_card_difficulty", [(1, 2, 5, 0.5, 0.125)], raw_reviews=rows)


def test_deck_preset_and_subtree_totals_deduplicate_cards(check):
    tables = {
        "pub_revlogs": [
            review(0, gap=1),
            review(0, gap=1, rating=1),
            review(1),
            review(9, gap=3),
        ],
        "pub_cards": [
            (1, 0, 0, 1),
            (1, 0, 0, 1),
            (1, 0, 0, 2),
            (1, 1, 0, 3),
            (1, 2, 5, 1),
            (1, 3, 6, 8),
        ],
        "pub_decks": [
            (1, 0, 7, 0),
            (1, 1, 0, 4),
            (1, 2, 0, 4),
            (1, 2, 3, 4),
            (1, 3, 4, 5),
            (1, 4, 3, 5),
        ],
    }
    decks = [
        (1, 1, 2, 2, 1, 2, 20, 0.5),
        (1, 2, 1, 1, 1, 2, 20, 0.5),
        (1, 3, 1, 1, 1, 1, 10, None),
        (1, 8, 1, 1, 0, 0, 0, None),
    ]
    check("deck_summaries", decks, **tables)
    presets = [
        (1, 4, 2, 1, 2, 0.5, 2 / 3),
        (1, 5, 1, 1, 0, None, 2 / 3),
        (1, None, 1, 1, 1, 1.0, 2 / 3),
    ]
    check("preset_summaries", presets, **tables)
    subtrees = [(1, 0, 3, 2, 2, 20), (1, 1, 1, 2, 2, 20), (1, 2, 1, 1, 2, 20)]
    check(
        "deck_subtree_totals",
        [*subtrees, (1, 3, 2, 1, 1, 10), (1, 4, 2, 1, 1, 10)],
        **tables,
    )
    check("audit_references", [(1, 4, 6, 6, 1, 1, 2, 1, 1, 2 * 4 + 1 + 1)], **tables)


def test_true_retention_at_period_and_maturity_boundaries(check):
    recall_tests = [
        (0, 20, 3),
        (0, 21, 3),
        (1, 21, 1),
        (6, 1, 1),
        (7, 1, 2),
        (30, 1, 2),
        (365, 1, 2),
    ]
    rows = [
        review(day=400 - age, gap=gap, rating=rating)
        for age, gap, rating in recall_tests
    ]
    counts_by_period = {
        "today": (1, 0, 1, 0),
        "yesterday": (0, 0, 0, 1),
        "week": (1, 1, 1, 1),
        "month": (2, 1, 1, 1),
        "year": (3, 1, 1, 1),
        "all_time": (4, 1, 1, 1),
    }
    expected = [(1, period, *counts) for period, counts in counts_by_period.items()] + [
        (2, period, 0, 0, 0, 0) for period in counts_by_period
    ]
    check("true_retention", expected, pub_revlogs=[*rows, review(user=2)])


def test_forgetting_curve_bins_by_powers_of_two(check):
    rows = [review(0), review(0, gap=4), review(1, gap=7), review(0, gap=8, rating=1)]
    rows.append(review(gap=4, rating=1, user=2))
    expected = [(1, 4, 3, 2, 5.0, 2 / 3, 0.5), (2, 8, 1, 1, 8.0, 0.0, 0.0)]
    check("forgetting_curve", expected, pub_revlogs=rows)


def test_first_rating_retention_uses_only_first_recall_test_after_initial_review(check):
    rows = [
        review(0, state=0, rating=1, gap=5),
        review(0),
        review(0, gap=2),
        review(0, gap=9, rating=1),
    ]
    rows += [review(1, state=0, rating=1), review(1), review(1, gap=2, rating=1)]
    rows += [review(2, state=1), review(2, gap=2), review(3, state=0)]
    check("first_rating_retention", [(1, 2, 2, 2, 0.5)], pub_revlogs=rows)


def test_survival_with_lapse_and_censoring_on_same_day(check):
    rows = [review(card, day=10) for card in range(4)]
    rows += [
        review(0, 12, 1, gap=2),
        review(0, 30, 1, gap=18),
        review(1, 12, 1),
        review(2, 15, 1, gap=5),
    ]
    rows.append(review(3, 19, gap=9))
    expected = [(3, 2, 4, 1, 1, 0.75), (3, 5, 2, 1, 0, 0.375), (3, 9, 1, 0, 1, 0.375)]
    check("time_to_first_lapse", expected, pub_revlogs=rows)


def test_sibling_interference_groups_cards_by_min_note_id(check):
    rows = [
        review(0, 0, gap=1),
        review(1, 0, gap=1),
        review(1, 7, 1, gap=7),
        review(1, 8, gap=1),
    ]
    rows += [review(2, 8, 1, gap=1), review(9, 8, gap=1)]
    cards = [(1, 0, 4, 0), (1, 1, 4, 0), (1, 1, 5, 0), (1, 2, 5, 0)]
    expected = [
        ("none", 2, 1, 0.5),
        ("same_day", 1, 1, 1.0),
        ("within_week", 1, 1, 0.0),
        ("older", 1, 1, 1.0),
    ]
    check("sibling_interference", expected, pub_revlogs=rows, pub_cards=cards)


def test_due_days_and_maturity_use_latest_entry_per_existing_card(check):
    schedules = [
        (1, 5, 0),
        (1, 20, 2000),
        (2, 21, 0),
        (3, -86_399, 0),
        (4, -86_400, 0),
        (5, 0, 1300),
        (9, 3, 0),
    ]
    tables = {
        "raw_reviews": [
            entry(0, cid, 0, wait=interval, ease=ease, rollover=86_400)
            for cid, interval, ease in schedules
        ],
        "raw_cards": [(1, card, 0, 0) for card in (1, 1, 2, 3, 4, 5, 6)],
    }
    check(
        "future_due",
        [(1, 0, 1, 1), (1, 1, 1, 2), (1, 20, 1, 3), (1, 21, 1, 4)],
        **tables,
    )
    maturity_counts = [
        (1, "young", 1, 20.0, 2000.0),
        (1, "mature", 1, 21.0, None),
        (1, "learning", 2, None, None),
        (1, "new", 2, None, 1300.0),
    ]
    check("card_maturity_counts", maturity_counts, **tables)


def test_review_lateness_and_scheduler_scores(check):
    history = [(0, 9, 3), (2, 2, 3), (4, 2, 1), (5, 2, 3), (9, 2, 1), (10, 0, 3)]
    rows = [
        entry(day * DAY_MS, last=interval, button=button)
        for day, interval, button in history
    ]
    lateness = [
        (1, "on_time", 2, 0, 0.5),
        (1, "early", 1, -1, 1.0),
        (1, "late", 1, 2, 0.0),
    ]
    check("review_lateness", lateness, raw_reviews=rows)
    log_loss = -math.log(0.9 * 0.1 * 0.9**0.5 * 0.19) / 4
    scores = [(1, 4, 0.5, (0.9 + 0.9 + 0.9**0.5 + 0.81) / 4, log_loss, 3.5 / 4)]
    scores.append((2, 1, 1.0, 0.999, -math.log(0.999), None))
    check(
        "score_scheduler",
        scores,
        raw_reviews=[*rows, entry(user=2), entry(last=1, user=2)],
    )


def test_learning_sequences_cleaning_funnel_and_id_dictionary(check):
    rows = [
        entry(1, cid=7),
        entry(9, cid=5, kind=0, button=1),
        entry(3, cid=5, kind=4, button=0),
        entry(4, cid=5, kind=0),
        entry(5, cid=8, kind=3, ease=0),
        entry(6, cid=7),
        entry(7, cid=5, kind=0),
    ]
    labels = [
        (1, 0, 7, 1, False, 0, 0, False),
        (1, 10, 5, 1, True, 1, 2, False),
        (1, 30, 5, 2, False, 1, 2, False),
        (1, 50, 7, 2, False, 1, 0, False),
        (1, 60, 5, 3, True, 2, 2, True),
    ]
    check("label_learning_sequences", labels, raw_reviews=rows)
    check("cleaning_funnel", [(1, 7, 1, 1, 2, 2, 1, 3, 1)], raw_reviews=rows)
    episodes = [(1, 5, 1, 2, 1, 4, 9, False), (1, 5, 2, 1, 0, 7, 7, True)]
    check("learning_episodes", episodes, raw_reviews=rows)

    tables = {
        "raw_cards": [(1, 8, 40, 30), (1, 5, 40, 20)],
        "raw_decks": [(1, 20, 0, 6), (1, 10, 20, 6)],
    }
    ids_by_kind = {"card": [5, 8], "note": [40], "deck": [30, 20, 10, 0], "preset": [6]}
    codes = [
        (1, kind, raw_id, code)
        for kind, ids in ids_by_kind.items()
        for code, raw_id in enumerate(ids)
    ]
    check("shared_id_dictionary", codes, raw_reviews=rows, **tables)


def test_detects_out_of_order_entries_and_interval_chain_breaks(check):
    rows = [
        entry(999, wait=4, last=2, rollover=1),
        entry(1000, cid=2, last=6, rollover=1),
        entry(5, wait=3, rollover=1),
        entry(5, wait=2, last=8, rollover=1),
        entry(-1, user=2),
    ]
    audits = [(1, 4, 2, 1, 1, 1, 1, False), (2, 1, 1, 0, 0, 0, 0, True)]
    check("audit_export_order", audits, raw_reviews=rows)
    check(
        "interval_chain_breaks",
        [(1, 0, 1, 2, 3, 994), (1, 10, 2, 6, 0, None)],
        raw_reviews=rows,
    )


def test_detects_invalid_published_reviews(check):
    rows = [
        review(0, 3, state=0, gap=-1, seconds=0),
        review(0, 2, rating=5, gap=-1),
        review(1, 6, gap=4),
        review(1, 6, state=0, gap=-1, seconds=-1),
        review(2, 6, gap=-1),
        review(state=0, gap=-1, seconds=-1, user=2),
    ]
    audits = [(1, 5, 1, 2, 1, 2, 1, 1, 2, False), (2, 1, 0, 0, 0, 0, 0, 0, 0, True)]
    check("audit_published_revlogs", audits, pub_revlogs=rows)
    check(
        "elapsed_corrections",
        [(1, 20, 1, 2, 4, -1), (1, 30, 1, 0, -1, 0)],
        pub_revlogs=rows,
    )


def test_rebuild_plan_distinguishes_stale_from_retained_partitions(check):
    expected = [
        ("revlogs", 1, 2, 1, "replace"),
        ("revlogs", 2, 1, 0, "stale"),
        ("revlogs", 3, 1, 0, "keep"),
        ("cards", 4, 0, 2, "add"),
        ("decks", 4, 1, 0, "stale"),
    ]
    check(
        "plan_rebuild",
        expected,
        pub_revlogs=[review(user=user) for user in (1, 1, 2, 3)],
        pub_decks=[(4, 0, 1, 0)],
        raw_reviews=[entry(), entry(kind=0), entry(user=2)],
        raw_cards=[(4, 1, 1, 1)] * 2,
    )


def test_profiles_interpolate_quantiles_and_include_empty_tables(run):
    rows = [review(rating=rating) for rating in (4, 1, 3, 2)]
    stddev = (5 / 3) ** 0.5
    profile_df = run("profile_dataset", pub_revlogs=rows, pub_cards=[(1, 0, 7, 0)])
    expected = [
        ("revlogs", "rating", 4, 8, 4, 2.5, stddev, 1, 1.75, 2.5, 3.25, 4),
        ("cards", "note_id", 1, 4, 1, 7.0, None, 7, 7.0, 7.0, 7.0, 7),
        ("decks", "preset_id", 0, 4, 0, *[None] * 7),
    ]
    assert profile_df.count() == 13
    assert_same_rows(
        profile_df.filter("column_name IN ('rating', 'note_id', 'preset_id')"), expected
    )
    stream_profile_df = run("stream_profile", pub_revlogs=rows).filter(
        "column_name IN ('rating', 'state')"
    )
    assert_same_rows(
        stream_profile_df,
        [("rating", 4, 2.5, stddev, 1, 4), ("state", 4, 2.0, 0.0, 2, 2)],
    )


def test_card_starting_with_unknown_kind_is_retained_without_learning_start(check):
    card_kinds = [(5, -1), (5, 1), (5, -1), (6, 1), (6, -1), (7, -1), (7, 0)]
    tables = {
        "raw_reviews": [
            entry(day * DAY_MS, cid, kind=kind)
            for day, (cid, kind) in enumerate(card_kinds)
        ],
        "raw_cards": [(1, 6, 60, 0), (1, 7, 70, 0)],
    }
    rows = [
        (0, 0, 0, -1, -1),
        (0, 1, 2, 1, 86_400),
        (0, 2, 0, -1, -1),
        (1, 6, 0, -1, -1),
    ]
    expected = [
        (1, *row[:2], 3, row[2], 10, *row[3:], pos)
        for pos, row in enumerate(rows, start=1)
    ]
    check("build_revlogs", expected, **tables)
    check("build_cards", [(1, 2, 0, 0), (1, 1, 1, 0)], **tables)


def test_card_is_in_backlog_from_due_day_until_reviewed(check):
    history = [
        (0, 1, -60),
        (0, 1, 2),
        (1, 2, -60),
        (2, 2, 21),
        (3, 9, 1),
        (5, 1, 0),
        (23, 1, 20),
    ]
    rows = [entry(day * DAY_MS, cid, wait=interval) for day, cid, interval in history]
    snapshots = [
        (0, 0, 1, 0, 0),
        (1, 1, 1, 0, 0),
        (2, 0, 1, 1, 1),
        (5, 0, 0, 1, 0),
        (23, 0, 1, 1, 1),
    ]
    cards = [(1, card, 0, 0) for card in (1, 1, 2)]
    check(
        "replay_collections",
        [(1, *row) for row in snapshots],
        raw_reviews=rows,
        raw_cards=cards,
    )


def test_longer_daily_count_sequences_reidentify_users(check):
    rows = [review(day=day) for day in (0, 2, 2)] + [
        review(day=day, user=2) for day in (50, 55, 55)
    ]
    risks = [(1, 2, 0, 2), (3, 2, 1, 1), (7, 2, 1, 1)]
    check(
        "reidentification_risk",
        [(user, *r) for user in (1, 2) for r in risks],
        pub_revlogs=rows,
    )


def test_reports_handle_out_of_range_timestamps_without_dropping_rows(run, check):
    timestamps = [-(2**63), -(2**63) + 1, 5, 1_700_000_000 * 10**9, 2**63 - 1]
    time_rollover_pairs = [
        (time, rollover) for time in timestamps for rollover in timestamps
    ]
    tables = {
        "raw_reviews": [
            entry(t, wait=2**31 - 1, rollover=r, user=user)
            for user, (t, r) in enumerate(time_rollover_pairs)
        ],
        "raw_cards": [(user, 1, 0, 0) for user in range(25)],
    }
    offsets = list(
        enumerate(time - 1000 * rollover for time, rollover in time_rollover_pairs)
    )
    check(
        "hourly_breakdown",
        [(user, ms % DAY_MS // HOUR_MS, 1, 1, 1.0) for user, ms in offsets],
        **tables,
    )
    check(
        "audit_export_order",
        [(user, 1, 1, 0, 0, 0, int(ms >= 0), True) for user, ms in offsets],
        **tables,
    )
    check(
        "future_due",
        [(user, ms // DAY_MS + 2**31, 1, 1) for user, ms in offsets],
        **tables,
    )

    epoch = date(1970, 1, 1)
    check(
        "monthly_cohorts", [(epoch, 0, 5, 5, 1.0), (None, None, 20, 20, 1.0)], **tables
    )
    counts_by_period = {"1970-01": 5, "1970": 5, None: 20, "all": 25}
    check(
        "approx_active_counts",
        [(period, n, n, n) for period, n in counts_by_period.items()],
        **tables,
    )
    check(
        "stream_daily_totals",
        [(epoch, 1, 5, 5, 0, 50), (None, 1, 20, 20, 0, 200)],
        **tables,
    )
    sessions_df = run(
        "study_sessions", raw_reviews=[entry(time) for time in timestamps]
    )
    assert Counter(session.n_reviews for session in sessions_df.collect()) == {
        2: 1,
        1: 3,
    }
