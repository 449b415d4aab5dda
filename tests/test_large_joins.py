"""Tests that tables which grow with the input are never broadcast. All data is synthetic."""

from studylog.analytics.decks import deck_subtree_totals_query
from studylog.models.ability import fit_ability_difficulty_query
from tests.support.tables import write_data_folder
from tests.support.wire import Review
from tests.support.work import capture_staged_plans


def test_ability_fit_updates_do_not_broadcast_estimates(spark, tmp_path, monkeypatch):
    reviews = [
        (user, card, *Review(card, card, 0, 1 + (user + card) % 2, 1, 0, 2500, 5, 0), 0)
        for user in range(4)
        for card in range(4)
    ]
    plans = capture_staged_plans(monkeypatch)
    estimates_df = fit_ability_difficulty_query(
        spark, write_data_folder(tmp_path, raw_reviews=reviews)
    )
    update_plans = [plan for plan in plans if "curvature" in plan]
    assert len(update_plans) > 1 and not any(
        "Broadcast" in plan for plan in update_plans
    )
    assert [(row.n_answers, row.estimate) for row in estimates_df.collect()] == [
        (4, 0)
    ] * 8


def test_subtree_totals_do_not_broadcast_cards_or_decks(spark, tmp_path, monkeypatch):
    folder = write_data_folder(
        tmp_path,
        pub_decks=[(1, 1, 0, 0), (1, 2, 1, 0), (1, 3, 1, 0)],
        pub_cards=[(1, 7, 7, 2), (1, 7, 7, 3)],
        pub_revlogs=[(1, 0, 7, 0, 3, 1, 5, 0, 0)],
    )
    plans = capture_staged_plans(monkeypatch)
    totals_df = deck_subtree_totals_query(spark, folder)
    assert sorted(totals_df.collect()) == [
        (1, 1, 3, 1, 1, 5),
        (1, 2, 1, 1, 1, 5),
        (1, 3, 1, 1, 1, 5),
    ]
    plans.append(totals_df._jdf.queryExecution().executedPlan().toString())
    assert not any("Broadcast" in plan for plan in plans)
