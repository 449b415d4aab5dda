"""Stress tests for deck hierarchies and deck groups far deeper or wider than real data."""

import random

from studylog.analytics.decks import (
    deck_ancestry,
    deck_subtree_totals,
    linked_deck_groups,
)
from studylog.schemas import FLAT_TABLE_SCHEMAS
from tests.support.comparison import assert_same_rows


def test_ancestry_resolves_deep_chain_and_detects_long_cycle(spark):
    deck_ids = random.Random(1).sample(range(600), 600)
    chain = deck_ids[:300]
    cycle = deck_ids[300:500]
    tail = deck_ids[500:]
    edges = [
        *zip(chain, [-1, *chain]),
        *zip(cycle, [cycle[-1], *cycle]),
        *zip(tail, [cycle[0], *tail]),
    ]
    decks_df = spark.createDataFrame(
        [(1, *edge, 0) for edge in edges], FLAT_TABLE_SCHEMAS["pub_decks"]
    )
    expected = [
        *(
            (1, deck, chain[0], depth, chain[: depth + 1], False)
            for depth, deck in enumerate(chain)
        ),
        *((1, deck, None, None, None, True) for deck in cycle + tail),
    ]
    assert_same_rows(deck_ancestry(decks_df), expected)


def test_ancestry_detects_large_cycle_without_full_traversal(spark):
    size = 200_000
    cycle_df = spark.range(size).selectExpr(
        "1L user_id", "id deck_id", f"(id + 1) % {size} parent_id"
    )
    assert deck_ancestry(cycle_df).groupBy("cyclic", "depth").count().collect() == [
        (True, None, size)
    ]


def create_review_and_card_tables(spark, assignments):
    """Build review and card DataFrames from (user, card, deck) tuples, with two 5 ms reviews per card."""
    reviews = [
        (user, 0, card, 0, 3, 2, 5, 1, 1)
        for user, card in {row[:2] for row in assignments}
    ]
    cards = [(user, card, 0, deck) for user, card, deck in assignments]
    return (
        spark.createDataFrame(reviews * 2, FLAT_TABLE_SCHEMAS["pub_revlogs"]),
        spark.createDataFrame(cards, FLAT_TABLE_SCHEMAS["pub_cards"]),
    )


def test_subtree_totals_are_exact_for_long_cycle_and_chain(spark):
    size = 30_000
    cycle_df = spark.range(size).selectExpr(
        "1L user_id", "id deck_id", f"(id + 1) % {size} parent_id"
    )
    chain_df = spark.range(size).selectExpr(
        "2L user_id", "id deck_id", "id + 1 parent_id"
    )
    assignments = [
        (user, *card_deck)
        for user in (1, 2)
        for card_deck in ((1, 10), (1, 20_000), (2, 25_000))
    ]
    totals_df = deck_subtree_totals(
        *create_review_and_card_tables(spark, assignments), cycle_df.union(chain_df)
    )
    subtree_card_counts = [
        (deck, (deck >= 10) + (deck >= 25_000)) for deck in range(size)
    ]
    expected = [(1, deck, size, 2, 4, 20) for deck in range(size)]
    assert_same_rows(
        totals_df,
        expected
        + [(2, deck, deck + 1, n, 2 * n, 10 * n) for deck, n in subtree_card_counts],
    )


def test_subtree_totals_deduplicate_multi_deck_cards_in_random_graphs(spark):
    rng = random.Random(3)
    parents = {
        (user, deck): deck + rng.randint(-1, 7)
        for user in range(6)
        for deck in range(50)
    }
    assignments = [
        (rng.randrange(6), rng.randrange(12), rng.randrange(52)) for _ in range(300)
    ]
    subtrees = {deck_key: set() for deck_key in parents}
    for user, deck in parents:
        ancestor = deck
        while (user, ancestor) in parents and deck not in subtrees[user, ancestor]:
            subtrees[user, ancestor].add(deck)
            ancestor = parents[user, ancestor]
    expected = []
    for (user, deck), subtree in subtrees.items():
        n_cards = len(
            {
                card
                for owner, card, deck_id in assignments
                if owner == user and deck_id in subtree
            }
        )
        expected.append((user, deck, len(subtree), n_cards, 2 * n_cards, 10 * n_cards))
    decks_df = spark.createDataFrame(
        [(*deck_key, parent, 0) for deck_key, parent in parents.items()],
        FLAT_TABLE_SCHEMAS["pub_decks"],
    )
    assert_same_rows(
        deck_subtree_totals(
            *create_review_and_card_tables(spark, assignments), decks_df
        ),
        expected,
    )


def test_note_chain_and_star_each_form_one_connected_component(spark):
    decks = random.Random(2).sample(range(500), 500)
    chain_rows = [
        (1, 0, note, deck) for note in range(499) for deck in decks[note : note + 2]
    ]
    star_rows = [(2, 0, 7, deck) for deck in decks]
    cards_df = spark.createDataFrame(
        [*chain_rows, *star_rows, (2, 0, 8, 900)], FLAT_TABLE_SCHEMAS["pub_cards"]
    )
    expected = [
        *((1, deck, 0, 500, 499) for deck in decks),
        *((2, deck, 0, 500, 1) for deck in decks),
        (2, 900, 900, 1, 1),
    ]
    assert_same_rows(linked_deck_groups(cards_df), expected)
