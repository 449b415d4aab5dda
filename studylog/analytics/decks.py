"""Reports on decks, their presets and their hierarchy.

Reviews are pre-aggregated to one row per card before joining to the card and deck tables, and those
tables are deduplicated, so neither heavily reviewed cards nor duplicate rows cause join fan-out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.functions.arithmetic import ratio_of_sums, sum_columns
from studylog.functions.reviews import is_passed_recall_test, is_recall_test
from studylog.operators.graphs import connected_components, deck_lineage
from studylog.operators.lookups import join_without_broadcast, join_aggregate
from studylog.operators.measures import lag_value
from studylog.operators.stacking import union_all
from studylog.operators.trees import Forest, deck_forest
from studylog.operators.windows import add_windows
from studylog.schemas import CARD_KEY, DECK_KEY, NOTE_KEY
from studylog.scratch import stage
from studylog.sources.tables import read_published, read_table, read_tables


def _aggregate_by_card(revlogs: DataFrame) -> DataFrame:
    return revlogs.groupBy(*CARD_KEY).agg(
        F.count("*").alias("n_reviews"),
        F.sum("duration").alias("total_ms"),
        F.count_if(is_recall_test()).alias("n_tests"),
        F.count_if(is_passed_recall_test()).alias("n_passed"),
    )


def deck_summaries(revlogs: DataFrame, cards: DataFrame) -> DataFrame:
    """Aggregate card, note and review statistics for each non-empty deck, excluding subdecks."""
    note_counts = cards.groupBy(*DECK_KEY).agg(
        F.count_distinct("note_id").alias("n_notes")
    )
    return (
        cards.select(*DECK_KEY, "card_id")
        .distinct()
        .join(_aggregate_by_card(revlogs), list(CARD_KEY), "left")
        .groupBy(*DECK_KEY)
        .agg(
            F.count("*").alias("n_cards"),
            F.count("n_reviews").alias("n_studied"),
            *sum_columns("n_reviews", "total_ms"),
            ratio_of_sums("n_passed", "n_tests").alias("retention"),
        )
        .join(note_counts, list(DECK_KEY))
        .select(
            *DECK_KEY,
            "n_cards",
            "n_notes",
            "n_studied",
            "n_reviews",
            "total_ms",
            "retention",
        )
    )


def deck_summaries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report study progress, time spent and retention for each deck."""
    return deck_summaries(*read_tables(spark, data_dir, "pub_revlogs", "pub_cards"))


def preset_summaries(
    revlogs: DataFrame, cards: DataFrame, decks: DataFrame
) -> DataFrame:
    """Aggregate reviews and retention by user and preset. Unmatched reviews get a null preset."""
    card_presets = (
        cards.select(*DECK_KEY, "card_id")
        .join(decks.select(*DECK_KEY, "preset_id").distinct(), list(DECK_KEY))
        .select(*CARD_KEY, "preset_id")
        .distinct()
    )
    user_retention = revlogs.groupBy("user_id").agg(
        F.try_divide(
            F.count_if(is_passed_recall_test()), F.count_if(is_recall_test())
        ).alias("user_retention")
    )
    return (
        _aggregate_by_card(revlogs)
        .join(card_presets, list(CARD_KEY), "left")
        .groupBy("user_id", "preset_id")
        .agg(
            *sum_columns("n_reviews"),
            F.count("*").alias("n_cards"),
            *sum_columns("n_tests"),
            ratio_of_sums("n_passed", "n_tests").alias("retention"),
        )
        .join(user_retention, "user_id")
    )


def preset_summaries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's retention per preset with their overall retention."""
    return preset_summaries(**read_published(spark, data_dir))


def deck_ancestry(decks: DataFrame) -> DataFrame:
    """Return each deck's root, depth and path from the root, or nulls if in or below a cycle."""
    path = F.when(~F.col("cyclic"), F.reverse("lineage"))
    return deck_lineage(decks).select(
        *DECK_KEY,
        F.get(path, 0).alias("root_id"),
        (F.array_size(path) - 1).cast("long").alias("depth"),
        path.alias("deck_path"),
        "cyclic",
    )


def deck_ancestry_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each deck's root and flag decks whose parent chain contains a cycle."""
    return deck_ancestry(read_table(spark, data_dir, "pub_decks"))


def deck_subtree_totals(
    revlogs: DataFrame, cards: DataFrame, decks: DataFrame
) -> DataFrame:
    """Aggregate decks, distinct cards, reviews and time spent over each deck's subtree.

    Each cycle is collapsed into one node, and sums propagate up the resulting forest by pointer
    doubling. To avoid double counting, a card in multiple decks is subtracted at the lowest common
    ancestor of each consecutive pair of its nodes in depth-first order.
    """
    metrics = ("n_decks", "n_cards", "n_reviews", "total_ms")
    nodes, forest = deck_forest(decks)
    card_nodes = stage(
        join_without_broadcast(cards, nodes, list(DECK_KEY))
        .select(*CARD_KEY, "node")
        .distinct()
    )
    weights = card_nodes.withColumn("n_cards", F.lit(1)).unionByName(
        _find_lowest_common_ancestors(card_nodes, forest).withColumn(
            "n_cards", F.lit(-1)
        )
    )
    deltas = join_without_broadcast(
        weights, _aggregate_by_card(revlogs), list(CARD_KEY), "left"
    ).withColumns(
        {name: F.col("n_cards") * F.col(name) for name in ("n_reviews", "total_ms")}
    )
    totals = forest.sum_below(
        union_all([nodes.withColumn("n_decks", F.lit(1)), deltas]), metrics
    )
    return join_aggregate(nodes, totals.hint("merge"), ["user_id", "node"]).select(
        *DECK_KEY, *metrics
    )


def _find_lowest_common_ancestors(card_nodes: DataFrame, forest: Forest) -> DataFrame:
    """Return the lowest common ancestor of each consecutive pair of a card's nodes in DFS order."""
    duplicate_keys = card_nodes.groupBy(*CARD_KEY).count().filter(F.col("count") > 1)
    duplicates = stage(
        join_aggregate(
            card_nodes, duplicate_keys.hint("merge"), list(CARD_KEY), "left_semi"
        )
    )
    if duplicates.isEmpty():
        return duplicates
    dfs_forest = forest.in_depth_first_order()
    positions = join_without_broadcast(
        duplicates, dfs_forest.nodes, ["user_id", "node"]
    )
    pairs = add_windows(
        positions, CARD_KEY, ["place"], earlier_place=lag_value("place")
    )
    return dfs_forest.common_ancestors(pairs.dropna(subset=["earlier_place"])).select(
        *CARD_KEY, "node"
    )


def deck_subtree_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cards, reviews and time spent for each deck, including all its subdecks."""
    return deck_subtree_totals(**read_published(spark, data_dir))


def linked_deck_groups(cards: DataFrame) -> DataFrame:
    """Assign each deck to its connected component in the graph of decks linked by shared notes.

    Each note's decks are linked to the one with the smallest id (the hub) rather than pairwise, so
    the number of edges never exceeds the number of cards.
    """
    hubs = cards.groupBy(*NOTE_KEY).agg(
        F.min("deck_id").alias("hub"), F.max("deck_id").alias("last")
    )
    edges = (
        cards.join(hubs.filter(F.col("hub") != F.col("last")), list(NOTE_KEY))
        .filter(F.col("deck_id") != F.col("hub"))
        .select("user_id", F.col("deck_id").alias("high"), F.col("hub").alias("low"))
    )
    components = connected_components(edges).withColumnRenamed("high", "deck_id")

    # Count each note once, at its hub, which is in the same component as the note's other decks.
    notes = hubs.select(
        "user_id", F.col("hub").alias("deck_id"), F.lit(1).alias("n_notes")
    )
    members = (
        union_all([cards.select(*DECK_KEY), notes])
        .groupBy(*DECK_KEY)
        .agg(*sum_columns("n_notes"))
        .join(components, list(DECK_KEY), "left")
        .withColumn("group_id", F.coalesce("low", "deck_id"))
    )
    group_totals = members.groupBy("user_id", "group_id").agg(
        F.count("*").alias("group_decks"), F.sum("n_notes").alias("group_notes")
    )
    return members.join(group_totals, ["user_id", "group_id"]).select(
        *DECK_KEY, "group_id", "group_decks", "group_notes"
    )


def linked_deck_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of decks connected by sibling cards (cards from the same note)."""
    return linked_deck_groups(read_table(spark, data_dir, "pub_cards"))
