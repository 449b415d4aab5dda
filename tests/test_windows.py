"""Tests that sliced windows match native Spark windows while keeping task sizes bounded."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from studylog.operators import measures
from studylog.operators.quantiles import quantile, rank_values
from studylog.operators.views import review_view
from studylog.operators.windows import HOT_GROUP_SETTING, add_windows, plan_windows
from tests.support.comparison import assert_same_rows
from tests.support.storage import physical_plan


@pytest.fixture(scope="module")
def events():
    """Return (key, time, place, amount, note) rows skewed on keys 1 and null, with tied times."""
    rng = random.Random(3)
    return [
        (
            rng.choice([1, 1, None, rng.randrange(2, 60)]),
            rng.choice([0, rng.randrange(-50, 50)]),
            index * 10**12,
            rng.randrange(-9, 10),
            rng.randrange(100) if rng.random() < 0.05 else None,
        )
        for index in range(900)
    ]


@pytest.fixture(scope="module")
def event_table(spark, events):
    return spark.createDataFrame(
        events, "key long, time long, place long, amount long, note long"
    )


def compute_expected_windows(events):
    for key in {event[0] for event in events}:
        group = sorted(
            (event for event in events if event[0] == key), key=lambda e: e[1:3]
        )
        amounts, notes = [event[3] for event in group], [event[4] for event in group]
        non_null_notes = [note for note in notes if note is not None]
        for index, event in enumerate(group):
            frame_amounts = amounts[: index + 1]
            yield (
                *event,
                index + 1,
                sum(frame_amounts),
                sum(amount > 0 for amount in frame_amounts),
                int(np.bitwise_xor.reduce(frame_amounts)),
                notes[index - 1] if index else None,
                next(
                    (note for note in reversed(notes[:index]) if note is not None), None
                ),
                min(non_null_notes, default=None),
                max(non_null_notes, default=None),
                sum(amounts),
            )


@pytest.mark.parametrize("hot_group_rows", [3, 50, 200, 10_000])
def test_measures_are_independent_of_slice_boundaries(
    events, event_table, set_option, hot_group_rows
):
    set_option(HOT_GROUP_SETTING, hot_group_rows)
    actual_df = add_windows(
        event_table,
        ["key"],
        ["time", "place"],
        position=measures.position(),
        running_sum=measures.running_sum("amount"),
        running_count=measures.running_count(F.col("amount") > 0),
        running_xor=measures.running_xor("amount"),
        previous=measures.lag_value("note"),
        last_before=measures.previous_non_null(F.col("note")),
        group_min=measures.group_min("note"),
        group_max=measures.group_max("note"),
        group_sum=measures.group_sum("amount"),
    )
    assert_same_rows(actual_df, compute_expected_windows(events))


@pytest.mark.parametrize("order", ["id", "id * 1000000007", "struct(0, id)"])
def test_hot_key_is_distributed_across_tasks(spark, set_option, order):
    set_option(HOT_GROUP_SETTING, 5_000)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) key", f"{order} place"
    )
    numbered_df = add_windows(df, ["key"], ["place"], number=measures.position())
    task_stats = (
        numbered_df.withColumn("task", F.spark_partition_id())
        .filter("key = -1")
        .groupBy("task")
        .agg(F.count("*").alias("n_rows"), F.sum("number").alias("numbers"))
        .collect()
    )
    assert sum(task.numbers for task in task_stats) == 100_000 * 100_001 // 2
    assert max(task.n_rows for task in task_stats) < 30_000


def test_review_view_uses_aqe_skew_join_for_hot_card(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    set_option("spark.sql.shuffle.partitions", 32)
    reviews = spark.range(300_000).selectExpr(
        "1L user_id", "if(id % 3 = 0, 0, id % 1000) card_id", "xxhash64(id) review_th"
    )
    cards = spark.range(1000).selectExpr(
        "1L user_id", "id card_id", "id note_id", "0L deck_id"
    )
    decks = spark.range(1).selectExpr(
        "1L user_id", "id deck_id", "9L parent_id", "0L preset_id"
    )
    view = review_view(reviews, cards, decks).agg(
        F.count("preset_id"), F.max("review_th")
    )
    assert view.collect()[0][0] == 300_000
    assert "skew=true" in physical_plan(view)


def test_window_without_hot_groups_uses_one_shuffle_and_no_join(event_table):
    plan = physical_plan(
        add_windows(event_table, ["key"], ["place"], number=measures.position())
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_quantiles_interpolate_like_numpy(events, event_table, small_hot_groups):
    levels = [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]
    ranked_df = rank_values(
        event_table, ["key"], "time", plan_windows(event_table, ["key"])
    )
    expected = [
        (
            key,
            *np.quantile(
                [event[1] for event in events if event[0] == key], levels
            ).tolist(),
        )
        for key in {event[0] for event in events}
    ]
    assert_same_rows(ranked_df.groupBy("key").agg(*map(quantile, levels)), expected)
