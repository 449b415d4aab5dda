"""Tests for the build from raw tables: hand-computed cases, property tests and plan checks."""

import re

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from studylog.operators.features import build_revlogs
from studylog.operators.keys import rekey_cards, rekey_decks
from studylog.operators.stacking import stack_tables
from studylog.operators.windows import plan_by_user
from studylog.plans.build import rebuild_users
from studylog.plans.views import build_user_report
from studylog.session import TASK_BYTES_SETTING, estimate_input_bytes
from studylog.sources.release import Release
from studylog.sources.tables import read_raw
from tests.support.brute_force import STACKED_COLUMNS, build_expected_tables
from tests.support.comparison import assert_same_rows
from tests.support.storage import data_files, physical_plan
from tests.support.tables import (
    DAY_MS,
    MAX_UINT32,
    ROLLOVER,
    raw_rows,
    write_data_folder,
)
from tests.support.wire import Card, DeckWithPreset, Export, Review


def review(time, cid, kind, button=3, ease=2500, millis=1000):
    return Review(time, cid, 0, button, 0, 0, ease, millis, kind)


RESETS_AND_ORPHANS = Export(
    revlogs=[
        review(1699139600000, 500, kind=0, ease=0),
        review(1699226000000, 500, kind=1),
        review(1699312400000, 500, kind=4, button=0, ease=0),
        review(1699398800000, 500, kind=0, button=1, ease=0, millis=1300),
        review(1699399400999, 500, kind=0, ease=0, millis=1400),
        review(1699571600000, 500, kind=3, ease=0),
        review(1699658000000, 500, kind=1, button=1, millis=1600),
        review(1699658060000, 500, kind=2, millis=1700),
        review(1698275600000, 600, kind=1),
        review(1699316000000, 700, kind=0, button=4, ease=0, millis=1900),
        review(1699485200000, 800, kind=0, ease=0, millis=2000),
        review(1699830800000, 800, kind=3, button=2, millis=2100),
    ],
    cards=[Card(600, 91, 20), Card(500, 90, 30), Card(700, 90, 99), Card(900, 92, 30)],
    decks=[
        DeckWithPreset(10, 0, 1),
        DeckWithPreset(20, 10, 7),
        DeckWithPreset(30, 10, 1),
        DeckWithPreset(40, 20, 0),
    ],
    next_day_at=ROLLOVER,
)
DAY_BOUNDARIES = [
    review(ROLLOVER * 1000 + offset, 1, kind=min(index, 1))
    for index, offset in enumerate(
        [-2 * DAY_MS, -2 * DAY_MS + 1, -DAY_MS, -1, 1, DAY_MS]
    )
]
INTERLEAVED = [
    review(1699571600000, 1, kind=0),
    review(1699658000000, 2, kind=0),
    review(1699744400000, 2, kind=1),
    review(1699830800000, 1, kind=0),
    review(1699830798500, 2, kind=1),
]
EDGE_CASE_REVIEWS = [
    review(1000, 1, kind=0),
    review(2000, 1, kind=4, button=0),
    review(3000, 1, kind=0, millis=MAX_UINT32),
    review(4000, 1, kind=4),
    review(5000, 1, kind=5),
]
EXPORTS = {
    1: RESETS_AND_ORPHANS,
    2: Export(DAY_BOUNDARIES, [], [], ROLLOVER),
    3: Export(INTERLEAVED, [], [], ROLLOVER),
    4: Export(EDGE_CASE_REVIEWS, [], [], 0),
    5: Export([review(1000, 9, kind=1)], [Card(8, 1, 1), Card(9, 1, 1)], [], 0),
}


def build(spark, folder, exports, release):
    rebuild_users(
        read_raw(spark, write_data_folder(folder, **raw_rows(exports))), release
    )
    return release


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    return build(
        spark, folder / "raw", EXPORTS, Release(spark, str(folder / "release"))
    )


def collect_user_reviews(release, user_id, *columns):
    reviews_df = (
        release.read("revlogs", [user_id]).orderBy("review_th").select(*columns)
    )
    return [tuple(row) for row in reviews_df.collect()]


def test_publishes_only_last_learning_sequence_and_keeps_orphans(release, tmp_path):
    report = build_user_report(release, 1, str(tmp_path))
    assert report.view.orderBy("review_th").collect() == [
        (1, 0, 4, 0, 1900, -1, -1, 1, 1, 2, None, None),
        (0, 1, 1, 0, 1300, -1, -1, 2, 1, 1, 3, 0),
        (0, 1, 3, 1, 1400, 0, 600, 3, 1, 1, 3, 0),
        (2, 2, 3, 0, 2000, -1, -1, 4, None, None, None, None),
        (0, 4, 1, 2, 1600, 3, 258599, 5, 1, 1, 3, 0),
        (0, 4, 3, 3, 1700, 0, 60, 6, 1, 1, 3, 0),
        (2, 6, 2, 4, 2100, 4, 345600, 7, None, None, None, None),
    ]
    statistics = {name: values for name, *values in report.statistics.collect()}
    assert statistics["rating"] == pytest.approx(
        [7, 2.428571, 1.133893, 1, 1.5, 3, 3, 4]
    )
    assert (statistics["note_id"][0], statistics["parent_id"][0]) == (5, 4)


def test_surrogate_key_sequence_continues_across_tables(release):
    cards_df, decks_df = (
        release.read(table, [1]).drop("user_id") for table in ("cards", "decks")
    )
    assert_same_rows(cards_df, [(3, 0, 0), (0, 1, 1), (1, 1, 2), (4, 2, 1)])
    assert_same_rows(decks_df, [(3, 5, 0), (0, 3, 1), (1, 3, 0), (4, 0, 2)])


def test_days_truncate_toward_zero(release):
    assert collect_user_reviews(
        release, 2, "day_offset", "elapsed_days", "elapsed_seconds"
    ) == [
        (0, -1, -1),
        (1, 1, 0),
        (1, 0, 86399),
        (2, 1, 86399),
        (2, 0, 0),
        (3, 1, 86399),
    ]


def test_learn_starts_and_elapsed_times_use_previous_row_across_cards(release):
    assert collect_user_reviews(
        release, 3, "card_id", "state", "elapsed_days", "elapsed_seconds"
    ) == [
        (0, 0, -1, -1),
        (0, 2, 1, 86400),
        (0, 2, 0, -1),
        (1, 0, -1, -1),
    ]


def test_unrated_reviews_do_not_split_sequences_and_rated_manual_reviews_are_kept(
    release,
):
    expected = [(0, 1000), (1, MAX_UINT32), (5, 1000), (6, 1000)]
    assert collect_user_reviews(release, 4, "state", "duration") == expected


def test_user_without_learning_reviews_has_cards_but_no_revlogs_partition(release):
    assert [
        path for path in data_files(release.root) if "revlogs/user_id=5" in path
    ] == []
    assert_same_rows(release.read("cards", [5]).select("card_id"), [(0,), (1,)])


def test_writes_one_sorted_file_per_user_without_raw_columns(release):
    paths = [path for path in data_files(release.root) if path.startswith("revlogs/")]
    assert sorted(path.split("/")[1] for path in paths) == [
        f"user_id={n}" for n in (1, 2, 3, 4)
    ]
    for path in paths:
        table = pq.ParquetFile(f"{release.root}/{path}").read()
        assert table.column_names == list(STACKED_COLUMNS[:8])
        assert table["review_th"].to_pylist() == list(range(1, table.num_rows + 1))


def test_rebuild_overwrites_only_partitions_with_output_rows(
    spark, tmp_path, new_release
):
    release = build(spark, tmp_path / "first", EXPORTS, new_release())
    before = data_files(release.root)
    updated_exports = {
        1: Export([review(1, 1, kind=1)], [Card(1, 1, 1)], [], 0),
        2: EXPORTS[3],
    }
    after = data_files(build(spark, tmp_path / "second", updated_exports, release).root)

    changed_partitions = {
        path.rpartition("/")[0] for path, _ in before.items() ^ after.items()
    }
    assert changed_partitions == {"cards/user_id=1", "revlogs/user_id=2"}
    assert len(after) == len(before)
    assert collect_user_reviews(release, 2, "card_id", "state") == collect_user_reviews(
        release, 3, "card_id", "state"
    )


@pytest.mark.parametrize("next_day_at", [-(2**63), ROLLOVER, 2**63 - 1])
def test_extreme_timestamps_produce_exact_results(spark, tmp_path, next_day_at):
    timestamps = [-(2**63), 2**63 - 1, 5, -(2**63) + 1]
    export = Export(
        [review(timestamp, 1, kind=0) for timestamp in timestamps], [], [], next_day_at
    )
    raw = read_raw(spark, write_data_folder(tmp_path, **raw_rows({1: export})))
    expected = [
        (1, *map(row.get, STACKED_COLUMNS[:8]))
        for row in build_expected_tables(export)["revlogs"]
    ]
    assert_same_rows(build_revlogs(raw.reviews), expected)


def test_revlogs_plan_has_one_shuffle_with_predicate_pushdown_and_column_pruning(
    spark, sample_dir
):
    plan = physical_plan(build_revlogs(read_raw(spark, sample_dir).reviews))
    assert plan.count("Exchange") == 1
    assert "GreaterThanOrEqual(button_chosen,1)" in plan
    assert not any(
        term in plan for term in ("Python", "Arrow", "Join", "usn", "last_interval")
    )


def test_shuffle_partition_count_scales_with_input_size(spark, sample_dir, set_option):
    def count_partitions(reviews_df):
        return int(
            re.search(
                r"hashpartitioning\(user_id\S+ (\d+)",
                physical_plan(build_revlogs(reviews_df)),
            )[1]
        )

    reviews_df = read_raw(spark, sample_dir).reviews
    set_option(TASK_BYTES_SETTING, estimate_input_bytes(reviews_df) // 20 + 1)
    assert (
        count_partitions(reviews_df),
        count_partitions(reviews_df.union(reviews_df)),
    ) == (20, 40)


def test_full_build_shuffles_reviews_once(spark, sample_dir, new_release):
    def get_shuffle_write_counts():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        status_store = spark._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("whole build"))
        # Long-running sessions evict skipped stages immediately. Ignore them; they wrote no rows.
        stage_ids = filter(
            tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
        )
        return [
            status_store.lastStageAttempt(sid).shuffleWriteRecords()
            for sid in stage_ids
        ]

    raw = read_raw(spark, sample_dir)
    raw = raw._replace(cards=raw.cards.filter("pos < 3"))
    release = new_release()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "whole build")
    try:
        rebuild_users(raw, release)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    n_published = release.read("revlogs").count()
    assert sum(n_rows >= n_published for n_rows in get_shuffle_write_counts()) == 1


small_ids = st.integers(0, 3)
any_export = st.builds(
    Export,
    revlogs=st.lists(
        st.builds(
            review,
            time=st.builds(
                lambda d, ms: d * DAY_MS + ms, st.integers(-3, 3), st.integers(-1, 1500)
            ),
            cid=small_ids,
            kind=st.sampled_from([0, 0, 1, 3]),
            button=st.integers(0, 4),
            ease=st.sampled_from([0, 2500]),
        ),
        min_size=4,
        max_size=25,
    ),
    cards=st.lists(
        st.builds(Card, st.integers(0, 6), small_ids, small_ids), max_size=6
    ),
    decks=st.lists(
        st.builds(DeckWithPreset, st.integers(0, 6), st.integers(0, 8), small_ids),
        max_size=6,
    ),
    next_day_at=st.sampled_from([0, 1, 86_400]),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(any_export, min_size=4, max_size=6))
def test_users_are_built_independently(spark, tmp_path_factory, exports):
    folder = write_data_folder(
        tmp_path_factory.mktemp("any"), **raw_rows(dict(enumerate(exports)))
    )
    raw = read_raw(spark, folder)
    windows = plan_by_user(*raw)
    actual_tables = {
        "revlogs": build_revlogs(raw.reviews),
        "cards": rekey_cards(raw.reviews, raw.cards, windows),
        "decks": rekey_decks(raw.cards, raw.decks, windows),
    }
    expected = [
        (table, user_id, *map(row.get, STACKED_COLUMNS))
        for user_id, export in enumerate(exports)
        for table, rows in build_expected_tables(export).items()
        for row in rows
    ]
    assert_same_rows(stack_tables(actual_tables).drop("pos"), expected)
