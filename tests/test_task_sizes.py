"""Tests that task size stays bounded as input size and user skew grow. All data is synthetic."""

import pytest

from studylog.operators.windows import Windows
from studylog.plans import build, layout
from studylog.schemas import USER_KEY
from tests.support.tables import write_data_folder
from tests.support.wire import Review
from tests.support.work import shuffles_of

N_ROWS = 4_000


@pytest.fixture
def separate_tasks(set_option):
    # With a much lower threshold, sampling for range boundaries would select all of a user's rows.
    set_option("spark.studylog.hotGroupRows", N_ROWS // 10)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_sort_partition_size_is_bounded_for_non_hot_users(spark):
    df = spark.range(10_000_000).toDF("user_id")
    [(repartitioned, _)] = Windows(USER_KEY, N_ROWS).split(df)
    n_tasks = repartitioned._jdf.queryExecution().analyzed().numPartitions()
    assert 10_000_000 / n_tasks <= 600_000


def test_build_splits_hot_user_across_tasks(spark, tmp_path, separate_tasks):
    raw_rows = [
        (
            1,
            pos,
            *Review(pos * 1000, pos // 4, 0, 3, 1, 0, 2500, pos, int(pos % 4 > 0)),
            0,
        )
        for pos in range(N_ROWS)
    ]
    with shuffles_of(spark) as shuffles:
        revlogs = build.build_revlogs_query(
            spark, write_data_folder(tmp_path, raw_reviews=raw_rows)
        )
    assert 0 < shuffles.most_rows_read < N_ROWS
    assert len(revlogs.inputFiles()) == 1
    actual = [(row.duration, row.review_th) for row in revlogs.collect()]
    assert actual == [(pos, pos + 1) for pos in range(N_ROWS)]


def test_compaction_splits_hot_user_across_tasks(spark, new_release, separate_tasks):
    fragmented = new_release("fragments")
    compacted = new_release()
    df = spark.range(N_ROWS + 3).selectExpr(
        f"id div {N_ROWS} AS user_id", "id AS row_pos"
    )
    df.repartition(3).write.partitionBy("user_id").parquet(fragmented.path("revlogs"))
    with shuffles_of(spark) as shuffles:
        layout.compact_user_files(fragmented, compacted, ["revlogs"])
        actual = layout.review_file_layout(compacted).collect()
    assert 0 < shuffles.most_rows_read < N_ROWS
    assert sorted(
        (row.row_pos, row.user_id, row.file_row, row.n_files) for row in actual
    ) == [(pos, pos // N_ROWS, pos % N_ROWS + 1, 1) for pos in range(N_ROWS + 3)]


def test_rebuild_splits_existing_hot_user_across_tasks(spark, tmp_path, separate_tasks):
    old_rows = [(1, 2 * pos, pos, 0, 3, 1, 5, 0, 0) for pos in range(N_ROWS)]
    with shuffles_of(spark) as shuffles:
        revlogs = build.rebuild_users_query(
            spark, write_data_folder(tmp_path, pub_revlogs=old_rows)
        )
    assert 0 < shuffles.most_rows_read < N_ROWS
    actual = [(row.card_id, row.review_th) for row in revlogs.collect()]
    assert actual == [(pos, pos + 1) for pos in range(N_ROWS)]
