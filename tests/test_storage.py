"""Tests for batch logs, upsert tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from studylog import scratch
from studylog.operators.graphs import connected_components
from studylog.operators.lookups import MAX_IN_LIST_KEYS, semi_join_with_pushdown
from studylog.session import run_concurrently
from studylog.sources import bucketed
from studylog.sources.batch_log import BatchLog
from studylog.sources.bucketed import BUCKET_BYTES_SETTING, BucketedLog, UpsertTable
from tests.support.comparison import assert_same_rows


def test_rewriting_batch_overwrites_previous_rows(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id long")
    assert log.read().collect() == []
    log.write(0, spark.range(2))
    log.write(1, spark.range(5, 9))
    log.write(1, spark.range(5, 6))
    assert log.append(spark.range(7, 8)).collect() == [(7,)]
    assert_same_rows(log.read(), [(0, 0), (1, 0), (5, 1), (7, 2)])
    assert_same_rows(log.read(first=1, last=1), [(5, 1)])


@pytest.mark.parametrize("max_parts", [1, 2, 100])
def test_upsert_table_keeps_latest_change_per_key(
    spark, tmp_path, monkeypatch, max_parts
):
    monkeypatch.setattr(bucketed, "MAX_PARTS", max_parts)
    table = UpsertTable(spark, str(tmp_path), "key long, value long", ["key"])
    batches = [{1: 10, 2: 20}, {2: None, 3: 30}, {}, {1: None, 3: None}, {2: 21}]
    snapshots = [{}]
    for batch_id, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        for _ in range(2):
            table.upsert(batch_id, spark.createDataFrame(rows, table.changes.columns))
        snapshots.append(
            {k: v for k, v in (snapshots[-1] | changes).items() if v is not None}
        )
        assert dict(table.read().collect()) == snapshots[-1]
    assert [
        dict(table.read(before=n).collect()) for n in range(len(snapshots))
    ] == snapshots


def test_lookup_prunes_buckets_and_reads_bounded_file_count(
    spark, tmp_path, set_option
):
    set_option(BUCKET_BYTES_SETTING, 150_000)
    log = BucketedLog(spark, str(tmp_path), "user_id long, value long", ["user_id"])
    log.write(
        0, spark.range(30_000).selectExpr("id AS user_id", "xxhash64(id) AS value")
    )
    user_paths = log.read().select("user_id", "_metadata.file_path").collect()
    users = [(user_id, 0) for user_id, path in user_paths if "/bucket=3/" in path]
    assert len(users) > MAX_IN_LIST_KEYS and len({path for _, path in user_paths}) >= 8

    active_users = scratch.stage(spark.createDataFrame(users, log.columns))
    for batch_id in range(1, 21):
        log.write(batch_id, active_users)
    history = log.read(21, touching=active_users)
    assert {path.split("/")[-2] for path in history.inputFiles()} == {"bucket=3"}
    assert len(history.inputFiles()) <= bucketed.MAX_PARTS
    assert dict(history.groupBy("batch").count().collect()) == dict.fromkeys(
        range(21), len(users)
    )
    assert log.read().count() == 30_000 + 20 * len(users)


def test_scratch_usage_is_constant_across_iterations(spark, monkeypatch):
    root = Path(urlparse(scratch.get_checkpoint_dir(spark)).path)
    dir_counts = []
    original_store = scratch._store

    def store_spy(df, path):
        dir_counts.append(len(list(root.rglob("pass"))))
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", store_spy)
    connected_components(spark.range(300).selectExpr("id + 1 AS high", "id AS low"))
    assert len(dir_counts) > 4 and set(dir_counts[1:]) == {dir_counts[0] + 1}


@pytest.mark.parametrize("n_wanted", [0, 3, MAX_IN_LIST_KEYS + 1])
def test_semi_join_with_pushdown_handles_any_key_count(spark, n_wanted):
    keys = spark.range(n_wanted).union(spark.range(n_wanted))
    assert semi_join_with_pushdown(spark.range(5_000), keys, "id").count() == n_wanted


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in scratch.stage(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def stage_file(_=None):
        return Path(urlparse(scratch.stage(spark.range(3)).inputFiles()[0]).path)

    unscoped_path = stage_file()
    with pytest.raises(InterruptedError), scratch.scratch_scope():
        scoped_paths = [stage_file(), *run_concurrently(spark, stage_file, range(2))]
        assert all(path.exists() for path in scoped_paths)
        raise InterruptedError
    assert unscoped_path.exists()
    assert not any(path.exists() for path in scoped_paths)
