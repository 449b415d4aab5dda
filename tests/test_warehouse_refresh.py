"""Tests that a refreshed warehouse matches its source release. All test data is synthetic."""

import os
import re
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studylog.plans.serving import (
    load_warehouse,
    refresh_warehouse,
    refresh_warehouse_query,
    build_warehouse_view,
)
from studylog.schemas import PUBLISHED_COLUMNS, TABLES
from studylog.sources import warehouse as warehouses
from studylog.sources.release import Release
from studylog.sources.warehouse import (
    BUCKET_ROWS_SETTING,
    MIN_BUCKETS,
    IncompleteLoadError,
    Warehouse,
)
from tests.support.comparison import assert_same_rows
from tests.support.storage import physical_plan
from tests.support.tables import INT64_USER, write_data_folder
from tests.support.work import shuffles_of

USERS = range(24)


def get_partition_file(release, table, user):
    return Path(release.path(table), f"user_id={user}", "data.parquet")


def store(release, table, user, values):
    path = get_partition_file(release, table, user)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(dict.fromkeys(PUBLISHED_COLUMNS[table], list(values))), path
    )


def read_bucket_files(warehouse, table):
    table_dir = Path(warehouse.location, "loads", warehouse.current().name, table)
    return {(path.name, path.read_bytes()) for path in table_dir.glob("part-*.parquet")}


def assert_matches_release(warehouse, release):
    for table, expected_df in release.read_tables().items():
        assert_same_rows(
            warehouse.table(table).select(*expected_df.columns), expected_df
        )


@pytest.fixture
def release(new_release):
    release = new_release()
    for table in TABLES:
        for user in USERS:
            store(release, table, user, [user, 0, 0])
    return release


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the warehouse"), f"test_{uuid.uuid4().hex}")


def test_refresh_syncs_added_replaced_and_deleted_partitions(release, warehouse):
    first_load = refresh_warehouse(release, warehouse)
    assert refresh_warehouse(release, warehouse) == first_load
    store(release, "revlogs", 3, [7, 6, 5, 4])
    store(release, "revlogs", INT64_USER, [1])
    store(release, "cards", INT64_USER, [1, 1])
    get_partition_file(release, "cards", 5).unlink()
    for user in USERS:
        get_partition_file(release, "decks", user).unlink()
    second_load = refresh_warehouse(release, warehouse)
    assert second_load.n_rows == {"revlogs": 74, "cards": 71, "decks": 0}
    assert_matches_release(warehouse, release)
    view = build_warehouse_view(warehouse)
    assert [row.note_id for row in view.collect() if row.user_id == INT64_USER] == [
        1,
        1,
    ]
    assert "Exchange" not in physical_plan(view)
    assert refresh_warehouse(release, warehouse) == second_load


def test_refresh_reads_only_changed_partition_and_rewrites_one_bucket(
    release, warehouse
):
    load_warehouse(release, warehouse)
    files_before = {table: read_bucket_files(warehouse, table) for table in TABLES}
    # Corrupt the files but preserve size and mtime, so reading an unchanged file fails the job.
    for path in Path(release.root).rglob("data.parquet"):
        file_stat = path.stat()
        path.write_bytes(b"x" * file_stat.st_size)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    store(release, "revlogs", 3, [9])
    assert refresh_warehouse(release, warehouse).n_rows == {
        "revlogs": 70,
        "cards": 72,
        "decks": 72,
    }

    def get_rewritten_buckets(table):
        changed_files = files_before[table] ^ read_bucket_files(warehouse, table)
        return {re.search(r"_(\d+)\.c", name)[1] for name, _ in changed_files}

    assert [len(get_rewritten_buckets(table)) for table in TABLES] == [1, 0, 0]


def test_refresh_increases_bucket_count_when_tables_grow(
    release, warehouse, set_option
):
    set_option(BUCKET_ROWS_SETTING, 10)
    assert load_warehouse(release, warehouse).n_buckets == MIN_BUCKETS
    store(release, "revlogs", 3, range(50))
    assert refresh_warehouse(release, warehouse).n_buckets == 2 * MIN_BUCKETS
    assert_matches_release(warehouse, release)
    assert (
        build_warehouse_view(warehouse)
        .filter("user_id != 3 AND preset_id IS NULL")
        .isEmpty()
    )


def test_incomplete_refresh_is_not_published_and_can_be_retried(
    release, warehouse, monkeypatch
):
    first_load = load_warehouse(release, warehouse)
    store(release, "cards", 3, [9])
    monkeypatch.setattr(warehouses, "copy_files", lambda *_: 0)
    with pytest.raises(IncompleteLoadError):
        refresh_warehouse(release, warehouse)
    assert warehouse.attach() == first_load

    monkeypatch.setattr(warehouses, "arrow_can_open", lambda *_: False)
    refresh_warehouse(release, warehouse)
    assert_matches_release(warehouse, release)


def test_large_buckets_and_skewed_users_are_sorted_across_tasks(
    spark, warehouse, set_option
):
    set_option("spark.studylog.warehouseTaskRows", 500)
    columns = {
        name for schema in warehouses.SCHEMAS.values() for name in schema.names[1:]
    }
    df = spark.range(12_000).selectExpr(
        "if(id < 2000, 0, id div 10) AS user_id", *(f"id AS {name}" for name in columns)
    )
    tables = dict.fromkeys(TABLES, df.filter("user_id = 200")) | {"revlogs": df}
    with shuffles_of(spark) as metrics:
        assert warehouse.replace(tables).n_buckets == MIN_BUCKETS
    assert 0 < metrics.most_rows_read < 12_000 / MIN_BUCKETS
    stored_df = warehouse.table("revlogs")
    assert_same_rows(stored_df, df.select(*stored_df.columns))
    counts_df = stored_df.groupBy("user_id").count()
    assert_same_rows(counts_df, df.groupBy("user_id").count())
    assert "Exchange" not in physical_plan(counts_df)


def test_load_and_refresh_scan_source_partitions_once(spark, release, warehouse):
    release = Release(spark, release.root, "review_th")
    store(release, "revlogs", 3, range(1_000))
    with shuffles_of(spark) as load_metrics:
        n_reviews = load_warehouse(release, warehouse).n_rows["revlogs"]
    # The second scan counts the rows written to the warehouse.
    assert load_metrics.rows_scanned.count(n_reviews) == 2
    store(release, "revlogs", INT64_USER, range(10_000))
    with shuffles_of(spark) as refresh_metrics:
        assert (
            refresh_warehouse(release, warehouse).n_rows["revlogs"]
            == n_reviews + 10_000
        )
    assert sum(n_rows >= 10_000 for n_rows in refresh_metrics.rows_scanned) == 2


def test_loads_null_user_partition_and_skips_empty_files(release, warehouse):
    store(release, "cards", "__HIVE_DEFAULT_PARTITION__", [1, 2])
    get_partition_file(release, "decks", 3).write_bytes(b"")
    assert load_warehouse(release, warehouse).n_rows == {
        "revlogs": 72,
        "cards": 74,
        "decks": 69,
    }
    store(release, "cards", 3, [9])
    assert refresh_warehouse(release, warehouse).n_rows["cards"] == 72
    assert_matches_release(warehouse, release)


def test_counts_rows_on_hadoop_only_filesystem(release, warehouse, monkeypatch):
    monkeypatch.setattr("studylog.sources.release.arrow_can_open", lambda *_: False)
    assert load_warehouse(release, warehouse).n_rows == dict.fromkeys(TABLES, 72)
    store(release, "cards", 3, [9])
    assert refresh_warehouse(release, warehouse).n_rows["cards"] == 70
    assert_matches_release(warehouse, release)


def test_review_numbering_reuses_write_shuffle(spark, tmp_path, set_option):
    set_option("spark.studylog.hotGroupRows", 400)
    user_positions = [
        (user, pos) for user in range(6) for pos in range(200 if user else 700)
    ]
    reviews = [(user, 2 * pos, pos, 0, 3, 1, 5, 0, 0) for user, pos in user_positions]
    with shuffles_of(spark) as metrics:
        stored_df = refresh_warehouse_query(
            spark, write_data_folder(tmp_path, pub_revlogs=reviews)
        )
    assert metrics.rows_written.count(5 * 200) == 1
    expected = [(user, pos, pos + 1) for user, pos in user_positions]
    assert_same_rows(stored_df.select("user_id", "card_id", "review_th"), expected)
