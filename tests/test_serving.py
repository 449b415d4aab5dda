"""Reading chosen users, registered releases, and the warehouse. All rows here are made up."""

import re
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from studylog.plans import serving_sql
from studylog.plans.serving import load_warehouse, scan_user, build_warehouse_view
from studylog.schemas import REVLOG_COLUMNS, VIEW_COLUMNS
from studylog.sources.named_tables import read_registered, register_release
from studylog.sources.release import Release
from studylog.sources.tables import import_release
from studylog.sources.warehouse import (
    BUCKET_ROWS_SETTING,
    MIN_BUCKETS,
    IncompleteLoadError,
    Warehouse,
)
from tests.support.comparison import assert_matches_sql, assert_same_rows
from tests.support.storage import data_files, physical_plan
from tests.support.tables import HOT_USER, INT64_USER

VALID_USERS = [-5, *range(0, 2400, 2), INT64_USER]


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Build a release of over 1,000 users with two reviews each and 1,200 with corrupt files."""
    release = Release(spark, str(tmp_path_factory.mktemp("crowded release")))
    reviews = pa.table({"row_pos": [9, 4], **dict.fromkeys(REVLOG_COLUMNS, [20, 10])})
    for user_id in [*VALID_USERS, *range(1, 2400, 2)]:
        path = Path(release.path("revlogs"), f"user_id={user_id}", "data.parquet")
        path.parent.mkdir(parents=True)
        path.write_bytes(b"damaged")
    for user_id in VALID_USERS:
        pq.write_table(
            reviews, f"{release.path('revlogs')}/user_id={user_id}/data.parquet"
        )
    return release


@pytest.fixture(scope="module")
def odd_release(spark, odd_dir):
    return import_release(spark, odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "the 'ware' house"), f"test_{uuid.uuid4().hex}"
    )


def get_discovered_file_count(spark):
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    return metrics.METRIC_FILES_DISCOVERED().getCount()


@pytest.mark.parametrize("as_table", [False, True])
def test_scan_prunes_partitions_for_large_user_list(spark, crowded, as_table):
    users = [*VALID_USERS, 0, 0, 777_777]
    if as_table:
        users = spark.createDataFrame(zip([*users, None]), "user_id long")
    n_files_before = get_discovered_file_count(spark)
    reviews = scan_user(crowded, "revlogs", users).select(
        "user_id", "review_th", "duration"
    )
    assert_same_rows(
        reviews, [(user_id, n, 10 * n) for user_id in VALID_USERS for n in (1, 2)]
    )
    assert get_discovered_file_count(spark) - n_files_before == len(VALID_USERS) + 1


def test_scan_handles_single_user_and_empty_selection(spark, crowded, odd_release):
    assert scan_user(crowded, "revlogs", INT64_USER).count() == 2
    for empty_selection in (777_777, [], spark.range(0).toDF("user_id")):
        reviews = scan_user(crowded, "revlogs", empty_selection)
        assert reviews.isEmpty() and reviews.columns[:2] == ["user_id", "review_th"]
    cards = odd_release.read("cards").filter(F.col("user_id") == HOT_USER)
    assert_same_rows(scan_user(odd_release, "cards", HOT_USER), cards)


def test_registered_release_supports_static_and_dynamic_pruning(
    spark, crowded, warehouse
):
    spark.sql(f"CREATE DATABASE {warehouse.database} LOCATION '{crowded.root}-catalog'")
    register_release(Release(spark, crowded.root, "row_pos"), warehouse.database)
    n_files_before = get_discovered_file_count(spark)
    assert (
        spark.table(f"{warehouse.database}.revlogs").filter("user_id IN (2, 4)").count()
        == 4
    )
    assert get_discovered_file_count(spark) - n_files_before == 2

    users = spark.createDataFrame(pa.table({"user_id": VALID_USERS}))
    users.write.parquet(warehouse.location)
    reviews = read_registered(
        warehouse.database, "revlogs", spark.read.parquet(warehouse.location)
    )
    assert "dynamicpruning" in physical_plan(reviews)
    assert len(reviews.collect()) == 2 * len(VALID_USERS)


def test_eager_read_lists_only_selected_partitions(
    spark, crowded, warehouse, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.sql(f"CREATE DATABASE {warehouse.database} LOCATION '{crowded.root}-eager'")
    register_release(Release(spark, crowded.root, "row_pos"), warehouse.database)
    users = spark.createDataFrame(
        pa.table({"user_id": [*VALID_USERS, 0, None, 777_777]})
    )
    n_files_before = get_discovered_file_count(spark)
    reviews = read_registered(warehouse.database, "revlogs", users, eager=True)
    expected = [(user_id, row_pos) for user_id in VALID_USERS for row_pos in (4, 9)]
    assert_same_rows(reviews.select("user_id", "row_pos"), expected)
    assert read_registered(
        warehouse.database, "revlogs", users.limit(0), eager=True
    ).isEmpty()
    assert get_discovered_file_count(spark) - n_files_before == len(VALID_USERS)


def test_warehouse_tables_join_without_shuffle(spark, odd_dir, odd_release, warehouse):
    files_before = data_files(odd_release.root)
    for _ in range(2):
        load_warehouse(odd_release, warehouse)
    reopened = Warehouse(
        spark.newSession(), warehouse.location, f"{warehouse.database}_again"
    )
    assert reopened.attach().n_rows["cards"] == odd_release.read("cards").count()
    sql_join = reopened.spark.sql(
        f"""SELECT /*+ MERGE(c, d) */ * FROM {reopened.database}.revlogs
        LEFT JOIN {reopened.database}.cards c USING (user_id, card_id)
        LEFT JOIN {reopened.database}.decks d USING (user_id, deck_id)"""
    )
    view = build_warehouse_view(reopened)
    for joined in (view, sql_join.select(*view.columns)):
        assert_matches_sql(joined, serving_sql.WAREHOUSE_VIEW_SQL, odd_dir)
        assert "Exchange" not in physical_plan(joined)
    assert data_files(odd_release.root) == files_before


def test_file_count_is_independent_of_user_count(spark, warehouse):
    columns = ["user_id", *VIEW_COLUMNS]
    df = spark.range(5_000).withColumns(dict.fromkeys(columns, F.col("id")))
    warehouse.replace(dict.fromkeys(["revlogs", "cards", "decks"], df))
    assert len(data_files(warehouse.location)) == 3 * MIN_BUCKETS


def test_hot_user_is_written_and_joined_by_multiple_tasks(
    odd_dir, odd_release, warehouse, set_option, small_hot_groups
):
    set_option(BUCKET_ROWS_SETTING, 40)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert load_warehouse(odd_release, warehouse).n_buckets > MIN_BUCKETS
    is_hot = F.col("user_id") == HOT_USER
    files = (
        warehouse.table("revlogs")
        .filter(is_hot)
        .select("_metadata.file_name")
        .distinct()
    )
    bucket_ids = [re.search(r"_(\d+)\.c", name)[1] for (name,) in files.collect()]
    assert len(bucket_ids) > 1 and len(set(bucket_ids)) == 1
    view = build_warehouse_view(warehouse)
    assert_matches_sql(view, serving_sql.WAREHOUSE_VIEW_SQL, odd_dir)
    partition_ids = (
        view.withColumn("task", F.spark_partition_id()).filter(is_hot).select("task")
    )
    assert partition_ids.distinct().count() > 1


def test_incomplete_load_is_not_published(odd_release, warehouse, monkeypatch):
    initial_load = load_warehouse(odd_release, warehouse)
    tables = {table: warehouse.table(table) for table in initial_load.n_rows}
    monkeypatch.setattr(tables["cards"], "count", lambda: 1_000_000)
    with pytest.raises(IncompleteLoadError, match="cards has"):
        warehouse.replace(tables)
    assert warehouse.attach() == initial_load
    assert len(warehouse.spark.catalog.listTables(warehouse.database)) == 3


def test_register_release_does_not_overwrite_managed_table(
    spark, odd_release, warehouse
):
    with pytest.raises(FileNotFoundError):
        warehouse.attach()
    spark.sql(f"CREATE DATABASE {warehouse.database} LOCATION '{odd_release.root}-own'")
    spark.range(3).write.saveAsTable(f"{warehouse.database}.revlogs")
    with pytest.raises(ValueError, match="not external"):
        register_release(odd_release, warehouse.database)
    assert warehouse.table("revlogs").count() == 3
