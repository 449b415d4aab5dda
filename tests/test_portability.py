"""Tests for exports and releases on Hadoop-only file systems, and multipart CSVs for hot users."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from studylog.operators.windows import HOT_GROUP_SETTING
from studylog.plans.publish import build_dataset, merge_landing_area
from studylog.plans.transfer import copy_dataset
from studylog.plans.views import export_review_views
from studylog.schemas import REVLOG_COLUMNS
from studylog.scratch import checkpoint
from studylog.session import (
    TASK_BYTES_SETTING,
    UNION_PARTITIONING_SETTING,
    num_partitions_for_shuffle,
)
from studylog.sources import csv_files
from studylog.sources.export_pieces import PIECE_BYTES_SETTING
from studylog.sources.export_source import scan_exports
from studylog.sources.files import arrow_can_open, write_files
from studylog.sources.release import Release
from studylog.sources.tables import read_export_files, read_published
from tests.support import brute_force
from tests.support.comparison import assert_same_rows
from tests.support.storage import data_files
from tests.support.tables import HOT_USER


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount tmp_path in Hadoop ViewFs and return its URI."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", tmp_path.as_uri()
    )
    assert not arrow_can_open(spark, f"viewfs://{mount_table}/in")
    return f"viewfs://{mount_table}/in"


def reviews(spark, user_ids, fill_value):
    df = spark.range(5).select(
        F.explode(F.lit(user_ids)).alias("user_id"), (5 - F.col("id"))
    )
    columns = dict.fromkeys(REVLOG_COLUMNS, F.lit(fill_value).cast("long"))
    return df.toDF("user_id", "review_th").withColumns(columns)


def read_csv_files(root):
    return {
        name: content for name, (_, content) in data_files(str(root), ".csv").items()
    }


def test_writes_and_overwrites_partitions_via_hadoop(spark, tmp_path, mounted):
    release = Release(spark, f"{mounted}/release")
    release.write("revlogs", reviews(spark, [1, 2, 3], 10))
    reviews(spark, [3], 15).write.parquet(release.path("revlogs"), "append", "user_id")
    release.write("revlogs", reviews(spark, [2, 3, 4], 20))

    grouped = release.read("revlogs", spark.range(50).toDF("user_id")).groupBy(
        "user_id", "rating"
    )
    assert_same_rows(grouped.count(), [(1, 10, 5), (2, 20, 5), (3, 20, 5), (4, 20, 5)])
    paths = sorted(data_files(str(tmp_path / "release")))
    assert paths == [f"revlogs/user_id={user}/data.parquet" for user in (1, 2, 3, 4)]
    assert not [
        name for name in os.listdir(tmp_path / "release/revlogs") if "staging" in name
    ]


def test_copies_dataset_to_and_from_hadoop(spark, tmp_path, mounted, new_release):
    source = new_release()
    fetched = new_release("fetched")
    remote = Release(spark, f"{mounted}/remote")
    source.write("revlogs", reviews(spark, [1, 2], 10))
    remote.write("revlogs", reviews(spark, [2, 9], 20))
    for _ in range(2):
        assert copy_dataset(source, remote).only_in_target.collect() == [("revlogs", 9)]
    copy_dataset(remote, fetched, without=spark.range(9, 10).toDF("user_id"))
    assert_same_rows(fetched.read_stacked(), source.read_stacked())
    parquet_file = pq.ParquetFile(f"{fetched.path('revlogs')}/user_id=2/data.parquet")
    assert parquet_file.read()["review_th"].to_pylist() == [1, 2, 3, 4, 5]


def test_builds_and_merges_from_landing_area_via_hadoop(
    spark, odd_dir, tmp_path, mounted, new_release, set_option
):
    files_df = read_export_files(spark, odd_dir)
    write_files(files_df, str(tmp_path / "the [area]"))
    for path, mtime in files_df.select(
        "file_path", F.unix_seconds("modified_at")
    ).collect():
        os.utime(tmp_path / "the [area]" / path, (mtime, mtime))
    local = new_release()
    remote = Release(spark, f"{mounted}/release")
    build_rejections = build_dataset(
        str(tmp_path / "the [area]/revlogs"), local
    ).collect()
    merge_rejections = merge_landing_area(str(tmp_path / "the [area]"), local).collect()

    set_option(PIECE_BYTES_SETTING, 300)
    assert_same_rows(
        build_dataset(f"{mounted}/the [area]/revlogs", remote), build_rejections
    )
    accepted_files = brute_force.get_first_delivery(odd_dir)
    assert_same_rows(
        remote.read_stacked(), brute_force.build_release_rows(accepted_files)
    )
    assert_same_rows(
        merge_landing_area(f"{mounted}/the [area]", remote), merge_rejections
    )
    assert_same_rows(remote.read_stacked(), local.read_stacked())


def test_scans_exports_via_hadoop(spark, tmp_path, mounted, set_option):
    # Synthetic payloads, which are read but never parsed.
    payloads = {
        "7": b"a",
        "007": b"bb",
        "8": b"",
        "9": b"too long",
        "é {1,2}* %41": b"c",
    }
    for stem, payload in payloads.items():
        (tmp_path / f"{stem}.revlog").write_bytes(payload)
    (tmp_path / "7.txt").write_bytes(b"other")
    (tmp_path / "6.revlog").mkdir()

    def assert_scans_match(predicate, **options):
        scans = (
            scan_exports(spark, root, predicate, **options)
            for root in (mounted, str(tmp_path))
        )
        assert_same_rows(*(scan.drop("modified_at").collect() for scan in scans))

    assert_scans_match(None)
    assert scan_exports(spark, f"{mounted}/6.revlog").isEmpty()
    set_option("spark.sql.sources.binaryFile.maxLength", 2)
    assert_scans_match("user_id < 9")
    assert_scans_match(None, payloads=False)


def test_multipart_csv_for_hot_user_matches_single_part_output(
    spark, odd_dir, tmp_path, mounted, set_option, monkeypatch
):
    tables = read_published(spark, odd_dir)
    original_join = csv_files.join_text_parts
    part_counts = []

    def spy_join_text_parts(spark, root, staging, name):
        part_counts.append(len(os.listdir(f"{root}/{staging}/user_id={HOT_USER}")))
        original_join(spark, root, staging, name)

    monkeypatch.setattr(csv_files, "join_text_parts", spy_join_text_parts)
    export_review_views(**tables, path=str(tmp_path / "whole"))
    set_option(HOT_GROUP_SETTING, 40)
    set_option("spark.sql.shuffle.partitions", 24)
    export_review_views(**tables, path=str(tmp_path / "in parts"))
    export_review_views(**tables, path=f"{mounted}/remote")
    assert len(part_counts) == 1 and part_counts[0] > 3
    expected = read_csv_files(tmp_path / "whole")
    assert expected and read_csv_files(
        tmp_path / "in parts"
    ) == expected == read_csv_files(tmp_path / "remote")


def test_union_of_co_partitioned_inputs_preserves_all_rows(spark, tmp_path):
    default_session = spark.newSession()
    default_session.conf.unset(UNION_PARTITIONING_SETTING)
    first_df, second_df = (
        reviews(default_session, list(range(12)), value) for value in (10, 20)
    )
    offset_row_number = (
        F.row_number().over(Window.partitionBy("user_id").orderBy("review_th")) + 5
    )
    union_df = first_df.repartition(4, "user_id").union(
        second_df.withColumn("review_th", offset_row_number)
    )
    release = Release(default_session, str(tmp_path))
    release.write("revlogs", union_df)
    assert_same_rows(
        release.partition_sizes(), [("revlogs", user, 10, 1) for user in range(12)]
    )


def test_shuffle_partition_count_scales_with_size_for_any_source(
    spark, odd_dir, set_option
):
    set_option(TASK_BYTES_SETTING, 500)
    path = f"{odd_dir}/raw_reviews.parquet"
    n_partitions = num_partitions_for_shuffle(spark.read.parquet(path))
    assert (
        n_partitions > 10
        and num_partitions_for_shuffle(checkpoint(spark.read.parquet(path)))
        == n_partitions
    )
    no_stats_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)], 64), "n long"
    )
    assert num_partitions_for_shuffle(no_stats_df) == 64
    set_option("spark.sql.sources.useV1SourceList", "")
    assert num_partitions_for_shuffle(spark.read.parquet(path)) == n_partitions
