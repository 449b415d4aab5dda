"""Test listing a flat directory by filename range, and the data source built on that listing."""

import os
from unittest.mock import Mock

import pytest
from pyarrow import fs
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylog.operators.lookups import MAX_IN_LIST_KEYS
from studylog.plans.publish import build_dataset
from studylog.sources import export_source, name_ranges
from studylog.sources.export_source import (
    EXPORT_FILE_SCHEMA,
    UserFilteringReader,
    scan_exports,
)
from studylog.sources.exports import read_export_folder
from studylog.sources.files import MAX_PAYLOAD_BYTES, connect, list_folder
from tests.support.comparison import assert_same_rows
from tests.support.storage import physical_plan
from tests.support.tables import INT64_USER
from tests.support.wire import Card, Export, encode

USERS = [*range(60), *range(INT64_USER, INT64_USER + 340)]
EDGE_CASE_FILENAMES = {
    "007.revlog": 7,
    ".revlog": None,
    "é x.revlog": None,
    f"{'1' * 19}.revlog": None,
}
USER_ID_BY_FILENAME = (
    {f"{user}.revlog": user for user in USERS} | EDGE_CASE_FILENAMES | {"99.revlog": 99}
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Create synthetic exports, most sharing a long name prefix, and a directory named like one."""
    export_dir = tmp_path_factory.mktemp("the exports")
    for name in [
        *USER_ID_BY_FILENAME.keys() - {"99.revlog"},
        "7.REVLOG",
        "7.revlog.tmp",
        "notes.txt",
    ]:
        (export_dir / name).write_bytes(
            encode(Export([], [Card(len(name), 2, 3)], [], 0))
        )
    (export_dir / "99.revlog").mkdir()
    return export_dir


@pytest.mark.parametrize("n_sampled", [0, 130, 50_000])
def test_ranges_cover_every_filename_exactly_once(folder, monkeypatch, n_sampled):
    monkeypatch.setattr(name_ranges, "_SAMPLED_NAMES", n_sampled)
    filesystem = connect(folder.as_uri())
    ranges = name_ranges.plan_ranges(filesystem, "", 5)
    paths = [
        e.file_path
        for name_range in ranges
        for e in name_ranges.list_range(filesystem, "", name_range)
    ]
    assert sorted(paths) == sorted(os.listdir(folder))


@pytest.mark.parametrize("scan", [list_folder, scan_exports])
def test_files_are_balanced_across_partitions(spark, folder, scan):
    file_counts = dict(
        scan(spark, str(folder)).groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        len(file_counts) == 4
        and max(file_counts.values()) - min(file_counts.values()) <= 4
    )


def test_scan_exports_matches_read_export_folder(spark, folder):
    files_df = scan_exports(spark, str(folder))
    expected_df = read_export_folder(spark, str(folder))
    assert_same_rows(files_df.select(*expected_df.columns), expected_df)
    assert (
        dict(files_df.select("file_path", "user_id").collect()) == USER_ID_BY_FILENAME
    )


@pytest.mark.parametrize(
    "condition",
    [
        "user_id = 7",
        f"user_id IN (-1, 3, 99, 100, NULL, {INT64_USER}) AND user_id > 3",
        f"user_id BETWEEN 55 AND {INT64_USER} AND n_bytes > 0",
        "user_id IS NULL OR user_id < 2",
    ],
)
def test_scan_filter_matches_dataframe_filter(spark, folder, condition):
    rows = [
        (name, user, None if user == 99 else 1)
        for name, user in USER_ID_BY_FILENAME.items()
    ]
    reference_df = spark.createDataFrame(
        rows, "file_path string, user_id long, n_bytes long"
    )
    files_df = scan_exports(spark, str(folder), condition, payloads=False)
    assert_same_rows(
        files_df.select("file_path"), reference_df.filter(condition).select("file_path")
    )


def test_downstream_filters_do_not_mutate_scan(spark, folder):
    files_df = scan_exports(spark, str(folder), "user_id < 5")
    assert "< 5" not in physical_plan(files_df) and "> 2" in physical_plan(
        files_df.filter("user_id > 2")
    )
    assert (
        files_df.filter("user_id = 1").union(files_df.filter("user_id > 2")).count()
        == 3
    )
    assert files_df.count() == 5


@pytest.mark.parametrize("is_local", [True, False])
@pytest.mark.parametrize(
    ("condition", "is_listed", "opened"),
    [
        (datasource.EqualTo(("user_id",), 7), False, ["007.revlog", "7.revlog"]),
        (datasource.LessThanOrEqual(("user_id",), 1), True, ["0.revlog", "1.revlog"]),
    ],
)
def test_user_filter_pushdown_opens_only_matching_files(
    spark, folder, monkeypatch, is_local, condition, is_listed, opened
):
    if not is_local:
        remote_fs = fs.SubTreeFileSystem(folder.name, connect(folder.parent.as_uri()))
        monkeypatch.setattr(export_source, "connect", lambda uri: remote_fs)
    for func_name in ("list_range", "read_or_none"):
        monkeypatch.setattr(
            export_source, func_name, Mock(wraps=getattr(export_source, func_name))
        )
    reader = UserFilteringReader(
        folder.as_uri(), StructType.fromDDL(EXPORT_FILE_SCHEMA), 4
    )
    residual_filter = datasource.GreaterThan(("n_bytes",), 0)
    assert reader.pushFilters([condition, residual_filter]) == [residual_filter]
    assert (
        sum(
            len(batch)
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        == 2
    )
    assert (
        sorted(call.args[1] for call in export_source.read_or_none.call_args_list)
        == opened
    )
    assert export_source.list_range.called == is_listed


@pytest.mark.parametrize("n_users", [0, 8, MAX_IN_LIST_KEYS + 1])
def test_list_user_exports_filters_by_user_dataframe(spark, folder, n_users):
    files_df = export_source.list_user_exports(
        str(folder), spark.range(n_users).toDF("user_id")
    )
    expected = [
        (name, user)
        for name, user in USER_ID_BY_FILENAME.items()
        if user in range(n_users)
    ]
    assert_same_rows(files_df.select("file_path", "user_id"), expected)


def test_build_includes_only_requested_users(folder, new_release):
    release = new_release()
    rejected_df = build_dataset(str(folder), release, users=[3, 7, 100, INT64_USER])
    assert [row.status for row in rejected_df.collect()] == ["duplicate_user"] * 2
    assert_same_rows(release.read("cards"), [(3, 0, 0, 0), (INT64_USER, 0, 0, 0)])


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert scan_exports(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        scan_exports(spark, str(tmp_path / "absent"))


@pytest.fixture(scope="module")
def dated_folder(tmp_path_factory):
    """Create synthetic files where user n's file has n bytes and an mtime of epoch + n hours."""
    export_dir = tmp_path_factory.mktemp("dated")
    for user in range(1, 13):
        (export_dir / f"{user}.revlog").write_bytes(b"x" * user)
        os.utime(export_dir / f"{user}.revlog", (0, 3600 * user))
    # This sparse file exceeds the maximum payload size, so opening it fails the job.
    with open(export_dir / "huge.revlog", "wb") as oversized_file:
        oversized_file.truncate(MAX_PAYLOAD_BYTES + 1)
    os.utime(export_dir / "huge.revlog", (0, 1))
    return export_dir


@pytest.mark.parametrize(
    ("condition", "users"),
    [
        ("modified_at >= TIMESTAMP '1970-01-01 11:00:00Z'", [11, 12]),
        (
            "modified_at > TIMESTAMP '1970-01-01 10:59:59.999999Z' AND n_bytes != 12",
            [11],
        ),
        ("n_bytes < 5 AND user_id NOT IN (2, 3) AND length(payload) > 1", [4]),
        ("n_bytes IS NULL", []),
        ("file_path LIKE '1%' AND file_path NOT LIKE '%0.%'", [1, 11, 12]),
        ("file_path IN ('3.revlog', '4.revlog', 'absent.revlog', '..', NULL)", [3, 4]),
        ("file_path IN ('3.revlog', './4.revlog', '')", [3]),
        ("file_path < '2' AND NOT n_bytes <=> 10", [1, 11, 12]),
    ],
)
def test_metadata_filters_prune_files_before_reading(
    spark, dated_folder, condition, users
):
    files_df = scan_exports(spark, str(dated_folder), condition)
    assert_same_rows(
        files_df.select("user_id", F.length("payload")), [(n, n) for n in users]
    )


def test_file_path_filter_skips_directory_listing(spark, folder, monkeypatch):
    monkeypatch.setattr(name_ranges, "_scan", Mock(side_effect=AssertionError))
    reader = UserFilteringReader(
        folder.as_uri(), StructType.fromDDL(EXPORT_FILE_SCHEMA), 4
    )
    reader.pushFilters(
        [datasource.In(("file_path",), ("é x.revlog", "notes.txt", "no.revlog"))]
    )
    [batch] = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert batch["file_path"].to_pylist() == ["é x.revlog"]


def test_filtered_files_are_balanced_across_partitions(spark, folder):
    files_df = scan_exports(spark, str(folder), F.col("user_id") >= INT64_USER + 212)
    assert [
        n for _, n in files_df.groupBy(F.spark_partition_id()).count().collect()
    ] == [32] * 4
