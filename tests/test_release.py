"""Tests for storing, reading, compacting, copying and exporting releases."""

import csv
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studylog.analytics import answers_sql
from studylog.analytics.answers import state_transitions_query
from studylog.audits import checksums
from studylog.operators.lookups import MAX_IN_LIST_KEYS
from studylog.plans import build, layout, transfer, transfer_sql, views, views_sql
from studylog.schemas import FLAT_TABLE_SCHEMAS, REVLOG_COLUMNS, VIEW_COLUMNS
from studylog.sources.release import UnknownOrderError
from studylog.sources.tables import import_release, read_published, read_raw
from tests.support.comparison import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
)
from tests.support.storage import data_files
from tests.support.tables import HOT_USER, INT64_USER


@pytest.fixture(scope="module")
def source(spark, odd_dir):
    return import_release(spark, odd_dir)


def write_reviews(release, user_id, name, durations, **extra_cols):
    """Write a review file with PyArrow. Rows differ only in duration and any extra columns."""
    columns = {column: [0] * len(durations) for column in REVLOG_COLUMNS}
    path = Path(release.path("revlogs"), f"user_id={user_id}", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({**columns, "duration": durations, **extra_cols}),
        path,
        row_group_size=2,
    )


def read_csv_rows(root, subdir):
    (content,) = [data for _, data in data_files(f"{root}/{subdir}", ".csv").values()]
    return list(csv.reader(content.decode().splitlines()))


def test_read_prunes_to_requested_user_partitions(source):
    reviews = source.read("revlogs", [INT64_USER, 999])
    assert [path.split("/")[-2] for path in reviews.inputFiles()] == [
        f"user_id={INT64_USER}"
    ]
    assert {row.user_id for row in reviews.collect()} == {INT64_USER}


def test_read_filters_by_large_user_list_or_dataframe(spark, source):
    user_ids = range(2 * MAX_IN_LIST_KEYS)
    expected = source.read("cards").filter(f"user_id < {len(user_ids)}").collect()
    assert_same_rows(source.read("cards", user_ids), expected)
    assert_same_rows(
        source.read("cards", spark.range(len(user_ids)).toDF("user_id")), expected
    )


def test_read_rejects_unknown_table(source):
    with pytest.raises(ValueError, match="Unknown table"):
        source.read("notes")


def test_write_rejects_mismatched_order_column(source):
    renamed = source.read("revlogs").withColumnRenamed("row_pos", "review_th")
    with pytest.raises(ValueError, match="not ordered by review_th"):
        source.write("revlogs", renamed)


def test_report_on_release_matches_flat_tables(spark, source, odd_dir):
    actual = state_transitions_query(spark, source.root)
    assert_matches_sql(actual, answers_sql.STATE_TRANSITIONS, odd_dir)


def test_hot_user_is_written_to_single_sorted_file(
    spark, odd_dir, small_hot_groups, new_release
):
    release = new_release()
    build.rebuild_users(read_raw(spark, odd_dir), release)
    [file] = Path(release.path("revlogs"), f"user_id={HOT_USER}").iterdir()
    ordinals = pq.ParquetFile(file).read()["review_th"].to_pylist()
    assert file.name == "data.parquet" and ordinals == list(range(1, len(ordinals) + 1))

    views.export_review_views(
        **read_published(spark, odd_dir), path=f"{release.root}/views"
    )
    header, *csv_rows = read_csv_rows(release.root, f"views/user_id={HOT_USER}")
    ordinals = [int(row[header.index("review_th")]) for row in csv_rows]
    assert len(ordinals) > 40 and ordinals == sorted(ordinals)


def test_failed_write_preserves_data_and_cleans_up(spark, new_release):
    release = new_release()
    cards = spark.range(9).selectExpr(
        "id user_id", "id card_id", "id note_id", "id deck_id"
    )
    release.write("cards", cards)
    files_before = data_files(release.root)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        release.write(
            "cards",
            cards.selectExpr(
                "user_id", "1 div (card_id - 8) card_id", "note_id", "deck_id"
            ),
        )
    assert data_files(release.root) == files_before
    assert len(os.listdir(release.path("cards"))) == 9


def test_read_preserves_session_config(spark, source):
    source.read_stacked().count()
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", None)
        is None
    )


def test_compaction_writes_one_sorted_file_per_user(new_release):
    fragmented = new_release("fragments")
    compacted = new_release()
    write_reviews(fragmented, 1, "a.parquet", [50, 10], row_pos=[9, 0])
    write_reviews(fragmented, 1, "b.parquet", [40, 20, 30], row_pos=[7, 2, 4])
    write_reviews(fragmented, INT64_USER, "a.parquet", [60], row_pos=[3])
    expected = [*((1, 10 * n, n, 1) for n in range(1, 6)), (INT64_USER, 60, 1, 1)]
    for source in (fragmented, compacted):
        layout.compact_user_files(source, compacted)
        actual = layout.review_file_layout(compacted)
        assert_same_rows(
            actual.select("user_id", "duration", "file_row", "n_files"), expected
        )


def test_row_numbers_follow_physical_order_across_file_splits(new_release, set_option):
    set_option("spark.sql.files.maxPartitionBytes", 1024)
    source, target = new_release("old"), new_release()
    write_reviews(
        source, INT64_USER, "data.parquet", [7, 7, 3, 9, 1], index=[4, 0, 2, 1, 3]
    )
    layout.number_stored_reviews(source, target)
    expected = [
        (INT64_USER, ms, ordinal) for ordinal, ms in enumerate([7, 7, 3, 9, 1], start=1)
    ]
    for release in (source, target):
        reviews = release.read("revlogs")
        assert_same_rows(reviews.select("user_id", "duration", "review_th"), expected)
    assert target.order_column() == "review_th"


def test_rejects_multi_file_partition_without_order_column(new_release):
    source, target = new_release("old"), new_release()
    write_reviews(source, 8, "a.parquet", [1])
    write_reviews(source, 8, "b.parquet", [2])
    with pytest.raises(UnknownOrderError, match="user_id=8"):
        layout.number_stored_reviews(source, target)
    with pytest.raises(UnknownOrderError, match="user_id=8"):
        source.read("revlogs")
    assert not Path(target.root).exists()


def test_copy_skips_non_data_files_and_resumes_incrementally(
    spark, odd_dir, new_release
):
    source = import_release(spark, odd_dir)
    target = new_release()
    ignored = [
        "README.md",
        "cards/user_id=1/a.txt",
        "cards/_temporary/a.parquet",
        "_log/a.parquet",
    ]
    for ignored_path in (Path(source.root, name) for name in ignored):
        ignored_path.parent.mkdir(exist_ok=True)
        ignored_path.write_text("not data")
    originals = data_files(source.root)

    assert transfer.copy_dataset(source, target).n_copied == len(originals)
    copies = [path for path in Path(target.root).rglob("*") if path.is_file()]
    assert {path.name for path in copies} == {"data.parquet"}
    assert Counter(map(Path.read_bytes, copies)) == Counter(
        data for _, data in originals.values()
    )

    # Simulate an interrupted copy with one missing file and one truncated file.
    copies[0].unlink()
    copies[1].write_bytes(copies[1].read_bytes()[:40])
    assert transfer.copy_dataset(source, target).n_copied == 2
    assert transfer.copy_dataset(source, target).n_copied == 0
    assert_matches_sql(target.read_stacked(), transfer_sql.PUBLISHED_ROWS_SQL, odd_dir)


def test_copy_overwrites_changed_partitions_without_duplicates(new_release):
    first = new_release("first")
    second = new_release("second")
    target = new_release()
    write_reviews(first, 1, "a.parquet", [1], row_pos=[0])
    write_reviews(first, 1, "b.parquet", [2], row_pos=[1])
    write_reviews(first, 2, "a.parquet", [3], row_pos=[0])
    write_reviews(first, 3, "a.parquet", [4], row_pos=[0])
    write_reviews(second, 1, "c.parquet", [5], row_pos=[0])
    write_reviews(second, 2, "c.parquet", [6], row_pos=[0])
    transfer.copy_dataset(first, target)
    files_before = data_files(target.root)
    with pytest.raises(transfer.ExtraPartitionsError, match="revlogs/user_id=3"):
        transfer.copy_dataset(second, target, exact=True)
    assert data_files(target.root) == files_before

    assert transfer.copy_dataset(second, target).only_in_target.collect() == [
        ("revlogs", 3)
    ]
    assert_same_rows(
        target.read("revlogs").select("user_id", "duration"), [(1, 5), (2, 6), (3, 4)]
    )
    assert os.listdir(f"{target.path('revlogs')}/user_id=1") == ["data.parquet"]
    assert transfer.copy_dataset(second, target).n_copied == 0


def test_copy_detects_change_in_large_file_with_same_size_and_tail(new_release):
    first = new_release("first")
    second = new_release("second")
    target = new_release()
    durations = random.Random(0).sample(range(2**40), 30_000)
    for release, rating in ((first, 2), (second, 3)):
        columns = dict.fromkeys(REVLOG_COLUMNS, durations) | {
            "rating": [1, rating] + [4] * 29_998
        }
        path = Path(release.path("revlogs"), "user_id=1", "data.parquet")
        path.parent.mkdir(parents=True)
        pq.write_table(
            pa.table(columns), path, compression="none", use_dictionary=False
        )
    [(_, old)], [(_, new)] = (
        data_files(release.root).values() for release in (first, second)
    )
    assert len(old) == len(new) and old[-500_000:] == new[-500_000:]

    transfer.copy_dataset(first, target)
    assert transfer.copy_dataset(second, target).n_copied == 1
    assert [data for _, data in data_files(target.root).values()] == [new]


def test_publish_overwrites_partition_with_one_file_without_order_column(new_release):
    source = new_release("source")
    target = new_release()
    write_reviews(source, 1, "a.parquet", [30, 10], row_pos=[9, 0])
    write_reviews(source, 1, "b.parquet", [20], row_pos=[4])
    for user_id, name in (
        (1, "data.parquet"),
        (1, "_old.parquet"),
        (2, "data.parquet"),
    ):
        write_reviews(target, user_id, name, [0])
    for _ in range(2):
        assert transfer.publish_release(source, target).collect() == [("revlogs", 2)]
        [file] = Path(target.path("revlogs"), "user_id=1").iterdir()
        published = pq.ParquetFile(file).read()
        assert (file.name, published.column_names) == (
            "data.parquet",
            list(REVLOG_COLUMNS),
        )
        assert published["duration"].to_pylist() == [10, 20, 30]


def test_copy_rejects_same_source_and_target(source):
    with pytest.raises(ValueError, match="same folder"):
        transfer.copy_dataset(source, source)


def test_subset_contains_only_selected_partitions(source, odd_dir, new_release):
    target = new_release()
    files_before = data_files(source.root)
    for _ in range(2):
        transfer.extract_user_subset(source, target)
        assert_matches_sql(
            target.read("revlogs"), transfer_sql.USER_SUBSET_SQL, odd_dir
        )
    partition_dirs = sorted(path.rpartition("/")[0] for path in data_files(target.root))
    assert partition_dirs == [f"revlogs/user_id={user_id}" for user_id in (1, 2, 3, 5)]
    assert data_files(source.root) == files_before


def test_subset_reports_unmatched_requests(spark, source, new_release):
    matched = [(1, " Cards ", 1), (1, None, 8), (1, None, 8), (2, "REVLOGS", 11)]
    unmatched = [
        (3, "notes", 1, "unknown_table"),
        (3, "", 1, "unknown_table"),
        (3, "dec\N{KELVIN SIGN}s", 1, "unknown_table"),
        (4, "cards", None, "no_user"),
        (4, None, None, "no_user"),
        (5, "cards", 8, "no_rows"),
        (5, None, 999, "no_rows"),
        (5, None, 999, "no_rows"),
    ]
    schema = "request_id long, table_name string, user_id long"
    requests = spark.createDataFrame(matched + [row[:3] for row in unmatched], schema)
    target = new_release()
    assert_same_rows(
        transfer.extract_requested_subset(source, target, requests), unmatched
    )
    partitions = target.partition_sizes().select("table_name", "user_id")
    assert_same_rows(partitions, [("cards", 1), ("decks", 8), ("revlogs", 11)])


def test_user_report_reads_three_files_and_writes_csv(source, tmp_path):
    report = views.build_user_report(source, HOT_USER, str(tmp_path))
    assert [path.split("/")[-2] for path in report.view.inputFiles()] == [
        f"user_id={HOT_USER}"
    ] * 3

    header, *csv_rows = read_csv_rows(tmp_path, "view")
    parsed_rows = [
        tuple(int(field) if field else None for field in row) for row in csv_rows
    ]
    ordinals = [row[header.index("review_th")] for row in parsed_rows]
    assert header == list(VIEW_COLUMNS)
    assert ordinals == sorted(ordinals)
    assert_same_rows(report.view, parsed_rows)
    assert [row.review_th for row in report.preview.collect()] == ordinals[:5]
    assert len(read_csv_rows(tmp_path, "preview")) == 1 + 5
    assert len(read_csv_rows(tmp_path, "statistics")) == 1 + len(VIEW_COLUMNS)


def test_review_views_round_trip_through_csv_in_order(spark, data_dir, set_option):
    set_option("spark.sql.files.maxPartitionBytes", 8192)
    rows = sorted(
        views.export_review_views_query(spark, data_dir).collect(), key=lambda r: r[:2]
    )
    expected = fetch_sql_rows(views_sql.REVIEW_VIEW_SQL, data_dir)
    assert_same_rows([(row[0], *row[2:]) for row in rows], expected)
    for prev_row, row in zip([None, *rows], rows):
        if prev_row and prev_row.user_id == row.user_id:
            assert row.line_no == prev_row.line_no + 1
            assert row.review_th >= prev_row.review_th
        else:
            assert row.line_no == 1


def test_checksums_detect_content_and_order_changes_but_ignore_file_layout(
    spark, new_release
):
    first = new_release("first")
    second = new_release("second")
    for user_id in (1, 2, 3, 4):
        write_reviews(first, user_id, "a.parquet", [10], row_pos=[5])
        write_reviews(first, user_id, "b.parquet", [20], row_pos=[90])
    for user_id, durations in {1: [10, 20], 2: [20, 10], 3: [10, 21], 5: [10]}.items():
        write_reviews(second, user_id, "data.parquet", durations)
    for release, card_id in ((first, 1), (second, 2)):
        duplicates = spark.createDataFrame(
            [(1, card_id, 0, 0)] * 2, FLAT_TABLE_SCHEMAS["pub_cards"]
        )
        release.write("cards", duplicates)
    differences = [(2, 2, 2), (3, 2, 2), (4, 2, 0), (5, 0, 1)]
    expected = [
        *(("revlogs", *difference) for difference in differences),
        ("cards", 1, 2, 2),
    ]
    assert_same_rows(checksums.compare_releases(first, second), expected)


def test_release_checksums_match_flat_tables(spark, source, odd_dir):
    flat_checksums = checksums.partition_checksums_query(spark, odd_dir)
    assert_same_rows(
        checksums.partition_checksums_query(spark, source.root), flat_checksums
    )
    assert_same_rows(
        flat_checksums.drop("checksum"), source.partition_sizes().drop("n_files")
    )
