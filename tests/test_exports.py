"""Tests for reading, validating, decoding and comparing export files."""

import os
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from studylog.audits.exports import export_changes_query
from studylog.plans import landing
from studylog.schemas import FLAT_TABLE_SCHEMAS
from studylog.session import TASK_BYTES_SETTING
from studylog.sources import files as file_tasks
from studylog.sources.exports import (
    check_files,
    decode_exports,
    read_export_folder,
    unnest,
)
from studylog.sources.files import write_files
from studylog.sources.tables import read_export_files
from studylog.sources.wire import PAGE_ENTRIES, decode_payloads
from tests.support.brute_force import (
    get_deliveries,
    read_landed_files,
    get_rejections,
    get_statuses,
)
from tests.support.comparison import assert_same_rows
from tests.support.tables import day, make_edge_case_export
from tests.support.wire import Card, Export, encode


def create_export_files_df(spark, payloads: dict[str, bytes | None]):
    rows = [(path, day(0), payload) for path, payload in payloads.items()]
    return spark.createDataFrame(rows, FLAT_TABLE_SCHEMAS["export_files"])


def test_decodes_known_payload_with_missing_fields_as_zero(spark):
    payload = bytes.fromhex("0a0708e8071005200312060805100618071a0408071801200a")
    assert decode_exports(
        create_export_files_df(spark, {"7.revlog": payload})
    ).collect() == [
        ("7.revlog", 7, 10, [(1000, 5, 0, 3, 0, 0, 0, 0, 0)], [(5, 6, 7)], [(7, 0, 1)])
    ]


def test_payload_truncated_mid_field_is_corrupt(spark):
    # Synthetic data: every prefix of one small export.
    payload = encode(Export([], [Card(300, 2, 3), Card(4, 5, 6)], [], 1000))
    prefixes = {f"{size}.revlog": payload[:size] for size in range(1, len(payload) + 1)}
    report = check_files(create_export_files_df(spark, prefixes)).collect()
    valid_card_counts = {
        file.n_bytes: file.n_cards for file in report if file.status == "ok"
    }
    assert valid_card_counts == {9: 1, 17: 2, 20: 2}
    assert {file.status for file in report} == {"ok", "corrupt"}


def test_validation_reports_statuses_and_quarantines_rejected_files(
    spark, data_dir, tmp_path
):
    files = read_landed_files(data_dir)
    statuses = get_statuses(files)
    expected = [
        (
            file.path,
            statuses[file.path],
            file.user_id,
            None if file.payload is None else len(file.payload),
            *(map(len, file.export[:3]) if statuses[file.path] == "ok" else [None] * 3),
        )
        for file in files
    ]
    report_df = landing.validate_exports(
        read_export_files(spark, data_dir), str(tmp_path)
    )
    assert_same_rows(report_df, expected)
    quarantined_df = landing.quarantine(spark, str(tmp_path)).read_batch(0)
    assert_same_rows(quarantined_df, get_rejections(files, reject_duplicates=True))


def test_decoded_records_contain_all_entries_in_order(spark, data_dir):
    expected = {
        file.path: (file.user_id, file.export.next_day_at, *file.export[:3])
        for file in read_landed_files(data_dir)
        if file.is_usable
    }
    records = landing.decode_exports_query(spark, data_dir).collect()
    assert {record[0]: record[1:] for record in records} == expected
    assert len(records) == len(expected)


def test_unnest_preserves_file_path_user_id_and_position(spark, data_dir):
    actual_df = landing.unnest_exports_query(spark, data_dir)
    expected = []
    for file in filter(lambda file: file.is_usable, read_landed_files(data_dir)):
        for list_name in ("revlogs", "cards", "decks"):
            rollover = (
                {"next_day_at": file.export.next_day_at}
                if list_name == "revlogs"
                else {}
            )
            for pos, entry in enumerate(getattr(file.export, list_name)):
                fields = map((entry._asdict() | rollover).get, actual_df.columns[4:])
                expected.append((file.path, list_name, pos, file.user_id, *fields))
    assert_same_rows(actual_df, expected)

    entry_counts = Counter(
        (user_id, list_name) for _, list_name, _, user_id, *_ in expected
    )
    expected_counts = [(*key, n_entries) for key, n_entries in entry_counts.items()]
    assert_same_rows(landing.attach_user_id_query(spark, data_dir), expected_counts)


@pytest.mark.parametrize("page_entries", [1, 7, 60, 61])
def test_positions_are_contiguous_across_pages(spark, page_entries):
    export = make_edge_case_export(random.Random(0), 60)
    schema = "file_path string, user_id long, payload binary"
    files_df = spark.createDataFrame([("1.revlog", 1, encode(export))], schema)
    pages_df = decode_payloads(files_df, page_entries=page_entries)
    for list_name in ("revlogs", "cards"):
        entries = getattr(export, list_name)
        actual_df = unnest(pages_df, list_name).select("pos", *entries[0]._fields)
        assert_same_rows(
            actual_df, [(pos, *entry) for pos, entry in enumerate(entries)]
        )


def test_multi_page_export_decodes_to_one_record(spark):
    cards = [Card(n, n, 1) for n in range(PAGE_ENTRIES + 5)]
    files_df = create_export_files_df(
        spark, {"1.revlog": encode(Export([], cards, [], 0))}
    )
    assert [record.cards for record in decode_exports(files_df).collect()] == [cards]
    assert decode_payloads(files_df).count() == 2


def test_folder_read_includes_empty_hidden_and_unreadable_files(spark, tmp_path):
    top_level = {
        "é%20.revlog": b"a",
        "2.revlog": b"",
        "3.revlog": None,
        "._4.revlog": b"b",
    }
    nested = {"old/5.revlog": b"d", "old/er/6.revlog": b"e"}
    folder = str(tmp_path / "landing area")
    write_files(
        create_export_files_df(spark, {**top_level, **nested, "notes.txt": b"f"}),
        folder,
    )

    def read_payloads(**options):
        return dict(
            read_export_folder(spark, folder, **options).drop("modified_at").collect()
        )

    assert read_payloads() == top_level
    assert read_payloads(recursive=True) == top_level | nested


def test_non_utf8_file_name_is_rejected_without_failing_job(spark, tmp_path):
    (tmp_path / os.fsdecode(b"caf\xe9.revlog")).write_bytes(b"")
    report_df = check_files(read_export_folder(spark, str(tmp_path)))
    assert report_df.select("file_path", "status").collect() == [
        (r"caf\xe9.revlog", "bad_name")
    ]


def test_read_retries_transient_errors_and_raises_persistent_errors(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(file_tasks, "_RETRY_PAUSES", (0, 0))
    (tmp_path / "1.revlog").write_bytes(b"payload")
    local_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    mock_fs = Mock(wraps=local_fs)
    mock_fs.open_input_file.side_effect = [
        OSError("timed out"),
        local_fs.open_input_file("1.revlog"),
    ]
    assert file_tasks.read_or_none(mock_fs, "1.revlog") == b"payload"
    mock_fs.open_input_file.side_effect = OSError("timed out")
    with pytest.raises(OSError, match="timed out"):
        file_tasks.read_or_none(mock_fs, "1.revlog")


def test_oversized_export_raises_with_file_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_tasks, "MAX_PAYLOAD_BYTES", 10)
    (tmp_path / "5.revlog").write_bytes(bytes(11))
    with pytest.raises(Exception, match=r"5\.revlog has 11 bytes"):
        read_export_folder(spark, str(tmp_path)).collect()


def test_files_are_balanced_across_tasks_by_size(spark, tmp_path, set_option):
    set_option(TASK_BYTES_SETTING, 1_000_000)
    for user in range(120):
        (tmp_path / f"{user}.revlog").write_bytes(
            bytes(300_000 if user < 40 else 80_000)
        )
    files_df = read_export_folder(spark, str(tmp_path)).withColumn(
        "task", F.spark_partition_id()
    )
    task_bytes = dict(
        files_df.groupBy("task").agg(F.sum(F.length("payload"))).collect()
    ).values()
    assert len(task_bytes) == 21 and max(task_bytes) <= 1_200_000


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export_folder(spark, str(tmp_path / "absent"))


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="outside the target folder"):
        write_files(
            create_export_files_df(spark, {"../escaped": b"a"}),
            str(tmp_path / "target"),
        )
    assert not (tmp_path / "escaped").exists()


def test_each_export_is_diffed_against_previous_version(spark, data_dir):
    def get_entity_keys(export):
        review_keys = {(review.id, review.cid) for review in export.revlogs}
        return (
            review_keys,
            {card.id for card in export.cards},
            {deck.id for deck in export.decks},
        )

    files_by_user = defaultdict(list)
    for file in filter(lambda file: file.is_usable, get_deliveries(data_dir)):
        files_by_user[file.user_id].append(file)
    expected = []
    for user, files in files_by_user.items():
        for previous, current in zip(files, files[1:]):
            key_sets = zip(
                get_entity_keys(previous.export), get_entity_keys(current.export)
            )
            counts = [
                n for old, new in key_sets for n in (len(new - old), len(old - new))
            ]
            expected.append((current.path, user, previous.path, *counts))
    assert_same_rows(export_changes_query(spark, data_dir), expected)
