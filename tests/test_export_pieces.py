"""Test decoding exports in pieces. All payloads are synthetic, including the corrupt ones."""

import random
from collections import Counter
from contextlib import suppress
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studylog.plans import landing, publish
from studylog.schemas import TABLES
from studylog.scratch import stage
from studylog.sources import export_pieces, files, wire
from studylog.sources.export_pieces import (
    PIECE_BYTES_SETTING,
    decode_in_pieces,
    index_exports,
)
from studylog.sources.exports import (
    decode_pages,
    build_file_report,
    list_exports,
    read_export_folder,
    unnest,
)
from studylog.sources.field_walk import MalformedMessageError, split_span
from tests.support import brute_force
from tests.support.comparison import assert_same_rows
from tests.support.tables import make_edge_case_export
from tests.support.wire import Card, DeckWithPreset, Export, Review, encode

LARGE_PAYLOAD = encode(make_edge_case_export(random.Random(1), 400))

# Complete protobuf fields: entries, two rollovers, unknown fields of each wire type, a repeated
# field with the wrong wire type, an entry over 127 bytes, and a group containing entry-like bytes.
ENCODED_FIELDS = [
    encode(Export([Review(5, 6, -1, 3)], [], [], 0)),
    encode(Export([], [Card(1, 2, 3)], [], 0)),
    encode(Export([], [], [DeckWithPreset()], 0)),
    encode(Export([], [], [], -9)),
    b"\x20\x00",
    b"\x48\xff\x01",
    b"\x49" + bytes(8),
    b"\x4d" + bytes(4),
    b"\x4a\x02\x0a\x00",
    b"\x08\x01",
    b"\x0a\x82\x01" + b"\x08\x01" * 65,
    b"\x4b\x0a\x02\x08\x01\x20\x07\x4c",
]

# An unknown field and a group, each containing bytes that resemble a long sequence of entries.
FALSE_BOUNDARY_FIELDS = [
    b"\x4a\xa0\x01" + b"\x0a\x02\x08\x01" * 40,
    b"\x4b" + b"\x0a\x02\x08\x01" * 40 + b"\x4c",
]


def split_into_spans(payload, span_bytes):
    boundaries = [0, *range(span_bytes, len(payload), span_bytes), None]
    return [
        split_span(pa.BufferReader(payload), 50, start, end)
        for start, end in pairwise(boundaries)
    ]


def assert_pieces_match_payload(payload, pieces):
    parse = wire._build_parser()
    chunks = [
        payload[piece["start"] : piece["start"] + piece["length"]] for piece in pieces
    ]
    expected = parse(payload)
    messages = list(map(parse, chunks))
    assert b"".join(chunks) == payload
    assert (expected is None) == any(message is None for message in messages)
    if expected is not None:
        rollovers = [
            piece["rollover"] for piece in pieces if piece["rollover"] is not None
        ]
        assert [0, *rollovers][-1] == expected.next_day_at
        for table_index, name in enumerate(TABLES):
            entries_per_piece = [getattr(message, name)[:] for message in messages]
            assert sum(entries_per_piece, []) == getattr(expected, name)[:]
            assert list(map(len, entries_per_piece)) == [
                piece["entries"][table_index] for piece in pieces
            ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(ENCODED_FIELDS), max_size=30),
    st.one_of(st.just(b""), st.binary(max_size=3)),
    st.integers(0, 300),
    st.integers(1, 40),
)
def test_parsing_pieces_matches_parsing_full_payload(
    fields, noise, noise_offset, piece_bytes
):
    payload = b"".join(fields)
    payload = payload[:noise_offset] + noise + payload[noise_offset:]
    try:
        pieces = split_span(pa.BufferReader(payload), piece_bytes)
    except MalformedMessageError:
        assert wire._build_parser()(payload) is None
    else:
        assert_pieces_match_payload(payload, pieces)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([*ENCODED_FIELDS, *FALSE_BOUNDARY_FIELDS]),
            st.integers(1, 25),
        ),
        max_size=8,
    ),
    st.one_of(st.just(b""), st.binary(max_size=3)),
    st.integers(0, 1000),
    st.integers(20, 400),
)
def test_aligned_spans_match_full_payload(
    field_counts, noise, noise_offset, span_bytes
):
    payload = b"".join(field * count for field, count in field_counts)
    payload = payload[:noise_offset] + noise + payload[noise_offset:]
    with suppress(MalformedMessageError):
        assert_pieces_match_payload(
            payload, sum(split_into_spans(payload, span_bytes), [])
        )


@pytest.mark.parametrize("span", [700, 1001, 1600])
def test_typical_export_splits_into_aligned_balanced_spans(span):
    spans = split_into_spans(LARGE_PAYLOAD * 3, span)
    assert_pieces_match_payload(LARGE_PAYLOAD * 3, sum(spans, []))
    assert max(sum(piece["length"] for piece in pieces) for pieces in spans) < 3 * span


def test_spans_inside_long_unknown_field_are_covered_by_preceding_span():
    payload = LARGE_PAYLOAD + b"\x4a\x80\x80\x04" + bytes(1 << 16) + LARGE_PAYLOAD
    assert_pieces_match_payload(payload, sum(split_into_spans(payload, 1600), []))


def test_only_files_with_misaligned_spans_fall_back_to_full_scan(
    spark, tmp_path, monkeypatch
):
    payloads = [
        LARGE_PAYLOAD * 4,
        FALSE_BOUNDARY_FIELDS[0] * 40 + LARGE_PAYLOAD,
        FALSE_BOUNDARY_FIELDS[1] * 40 + LARGE_PAYLOAD,
    ]
    for user, payload in enumerate(payloads):
        (tmp_path / f"{user}.revlog").write_bytes(payload)
    tasks_per_pass = []

    def balanced_spy(spans_df):
        balanced_df = files.balanced(spans_df)
        file_partitions = (
            balanced_df.select("file_path", F.spark_partition_id()).distinct().collect()
        )
        tasks_per_pass.append(Counter(path for path, _ in file_partitions))
        return balanced_df

    monkeypatch.setattr(export_pieces, "balanced", balanced_spy)
    actual_df = decode_in_pieces(
        stage(list_exports(spark, str(tmp_path))), str(tmp_path), 200
    )
    expected_df = stage(decode_pages(read_export_folder(spark, str(tmp_path))))
    for name in TABLES:
        assert_same_rows(unnest(actual_df, name), unnest(expected_df, name))
    assert tasks_per_pass[0]["0.revlog"] > 1 and tasks_per_pass[1] == {
        "1.revlog": 1,
        "2.revlog": 1,
    }


@pytest.mark.parametrize(
    "listed_bytes", [0, len(LARGE_PAYLOAD) // 2, 3 * len(LARGE_PAYLOAD)]
)
def test_file_resized_after_listing_is_fully_indexed(spark, tmp_path, listed_bytes):
    (tmp_path / "1.revlog").write_bytes(LARGE_PAYLOAD)
    listing_df = stage(list_exports(spark, str(tmp_path))).withColumn(
        "n_bytes", F.lit(listed_bytes)
    )
    pieces = index_exports(listing_df, str(tmp_path), 200).orderBy("start").collect()
    assert_pieces_match_payload(LARGE_PAYLOAD, pieces)
    running_totals = [0] * len(TABLES)
    for piece in pieces:
        assert piece.entries_before == running_totals
        running_totals = [
            total + count for total, count in zip(running_totals, piece.entries)
        ]
    assert all(piece.list_sizes == running_totals for piece in pieces)


def test_decoding_in_pieces_preserves_entries_and_file_statuses(
    spark, tmp_path, monkeypatch
):
    payloads = [
        LARGE_PAYLOAD,
        b"".join(ENCODED_FIELDS * 20),
        b"",
        b"\x20\x05",
        LARGE_PAYLOAD[:-1],
    ]
    payloads.append(LARGE_PAYLOAD + b"\x0a\x01\x80" + LARGE_PAYLOAD)
    for user, payload in enumerate(payloads):
        (tmp_path / f"{user}.revlog").write_bytes(payload)
    (tmp_path / "9.revlog").mkdir()
    partition_ids = set()

    def decode_spy(pieces, lists):
        first_file_df = pieces.withColumn("task", F.spark_partition_id()).filter(
            "file_path = '0.revlog'"
        )
        partition_ids.update(first_file_df.select("task").collect())
        return wire.decode_payloads(pieces, lists, page_entries=3)

    monkeypatch.setattr(export_pieces, "decode_payloads", decode_spy)
    actual_df = decode_in_pieces(
        stage(list_exports(spark, str(tmp_path))), str(tmp_path), 200
    )
    expected_df = stage(decode_pages(read_export_folder(spark, str(tmp_path))))
    reports = [
        build_file_report(df, reject_duplicates=True).collect()
        for df in (actual_df, expected_df)
    ]
    statuses = "ok ok empty ok corrupt corrupt unreadable".split()
    assert [row.status for row in sorted(reports[0])] == statuses
    assert_same_rows(*reports)
    for name in TABLES:
        assert_same_rows(unnest(actual_df, name), unnest(expected_df, name))
    assert len(partition_ids) == 4


def test_build_accepts_exports_over_max_payload_size(
    spark, odd_dir, set_option, monkeypatch
):
    landed_files = brute_force.read_landed_files(odd_dir)
    max_bytes = max(
        len(file.payload or b"") for file in landed_files if file.user_id is None
    )
    accepted_files = brute_force.get_first_delivery(odd_dir)
    assert any(len(file.payload) > max_bytes for file in accepted_files)
    set_option(PIECE_BYTES_SETTING, min(max_bytes, 300))
    monkeypatch.setattr(files, "MAX_PAYLOAD_BYTES", max_bytes)
    actual_df = publish.build_dataset_query(spark, odd_dir)
    assert_same_rows(actual_df, brute_force.build_release_rows(accepted_files))


def test_strict_build_fails_on_single_corrupt_piece(tmp_path, new_release, set_option):
    set_option(PIECE_BYTES_SETTING, 500)
    set_option(publish.WAVE_BYTES_SETTING, len(LARGE_PAYLOAD))
    (tmp_path / "1.revlog").write_bytes(LARGE_PAYLOAD)
    (tmp_path / "2.revlog").write_bytes(LARGE_PAYLOAD + b"\x0a\x01\x80" + LARGE_PAYLOAD)
    with pytest.raises(
        publish.RejectedExportError, match=r"^1 export .*2\.revlog \(corrupt\)"
    ):
        publish.build_dataset(str(tmp_path), new_release(), strict=True)


def test_decode_query_returns_every_review_with_its_position(spark, data_dir):
    expected = [
        (file.path, file.user_id, pos, *review, file.export.next_day_at)
        for file in brute_force.read_landed_files(data_dir)
        if file.folder == "revlogs" and file.is_usable
        for pos, review in enumerate(file.export.revlogs)
    ]
    assert_same_rows(landing.decode_export_pieces_query(spark, data_dir), expected)
