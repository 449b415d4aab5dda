"""Tests for substring deduplication, checked against a brute-force count of every window."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from studylog.llm.anchors import split_segments
from studylog.llm.arrays import lengths_to_offsets
from studylog.llm.burrows_wheeler import compute_bounded_lcp, build_suffix_array
from studylog.llm.substring_dedup import remove_repeated_passages, substring_dedup_query
from studylog.llm.tasks import CHUNK_BYTES
from tests.llm.support import (
    assert_rows,
    collect_by_id,
    make_documents_df,
    make_text,
    read_stored_rows,
)

short_byte_strings = st.lists(st.sampled_from(b"\x00a\xff"), max_size=60).map(bytes)


def covered_bytes(texts, length):
    """Yield each text's bytes and a mask of the bytes covered by a repeated window."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + length]) for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, window_hashes, strict=True):
        covered = np.zeros(len(data), bool)
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                covered[i : i + length] = True
        yield data, covered


def brute_force(texts, length):
    """Yield each text's original bytes, retained bytes and number of removed spans."""
    for data, removed in covered_bytes(texts, length):
        n_spans = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        yield data, np.frombuffer(data, np.uint8)[~removed].tobytes(), n_spans


def shorter_repeats(texts):
    for data, covered in covered_bytes(texts, 200):
        spans = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield int(covered.sum()), any(
            len(data[start:end].split()) > 50 for start, end in spans
        )


def test_query_matches_brute_force(spark, corpus_dir):
    rows = read_stored_rows(corpus_dir)
    texts = [text for _, text in rows]
    results = zip(rows, brute_force(texts, 400), shorter_repeats(texts), strict=True)
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
            *repeat_stats,
        )
        for (doc_id, _), (data, kept_bytes, n_spans), repeat_stats in results
    ]
    assert_rows(substring_dedup_query(spark, corpus_dir), expected)


@settings(deadline=None, max_examples=300)
@given(short_byte_strings.filter(len), st.integers(1, 4), st.integers(1, 30))
def test_lcp_is_exact_up_to_limit(pattern, n_repeats, limit):
    text = pattern * n_repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, limit)
    suffixes = [(text * 31)[start : start + limit] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert compute_bounded_lcp(data[suffix_array - 1], limit).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(short_byte_strings, max_size=4), st.integers(1, 10), st.integers(0, 8))
def test_each_window_belongs_to_one_segment_with_content_defined_anchor(
    texts, anchor_length, extra_length
):
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    length = anchor_length + extra_length
    covered, anchor_by_window = [], {}
    for segments in split_segments(
        np.frombuffer(data, np.uint8), offsets, length, anchor_length
    ):
        for doc_index, start, end, anchor, may_repeat in zip(*segments, strict=True):
            windows = [data[i : i + length] for i in range(start, end - length + 1)]
            covered += [
                (doc_index, start - offsets[doc_index] + n) for n in range(len(windows))
            ]
            assert all(
                anchor_by_window.setdefault(window, anchor) == anchor
                for window in windows
            )
            assert may_repeat or len(set(windows)) == len(windows)
    assert covered == [
        (n, i) for n, text in enumerate(texts) for i in range(len(text) - length + 1)
    ]


def test_splitting_skewed_anchors_does_not_change_result(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(60)]
    texts += [
        f"{make_text(n, 3)} a shared passage {make_text(-n, 3)}" for n in range(40)
    ] + ["xyz" * 50]
    result = collect_by_id(
        remove_repeated_passages(
            make_documents_df(spark, texts), min_length=16, segments_per_anchor=2
        )
    )
    actual = [
        (row.kept_bytes, len(row.removed_spans)) for _, row in sorted(result.items())
    ]
    assert actual == [
        (kept_bytes, n_spans) for _, kept_bytes, n_spans in brute_force(texts, 16)
    ]
    actual = [
        (row.n_repeated, len(row.repeated_spans)) for _, row in sorted(result.items())
    ]
    assert actual == [
        (len(data) - len(kept_bytes), n)
        for data, kept_bytes, n in brute_force(texts, 8)
    ]


def test_finds_long_repeats_around_skewed_anchor_without_broadcast_joins(spark):
    # Synthetic near-duplicates: each copy of the template has a different byte changed.
    template = make_text("template", 200)[:900]
    texts = [f"{template[:i]}#{template[i + 1 :]}" for i in range(0, 900, 23)]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result = collect_by_id(
        remove_repeated_passages(
            make_documents_df(session, texts), segments_per_anchor=4
        )
    )
    actual = [
        (row.kept_bytes, len(row.removed_spans)) for _, row in sorted(result.items())
    ]
    assert actual == [
        (kept_bytes, n_spans) for _, kept_bytes, n_spans in brute_force(texts, 400)
    ]


def test_edge_cases_match_hand_computed_values(spark):
    at_threshold, below_threshold, multibyte_prefix = (
        make_text(seed, 99)[:size]
        for seed, size in (("a", 400), ("b", 399), ("c", 400))
    )
    padding = make_text("long", 80_000)[: CHUNK_BYTES - 200]
    texts = [
        f"{padding}1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        "z" * 401,
        "y" * 400,
    ]
    texts += [
        at_threshold[:200],
        at_threshold[200:],
        f"<{multibyte_prefix}é>",
        f"[{multibyte_prefix}è]",
    ]
    result = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts).coalesce(1))
    )
    assert [result[n].text for n in range(10)] == [
        f"{padding}12",
        "34",
        *texts[2:4],
        "",
        *texts[5:8],
        "<>",
        "[]",
    ]
    assert (result[8].removed_spans, result[8].kept_bytes) == ([(1, 402)], b"<\xa9>")
    assert (result[2].n_removed, result[2].repeated_spans) == (0, [(1, 400)])


def test_decoding_drops_only_characters_split_by_span_boundary(spark):
    passage = make_text("shared", 9)
    texts = [f"\ufffdé😀{passage}中\ufffd", f"\ufffd𐘀{passage}丮é\ufffd"]
    result = collect_by_id(
        remove_repeated_passages(
            make_documents_df(spark, texts), min_length=20, report_length=20
        )
    )
    assert [result[n].text for n in (0, 1)] == ["\ufffdé\ufffd"] * 2
