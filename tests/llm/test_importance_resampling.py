"""Tests for importance resampling against a reference that tokenises each document in full."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from studylog.llm import importance_resampling
from studylog.llm.importance_resampling import (
    ResamplingSettings,
    importance_resampling_query,
    resample_by_importance,
)
from tests.llm.support import assert_rows, make_documents_df, read_stored_rows

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def brute_force(docs, target, settings=ResamplingSettings()):
    def tokenise(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_features(text):
        features = tokenise(text) + [
            b" ".join(bigram) for bigram in pairwise(tokenise(text))
        ]
        return [zlib.crc32(feature) % settings.n_buckets for feature in features]

    src_freq = Counter(bucket for _, text in docs for bucket in hash_features(text))
    tgt_freq = Counter(bucket for text in target for bucket in hash_features(text))
    n_src = src_freq.total() + settings.n_buckets
    n_tgt = tgt_freq.total() + settings.n_buckets
    log_ratios = {
        b: math.floor(
            1000 * math.log((tgt_freq[b] + 1) * n_src / ((src_freq[b] + 1) * n_tgt))
        )
        for b in src_freq
    }

    def score_document(doc_id, text):
        buckets = hash_features(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        hash_key = f"{settings.seed}:{'' if doc_id is None else doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((hash_value + 0.5) / 2**32))
        )
        return len(buckets), weight, weight + gumbel_noise

    results = {doc: score_document(*doc) for doc in docs}
    eligible = [doc for doc in results if len(tokenise(doc[1])) >= settings.min_words]
    eligible.sort(
        key=lambda doc: (-results[doc][2], -math.inf if doc[0] is None else doc[0])
    )
    sampled = eligible[: settings.percent * len(eligible) // 100]
    ranks = {doc: rank for rank, doc in enumerate(sampled, start=1)}
    return [(doc[0], *results[doc], ranks.get(doc)) for doc in docs]


def test_query_matches_brute_force(spark, corpus_dir):
    target = [text for (text,) in read_stored_rows(corpus_dir, "benchmark", ["text"])]
    actual = importance_resampling_query(spark, corpus_dir)
    assert actual.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_rows(actual, brute_force(read_stored_rows(corpus_dir), target))


@pytest.mark.parametrize("target", [["b C\nÉ😀x", "b c", "b c", None], []])
def test_handles_cross_line_bigrams_and_column_name_collisions(spark, target):
    texts = [
        "A b\n\n--\r\nC, d!",
        "b\nc",
        "b c",
        "\nb\n",
        "a\na\na",
        "c😀 d_É😀X.\nÉ😀X😀\nb",
        "?",
    ]
    settings = ResamplingSettings(percent=50, min_words=2, n_buckets=97, seed=1)
    colliding_columns = dict.fromkeys(
        ["doc", "line", "seams", "n_copies", "weight", "rank"], F.lit("x")
    )
    docs = make_documents_df(spark, texts).withColumns(colliding_columns)
    actual = resample_by_importance(docs, make_documents_df(spark, target), settings)
    assert_rows(
        actual.select(*COLUMNS), brute_force(list(enumerate(texts)), target, settings)
    )


def test_breaks_ties_by_lowest_id_across_range_partitions(spark):
    docs = [(n, "the same\ntext") for n in range(2000)]
    settings = ResamplingSettings(percent=90, min_words=3)
    expected = brute_force(docs, ["text"], settings)
    assert len({score for *_, score, _ in expected}) < len(docs)
    actual = resample_by_importance(
        make_documents_df(spark, docs), make_documents_df(spark, ["text"]), settings
    )
    assert_rows(actual.select(*COLUMNS), expected)


def test_duplicate_lines_are_tokenised_once(spark):
    docs = make_documents_df(spark, [f"own {n}\nthe shared footer" for n in range(50)])
    lines = importance_resampling._segment_corpus(docs, 100).lines
    assert_rows(lines.select("n_copies", F.size("buckets")), [(1, 3)] * 50 + [(50, 5)])
