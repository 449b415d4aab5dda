"""Tests for hard negative mining against brute-force scoring. Inline vectors are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from studylog.llm import hard_negatives
from studylog.llm.anchor_tree import NO_SCORE, AnchorTree, Vectors, WindowSearch
from studylog.llm.corpus import read_corpus_table
from studylog.llm.hard_negatives import (
    TRIPLES_SCHEMA,
    MiningSettings,
    mine_hard_negatives,
)
from tests.llm.support import assert_rows, read_stored_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, anchor_modulus, settings=MiningSettings()):
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and None not in vector:
            if all(map(math.isfinite, vector)):
                row = (label, [math.floor(settings.scale * x) for x in vector])
                valid_by_id[vec_id] = min(row, valid_by_id.get(vec_id, row))
    for anchor_id, (anchor_label, anchor_vector) in valid_by_id.items():
        if anchor_id % anchor_modulus:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, (label, vector) in valid_by_id.items()
            if vec_id != anchor_id
        )
        positives = [
            (vec_id, -cost) for cost, vec_id, label in scored if label == anchor_label
        ]
        negatives = [
            (vec_id, -cost) for cost, vec_id, label in scored if label != anchor_label
        ]
        for pos_id, pos_score in positives[: settings.n_positives]:
            lower, upper = (
                settings.min_percent * pos_score,
                settings.max_percent * pos_score,
            )
            candidates = [row for row in negatives if lower <= 100 * row[1] <= upper]
            for rank, (neg_id, neg_score) in enumerate(
                candidates[: settings.n_negatives], start=1
            ):
                yield anchor_id, pos_id, rank, neg_id, pos_score, neg_score


def make_edge_case_rows():
    rng = np.random.default_rng(3)
    rows = [(n, (rng.integers(-3, 4, 5) / 4).tolist(), n % 3) for n in range(-20, 160)]
    rows += [(200 + n, rows[20][1], n % 3) for n in range(40)]
    return rows + [
        (None, [1.0] * 5, 0),
        (300, None, 0),
        (305, [1.0] * 5, None),
        (310, [1.0, None, 1.0, 1.0, 1.0], 0),
        (315, [math.nan] * 5, 1),
        (320, [1.0, -math.inf, 0.0, 0.0, 0.0], 1),
        (325, [], 1),
        (330, [0.0] * 5, 2),
        (335, [0.75], 0),
        (340, [0.5] * 7, 1),
        (345, [-0.001] * 5, 9),
        (350, [1e6 + 0.1] * 5, 0),
        (351, [1e6 + 0.2] * 5, 0),
        (352, [1e6 + 0.15] * 5, 1),
        (0, [0.75] * 5, 2),
        (2**63 - 1, rows[25][1], 0),
        rows[25],
        rows[25],
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings", ("vec_id", "embedding", "label"))
    embeddings = read_corpus_table(spark, sample_dir, "embeddings")
    expected = list(brute_force(rows, 10))
    assert expected
    assert_rows(mine_hard_negatives(embeddings, F.col("vec_id") % 10 == 0), expected)


@pytest.mark.parametrize(
    "settings",
    [
        MiningSettings(),
        MiningSettings(2, 3, min_percent=50, max_percent=120, anchors_per_block=20),
    ],
)
def test_edge_cases_and_column_name_collisions_match_brute_force(spark, settings):
    colliding_columns = dict.fromkeys(
        ["vector", "row", "is_anchor", "score", "rank"], F.lit("x")
    )
    embeddings = spark.createDataFrame(make_edge_case_rows(), SCHEMA).withColumns(
        colliding_columns
    )
    triples = mine_hard_negatives(embeddings, F.col("vec_id") % 5 == 0, settings)
    assert_rows(triples, brute_force(make_edge_case_rows(), 5, settings))


def test_anchor_blocks_respect_size_limit_and_group_by_label(spark):
    rows = [(n, [n % 3 - 1.0, n % 5 - 2.0], n % 7 * (n % 2)) for n in range(400)]
    anchors = hard_negatives._quantise_embeddings(
        spark.createDataFrame(rows, SCHEMA), F.lit(True), 256
    )
    blocks = [
        block.to_pydict()
        for block in hard_negatives._iter_anchor_blocks(anchors, 400, 20)
    ]
    assert sorted(n for block in blocks for n in block["vec_id"]) == list(range(400))
    assert max(len(block["vec_id"]) for block in blocks) == 20 and len(blocks) <= 21
    assert sum(len(set(block["label"])) for block in blocks) < len(blocks) + 7


def test_many_sort_partitions_do_not_fragment_anchor_blocks(spark):
    rows = [(n, [1.0], n % 3) for n in range(40)]
    anchors = hard_negatives._quantise_embeddings(
        spark.createDataFrame(rows, SCHEMA), F.lit(True), 256
    )
    blocks = hard_negatives._iter_anchor_blocks(anchors, n_anchors=20_000, per_block=25)
    assert list(map(len, blocks)) == [25, 15]


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0)], [(0, None, None)]]
)
def test_returns_empty_dataframe_without_anchors_or_candidates(spark, rows):
    triples = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0
    )
    assert triples.schema == TRIPLES_SCHEMA and triples.isEmpty()


def test_overflow_error_includes_vector_id(spark):
    with pytest.raises(OverflowError, match="Vector 4 "):
        mine_hard_negatives(
            spark.createDataFrame([(4, [1e30], 0)], SCHEMA), F.lit(True)
        )


def test_clustered_anchors_prune_most_pairs_without_losing_recall():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, (8, 16))
    values = centroids[np.arange(4000) % 8] + rng.integers(-8, 9, (4000, 16))
    candidates = Vectors(np.arange(4000), rng.integers(0, 4, 4000), values)
    anchors = Vectors(*(column[:200] for column in candidates))
    scores = anchors.values @ values.T
    upper_bounds = scores.diagonal()
    windows = np.stack([upper_bounds * 9 // 10, upper_bounds], axis=1)[:, None]

    search = WindowSearch(AnchorTree(anchors), windows, 5, same_label=False)
    for start in range(0, 4000, 1000):
        search.offer(Vectors(*(column[start : start + 1000] for column in candidates)))

    in_window = (scores >= windows[..., 0]) & (scores <= windows[..., 1])
    is_eligible = (anchors.labels[:, None] != candidates.labels) & in_window
    top_scores = np.sort(np.where(is_eligible, scores, NO_SCORE), axis=1)[:, :-6:-1]
    assert (search.scores[:, 0] == top_scores).all()
    assert search.n_scored < 0.35 * scores.size
