"""Tests for random indexing, the neural network and classifier accuracy on held-out documents."""

import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from studylog.llm.network import fit_network, fit_temperature
from studylog.llm.quality_classifier import (
    quality_classifier_query,
    score_quality,
    train_quality_model,
)
from studylog.llm.random_indexing import DIMENSIONS, TokenIndexer, learn_word_vectors
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_text,
    read_stored_rows,
    words,
)


def test_held_out_recall_meets_per_class_thresholds(spark, sample_dir):
    scored = collect_by_id(quality_classifier_query(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scored.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    labels = read_stored_rows(sample_dir, "labels", ("doc_id", "quality"))
    confusion = Counter(
        (quality, scored[n].predicted) for n, quality in labels if scored[n].held_out
    )
    assert confusion[1, 1] >= 0.97 * (confusion[1, 0] + confusion[1, 1])
    assert confusion[0, 0] >= 0.8 * (confusion[0, 0] + confusion[0, 1])


def test_all_edge_case_rows_get_a_score(spark, odd_corpus, empty_corpus):
    rows = quality_classifier_query(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        n for n, _ in read_stored_rows(odd_corpus)
    )
    assert all(0 <= row.score <= 1 for row in rows)
    scored = {row.doc_id: row for row in rows}
    assert scored[50].score == scored[51].score == 0 and scored[None].held_out
    assert [scored[n].predicted for n in range(1, 46)] == [1] * 30 + [0] * 15
    assert quality_classifier_query(spark, empty_corpus).isEmpty()


def test_held_out_labels_are_excluded_from_training(spark):
    held_out_ids = [n for n in range(100) if zlib.crc32(b"%d" % n) % 5 == 0]
    labels = spark.createDataFrame(
        [(n, n % 2) for n in held_out_ids], "doc_id long, quality int"
    )
    docs = make_documents_df(spark, [make_text(n, 20) for n in range(100)])
    assert {
        row.score
        for row in score_quality(docs, train_quality_model(docs, labels)).collect()
    } == {0.5}


def test_duplicate_rows_do_not_skew_training_sample(spark):
    texts = [
        make_text(n, 60) if n % 2 else "!! ".join(words(n, 60)).upper()
        for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(400)], "doc_id long, quality int"
    )
    docs = make_documents_df(spark, list(enumerate(texts)))
    duplicated_docs = docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(40)))
    )
    scored = collect_by_id(
        score_quality(
            docs, train_quality_model(duplicated_docs, labels, max_training_rows=40)
        )
    )
    assert [scored[n].predicted for n in range(400)] == [0, 1] * 200


def test_scores_match_per_token_reference_implementation(spark):
    texts = [
        make_text(n, 30) if n % 2 else f"{make_text(n, 4).upper()} 12!!\n" * 6
        for n in range(60)
    ]
    labels = [(n, (n + (n % 7 == 0)) % 2) for n in range(60)]
    docs = make_documents_df(spark, texts)
    model = train_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )

    indexer = TokenIndexer()
    index_vectors = model.word_vectors[:, DIMENSIONS:]
    tokens = [re.findall(r"\w+|[^\w ]+", text) for text in texts]
    tokens = [
        [int(indexer(pa.array([token]))[0][0]) for token in doc_tokens]
        for doc_tokens in tokens
    ]
    contexts = defaultdict(lambda: np.zeros(DIMENSIONS))
    for left, right in (pair for doc_tokens in tokens for pair in pairwise(doc_tokens)):
        contexts[right] += index_vectors[left]
        contexts[left] += index_vectors[right][np.arange(DIMENSIONS) ^ 1]
    vectors = {
        t: np.append(context / np.linalg.norm(context), index_vectors[t])
        for t, context in contexts.items()
    }

    def score(doc_tokens):
        repeats = [
            t
            for (_, t), n in Counter(pairwise(doc_tokens)).items()
            for _ in range(n - 1)
        ]
        mean_vector, repeat_vector = (
            sum((vectors[t] for t in token_ids), np.zeros(2 * DIMENSIONS))
            / len(doc_tokens)
            for token_ids in (doc_tokens, repeats)
        )
        features = np.hstack(
            [
                mean_vector,
                repeat_vector,
                abs(repeat_vector),
                len(repeats) / len(doc_tokens),
                np.log1p(len(doc_tokens)),
            ]
        )
        network = model.network
        inputs = np.clip((features - network.centre) / network.spread, -6, 6)
        hidden_weights, hidden_bias, output_weights, [output_bias] = network.weights
        logit = (
            np.maximum(inputs @ hidden_weights + hidden_bias, 0) @ output_weights
            + output_bias
        )
        return 1 / (1 + np.exp(-logit / network.temperature))

    actual = collect_by_id(score_quality(docs, model))
    assert [actual[n].score for n in range(60)] == pytest.approx(
        list(map(score, tokens)), abs=1e-3
    )


def test_words_with_same_neighbors_get_same_context_vector(spark):
    docs = make_documents_df(
        spark, ["the cat sat", "the dog sat", "sat bird the", None]
    )
    vectors = learn_word_vectors(docs)
    cat, dog, bird = vectors[TokenIndexer()(pa.array(["cat dog bird"]))[0], :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and cat @ bird < 0.6
    assert np.array_equal(vectors, learn_word_vectors(docs.coalesce(1)))


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    signs = rng.choice([-1, 1], (6_000, 2))
    features = np.float32(np.repeat(signs, 5, axis=1) + rng.normal(0, 0.3, (6_000, 10)))
    true_labels = signs[:, 0] == signs[:, 1]
    probabilities = fit_network(
        features, true_labels ^ (rng.random(6_000) < 0.1)
    ).probabilities(features)
    assert probabilities[true_labels].mean() == pytest.approx(0.9, abs=0.03)
    assert probabilities[~true_labels].mean() == pytest.approx(0.1, abs=0.03)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)
