"""Tests for the string kernel and for language identification on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from studylog.llm import language_id
from studylog.llm.corpus import is_held_out, read_documents
from studylog.llm.language_id import (
    LanguageModel,
    identify_languages,
    language_id_query,
    train_language_model,
)
from studylog.llm.string_kernel import COLUMN_BITS, MAX_NGRAM_LENGTH, SpectrumFeaturizer
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_text,
    read_stored_rows,
)


def kernel(texts, other_texts):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[i : i + n]
            for n in range(1, MAX_NGRAM_LENGTH + 1)
            for i in range(len(padded))
        }

    rows = list(map(extract_ngrams, texts))
    columns = list(map(extract_ngrams, other_texts))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in columns] for a in rows]
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_language_model(read_documents(spark, sample_dir))


@pytest.mark.parametrize(("n_words", "accuracy"), [(10**6, 0.98), (8, 0.93)])
def test_held_out_accuracy_meets_threshold(spark, sample_dir, model, n_words, accuracy):
    docs = read_documents(spark, sample_dir).filter(is_held_out())
    predictions = identify_languages(
        docs.withColumn("text", F.substring_index("text", " ", n_words)), model
    )
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions.collect()])
        >= accuracy
    )


def test_prediction_uses_full_text_not_just_prefix(spark, sample_dir, model):
    rows = read_stored_rows(sample_dir, columns=("lang", "text"))
    english, french = (
        " ".join(text for lang, text in rows if lang == code) for code in ("en", "fr")
    )
    docs = make_documents_df(spark, [english[:50_000] + french[:200_000]])
    assert identify_languages(docs, model).first().lang_pred == "fr"


def test_all_edge_case_rows_get_a_prediction(spark, odd_corpus, empty_corpus):
    rows = language_id_query(spark, odd_corpus).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        n for n, _ in read_stored_rows(odd_corpus)
    )
    assert all(
        0 <= row.score <= 1 and row.lang_pred in ("de", "en", "und") for row in rows
    )
    undetermined = {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {(n, 0) for n in (None, 50, 51, 52, 53)}
    assert language_id_query(spark, empty_corpus).isEmpty()


def test_held_out_documents_are_excluded_from_training(spark):
    docs = make_documents_df(
        spark,
        [(n, make_text(n, 9)) for n in range(60) if zlib.crc32(b"%d" % n) % 5 == 0],
    )
    docs = docs.withColumn("lang", F.lit("xx"))
    assert {
        row.lang_pred
        for row in collect_by_id(
            identify_languages(docs, train_language_model(docs))
        ).values()
    } == {"und"}


def test_training_rejects_too_many_languages(spark):
    docs = make_documents_df(spark, [make_text(n, 3) for n in range(30)]).withColumn(
        "lang", F.col("text")
    )
    with pytest.raises(ValueError, match="more than 4 languages"):
        train_language_model(docs, n_landmarks=4)


def test_nystrom_features_reproduce_kernel_against_landmarks():
    landmarks = ["Abab abab", "été", make_text(1, 10), make_text(2, 10)]
    texts = [*landmarks, make_text(3, 10), "baba"]
    featurizer = SpectrumFeaturizer()
    [batch] = featurizer.passages(pa.array(texts))
    features = batch.times(featurizer.nystrom_basis([*landmarks, landmarks[0]]))
    assert features @ features[:4].T == pytest.approx(
        kernel(texts, landmarks), abs=0.02
    )


def test_predictions_match_reference_kernel_ridge_regression(spark, monkeypatch):
    # Three synthetic languages that differ in their vowels. Each text fits within its excerpt.
    languages = ["aeiou", "yyooa", "iiuuw"]
    rows = [
        (
            n,
            make_text(n, 6)[:32].translate(str.maketrans("aeiou", languages[n % 3])),
            languages[n % 3],
        )
        for n in range(90)
    ]
    landmarks = [text for _, text, _ in rows[:24]]
    monkeypatch.setattr(language_id, "_landmarks", lambda *_: landmarks)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    actual = collect_by_id(
        identify_languages(docs, train_language_model(docs, ridge=0.5))
    )

    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 5] * 2
    features = kernel([text for _, text, _ in train_rows], landmarks)
    targets = np.array(
        [[lang == label for label in sorted(languages)] for *_, lang in train_rows]
    )
    penalty = 0.5 * kernel(landmarks, landmarks)
    coefficients = np.linalg.solve(
        features.T @ features + penalty, features.T @ targets
    )
    outputs = np.maximum(
        kernel([text for _, text, _ in rows], landmarks) @ coefficients, 0
    )
    expected_languages = [sorted(languages)[index] for index in outputs.argmax(axis=1)]
    assert [actual[n].lang_pred for n in range(90)] == expected_languages
    expected_scores = outputs.max(axis=1) / outputs.sum(axis=1)
    assert [actual[n].score for n in range(90)] == pytest.approx(
        expected_scores, abs=0.05
    )


def test_duplicate_rows_count_once_and_ties_resolve_to_first_language(spark):
    rows = [(2, "la la la", "aa")] * 5_000 + [(3, "zu zu zu", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs, training_documents=1)
    assert model.languages == ["aa", "bb"]
    deduplicated_model = train_language_model(docs.distinct(), training_documents=1)
    assert np.allclose(model.weights, deduplicated_model.weights)
    uniform_model = LanguageModel(
        model.languages, np.ones((1 << COLUMN_BITS, 2), np.float32)
    )
    assert identify_languages(make_documents_df(spark, ["zu"]), uniform_model).first()[
        -2:
    ] == ("aa", 0.5)
