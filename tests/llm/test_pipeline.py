"""Tests for the end-to-end pipeline and for how each operator handles extra columns."""

from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from studylog.llm import decontamination
from studylog.llm.byte_bpe import DEFAULT_VOCABULARY, decode_documents, encode_documents
from studylog.llm.corpus import read_corpus_table, tokenizer_path
from studylog.llm.decontamination import flag_contamination
from studylog.llm.language_id import identify_languages, train_language_model
from studylog.llm.licenses import scan_licenses
from studylog.llm.line_dedup import dedup_lines
from studylog.llm.near_duplicates import classify_near_duplicates
from studylog.llm.quality_classifier import score_quality, train_quality_model
from studylog.llm.quality_rules import apply_quality_rules
from studylog.llm.substring_dedup import remove_repeated_passages
from studylog.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from studylog.scratch import scratch_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_rows,
    make_documents_df,
    make_text,
    words,
    write_corpus,
)

COLLIDING_COLUMNS = """
    doc key line lines words position host range node copy group piece data weight share quality col
    x leak n_rows n_words n_lines n_dropped n_bytes n_tokens kept removed_lines n_removed_words
    labels keep_bitmap score predicted lang_pred class_id class_size is_duplicate leaks
    contaminated item_id removed_spans kept_bytes token_ids odd.name
""".split()


def with_colliding_columns(docs):
    return docs.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra")))


def round_trip_tokens(docs):
    root = scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, root, tokenizer_path(DEFAULT_TOKENIZER), end_id=2)
    return read_token_files(docs.sparkSession, root)


OPERATORS = {
    "kept": lambda docs, _: apply_quality_rules(docs),
    "class_size": lambda docs, _: classify_near_duplicates(docs),
    "contaminated": lambda docs, read_table: flag_contamination(
        docs, read_table("benchmark")
    ),
    "labels": lambda docs, _: scan_licenses(docs),
    "n_tokens": lambda docs, _: round_trip_tokens(docs),
    "n_dropped": lambda docs, _: dedup_lines(docs),
    "token_ids": lambda docs, _: encode_documents(
        docs, tokenizer_path(DEFAULT_VOCABULARY)
    ),
    "predicted": lambda docs, read_table: score_quality(
        docs, train_quality_model(docs, read_table("labels"))
    ),
    "kept_bytes": lambda docs, _: remove_repeated_passages(docs),
    "lang_pred": lambda docs, _: identify_languages(docs, train_language_model(docs)),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_extra_columns_do_not_affect_results(spark, odd_corpus, result):
    read_table = partial(read_corpus_table, spark, odd_corpus)
    docs = read_table("documents")
    output = OPERATORS[result](with_colliding_columns(docs), read_table)
    assert len(set(output.columns)) == len(output.columns)
    actual = [(row.doc_id, row[result]) for row in output.collect()]
    assert len(actual) == docs.count() and all(
        v not in ("extra", None) for _, v in actual
    )
    expected = OPERATORS[result](docs, read_table).select("doc_id", result).collect()
    assert sorted(map(repr, actual)) == sorted(repr(tuple(row)) for row in expected)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = {n: make_text(n, 120) for n in range(60)}
    low_quality = {n: "!! ".join(words(n, 120)).upper() for n in range(60, 90)}
    other_rejects = {
        90: clean[3],
        91: f"{clean[4]} bako",
        92: f"{make_text(92, 90)} {make_text('item', 30)}",
        93: None,
    }
    texts = (
        {n: f"{text}\nbako mino" for n, text in clean.items()}
        | low_quality
        | other_rejects
    )
    data_dir = write_corpus(
        tmp_path,
        [(n, text, "en", "host", len(text or "")) for n, text in texts.items()],
        [(n, int(n in clean), 0) for n in range(90)],
        [(1, make_text("item", 30))],
    )
    decoded = decode_documents(
        corpus_pipeline.run(spark, data_dir), tokenizer_path(DEFAULT_VOCABULARY)
    )
    assert_rows(
        decoded.select("doc_id", F.col("decoded").cast("string")), clean.items()
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_preserves_columns(
    spark, odd_corpus, name, apply
):
    docs = with_colliding_columns(read_corpus_table(spark, odd_corpus, "documents"))
    output = apply(spark, docs, odd_corpus)
    rows = output.collect()
    dropped_ids = {row.doc_id for row in docs.select("doc_id").collect()} - {
        row.doc_id for row in rows
    }
    if name == "byte_bpe_encoding":
        assert len(rows) == docs.count() and all(
            row.n_tokens == len(row.token_ids) for row in rows
        )
        return
    assert output.dtypes == docs.dtypes
    assert {value for row in rows for value in row[len(DOCUMENTS_SCHEMA) :]} == {
        "extra"
    }
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    if name == "quality_classifier":
        assert dropped_ids >= {50, 51, *range(31, 46)} and not dropped_ids & set(
            range(1, 31)
        )
    else:
        expected = {
            "minhash_near_dedup": {50, 51, 2**63 - 1},
            "benchmark_decontamination": {59},
        }
        assert dropped_ids == expected.get(name, set())


def test_decontamination_fits_latent_space_on_all_documents(
    spark, odd_corpus, monkeypatch
):
    original_fit = decontamination.fit_latent_space
    fit_row_counts = []

    def counting_fit(docs, *args):
        fit_row_counts.append(docs.count())
        return original_fit(docs, *args)

    monkeypatch.setattr(decontamination, "fit_latent_space", counting_fit)
    docs = make_documents_df(spark, [f"{make_text(n, 100)} " * 250 for n in range(40)])
    dict(corpus_pipeline.STAGES)["benchmark_decontamination"](spark, docs, odd_corpus)
    assert fit_row_counts == [40]


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert result.columns == ["doc_id", "n_tokens", "token_ids"] and result.isEmpty()
