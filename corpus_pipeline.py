"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the output of the previous stage, and the data directory containing
``labels`` and ``benchmark``. All stages except the last preserve their input columns, so extra
columns pass through regardless of name. Empty input produces empty output. See each operator's
documentation for how it handles nulls, duplicate rows and long texts.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.llm.byte_bpe import DEFAULT_VOCABULARY, encode_documents
from studylog.llm.columns import temp_column_name
from studylog.llm.corpus import read_corpus_table, spread, tokenizer_path
from studylog.llm.decontamination import flag_contamination
from studylog.llm.line_dedup import dedup_lines
from studylog.llm.near_duplicates import drop_near_duplicates
from studylog.llm.quality_classifier import score_quality, train_quality_model
from studylog.scratch import IterationStore
from studylog.session import create_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels, then drop rejected and empty documents."""
    labels = read_corpus_table(spark, sf_dir, "labels")

    def filter_by_quality(df: DataFrame) -> DataFrame:
        return score_quality(df, train_quality_model(df, labels)).filter(
            "predicted = 1"
        )

    return _apply_preserving_columns(docs, filter_by_quality)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. Documents left empty are kept."""
    cleaned = _apply_preserving_columns(docs, dedup_lines)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return _apply_preserving_columns(docs, drop_near_duplicates)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. An empty benchmark drops nothing."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: flag_contamination(df, benchmark).filter("NOT contaminated")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per row. Null text yields no tokens."""
    encoded = encode_documents(
        spread(docs), tokenizer_path(DEFAULT_VOCABULARY), offsets=False
    )
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take a folder's documents through all stages, storing each result as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    store = IterationStore()
    for _, stage_fn in STAGES:
        docs = store.stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator, aliasing extra columns to avoid collisions, and drop columns it adds."""
    aliases = [
        name if name in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    ]
    return operator(spread(docs).toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(create_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
