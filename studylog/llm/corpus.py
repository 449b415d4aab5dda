"""Readers for corpus tables, and helpers for keying and joining documents."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.llm.columns import named, temp_column_name
from studylog.scratch import stage_result
from studylog.session import (
    get_core_count,
    estimate_input_bytes,
    num_partitions_for_shuffle,
    temporary_defaults,
)

FOLDS = 5

# Below this size per core, a table with few files is repartitioned to use all cores.
_SMALL_BYTES_PER_CORE = 16 << 20

_BLOOM_FILTER_WORDS = 1 << 20

_MULTI_STEP_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``pages`` or ``benchmark`` from ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it with `spread` if needed."""
    return spread(read_corpus_table(spark, data_dir, "documents"))


def spread(docs: DataFrame, partition_key: Column | None = None) -> DataFrame:
    """Repartition a small table that has fewer input files than there are cores.

    Rows are hash-partitioned by ``partition_key``, which defaults to `document_key`.
    """
    n_cores = get_core_count(docs.sparkSession)
    if (
        estimate_input_bytes(docs) >= n_cores * _SMALL_BYTES_PER_CORE
        or len(docs.inputFiles()) >= n_cores
    ):
        return docs
    return docs.repartition(
        n_cores, document_key() if partition_key is None else partition_key
    )


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key(*extra_cols: Column) -> Column:
    """Build a key that distinguishes documents with duplicate ids.

    The key is a struct, so joins on it also match null ids.
    """
    return named(id=F.col("doc_id").cast("long"), hash=F.xxhash64("text", *extra_cols))


def is_held_out() -> Column:
    """Flag documents excluded from all training: a deterministic fifth of ids, plus null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def deterministic_uniform() -> Column:
    """Hash each document to a uniform value in [0, 1), so that retries produce the same sample."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / (1 << 52)


def attach(
    docs: DataFrame,
    results_df: DataFrame,
    join_key: Column | None = None,
    *,
    sparse: bool = False,
) -> DataFrame:
    """Left-join staged results whose ``doc`` matches ``join_key``, by default `document_key`.

    Unmatched rows get nulls. With ``sparse``, rows ruled out by `split_by_bloom_filter` bypass the
    join, which avoids shuffling their texts at the cost of a second scan.
    """
    key_col = temp_column_name()
    results_df = results_df.withColumnRenamed("doc", key_col)
    keyed_df = docs.withColumn(
        key_col, document_key() if join_key is None else join_key
    )
    keyed_df = keyed_df.drop(*results_df.drop(key_col).columns)
    if not sparse:
        return keyed_df.join(results_df, key_col, "left").drop(key_col)
    candidate_df, unmatched_df = split_by_bloom_filter(keyed_df, results_df, key_col)
    null_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in results_df.drop(key_col).schema
    }
    joined_df = candidate_df.join(results_df, key_col, "left").drop(key_col)
    return joined_df.union(unmatched_df.drop(key_col).withColumns(null_cols))


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys_df`` and non-matches, without shuffling them.

    The Bloom filter has a fixed maximum size, so it can be broadcast regardless of table size.
    Beyond tens of millions of keys, the only effect is a growing false positive rate.
    """
    word_index = F.pmod(F.xxhash64(key_col), F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(key_col), F.lit(64))
    )
    index_col = temp_column_name()
    word_col = temp_column_name()
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias(index_col)).agg(
            F.bit_or(bit_mask).alias(word_col)
        )
    )
    is_set = (word_index == F.col(index_col)) & (
        bit_mask.bitwiseAND(F.col(word_col)) != 0
    )
    return rows.join(bloom_df, is_set, "left_semi"), rows.join(
        bloom_df, is_set, "left_anti"
    )


def run_staged_job(docs: DataFrame, compute: Callable[[], DataFrame]) -> DataFrame:
    """Run a job with multiple staged steps over the documents, keeping only the final result.

    Unless overridden in the session, the shuffle partition count is based on the input size, skewed
    joins are always split, and each step's shuffle files are cleaned up as soon as it is staged.
    """
    spark = docs.sparkSession
    settings = {
        **_MULTI_STEP_SETTINGS,
        "spark.sql.shuffle.partitions": num_partitions_for_shuffle(docs),
    }
    with temporary_defaults(spark, settings):
        return stage_result(spark, compute)
