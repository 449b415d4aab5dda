"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

A `bag_minhash` signature is computed for each row in the scan stage to avoid shuffling its text,
and exact copies are then deduplicated. Texts with an identical LSH band share a bucket, and
`set_links` groups these candidates into classes by comparing their actual shingle multisets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.llm.arrays import to_list_array
from studylog.llm.columns import fingerprint, temp_column_name
from studylog.llm.corpus import (
    attach,
    document_key,
    read_documents,
    run_staged_job,
    split_by_bloom_filter,
    text_or_empty,
)
from studylog.llm.set_links import find_shared_buckets, find_similarity_classes
from studylog.llm.shingles import as_sets, band_keys, count_shingles
from studylog.llm.tasks import WorkerLocal, map_texts
from studylog.llm.words import WordHasher
from studylog.operators.lookups import join_aggregate
from studylog.scratch import stage


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability ``(1 - s**rows)**bands``. With the
    defaults, this false negative rate is 6 in 100,000 at 0.8 and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6


# One edited word changes five shingles, so a threshold of 0.8 tolerates edits to about 2% of words.
# Editing 8% can reduce similarity to 0.43. These settings match such pairs, but also match any two
# texts that share a passage making up 60% of each.
DEFAULT_SIMILARITY = SimilaritySettings(threshold=0.4, bands=96, rows=3)


def classify_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Add ``class_id``, ``class_size`` (row count) and ``is_duplicate`` to each document.

    A class is a connected component of the similarity graph. Its canonical document is the first
    by id (nulls first), then by text hash. That document provides the ``class_id`` and is not
    flagged as a duplicate.

    The full text is tokenised into lowercase alphanumeric words. A text shorter than the shingle
    size forms a single shingle. A text with no words matches only its exact copies, with null
    treated as empty. Duplicate rows all get the same result.
    """
    class_id = F.when(F.isnull("class_size"), F.col("doc_id")).otherwise(
        F.col("class_id")
    )
    return attach(
        docs, _find_duplicate_classes(docs, similarity).drop("n_rows")
    ).withColumns(
        {
            "class_id": class_id,
            "class_size": F.coalesce("class_size", F.lit(1)),
            "is_duplicate": F.coalesce("is_duplicate", F.lit(False)),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per class from `classify_near_duplicates`, preserving the input schema.

    If the canonical document has multiple rows, the row whose other values sort first is kept.
    """
    classes = _find_duplicate_classes(docs, similarity)
    temp_col = temp_column_name()
    duplicate_flags = classes.filter("is_duplicate OR n_rows > 1").select(
        "doc", F.col("is_duplicate").alias(temp_col)
    )
    flagged = attach(docs, duplicate_flags, sparse=True)
    unique_rows = flagged.filter(F.isnull(temp_col)).drop(temp_col)
    if duplicate_flags.filter(~F.col(temp_col)).isEmpty():
        return unique_rows
    # Spark limits each group to its first row before the shuffle for this window.
    doc_window = Window.partitionBy(document_key()).orderBy(temp_col)
    repeated_rows = flagged.filter(~F.col(temp_col)).withColumn(
        temp_col, F.struct("*").cast("string")
    )
    first_rows = repeated_rows.withColumn(
        temp_col, F.row_number().over(doc_window)
    ).filter(F.col(temp_col) == 1)
    return unique_rows.union(first_rows.drop(temp_col))


def _find_duplicate_classes(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return one row for each document whose class contains more than one input row."""
    hasher = WorkerLocal(docs.sparkSession, WordHasher)
    keyed_docs = docs.select(
        document_key().alias("doc"), fingerprint(text_or_empty()).alias("copy"), "text"
    )

    def map_shingle_bags(convert: Callable) -> Column:
        def process_batch(texts: pa.Array) -> dict[str, pa.Array]:
            bags = count_shingles(*hasher.get()(texts), similarity.shingle_words)
            return {"hashes": to_list_array(*convert(bags, len(texts)))}

        return map_texts(process_batch, "hashes array<long>")["hashes"]

    def compute() -> DataFrame:
        buckets = map_shingle_bags(
            partial(band_keys, bands=similarity.bands, rows=similarity.rows)
        )
        texts = stage(_distinct_texts(keyed_docs.withColumn("buckets", buckets)))
        shared_buckets = stage(
            find_shared_buckets(
                texts.select("node", F.explode("buckets").alias("bucket"))
            )
        )
        candidates = stage(
            texts.join(shared_buckets, "node", "left_semi").select("doc", "node")
        )
        candidate_docs = (
            split_by_bloom_filter(keyed_docs, candidates, "doc")[0]
            .join(candidates, "doc")
            .dropDuplicates(["doc"])
        )
        shingle_sets = stage(
            candidate_docs.select("node", map_shingle_bags(as_sets).alias("members")),
            large_rows=True,
        )
        groups = find_similarity_classes(
            shared_buckets, shingle_sets, similarity.threshold
        )
        return _assign_document_classes(keyed_docs, texts, groups)

    return run_staged_job(docs, compute)


def _distinct_texts(keyed_docs: DataFrame) -> DataFrame:
    """Assign a ``node`` id per distinct text. Ids are nondeterministic; materialise before use."""
    texts = keyed_docs.groupBy("copy").agg(
        F.min("doc").alias("doc"),
        F.count("*").alias("n_rows"),
        F.first("buckets").alias("buckets"),
    )
    return texts.withColumn("node", F.monotonically_increasing_id())


def _assign_document_classes(
    keyed_docs: DataFrame, texts: DataFrame, groups: DataFrame
) -> DataFrame:
    grouped = (
        texts.join(groups, "node", "left")
        .filter("group IS NOT NULL OR n_rows > 1")
        .withColumn("group", F.coalesce("group", "node"))
    )
    summaries = grouped.groupBy("group").agg(
        F.min("doc").alias("first"), F.sum("n_rows").alias("class_size")
    )
    classes = join_aggregate(grouped, summaries, "group").select(
        "copy", "first", "class_size"
    )
    doc_counts = keyed_docs.groupBy("doc", "copy").agg(F.count("*").alias("n_rows"))
    return doc_counts.join(classes, "copy").select(
        "doc",
        "n_rows",
        F.col("first.id").alias("class_id"),
        "class_size",
        (F.col("doc") != F.col("first")).alias("is_duplicate"),
    )


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a class of exact and near duplicates."""
    classified = classify_near_duplicates(read_documents(spark, data_dir))
    return classified.select("doc_id", "class_id", "class_size", "is_duplicate")
