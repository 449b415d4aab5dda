"""Importance resampling of the documents most similar to a target corpus (Xie et al., 2023).

Each text is a bag of hashed unigrams and bigrams. Its weight is the mean log ratio of their
frequencies in the target and in the corpus. Adding Gumbel noise to the weights and taking the
top k is equivalent to sampling without replacement.

Corpora contain many duplicate lines, so texts are split on newlines and each distinct line is
tokenised and scored once. Its counts are multiplied by its number of occurrences. This misses only
the bigrams that span two lines (the ``seams`` column), which are added separately.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.functions.arithmetic import truncating_divide
from studylog.llm.columns import (
    fingerprint,
    let,
    lower_ascii,
    named,
    split_lines,
    with_struct_fields,
)
from studylog.llm.corpus import (
    attach,
    document_key,
    read_corpus_table,
    read_documents,
    run_staged_job,
    text_or_empty,
)
from studylog.scratch import stage
from studylog.session import run_concurrently, num_partitions_for_shuffle

# Matches any character except non-alphanumeric ASCII.
_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD_PATTERN = f"{_WORD_CHARACTER}+"
_LAST_WORD_PATTERN = (
    rf"(?s)\A.*(?:\A|[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])({_WORD_PATTERN})"
)

# Log ratios and noise are fixed-point integers, in thousandths.
_FIXED_POINT_SCALE = 1000

# Caps the size of the log ratio lookup table, which is sent to every task.
MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class ResamplingSettings:
    """Sampling and feature hashing settings."""

    percent: int = 25
    """Percentage of eligible documents to sample. The sample size is rounded down."""
    min_words: int = 20
    """Shorter documents get a weight but are not eligible for sampling."""
    n_buckets: int = 10_000
    seed: int = 7


class _SegmentedCorpus(NamedTuple):
    """Distinct ``lines`` with their features, and document ``outlines`` (line ids, cross-line bigrams)."""

    lines: DataFrame
    outlines: DataFrame


def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Add ``n_features``, ``weight``, the noisy ``score``, and the ``rank`` of sampled documents.

    ``target`` needs only a ``text`` column. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. ``rank`` starts at 1 in descending score order, with ties going
    to the smaller id, and is null for unsampled documents. Noise depends only on the seed and id.

    A null or empty text has no features and weight 0. An empty target is uniform over the buckets.
    A null id gets the same noise as an empty id, and sorts first in ties. Duplicate rows each count
    towards the frequencies, but are sampled as one document and share its rank. Texts are never
    truncated.
    """
    if not 0 < settings.n_buckets <= MAX_BUCKETS:
        raise ValueError(f"There may be from 1 to {MAX_BUCKETS} buckets.")

    def segment_and_count(texts: DataFrame) -> tuple[_SegmentedCorpus, list[int]]:
        segments = _segment_corpus(texts, settings.n_buckets)
        return segments, _count_features_by_bucket(segments, settings.n_buckets)

    def compute() -> DataFrame:
        corpora = [docs, target.select(F.lit(0).alias("doc_id"), "text")]
        (corpus, counts), (_, target_counts) = run_concurrently(
            docs.sparkSession, segment_and_count, corpora
        )
        weighted = _compute_importance_weights(
            corpus, _compute_log_ratios(counts, target_counts)
        )
        scored = stage(
            weighted.withColumn("score", F.col("weight") + _gumbel_noise(settings.seed))
        )
        # A text of n words has n unigrams and n - 1 bigrams.
        is_eligible = F.col("n_features") >= 2 * settings.min_words - 1
        ranked = _rank_top_percent(scored.filter(is_eligible), settings.percent)
        return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)

    return attach(docs, run_staged_job(docs, compute))


def _segment_corpus(docs: DataFrame, n_buckets: int) -> _SegmentedCorpus:
    def hash_ngram(*words: Column) -> Column:
        return (F.crc32(F.concat_ws(" ", *words)) % n_buckets).cast("int")

    def hash_bigrams(left_words: Column, right_words: Column) -> Column:
        n_bigrams = F.greatest(F.size(left_words) - 1, F.lit(0))
        left_words = F.slice(left_words, 1, n_bigrams)
        right_words = F.slice(right_words, 2, n_bigrams)
        return F.zip_with(
            left_words, right_words, lambda left, right: hash_ngram(left, right)
        )

    def hash_features(words: Column) -> Column:
        return F.concat(
            F.transform(words, lambda word: hash_ngram(word)),
            hash_bigrams(words, words),
        )

    def build_outline(lines: Column) -> Column:
        first_words = F.transform(
            lines,
            lambda line: let(F.regexp_extract(line, _WORD_PATTERN, 0), lower_ascii),
        )
        last_words = F.transform(
            lines,
            lambda line: let(
                F.regexp_extract(line, _LAST_WORD_PATTERN, 1), lower_ascii
            ),
        )
        cross_line_bigrams = let(
            last_words, lambda left_words: hash_bigrams(left_words, first_words)
        )
        return named(line_ids=F.transform(lines, fingerprint), seams=cross_line_bigrams)

    lines_with_words = F.filter(
        split_lines(text_or_empty()), lambda line: line.rlike(_WORD_CHARACTER)
    )
    words = F.regexp_extract_all(lower_ascii(F.col("line")), F.lit(_WORD_PATTERN), 0)
    lines = (
        docs.select(F.explode_outer(lines_with_words).alias("line"))
        .groupBy("line")
        .agg(F.count("line").alias("n_copies"))
        .repartition(num_partitions_for_shuffle(docs), "line")
        .filter("n_copies > 0")
        .select(
            fingerprint(F.col("line")).alias("line_id"),
            "n_copies",
            let(words, hash_features).alias("buckets"),
        )
    )
    outlines = (
        with_struct_fields(
            docs.select(document_key().alias("doc"), "text"),
            let(lines_with_words, build_outline),
        )
        .groupBy("doc", "line_ids", "seams")
        .agg(F.count("*").alias("n_copies"))
    )
    return _SegmentedCorpus(stage(lines, large_rows=True), stage(outlines))


def _count_features_by_bucket(corpus: _SegmentedCorpus, n_buckets: int) -> list[int]:
    """Count the corpus's feature occurrences in each hash bucket."""
    within_line = corpus.lines.select(F.explode("buckets").alias("bucket"), "n_copies")
    cross_line = corpus.outlines.select(F.explode("seams").alias("bucket"), "n_copies")
    counts = dict(
        within_line.union(cross_line).groupBy("bucket").agg(F.sum("n_copies")).collect()
    )
    return [counts.get(bucket, 0) for bucket in range(n_buckets)]


def _compute_log_ratios(
    corpus_counts: Sequence[int], target_counts: Sequence[int]
) -> list[int]:
    """Return each bucket's log ratio of target to corpus frequency, with add-one smoothing."""
    corpus_total, target_total = (
        float(sum(counts) + len(counts)) for counts in (corpus_counts, target_counts)
    )
    return [
        math.floor(
            _FIXED_POINT_SCALE
            * math.log((t + 1) * corpus_total / ((c + 1) * target_total))
        )
        for c, t in zip(corpus_counts, target_counts, strict=True)
    ]


def _compute_importance_weights(
    corpus: _SegmentedCorpus, log_ratios: Sequence[int]
) -> DataFrame:
    """Compute each document's ``n_features`` and ``weight`` from its lines and cross-line bigrams."""

    def sum_features(buckets_col: str) -> list[Column]:
        zero = F.lit(0).cast("long")
        lookup = _long_array(log_ratios)
        log_ratio_sum = F.aggregate(
            buckets_col, zero, lambda acc, bucket: acc + lookup[bucket]
        )
        return [F.size(buckets_col).alias("n_features"), log_ratio_sum.alias("gain")]

    line_totals = (
        corpus.outlines.select("doc", F.explode("line_ids").alias("line_id"))
        .join(corpus.lines.select("line_id", *sum_features("buckets")), "line_id")
        .drop("line_id")
    )
    doc_totals = (
        line_totals.unionByName(corpus.outlines.select("doc", *sum_features("seams")))
        .groupBy("doc")
        .agg(F.sum("n_features").alias("n_features"), F.sum("gain").alias("gain"))
    )
    divisor = F.greatest("n_features", F.lit(1))
    weight = truncating_divide(F.col("gain") - F.pmod("gain", divisor), divisor)
    return doc_totals.select("doc", "n_features", weight.alias("weight"))


def _gumbel_noise(seed: int) -> Column:
    """Return deterministic Gumbel noise derived from the seed and document id."""
    hash_key = F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc.id").cast("string"), F.lit(""))
    )
    bits = F.conv(F.substring(F.sha2(hash_key, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln((bits + 0.5) / 2**32)))


def _rank_top_percent(eligible: DataFrame, percent: int) -> DataFrame:
    """Add a global ``rank`` for the top ``percent`` of rows by score.

    Rows are numbered within each range partition, then shifted by a per-partition offset.
    """
    sort_keys = [F.desc("score"), "doc"]
    n_partitions = num_partitions_for_shuffle(eligible)
    partitioned = stage(
        eligible.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("range").agg(F.count("*"), F.min("serial")).collect()
    )
    starts = [0, *accumulate(size for _, size, _ in partition_stats)]
    offsets = {
        pid: start + 1 - min_serial
        for (pid, _, min_serial), start in zip(partition_stats, starts)
    }
    offset_lookup = _long_array(
        [offsets.get(pid, 0) for pid in range(max(offsets, default=0) + 1)]
    )
    rank = F.col("serial") + offset_lookup[F.col("range")]
    ranked = partitioned.withColumn(
        "rank", F.when(rank <= percent * starts[-1] // 100, rank)
    )
    return ranked.drop("range", "serial")


def _long_array(values: Sequence[int]) -> Column:
    """Build a constant array, sent to the JVM as one string to avoid a call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def importance_resampling_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by similarity to the benchmark, and sample 25% of those eligible."""
    target = read_corpus_table(spark, data_dir, "benchmark")
    ranked = resample_by_importance(read_documents(spark, data_dir), target)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
