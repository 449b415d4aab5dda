"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Every document passage is compared with the items in a latent space (`latent_space`). Each candidate
is verified by the longest common subsequence of its surrounding text and the item, and by whether
the answer appears nearby. A single space is fitted to all documents and items. The items are then
broadcast in blocks of bounded size, with one corpus scan per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from studylog.llm.corpus import (
    attach,
    document_key,
    read_corpus_table,
    read_documents,
    run_staged_job,
)
from studylog.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    CosineSearch,
    Passages,
    split_passages,
    fit_latent_space,
    compute_idf,
    hashes_to_terms,
)
from studylog.llm.tasks import WorkerLocal, map_texts
from studylog.llm.words import WordHasher
from studylog.operators.stacking import union_all
from studylog.scratch import stage

_LEAKS_TYPE = (
    "array<struct<overlap: double, item_id: long, n_common_words: int, answer_found: boolean,"
    " cosine: double, near_word: int>>"
)
_FALLBACK_ANSWER_WORDS = 5


@dataclass(frozen=True)
class LeakSettings:
    """Search parameters and match thresholds for leak detection."""

    dimensions: int = 128
    """The rank of the latent space."""
    block_chars: int = 8_000_000
    """Benchmark characters to search for per scan. Bounds memory without affecting results."""
    min_cosine: float = 0.4
    """Minimum cosine similarity to an item's passage for a passage to be checked against it."""
    min_overlap: float = 0.5
    """Minimum IDF-weighted fraction of an item's words that a leak must contain in order."""
    min_overlap_with_answer: float = 0.3
    """Threshold used instead of ``min_overlap`` when the answer appears nearby."""
    min_common_words: int = 8
    """Minimum number of matching words. Shorter items must match in full."""


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the best match per detected item by descending overlap.

    ``benchmark`` has an integer ``item_id``, a ``text``, and an optional ``answer``, which defaults
    to the item's last five words. Case and punctuation are ignored.

    Null and empty texts are never flagged, and items with no words are skipped. Items are
    deduplicated, and ties in overlap are broken by descending item id. Texts and items are never
    truncated, and every copy of a leak is detected.
    """
    leaks = F.coalesce("leaks", F.array())
    leaks_df = run_staged_job(docs, lambda: _find_leaks(docs, benchmark, settings))
    return attach(docs, leaks_df, sparse=True).withColumns(
        {"leaks": leaks, "contaminated": F.size(leaks) > 0}
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    spark = docs.sparkSession
    texts_df = docs.select("doc_id", "text")
    hasher = WorkerLocal(spark, WordHasher)
    items_df = _deduplicate_items(benchmark)
    [n_chars] = items_df.agg(F.sum(F.length("text") + F.length("answer"))).first()
    if not n_chars:
        null_leaks = F.lit(None).cast(_LEAKS_TYPE).alias("leaks")
        return texts_df.select(document_key().alias("doc"), null_leaks).limit(0)
    idf, n_passages = compute_idf(texts_df, hasher)
    space = fit_latent_space(
        texts_df, n_passages, items_df, idf, hasher, settings.dimensions
    )

    def search_block(items: list[Row]) -> DataFrame:
        queries, hashed_items = _prepare_items(items, idf)
        finder = _LeakFinder(
            CosineSearch(space, queries, idf), queries, hashed_items, settings
        )
        worker_finder = WorkerLocal(spark, lambda: finder)
        leaks_type = to_arrow_type(DataType.fromDDL(_LEAKS_TYPE))

        def detect_leaks(batch: pa.Array) -> dict[str, pa.Array]:
            return {
                "leaks": pa.array(
                    worker_finder.get().leaks(*hasher.get()(batch)), leaks_type
                )
            }

        leaks = map_texts(detect_leaks, f"leaks {_LEAKS_TYPE}")["leaks"]
        return stage(
            texts_df.select(document_key().alias("doc"), F.explode(leaks).alias("leak"))
        )

    leaks_df = union_all(
        map(
            search_block,
            _iter_item_blocks(items_df, -(-n_chars // settings.block_chars)),
        )
    )
    return leaks_df.groupBy("doc").agg(
        F.sort_array(F.collect_set("leak"), asc=False).alias("leaks")
    )


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    return (
        benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
        .select(
            F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
        )
        .fillna({"answer": ""})
        .distinct()
    )


def _iter_item_blocks(items_df: DataFrame, n_blocks: int) -> Iterator[list[Row]]:
    """Hash-partition the items into blocks and collect one block at a time."""
    for block_idx in range(n_blocks):
        in_block = F.pmod(F.xxhash64(*items_df.columns), F.lit(n_blocks)) == block_idx
        if block := items_df.where(in_block).collect():
            yield sorted(block, key=lambda item: item.text)


class _BenchmarkItem(NamedTuple):
    """A benchmark item represented as word hashes."""

    item_id: int | None
    words: np.ndarray
    weights: np.ndarray
    answer: np.ndarray


def _prepare_items(
    items: list[Row], idf: np.ndarray
) -> tuple[Passages, list[_BenchmarkItem]]:
    hasher = WordHasher()
    words, offsets = hasher(pa.array([item.text for item in items]))
    answers, answer_offsets = hasher(pa.array([item.answer for item in items]))
    hashed_items = zip(
        items, np.split(words, offsets[1:-1]), np.split(answers, answer_offsets[1:-1])
    )
    return split_passages(words, offsets), [
        _BenchmarkItem(
            item.item_id,
            item_words,
            idf[hashes_to_terms(item_words)],
            answer if len(answer) else item_words[-_FALLBACK_ANSWER_WORDS:],
        )
        for item, item_words, answer in hashed_items
    ]


@dataclass(frozen=True)
class _LeakFinder:
    """Searches texts for one block of benchmark items."""

    search: CosineSearch
    queries: Passages
    items: list[_BenchmarkItem]
    settings: LeakSettings

    def leaks(self, words: np.ndarray, offsets: np.ndarray) -> list[list[tuple]]:
        """Return the best verified match per item for each text."""
        passages = split_passages(words, offsets)
        best_matches = [{} for _ in offsets[1:]]
        seen = set()
        for passage, query, cosine in self.search.candidates(
            passages, self.settings.min_cosine
        ):
            text_idx = passages.owners[passage]
            item_idx = self.queries.owners[query]
            item = self.items[item_idx]
            start = int(passages.starts[passage] - self.queries.starts[query])
            # Deduplicate candidates that align the item at roughly the same offset.
            padding = PASSAGE_WORDS + len(item.words) // 2
            if (
                dedup_key := (text_idx, item_idx, start // max(STRIDE, padding // 4))
            ) in seen:
                continue
            seen.add(dedup_key)
            end = start + len(item.words) + len(item.answer) + padding
            region = words[offsets[text_idx] : offsets[text_idx + 1]][
                max(0, start - padding) : end
            ]
            if match_stats := self._confirm(item, region):
                leak = (*match_stats, round(cosine, 2), max(0, start))
                best_matches[text_idx][item_idx] = max(
                    leak, best_matches[text_idx].get(item_idx, leak)
                )
        return [list(matches.values()) for matches in best_matches]

    def _confirm(self, item: _BenchmarkItem, region: np.ndarray) -> tuple | None:
        settings = self.settings
        answer_found = item.answer.tobytes() in region.tobytes()
        threshold = (
            settings.min_overlap_with_answer if answer_found else settings.min_overlap
        )
        sorted_region = np.sort(region)
        total_weight = item.weights.sum(dtype=float)
        in_region = (
            sorted_region.take(sorted_region.searchsorted(item.words), mode="clip")
            == item.words
        )
        if item.weights[in_region].sum(dtype=float) < threshold * total_weight:
            return None
        weight, n_words = max_weight_common_subsequence(
            item.words[in_region], item.weights[in_region], region
        )
        if weight < threshold * total_weight or n_words < min(
            settings.min_common_words, len(item.words)
        ):
            return None
        return round(weight / total_weight, 4), item.item_id, n_words, answer_found


def max_weight_common_subsequence(
    words: np.ndarray, weights: np.ndarray, other_words: np.ndarray
) -> tuple[float, int]:
    """Return the weight and length of the maximum-weight common subsequence of two word arrays."""
    # Complex numbers accumulate weight and length together, and NumPy compares real parts first.
    dp = np.zeros(len(other_words) + 1, complex)
    for word, weight in zip(words, weights.tolist(), strict=True):
        positions = np.flatnonzero(other_words == word)
        dp[positions + 1] = np.maximum(
            dp[positions + 1], dp[positions] + complex(weight, 1)
        )
        dp = np.maximum.accumulate(dp)
    return float(dp[-1].real), int(dp[-1].imag)


def decontamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and best-matching benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    best_match = F.get("leaks", 0)
    return flag_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        *(
            best_match[field].alias(field)
            for field in ("item_id", "overlap", "answer_found")
        ),
    )
