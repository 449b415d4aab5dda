"""Byte-exact substring deduplication: remove every long passage repeated anywhere in a corpus.

A corpus is too large to index in one task, so it is sharded by content (see `anchors`). Segments
are first counted by hash: one with a unique anchor contains no repeat, and identical segments are
indexed once, with a weight. The rest go into bounded-size shards, each with its own suffix array
and Burrows-Wheeler transform (see `burrows_wheeler`). A skewed anchor, with too many segments for
one shard, is split using progressively longer anchors, up to the whole window.

Anchors that first occur close together share a partition key, ``home``, and therefore a shard. This
co-locates adjacent segments of a text, so their overlapping bytes are indexed only once. A shard's
common prefixes are reused for two lengths: the removal length and a shorter reporting length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studylog.llm.anchors import split_segments
from studylog.llm.arrays import (
    bounded_slices,
    to_bytes_and_offsets,
    differs_from_previous,
    lengths_to_offsets,
    concat_ranges,
)
from studylog.llm.burrows_wheeler import SuffixIndex
from studylog.llm.columns import let
from studylog.llm.corpus import (
    attach,
    document_key,
    read_documents,
    run_staged_job,
    split_by_bloom_filter,
    text_or_empty,
)
from studylog.llm.tasks import chunk_slices
from studylog.operators.lookups import join_aggregate
from studylog.scratch import IterationStore, stage, stage_result
from studylog.session import num_partitions_for_shuffle

_SHARD_BYTES = 512 << 10
_MAX_LEVEL = 2

# A `home` key covers 2**bits bytes of one text. Anchors with more than a few segments use a
# narrower range, so that no key holds much more than one shard of data.
_FEW_SEGMENTS = 32
_WIDE_HOME_BITS = 12
_NARROW_HOME_BITS = 9

# Patterns over hex-encoded UTF-8: leading continuation bytes, and a truncated trailing character.
_PARTIAL_UTF8_START = "^(?:[89AB].)*"
_PARTIAL_UTF8_END = "(?:[CD].|E.(?:[89AB].)?|F.(?:[89AB].){0,2})$"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_length: int = 400,
    report_length: int | None = None,
    segments_per_anchor: int = 512,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Substrings lie within one text, may overlap, and are matched against the original input. All
    occurrences are removed. Adds ``n_bytes`` (the original UTF-8 size), the maximal
    ``removed_spans`` (``start`` and exclusive ``end``), ``n_removed`` and ``kept_bytes``. ``text``
    is replaced by ``kept_bytes``, minus any characters split by a removal. ``segments_per_anchor``
    bounds the shard size and never affects the result.

    ``repeated_spans`` and ``n_repeated`` are the equivalents for substrings of ``report_length``
    bytes, which defaults to half of ``min_length``. They cover both the removed passages and the
    shorter repeats that are retained. ``longest_repeat_words`` is the maximum word count of any of
    those spans.

    Null text is treated as empty. Each row counts as a separate occurrence, so duplicate rows have
    their text removed like any other repeat. Long texts are never truncated.
    """
    report_length = report_length or max(2, min_length // 2)
    if not 2 <= report_length <= min_length:
        raise ValueError(
            "A passage has at least two bytes, and report_length is the shorter one."
        )
    data = text_or_empty().cast("binary")
    texts = docs.select(document_key().alias("piece"), data.alias("data")).withColumns(
        {
            "weight": F.lit(1),
            "shortest": F.lit(report_length),
            "longest": F.lit(min_length),
        }
    )
    lengths = {"repeated": report_length, "removed": min_length}

    def collect_spans(length: int) -> Column:
        span = F.when(F.col("length") == length, F.struct("start", "end"))
        return F.sort_array(F.collect_list(span))

    def compute_document_spans() -> DataFrame:
        repeated_spans = _find_repeated_spans(texts, 0, segments_per_anchor)
        return repeated_spans.groupBy(F.col("piece").alias("doc")).agg(
            *(
                collect_spans(length).alias(f"{kind}_spans")
                for kind, length in lengths.items()
            )
        )

    columns = {"n_bytes": F.length(data).cast("long")}
    for kind in lengths:
        columns[f"{kind}_spans"] = spans = F.coalesce(f"{kind}_spans", F.array())
        columns[f"n_{kind}"] = F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
    columns["longest_repeat_words"] = let(
        data, partial(_max_span_word_count, columns["repeated_spans"])
    )
    parts = _bytes_outside_spans(data, columns["removed_spans"])
    columns["kept_bytes"] = F.concat_ws("", parts.cast("array<string>")).cast("binary")
    columns["text"] = F.when(
        F.size(columns["removed_spans"]) == 0, text_or_empty()
    ).otherwise(F.concat_ws("", F.transform(parts, _trim_partial_utf8)))
    return attach(
        docs, run_staged_job(docs, compute_document_spans), sparse=True
    ).withColumns(columns)


def _anchor_length(window_size: int, level: int) -> int:
    return (-(-window_size // 3), window_size - window_size // 12, window_size)[level]


def _find_repeated_spans(pieces: DataFrame, level: int, max_segments: int) -> DataFrame:
    """Return maximal ``(piece, length, start, end)`` spans of repeated windows, per window length.

    Each piece has its bytes in ``data``; a ``weight`` of 2 if it represents multiple copies and 1
    otherwise; and the ``shortest`` and ``longest`` window lengths to search for.
    """
    store = IterationStore()
    candidates = store.stage(
        _filter_shared_anchors(store.stage(_build_segments(pieces, level)))
    )

    def find_segment_spans() -> DataFrame:
        deduplicated = stage(
            _deduplicate_segments(candidates, pieces, sparse=level == 0)
        )
        skewed_anchors = (
            deduplicated.groupBy("anchor").count().filter(F.col("count") > max_segments)
        )
        if level == _MAX_LEVEL or (skewed_anchors := stage(skewed_anchors)).isEmpty():
            return _search_shards(deduplicated)
        regular, skewed = (
            deduplicated.join(skewed_anchors, "anchor", how)
            for how in ("left_anti", "left_semi")
        )
        return _search_shards(regular).unionByName(
            _find_repeated_spans(_explode_by_length(skewed), level + 1, max_segments)
        )

    segment_spans = stage_result(pieces.sparkSession, find_segment_spans)
    occurrences = candidates.join(
        segment_spans.withColumnRenamed("piece", "segment"), "segment"
    )
    bounds = (
        (F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")
    )
    return _merge_overlapping_spans(occurrences.select("piece", "length", *bounds))


def _explode_by_length(segments: DataFrame) -> DataFrame:
    """Emit one piece per segment and window length, since longer anchors suit only one length."""
    length = F.explode(F.array_distinct(F.array("shortest", "longest")))
    return segments.withColumn("length", length).select(
        "piece",
        "weight",
        F.substr("data", F.lit(1), F.col("n_windows") + F.col("length") - 1).alias(
            "data"
        ),
        *(F.col("length").alias(name) for name in ("shortest", "longest")),
    )


def _build_segments(pieces: DataFrame, level: int) -> DataFrame:
    """Return each segment's position, anchor and content hash (``segment``).

    Anchors are chosen from the shortest windows. Equal windows of any length begin with equal short
    windows, so a segment only needs to extend far enough to cover the longest ones starting in it.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["data"])
        ):
            for window_size in chunk["shortest"].unique().to_pylist():
                yield from _segment_pieces(
                    chunk.filter(pc.equal(chunk["shortest"], window_size)),
                    window_size,
                    level,
                )

    pieces = pieces.select("piece", "weight", "shortest", "longest", "data")
    schema = (
        f"{pieces.drop('data').schema.toNullable().toDDL()}, offset int, size int, n_windows int,"
        " anchor long, segment binary, may_repeat_itself boolean"
    )
    return pieces.mapInArrow(segment_batches, schema)


def _segment_pieces(
    pieces: pa.RecordBatch, window_size: int, level: int
) -> Iterator[pa.RecordBatch]:
    (data, offsets), max_lengths = (
        to_bytes_and_offsets(pieces["data"]),
        pieces["longest"].to_numpy(),
    )
    for segments in split_segments(
        data, offsets, window_size, _anchor_length(window_size, level)
    ):
        n_windows = segments.ends - segments.starts - window_size + 1
        ends = np.minimum(
            segments.ends + max_lengths[segments.owners] - window_size,
            offsets[segments.owners + 1],
        )
        segment_bytes = map(
            data.data.__getitem__, map(slice, segments.starts.tolist(), ends.tolist())
        )
        digests = map(xxhash.xxh3_128_digest, segment_bytes, n_windows.tolist())
        inherited = pieces.drop_columns("data").take(segments.owners)
        columns = {
            "offset": np.int32(segments.starts - offsets[segments.owners]),
            "size": np.int32(ends - segments.starts),
            "n_windows": np.int32(n_windows),
            "anchor": segments.anchors,
            "segment": pa.array(list(digests), pa.binary()),
            "may_repeat_itself": segments.may_repeat_itself,
        }
        yield pa.record_batch(
            dict(zip(inherited.schema.names, inherited.columns)) | columns
        )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    """Keep segments whose anchor occurs more than once, adding its partition key, ``home``."""
    is_repeated = (F.sum("weight") > 1) | F.bool_or("may_repeat_itself")
    block = F.shiftright("offset", _NARROW_HOME_BITS)
    first_block = F.min(
        F.shiftleft(F.xxhash64("piece"), 31 - _NARROW_HOME_BITS) + block
    )
    wide_block = F.shiftright(first_block, _WIDE_HOME_BITS - _NARROW_HOME_BITS)
    partition_key = F.when(F.sum("weight") <= _FEW_SEGMENTS, wide_block).otherwise(
        first_block
    )
    anchors = (
        segments.groupBy("anchor")
        .agg(F.when(is_repeated, partition_key).alias("home"))
        .dropna()
    )
    return join_aggregate(segments.drop("may_repeat_itself"), anchors, "anchor")


def _deduplicate_segments(
    candidates: DataFrame, pieces: DataFrame, sparse: bool
) -> DataFrame:
    """Return each distinct segment as a piece with its anchor, read from its first ``source``.

    If the candidates are ``sparse``, pieces without any are filtered out before the shuffle. The
    pieces that `_explode_by_length` derives from one segment share its ID, so the join key also
    needs ``longest`` to tell them apart.
    """
    source_key = ["piece", "longest"]
    common_cols = ["anchor", "home", "n_windows", "shortest", "longest"]
    deduplicated = candidates.groupBy("segment", "size", *common_cols).agg(
        F.least(F.sum("weight"), F.lit(2)).cast("int").alias("weight"),
        F.min(F.struct("piece", "offset")).alias("source"),
    )
    requests = deduplicated.groupBy("source.piece", "longest").agg(
        F.collect_list(
            F.struct("source.offset", "size", "segment", "weight", *common_cols)
        ).alias("all")
    )
    sources = pieces.select(*source_key, "data")
    if sparse:
        requests = stage(requests)
        sources, _ = split_by_bloom_filter(sources, requests, "piece")
    sources = sources.join(requests, source_key).dropDuplicates(source_key)

    def extract_segment(request: Column) -> Column:
        return request.withField(
            "data", F.substr("data", request["offset"] + 1, request["size"])
        )

    extracted = F.inline(F.transform(F.sort_array("all"), extract_segment))
    return sources.select(
        F.col("piece").cast("string").cast("binary").alias("source"), extracted
    ).select(
        F.col("segment").alias("piece"),
        "source",
        "offset",
        "weight",
        *common_cols,
        "data",
    )


def _search_shards(segments: DataFrame) -> DataFrame:
    partitioned = segments.repartition(num_partitions_for_shuffle(segments), "home")
    return partitioned.sortWithinPartitions("home", "source", "offset").mapInArrow(
        _find_spans_in_shards, "piece binary, length int, start int, end int"
    )


def _find_spans_in_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        data, positions, sizes = _build_shard_buffer(shard)
        lengths = np.array([shard["shortest"].to_numpy(), shard["longest"].to_numpy()])
        index = SuffixIndex(data, int(lengths.max()))
        for length in np.unique(lengths).tolist():
            max_windows = shard["n_windows"].to_numpy() * (lengths == length).any(
                axis=0
            )
            n_windows = np.clip(sizes - length + 1, 0, max_windows)
            weights = np.repeat(shard["weight"].to_numpy(), n_windows)
            is_repeated = index.repeated(
                concat_ranges(positions, n_windows), weights, length
            )
            # Pad each segment's windows with a False so that runs never cross segment boundaries.
            bounds = lengths_to_offsets(n_windows + 1)
            mask = np.zeros(bounds[-1], bool)
            mask[concat_ranges(bounds[:-1], n_windows)] = is_repeated
            run_starts, run_ends = (
                np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
            )
            segment_indices = np.searchsorted(bounds, run_starts, "right") - 1
            starts, ends = np.int32(
                [run_starts, run_ends - 1 + length] - bounds[segment_indices]
            )
            columns = [
                shard["piece"].take(segment_indices),
                np.full_like(starts, length),
                starts,
                ends,
            ]
            yield pa.record_batch(columns, ["piece", "length", "start", "end"])


def _build_shard_buffer(
    shard: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of the segments, with overlaps stored once, and their positions and sizes."""
    data, offsets = to_bytes_and_offsets(shard["data"])
    sizes, source = np.diff(offsets), shard["source"]
    is_same_source = pc.equal(source[1:], source[:-1]).to_numpy(zero_copy_only=False)
    deltas = np.diff(shard["offset"].to_numpy())
    can_overlap = is_same_source & (deltas >= 0) & (deltas + sizes[1:] >= sizes[:-1])
    positions = lengths_to_offsets(
        np.where(can_overlap, np.minimum(deltas, sizes[:-1]), sizes[:-1])
    )
    buffer = np.zeros(positions[-1] + sizes[-1], np.uint8)
    buffer[concat_ranges(positions, sizes)] = data
    return buffer, positions, sizes


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by ``home`` into shards, never splitting a key across shards."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(differs_from_previous(rows["home"].to_numpy()))
        sizes = np.add.reduceat(pc.binary_length(rows["data"]).to_numpy(), group_starts)
        bounds = np.append(group_starts, len(rows))
        shards = [
            rows[bounds[s.start] : bounds[s.stop]]
            for s in bounded_slices(sizes, _SHARD_BYTES)
        ]
        # Buffer the last shard, since its final key may continue in the next batch.
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each piece and length."""
    window = Window.partitionBy("piece", "length").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_group_start = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    numbered = spans.distinct().withColumn("opens", is_group_start)
    numbered = numbered.withColumn("number", F.count_if("opens").over(window))
    grouped = numbered.groupBy("piece", "length", "number")
    return grouped.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "number"
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Return the byte slices before, between and after the spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])

    def extract_parts(text_bytes: Column) -> Column:
        ends = F.concat(spans["start"], F.array(F.length(text_bytes)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(text_bytes, start + 1, end - start),
        )

    return let(data, extract_parts)


def _max_span_word_count(spans: Column, data: Column) -> Column:
    """Return the maximum count of whitespace-delimited words in any span, or 0 with no spans."""

    def count_words(span: Column) -> Column:
        passage = F.substr(data, span["start"] + 1, span["end"] - span["start"])
        return F.regexp_count(passage.cast("string"), F.lit(r"\S+"))

    return F.zeroifnull(F.array_max(F.transform(spans, count_words))).cast("long")


def _trim_partial_utf8(part: Column) -> Column:
    """Decode bytes to a string, dropping partial UTF-8 characters at either end."""
    size = F.length(part)
    head = F.substring(part, 1, 3)
    tail = F.substr(part, F.greatest(size - 2, F.lit(1)))
    n_leading, n_trailing = (
        F.shiftright(F.length(F.regexp_extract(F.hex(edge_bytes), pattern, 0)), 1)
        for edge_bytes, pattern in (
            (head, _PARTIAL_UTF8_START),
            (tail, _PARTIAL_UTF8_END),
        )
    )
    return F.substr(part, n_leading + 1, size - n_leading - n_trailing).cast("string")


def substring_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeats of 400 bytes or more and hash each document's remaining bytes.

    ``n_repeated`` counts the bytes in repeats of 200 bytes or more, whether removed or not, and
    ``has_repeated_passage`` indicates whether those cover a span of more than 50 words.
    """
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_repeated",
        (F.col("longest_repeat_words") > 50).alias("has_repeated_passage"),
    )
