"""Tokenise a corpus into bit-packed shards for a training job, and read them back.

    <root>/shards/<partition>-<index>-<attempt>.tok   see `token_shard`
    <root>/manifest/                                  Parquet: file, first_token, n_tokens, n_documents

Documents are range-partitioned by id, and each task attempt writes its shards under unique names.
Spark commits only one attempt's rows to the manifest, and readers ignore unlisted shards, so
executor loss or speculative execution cannot expose partial or duplicate shards.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from studylog import folders
from studylog.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from studylog.llm.characters import sanitize_utf8
from studylog.llm.columns import WHITE_SPACE
from studylog.llm.corpus import read_corpus_table, tokenizer_path
from studylog.llm.piece_cache import PieceCache
from studylog.llm.tasks import CHUNK_BYTES, WorkerLocal, chunk_slices
from studylog.llm.token_shard import ShardReader, ShardWriter, required_bit_width
from studylog.scratch import scratch_path
from studylog.session import num_partitions_for_shuffle, num_partitions_for_bytes
from studylog.sources.files import connect

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MANIFEST_SCHEMA = "file string, first_token long, n_tokens long, n_documents long"
_TRAILING_PUNCTUATION = b".,;:!?"
_WORDS_PER_CALL = 256


def write_token_files(
    docs: DataFrame,
    root: str,
    tokenizer_file: str,
    *,
    end_id: int,
    word_by_word: bool = False,
    shard_tokens: int = 1 << 27,
) -> None:
    """Write each document's token ids plus ``end_id`` to a new root, ordered by ``doc_id``.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` format. ``word_by_word`` caches the
    encoding of each distinct word, which is several times faster. It is exact for tokenizers that
    drop whitespace and never merge a word with trailing punctuation. A shard rolls over soon after
    it reaches ``shard_tokens``, and documents never span shards.

    Null or empty text is stored as just ``end_id``. Null document ids sort first, ties are broken
    by a hash of the text, and duplicate rows are preserved. Empty input produces an empty
    manifest. Other columns are dropped.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = required_bit_width(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    encoder = WorkerLocal(spark, lambda: _Encoder(tokenizer_json, end_id, word_by_word))
    folders.create(spark, f"{root}/shards")
    shards_uri = folders.qualify_path(spark, f"{root}/shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = connect(shards_uri)
        chunks = encoder.get().encode_batches(batches)
        for shard_index, first_chunk in zip(count(), chunks):
            filename = f"{TaskContext.get().partitionId():08d}-{shard_index:05d}-{uuid.uuid4().hex}.tok"
            with filesystem.open_output_stream(filename) as sink:
                writer = ShardWriter(sink, bits)
                for chunk in chain([first_chunk], chunks):
                    writer.add(*chunk)
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [filename],
                    "n_tokens": [writer.n_tokens],
                    "n_documents": [writer.n_documents],
                }
            )

    sort_keys = ("doc_id", F.xxhash64("text"))
    shard_stats = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(num_partitions_for_shuffle(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shards, "file string, n_tokens long, n_documents long")
    )
    # This unpartitioned window only processes one row per shard.
    first_token = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shard_stats.withColumn("first_token", first_token).write.parquet(f"{root}/manifest")


def read_token_files(
    spark: SparkSession, root: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or a binary value of little-endian uint32s if ``as_bytes`` is set.
    """
    shards_uri = folders.qualify_path(spark, f"{root}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = connect(shards_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(shard["file"]) as source:
                for doc_ids, ids, offsets in ShardReader(source).runs(CHUNK_BYTES):
                    ids, local_offsets = ids.astype("<i4"), offsets - offsets[0]
                    token_ids = (
                        to_binary_array(ids, 4 * local_offsets)
                        if as_bytes
                        else to_list_array(ids, local_offsets)
                    )
                    columns = [
                        doc_ids,
                        offsets[:-1] + shard["first_token"],
                        np.diff(local_offsets),
                        token_ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "token_ids"]
                    )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root}/manifest")
    n_shards, n_tokens = manifest.agg(F.count("*"), F.sum("n_tokens")).first()
    n_partitions = max(1, min(n_shards, num_partitions_for_bytes(spark, n_tokens or 0)))
    ids_type = "binary" if as_bytes else "array<int>"
    return manifest.repartition(n_partitions).mapInArrow(
        read_shards, f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    )


class _Encoder:
    """Tokenises text in chunks, defaulting to a single thread per Spark task."""

    def __init__(self, tokenizer_json: str, end_id: int, word_by_word: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._cache = PieceCache(self._encode_words) if word_by_word else None
        self._is_blank = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
        self._is_mark = np.isin(np.arange(256), list(_TRAILING_PUNCTUATION))

    def encode_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the document ids, flattened token ids and offsets for each chunk of rows."""
        encode = self._encode_by_word if self._cache else self._encode_whole
        for batch in batches:
            doc_ids, texts = batch.columns
            for row_slice in chunk_slices(texts):
                ids, offsets = encode(sanitize_utf8(texts[row_slice].fill_null("")))
                ids_with_eos = np.insert(ids, offsets[1:], self._end_id)
                # Copy the document ids, since a slice would keep the whole text batch in memory.
                yield pa.concat_arrays(
                    [doc_ids[row_slice]]
                ), ids_with_eos, offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_bytes_and_offsets(texts)
        is_space = self._is_blank.take(data)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (is_space[:-1] != is_space[1:]) | (
            is_letter[:-1] & self._is_mark.take(data[1:])
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = ~is_space[boundaries[:-1]]
        word_starts = boundaries[:-1][is_word]
        ids, word_offsets = self._cache.token_ids(
            data, word_starts, np.diff(boundaries)[is_word]
        )
        return ids, word_offsets[np.searchsorted(word_starts, offsets)]

    def _encode_words(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pieces.cast(pa.string()).to_numpy(zero_copy_only=False)
        ids, token_counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].tolist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return np.array(ids, np.int32), lengths_to_offsets(np.concatenate(token_counts))


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token shards, then return each one's offset, length and checksum."""
    root = scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, root, tokenizer_path(DEFAULT_TOKENIZER), end_id=2, word_by_word=True
    )
    return read_token_files(spark, root, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
