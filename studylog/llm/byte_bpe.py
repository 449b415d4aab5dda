"""Byte-level BPE encoding and decoding of DataFrames, with a vocabulary in ``.tiktoken`` format.

Texts are split by `pretokenize`, and each distinct piece is merged once by `pair_merging` and then
cached. The vocabulary is broadcast, and no shuffle is needed.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.llm.arrays import (
    to_binary_array,
    bounded_slices,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from studylog.llm.columns import with_struct_fields
from studylog.llm.corpus import read_documents, tokenizer_path
from studylog.llm.pair_merging import PairMerger
from studylog.llm.piece_cache import PieceCache
from studylog.llm.pretokenize import Pretokenizer
from studylog.llm.tasks import CHUNK_BYTES, WorkerLocal, map_texts

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# A cache miss costs only a few array operations, so a 32 MB table per worker is enough.
_CACHE_SLOT_BITS = 20


def encode_documents(
    docs: DataFrame, ranks_path: str, *, offsets: bool = True, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting UTF-8 byte offset of each token.

    The ids match those of tiktoken without special tokens. The offsets take as much space as the
    ids and Spark cannot prune them, so disable ``offsets`` if they are not needed. With
    ``round_trip``, the ids are also decoded in the same pass into the binary column ``decoded``.

    Null and empty texts produce no tokens, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, so document ids and duplicates have no effect. Texts and words are never
    truncated.
    """
    ranks = read_ranks(ranks_path)
    codec = WorkerLocal(docs.sparkSession, lambda: (Encoder(ranks), Decoder(ranks)))

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        encoder, decoder = codec.get()
        ids = encoder.encode(texts)
        results = {"token_ids": ids}
        if offsets:
            results["token_offsets"] = decoder.byte_offsets(ids)
        if round_trip:
            results["decoded"] = decoder.decode(ids)
        return results

    fields = ["token_ids array<int>"]
    if offsets:
        fields.append("token_offsets array<int>")
    if round_trip:
        fields.append("decoded binary")
    return with_struct_fields(docs, map_texts(encode, ", ".join(fields)))


def decode_documents(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, which may not be valid UTF-8.

    A null list is treated as empty. A null or unknown id decodes to U+FFFD.
    """
    ranks = read_ranks(ranks_path)
    decoder = WorkerLocal(rows.sparkSession, lambda: Decoder(ranks))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in bounded_slices(_lengths(batch), CHUNK_BYTES):
                yield decoder.get().decode(batch[chunk])

    return rows.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class Encoder:
    """Encodes a batch of texts into lists of token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._pretokenizer = Pretokenizer()
        self._cache = PieceCache(PairMerger(ranks).encode, _CACHE_SLOT_BITS)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        data, boundaries, text_offsets = self._pretokenizer.split(texts)
        ids, piece_offsets = self._cache.token_ids(
            data, boundaries[:-1], np.diff(boundaries)
        )
        return to_list_array(ids, piece_offsets[text_offsets])


class Decoder:
    """Decodes a batch of token id lists into bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(id_to_token) + 1
        tokens = [
            id_to_token.get(rank, "�".encode()) for rank in range(self._unknown + 1)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._sizes = np.array([len(token) for token in tokens])

    def decode(self, lists: pa.Array) -> pa.Array:
        """Return the decoded bytes of each token id list."""
        data, token_offsets = to_bytes_and_offsets(
            self._tokens.take(self._known_ids(lists))
        )
        return to_binary_array(data, token_offsets[lengths_to_offsets(_lengths(lists))])

    def byte_offsets(self, lists: pa.Array) -> pa.Array:
        """Return each token's start offset within the decoded bytes of its list."""
        lengths = _lengths(lists)
        offsets = lengths_to_offsets(lengths)
        starts = lengths_to_offsets(self._sizes[self._known_ids(lists)])
        relative_starts = starts[:-1] - np.repeat(starts[offsets[:-1]], lengths)
        return to_list_array(relative_starts.astype(np.int32), offsets)

    def _known_ids(self, lists: pa.Array) -> np.ndarray:
        ids = pc.fill_null(lists.flatten(), -1).to_numpy()
        return np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy()


def byte_bpe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document and return digests of its token ids, decoded bytes and offsets."""

    def hash_array(column_name: str) -> Column:
        return F.sha2(F.btrim(F.to_json(column_name), F.lit("[]")), 256)

    docs = read_documents(spark, data_dir)
    encoded_df = encode_documents(
        docs, tokenizer_path(DEFAULT_VOCABULARY), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_array("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        hash_array("token_offsets").alias("offsets_sha256"),
    )
