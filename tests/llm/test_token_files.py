"""Tests for bit-packed token shards, checked against the tokenizers library."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from studylog.llm.corpus import read_corpus_table, tokenizer_path
from studylog.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    token_files_query,
    write_token_files,
)
from studylog.llm.token_shard import (
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack,
    unpack,
)
from tests.llm.support import assert_rows, make_documents_df, make_text


def encode_with_library(name, texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def test_query_matches_tokenizers_library(spark, corpus_dir):
    docs = read_corpus_table(spark, corpus_dir, "documents")
    rows = docs.orderBy("doc_id", F.xxhash64("text")).collect()
    expected, start = [], 0
    for row, ids in zip(
        rows,
        encode_with_library(DEFAULT_TOKENIZER, [r.text for r in rows], 2),
        strict=True,
    ):
        expected.append(
            (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert_rows(token_files_query(spark, corpus_dir), expected)


def test_bit_widths_and_bit_order_match_hand_computed_values():
    assert [required_bit_width(n) for n in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    assert pack(np.array([1, 2, 7]), 3) == bytes([0b11010001, 0b1])
    with pytest.raises(ValueError, match="3 bits"):
        pack(np.array([8]), 3)


@settings(deadline=None)
@given(st.integers(1, 32), st.integers(0, 70))
def test_packing_uses_minimum_bytes_and_round_trips(bits, count):
    ids = np.random.default_rng(count).integers(0, 2**bits, count)
    packed = pack(ids, bits)
    assert len(packed) == -(-bits * count // 8)
    assert unpack(packed, bits, count).tolist() == ids.tolist()


def test_shard_reader_supports_random_access():
    ids = np.arange(100) * 7
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, bits=10, block_tokens=13)
    writer.add(pa.array([None, 5]), ids[:30], np.array([0, 1, 30]))
    writer.add(pa.array([9]), ids[30:], np.array([0, 70]))
    writer.finish()
    data = sink.getvalue()
    shard = ShardReader(pa.BufferReader(data))
    assert shard.doc_ids.to_pylist() == [None, 5, 9] and shard.document(1).tolist() == [
        *ids[1:30]
    ]
    for start in range(0, 101, 5):
        for stop in range(start, 101, 4):
            assert shard.tokens(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        shard.tokens(90, 101)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(data[:-1]))


def test_word_by_word_encoding_matches_library_on_edge_cases(spark, tmp_path):
    fragments = [
        *"aZé.,!?;:'s1|-Σİ \n\t\x0b\x1c\x85  ́…中",
        "<|endoftext|>",
        "'ll",
        "x" * 30,
    ]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(fragments, rng.integers(0, 14))) for _ in range(5_000)]
    path = tokenizer_path(DEFAULT_TOKENIZER)
    write_token_files(
        make_documents_df(spark, texts),
        str(tmp_path),
        path,
        end_id=2,
        word_by_word=True,
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.token_ids for row in stored] == encode_with_library(
        DEFAULT_TOKENIZER, texts, 2
    )


def test_shards_roll_over_and_only_shards_in_manifest_are_read(
    spark, tmp_path, set_option
):
    set_option("spark.sql.shuffle.partitions", 2)
    texts = [make_text(n, 3) for n in range(5_000)]
    root = str(tmp_path / "the tokens")
    args = (make_documents_df(spark, texts), root, tokenizer_path("byte_bpe_50k.json"))
    write_token_files(*args, end_id=70_000, shard_tokens=1_000)
    shards = sorted(Path(root, "shards").iterdir())
    assert len(shards) > 2 and ShardReader(pa.memory_map(str(shards[0]))).bits == 17

    # Simulate a partially written file left by a lost executor.
    Path(root, "shards", "00000000-00000-lost.tok").write_bytes(
        shards[0].read_bytes()[:99]
    )
    stored = read_token_files(spark, root).orderBy("start").collect()
    assert [row.token_ids for row in stored] == encode_with_library(
        "byte_bpe_50k.json", texts, 70_000
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args, end_id=0)
