"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import itertools

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from studylog.llm.byte_bpe import (
    DEFAULT_VOCABULARY,
    Encoder,
    byte_bpe_query,
    decode_documents,
    encode_documents,
    read_ranks,
)
from studylog.llm.characters import N_CODE_POINTS, character_categories
from studylog.llm.corpus import tokenizer_path
from studylog.llm.pair_merging import PairMerger
from studylog.llm.piece_cache import PieceCache
from studylog.llm.pretokenize import Pretokenizer
from tests.llm.support import (
    assert_rows,
    collect_by_id,
    make_documents_df,
    read_stored_rows,
    words,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_tiktoken_encoding(ranks, pattern=PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks_path():
    return tokenizer_path(DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def library(ranks_path):
    return make_tiktoken_encoding(read_ranks(ranks_path))


@pytest.fixture(scope="module")
def encoder(ranks_path):
    return Encoder(read_ranks(ranks_path))


def test_query_matches_tiktoken(spark, corpus_dir, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in read_stored_rows(corpus_dir):
        ids = library.encode_ordinary(text or "")
        offsets = [
            0,
            *itertools.accumulate(map(len, library.decode_tokens_bytes(ids))),
        ][:-1]
        ids_hash, offsets_hash = (
            digest(",".join(map(str, values))) for values in (ids, offsets)
        )
        expected.append((doc_id, len(ids), ids_hash, digest(text or ""), offsets_hash))
    assert_rows(byte_bpe_query(spark, corpus_dir), expected)


def test_pretokenizer_matches_regex_on_all_short_sequences():
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("'srelé1! \n", repeat=n)
    ]
    data, boundaries, offsets = Pretokenizer().split(pa.array(texts))
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in itertools.pairwise(boundaries)
    ]
    actual = [pieces[start:end] for start, end in itertools.pairwise(offsets)]
    assert actual == list(map(regex.compile(PATTERN).findall, texts))


@pytest.mark.parametrize(
    ("kind", "pattern"), [(b"L", r"\p{L}"), (b"N", r"\p{N}"), (b"W", r"\s")]
)
def test_character_categories_match_tiktoken_for_all_code_points(kind, pattern):
    matcher = make_tiktoken_encoding(
        {bytes([byte]): byte for byte in range(256)}, pattern
    )
    all_chars = "".join(
        chr(code) for code in range(N_CODE_POINTS) if not 0xD800 <= code < 0xE000
    )
    matched = matcher.decode(matcher.encode_ordinary(all_chars))
    assert np.flatnonzero(character_categories() == kind).tolist() == list(
        map(ord, matched)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.text("a'ls \n")
        | st.builds(str.__mul__, st.text(max_size=3), st.integers(0, 300))
    )
)
def test_encoder_matches_tiktoken_on_arbitrary_text(encoder, library, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [library.encode_ordinary(text) for text in texts]


def test_small_cache_does_not_change_token_ids(ranks_path, library):
    cache = PieceCache(PairMerger(read_ranks(ranks_path)).encode, slot_bits=4)
    for seed in range(60):
        pieces = [word * (1 + seed % 4) for word in words(seed % 7, 1 + seed % 30)] + [
            "\0",
            "\0\0",
        ]
        lengths = np.array([len(piece) for piece in pieces])
        data = np.frombuffer("".join(pieces).encode(), np.uint8)
        ids, _ = cache.token_ids(data, np.cumsum(lengths) - lengths, lengths)
        assert ids.tolist() == [
            n for piece in pieces for n in library.encode_ordinary(piece)
        ]


def test_offsets_align_with_tokens_and_text_round_trips(spark, ranks_path, library):
    encoded = encode_documents(
        make_documents_df(spark, ["naïve 😀 we'll\n\n see", "", None]), ranks_path
    )
    for row in decode_documents(encoded, ranks_path).collect():
        data = (row.text or "").encode()
        tokens = [
            data[a:b] for a, b in itertools.pairwise([*row.token_offsets, len(data)])
        ]
        assert (
            tokens == library.decode_tokens_bytes(row.token_ids) and row.decoded == data
        )


def test_disabling_offsets_does_not_change_token_ids(spark, ranks_path, library):
    docs = make_documents_df(spark, ["naïve 😀 we'll\n\n see", "", None])
    encoded = encode_documents(docs, ranks_path, offsets=False, round_trip=True)
    assert encoded.columns == [*docs.columns, "token_ids", "decoded"]
    for row in encoded.collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_invalid_ids_and_bytes_decode_to_replacement_character(
    spark, ranks_path, library
):
    [token_id] = library.encode_ordinary("a")
    rows = [(0, None), (1, [token_id, None, -1, 10**9])]
    df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded = collect_by_id(decode_documents(df, ranks_path))
    assert [decoded[n].decoded.decode() for n in (0, 1)] == ["", "a" + "�" * 3]
    # This text is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 0L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        encode_documents(invalid_df, ranks_path, round_trip=True)
        .first()
        .decoded.decode()
        == "a�b"
    )
