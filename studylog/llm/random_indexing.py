"""Word vectors built with random indexing, and document vectors pooled from them.

Every token has a fixed, sparse, random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbours over the whole corpus, which takes one pass and no training. Tokens are
hashed into a fixed number of rows, so the embedding table size is independent of the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studylog.llm.arrays import differs_from_previous, mix64, offsets_to_row_indices
from studylog.llm.characters import (
    character_categories,
    to_code_points,
    case_folding_table,
)
from studylog.llm.tasks import WorkerLocal, sum_over_tasks, text_chunks
from studylog.llm.words import hash_runs, find_run_starts

_BLANK, _LOWER, _UPPER, _DIGIT, _SYMBOL = range(5)
_HASH_BITS = 12
_MAX_SHORT_TOKEN_LENGTH = 4
_NONZEROS = 4

N_ROWS = 8 << _HASH_BITS
DIMENSIONS = 64
N_FEATURES = 6 * DIMENSIONS + 2


class TokenIndexer:
    """Tokenizes texts into case-sensitive words and symbol runs, and maps them to embedding rows.

    Tokens can only collide if they have the same shape (case, character class and length bucket),
    so the row of a rare word still encodes its shape.
    """

    def __init__(self) -> None:
        categories = character_categories()
        folded = case_folding_table("LM")
        conditions = [
            categories == b"W",
            categories == b"N",
            folded == 0,
            folded != np.arange(len(folded)),
        ]
        self._class_of = np.select(
            conditions, [_BLANK, _DIGIT, _SYMBOL, _UPPER], _LOWER
        ).astype(np.uint8)
        self._class_of[ord("\n")] = _SYMBOL

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the tokens' row indices and each text's offset into it."""
        code_points, offsets = to_code_points(texts)
        classes = self._class_of.take(code_points)
        is_token_char = classes != _BLANK
        starts = find_run_starts(
            is_token_char.view(np.uint8) + (classes == _SYMBOL), offsets
        )
        lengths = np.add.reduceat(is_token_char, starts, dtype=np.int32)
        shapes = 2 * (classes[starts + lengths - 1] - 1) + (
            lengths > _MAX_SHORT_TOKEN_LENGTH
        )
        hashes = hash_runs(code_points * is_token_char, starts) >> 64 - _HASH_BITS
        rows = shapes.astype(np.int64) << _HASH_BITS | hashes.view(np.int64)
        return rows, np.searchsorted(starts, offsets)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Build the embedding table: each row is a context vector followed by an index vector."""
    indexer = WorkerLocal(docs.sparkSession, TokenIndexer)

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(N_ROWS * DIMENSIONS, np.int64)
        nonzeros = _index_nonzeros()
        for texts in text_chunks(batch.column(0) for batch in batches):
            rows, offsets = indexer.get()(texts)
            text_indices = offsets_to_row_indices(offsets)
            adjacent = np.flatnonzero(text_indices[:-1] == text_indices[1:])
            left, right = rows[adjacent], rows[adjacent + 1]
            for positions, signs in nonzeros:
                # Permute the right neighbour's vector to distinguish left from right context.
                np.add.at(sums, right * DIMENSIONS + positions[left], signs[left])
                np.add.at(
                    sums, left * DIMENSIONS + (positions[right] ^ 1), signs[right]
                )
        return sums

    context_vectors = sum_over_tasks(
        docs.select("text"), sum_contexts, (N_ROWS, DIMENSIONS)
    )
    index_vectors = np.zeros_like(context_vectors)
    for positions, signs in _index_nonzeros():
        index_vectors[np.arange(N_ROWS), positions] = signs
    return np.hstack(
        [_normalise_rows(context_vectors), _normalise_rows(index_vectors)]
    ).astype(np.float32)


def pool_word_vectors(
    rows: np.ndarray, offsets: np.ndarray, word_vectors: np.ndarray
) -> np.ndarray:
    """Return `N_FEATURES` features per text, all zero for a text with no tokens.

    The features are, in order: the mean token vector; the contribution to that mean from tokens
    that complete a bigram already seen in the text; the absolute values of that contribution, which
    grow with repetition; the fraction of such tokens; and ``log1p`` of the token count.
    """
    text_indices = offsets_to_row_indices(offsets)
    n_tokens = np.diff(offsets)
    previous_rows = np.where(
        differs_from_previous(text_indices), N_ROWS, np.roll(rows, 1)
    )
    bigrams = np.sort((text_indices * N_ROWS + rows) * 2 * N_ROWS + previous_rows)
    group_starts = np.flatnonzero(differs_from_previous(bigrams // (2 * N_ROWS)))
    keys = bigrams[group_starts] // (2 * N_ROWS)
    n_repeats = np.add.reduceat(
        ~differs_from_previous(bigrams), group_starts, dtype=np.int32
    )
    weights = np.array(
        [np.diff(group_starts, append=len(bigrams)), n_repeats], np.float32
    )

    features = np.zeros((len(n_tokens), N_FEATURES), np.float32)
    bounds = np.searchsorted(keys, np.arange(len(offsets)) * N_ROWS)
    for text_index in np.flatnonzero(n_tokens):
        text_slice = slice(bounds[text_index], bounds[text_index + 1])
        frequencies = weights[:, text_slice] / int(n_tokens[text_index])
        means = frequencies @ word_vectors.take(keys[text_slice] % N_ROWS, axis=0)
        features[text_index, :-1] = np.concatenate(
            [*means, np.abs(means[1]), [frequencies[1].sum()]]
        )
    features[:, -1] = np.log1p(n_tokens)
    return features


def _index_nonzeros() -> list[tuple[np.ndarray, np.ndarray]]:
    """Return per-row ``(positions, signs)`` arrays for each non-zero index vector entry."""
    block_size = DIMENSIONS // _NONZEROS
    hashes = (
        mix64(np.arange(_NONZEROS * N_ROWS, dtype=np.uint64))
        .view(np.int64)
        .reshape(-1, N_ROWS)
    )
    return [
        (i * block_size + bits % block_size, np.where(bits < 0, -1, 1))
        for i, bits in enumerate(hashes)
    ]


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
