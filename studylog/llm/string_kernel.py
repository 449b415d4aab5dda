"""The blended-spectrum presence kernel, computed with matrix multiplication.

The kernel of two passages is the number of character n-grams they share, up to a maximum length,
divided by the geometric mean of their distinct n-gram counts. Each passage is encoded as a binary
vector over hashed n-grams, so a batch of kernel values takes one matrix product.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from studylog.llm.arrays import concat_ranges, offsets_to_row_indices
from studylog.llm.characters import to_code_points, case_folding_table

MAX_NGRAM_LENGTH = 4
COLUMN_BITS = 15

# Presence features saturate when a long text contains most n-grams, so split texts into passages.
PASSAGE_CHARS = 2048

_PASSAGES_PER_BATCH = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class PassageBatch(NamedTuple):
    """The source text index, letter count and n-gram presence vector of each passage in a batch."""

    owners: np.ndarray
    n_letters: np.ndarray
    presence: np.ndarray

    def norms(self) -> np.ndarray:
        """Return the rows' L2 norms as a column vector, using 1 for empty rows."""
        counts = self.presence @ np.ones(self.presence.shape[1], np.float32)
        return np.sqrt(np.maximum(counts, 1))[:, None]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the normalised presence vectors by a matrix with one row per hashed n-gram."""
        return self.presence @ matrix / self.norms()


class SpectrumFeaturizer:
    """Extracts n-gram features from lowercased texts, treating non-letters as blanks."""

    def __init__(self) -> None:
        self._folded = case_folding_table("LM")
        self._is_letter = case_folding_table("L") != 0

    def passages(self, texts: pa.Array) -> Iterator[PassageBatch]:
        """Split each text into evenly sized passages and yield them in batches."""
        code_points, offsets = to_code_points(texts)
        chars = np.insert(
            self._folded.take(code_points), np.repeat(offsets, 2)[1:-1], 0
        )
        offsets = offsets + 2 * np.arange(len(offsets))
        sizes = np.diff(offsets)
        n_passages = -(-sizes // PASSAGE_CHARS)
        text_indices = np.repeat(np.arange(len(sizes)), n_passages)
        starts = (
            offsets[text_indices]
            + concat_ranges(0, n_passages)
            * sizes[text_indices]
            // n_passages[text_indices]
        )
        passage_offsets = np.append(starts, len(chars))
        for batch_start in range(0, len(text_indices), _PASSAGES_PER_BATCH):
            bounds = passage_offsets[
                batch_start : batch_start + _PASSAGES_PER_BATCH + 1
            ]
            batch_chars = chars[bounds[0] : bounds[-1]]
            rows = offsets_to_row_indices(bounds)
            n_letters = np.bincount(
                rows[self._is_letter.take(batch_chars)], minlength=len(bounds) - 1
            )
            yield PassageBatch(
                text_indices[batch_start : batch_start + _PASSAGES_PER_BATCH],
                n_letters,
                _build_ngram_presence(batch_chars, rows),
            )

    def nystrom_basis(self, landmarks: list[str]) -> np.ndarray:
        """Return the Nystrom projection to features whose dot products approximate the kernel.

        A single multiplication computes a passage's kernel values against the landmarks and applies
        the inverse square root of the landmark kernel matrix. Redundant directions are zeroed out.
        """
        batches = self.passages(pa.array(landmarks, pa.string()))
        rows = np.vstack([batch.presence / batch.norms() for batch in batches])
        eigenvalues, eigenvectors = np.linalg.eigh((rows @ rows.T).astype(np.float64))
        scales = np.where(eigenvalues > 1e-4, np.maximum(eigenvalues, 1e-4) ** -0.5, 0)
        return rows.T @ (eigenvectors * scales @ eigenvectors.T).astype(np.float32)


def _build_ngram_presence(chars: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Build a binary matrix of hashed n-grams per row, skipping those that cross a row boundary."""
    matrix = np.zeros((rows[-1] + 1) << COLUMN_BITS, np.float32)
    row_offsets = (rows << COLUMN_BITS).astype(np.uint32)
    hashes = np.ones(len(chars), np.uint32)
    for shift in range(min(MAX_NGRAM_LENGTH, len(chars))):
        ngram_count = len(chars) - shift
        hashes = hashes[:ngram_count]
        hashes = ((hashes ^ hashes >> 15) + chars[shift:]) * _HASH_MULTIPLIER
        is_within_row = row_offsets[:ngram_count] == row_offsets[shift:]
        matrix[
            (row_offsets[:ngram_count] | hashes >> 32 - COLUMN_BITS)[is_within_row]
        ] = 1
    return matrix.reshape(-1, 1 << COLUMN_BITS)
