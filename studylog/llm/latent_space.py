"""Latent semantic analysis of passages: TF-IDF vectors, reduced by a distributed randomised SVD.

Texts are split into passages with 50% overlap. Words are hashed to a fixed number of terms, so the
statistics have the same size for any corpus. Only query terms can contribute to a dot product with
a query, so only those get a latent vector; all terms count towards a passage's norm.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studylog.llm.arrays import differs_from_previous, lengths_to_offsets, concat_ranges
from studylog.llm.tasks import WorkerLocal, sum_over_tasks, text_chunks
from studylog.llm.words import WordHasher
from studylog.scratch import stage

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

# Term 0 pads a text's last passage and has no weight.
_TERM_BITS = 20
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_BATCH_PASSAGES = 256
_BATCH_QUERIES = 2048
_FIT_PASSAGES_PER_TASK = 5_000

# A small batch of passages has few distinct terms, which keeps its dense matrix narrow.
_GRAM_PASSAGES = 64

# Added to the diagonal of A'A to keep the basis at full rank without changing the singular vectors.
_SHIFT = 1e-2


def hashes_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a term id."""
    return np.maximum(word_hashes >> 64 - _TERM_BITS, 1).astype(np.int32)


class Passages(NamedTuple):
    """Term ids for a batch of texts, in rows of `STRIDE`. Each passage spans two consecutive rows."""

    halves: np.ndarray
    first_halves: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    def term_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse passage-term count matrix in COO format: rows, terms and counts."""
        passage_terms = np.hstack(
            [self.halves[self.first_halves], self.halves[self.first_halves + 1]]
        )
        terms = np.sort(passage_terms, axis=1).ravel()
        is_run_start = differs_from_previous(terms)
        is_run_start[::PASSAGE_WORDS] = True
        run_starts = np.flatnonzero(is_run_start)
        return (
            run_starts // PASSAGE_WORDS,
            terms[run_starts],
            np.diff(run_starts, append=len(terms)),
        )

    def lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        rows, terms, counts = self.term_counts()
        return np.sqrt(np.bincount(rows, (counts * idf.take(terms)) ** 2)).astype(
            np.float32
        )


def split_passages(word_hashes: np.ndarray, offsets: np.ndarray) -> Passages:
    """Split texts into overlapping passages that cover every word. A short text is one passage."""
    n_words = np.diff(offsets)
    n_passages = np.where(n_words > 0, np.maximum(1, (n_words - 1) // STRIDE), 0)
    row_offsets = lengths_to_offsets(n_passages + (n_words > 0))
    terms = np.zeros(row_offsets[-1] * STRIDE, np.int32)
    terms[concat_ranges(row_offsets[:-1] * STRIDE, n_words)] = hashes_to_terms(
        word_hashes
    )
    text_idx = np.repeat(np.arange(len(n_words)), n_passages)
    passage_idx = concat_ranges(0, n_passages)
    return Passages(
        terms.reshape(-1, STRIDE),
        row_offsets[text_idx] + passage_idx,
        text_idx,
        passage_idx * STRIDE,
    )


def term_frequencies(
    docs: DataFrame, hasher: WorkerLocal[WordHasher]
) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each term, and the total passage count."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((1 << _TERM_BITS) + 1, np.int64)
        for passages in _iter_passages(
            (batch["text"] for batch in batches), hasher.get()
        ):
            np.add.at(counts, passages.term_counts()[1], 1)
            counts[-1] += len(passages.owners)
        counts[0] = 0
        return counts

    counts = sum_over_tasks(docs.select("text"), count_terms, ((1 << _TERM_BITS) + 1,))
    return counts[:-1], int(counts[-1])


def compute_idf(
    docs: DataFrame, hasher: WorkerLocal[WordHasher]
) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages, and the total passage count."""
    counts, n_passages = term_frequencies(docs, hasher)
    idf = np.log1p((n_passages + 1) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf, n_passages


@dataclass(frozen=True)
class LatentSpace:
    """An IDF-scaled latent vector for each query term. All other terms map to a zero vector."""

    row_of_term: np.ndarray
    term_vectors: np.ndarray

    def project(self, passages: Passages) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the passages' latent vectors in batches, summing each shared half only once."""
        for start in range(0, len(passages.owners), _BATCH_PASSAGES):
            batch = slice(start, start + _BATCH_PASSAGES)
            first_halves = passages.first_halves[batch]
            rows = self.row_of_term.take(
                passages.halves[first_halves[0] : first_halves[-1] + 2].T
            )
            half_vectors = self.term_vectors.take(rows[0], axis=0)
            for column in rows[1:]:
                half_vectors += self.term_vectors.take(column, axis=0)
            yield batch, (half_vectors[:-1] + half_vectors[1:])[
                first_halves - first_halves[0]
            ]


def fit_latent_space(
    docs: DataFrame,
    n_passages: int,
    queries: DataFrame,
    idf: np.ndarray,
    hasher: WorkerLocal[WordHasher],
    dimensions: int,
) -> LatentSpace:
    """Fit a latent space from the top right singular vectors of all document and query passages.

    Each passage is a unit-norm TF-IDF row. The ``n_passages`` document passages get the same total
    weight as the query passages, so that the space represents both. The tall matrix A is never
    fully materialised: tasks accumulate A'A V for a thin matrix V in a single scan. The singular
    vectors are recovered from that product by the Nystrom method of Halko, Martinsson and Tropp
    (2011). V is randomly initialised and first refined by subspace iteration on the queries.
    """
    counts, n_queries = term_frequencies(queries, hasher)
    terms = np.flatnonzero(counts)
    row_of_term = np.full(len(idf), len(terms), np.int32)
    row_of_term[terms] = np.arange(len(terms))
    lookups = docs.sparkSession.sparkContext.broadcast((idf, row_of_term))
    queries = stage(
        queries.select("text").repartition(-(-n_queries // _FIT_PASSAGES_PER_TASK))
    )

    def apply_gram(texts: DataFrame, basis: np.ndarray) -> np.ndarray:
        def sum_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros_like(basis)
            for passages in _iter_passages(
                (batch["text"] for batch in batches), hasher.get()
            ):
                total += _multiply_by_gram_matrix(passages, basis, *lookups.value)
            return total

        return sum_over_tasks(texts.select("text"), sum_products, basis.shape)

    random_matrix = np.random.default_rng(0).standard_normal(
        (len(terms), dimensions + _OVERSAMPLING)
    )
    basis = np.linalg.qr(random_matrix).Q.astype(np.float32)
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(apply_gram(queries, basis) + _SHIFT * basis).Q.astype(
            np.float32
        )
    product = apply_gram(queries, basis) + n_queries / max(1, n_passages) * apply_gram(
        docs, basis
    )
    lookups.destroy()
    product += _SHIFT * basis
    eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
    singular_vectors = np.linalg.svd(
        product @ eigvecs / np.sqrt(eigvals.clip(_SHIFT)), full_matrices=False
    ).U
    term_vectors = singular_vectors[:, :dimensions] * idf[terms, None]
    return LatentSpace(
        row_of_term, np.pad(term_vectors, ((0, 1), (0, 0))).astype(np.float32)
    )


class CosineSearch:
    """Cosine similarity search of passages against a fixed set of query passages in a latent space.

    The latent dot product is scaled to estimate the cosine similarity of the TF-IDF vectors. A
    passage's norm is capped at the query's, so that extra words cannot dilute a short query's match.
    """

    def __init__(self, space: LatentSpace, queries: Passages, idf: np.ndarray) -> None:
        self._space, self._idf = space, idf
        self._query_lengths = queries.lengths(idf)
        query_vectors = np.vstack([vectors for _, vectors in space.project(queries)])
        scales = self._query_lengths / np.maximum((query_vectors**2).sum(axis=1), 1e-12)
        self._queries = np.ascontiguousarray(query_vectors.T * scales)

    def candidates(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (passage, query, cosine) at or above ``min_cosine``, sorted by passage and query."""
        norms = passages.lengths(self._idf)
        for batch, vectors in self._space.project(passages):
            matches = []
            for query_start in range(0, len(self._query_lengths), _BATCH_QUERIES):
                query_batch = slice(query_start, query_start + _BATCH_QUERIES)
                cosines = vectors @ self._queries[:, query_batch]
                cosines /= np.minimum(
                    norms[batch, None], self._query_lengths[query_batch]
                )
                for flat_idx in np.flatnonzero(cosines >= min_cosine).tolist():
                    passage_idx, query_idx = divmod(flat_idx, cosines.shape[1])
                    cosine = min(1.0, float(cosines[passage_idx, query_idx]))
                    matches.append(
                        (batch.start + passage_idx, query_start + query_idx, cosine)
                    )
            yield from sorted(matches)


def _iter_passages(
    batches: Iterable[pa.Array], hasher: WordHasher
) -> Iterator[Passages]:
    for texts in text_chunks(batches):
        yield split_passages(*hasher(texts))


def _multiply_by_gram_matrix(
    passages: Passages, basis: np.ndarray, idf: np.ndarray, row_of_term: np.ndarray
) -> np.ndarray:
    """Compute A'A V for these passages, using dense products over the terms present in each batch."""
    rows, terms, counts = passages.term_counts()
    values = counts * idf.take(terms)
    columns = row_of_term.take(terms)
    norms = np.sqrt(np.bincount(rows, values**2))
    in_vocab_idx = np.flatnonzero(columns < len(basis))
    rows = rows[in_vocab_idx]
    columns = columns[in_vocab_idx]
    values = np.float32(values[in_vocab_idx] / norms[rows])
    product = np.zeros_like(basis)
    for start in range(0, len(passages.owners), _GRAM_PASSAGES):
        entries = slice(*np.searchsorted(rows, [start, start + _GRAM_PASSAGES]))
        active_columns, local_columns = np.unique(columns[entries], return_inverse=True)
        matrix = np.zeros((_GRAM_PASSAGES, len(active_columns)), np.float32)
        matrix[rows[entries] - start, local_columns] = values[entries]
        product[active_columns] += matrix.T @ (matrix @ basis[active_columns])
    return product
