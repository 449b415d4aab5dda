"""Convert texts to bags of word shingles and compute LSH band keys from their signatures."""

import numpy as np

from studylog.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges
from studylog.llm.bag_minhash import Bags, compute_signatures
from studylog.llm.tasks import CHUNK_ROWS

# Reserve the high bits for the text index so that one sort counts the shingles of a whole chunk.
_HASH_BITS = 64 - (CHUNK_ROWS - 1).bit_length()


def count_shingles(words: np.ndarray, offsets: np.ndarray, width: int) -> Bags:
    """Count the ``width``-word shingles in each text. A shorter, non-empty text is one shingle."""
    n_words = np.diff(offsets)
    starts = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift - width]

    n_shingles = np.where(n_words > 0, np.maximum(1, n_words - width + 1), 0)
    text_indices = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_shingles)
    hashes = mix64(hashes[concat_ranges(starts[:-1], n_shingles)]) >> 64 - _HASH_BITS
    keys, counts = np.unique(text_indices << _HASH_BITS | hashes, return_counts=True)
    return Bags(
        (keys >> _HASH_BITS).view(np.int64), keys & (1 << _HASH_BITS) - 1, counts
    )


def band_keys(
    bags: Bags, n_bags: int, bands: int, rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash per band of each bag's signature, plus bag offsets. Empty bags have no keys."""
    is_nonempty = np.bincount(bags.owners, minlength=n_bags) > 0
    signatures = compute_signatures(bags, n_bags, bands * rows)[is_nonempty].view(
        np.uint64
    )
    keys = mix64(signatures).reshape(-1, rows).sum(axis=1)
    return keys.view(np.int64), lengths_to_offsets(is_nonempty * bands)


def as_sets(bags: Bags, n_bags: int) -> tuple[np.ndarray, np.ndarray]:
    """Expand bags into sets with one member per occurrence, returning the members and bag offsets.

    The Jaccard similarity of two such sets is the weighted Jaccard similarity of their bags.
    """
    occurrences = concat_ranges(0, bags.weights).view(np.uint64)
    members = np.repeat(bags.elements, bags.weights) + occurrences * GOLDEN_GAMMA
    sizes = np.bincount(bags.owners, bags.weights, n_bags).astype(np.int64)
    return members.view(np.int64), lengths_to_offsets(sizes)
