"""Find long repeated substrings in a shard of bytes using its Burrows-Wheeler transform (BWT).

The longest common prefixes (LCP) of adjacent suffixes are computed in order of increasing length by
breadth-first backward extension of suffix intervals (Beller, Gog, Ohlebusch and Schnattinger,
2013). The search stops at the minimum repeat length: suffixes still sharing an interval are
repeats. The shard is treated as cyclic, so no byte value has to be reserved as a sentinel.
"""

import numpy as np

from studylog.llm.arrays import differs_from_previous, lengths_to_offsets, concat_ranges

_INITIAL_DEPTH = 5


class SuffixIndex:
    """A shard's suffix ranks and LCP array, with LCP values capped at ``max_lcp``."""

    def __init__(self, data: np.ndarray, max_lcp: int) -> None:
        suffix_array = build_suffix_array(data, max_lcp)
        self._common = compute_bounded_lcp(data[suffix_array - 1], max_lcp)
        self._rank = np.empty_like(suffix_array)
        self._rank[suffix_array] = np.arange(len(suffix_array))

    def repeated(
        self, starts: np.ndarray, weights: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the windows whose weighted count among the given windows exceeds 1."""
        interval_ids = np.cumsum(self._common < length)[self._rank[starts]]
        return (np.bincount(interval_ids, weights) > 1)[interval_ids]


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` bytes."""
    keys = np.zeros(len(data), np.int64)
    for step in range(_INITIAL_DEPTH):
        keys = keys << 8 | np.roll(data, -step)
    index_bits = len(data).bit_length()
    sorted_depth = _INITIAL_DEPTH
    ranks = np.empty_like(keys)
    while True:
        order, sorted_keys = _sort_with_indices(keys, index_bits)
        is_new = differs_from_previous(sorted_keys)
        if sorted_depth >= depth or is_new.all():
            return order
        ranks[order] = np.cumsum(is_new)
        keys = ranks << index_bits | np.roll(ranks, -sorted_depth)
        sorted_depth = 2 * sorted_depth


def _sort_with_indices(
    keys: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and the sorted keys.

    Indices are packed into the keys when they fit, since sorting those is faster than `argsort`.
    """
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, packed >> index_bits


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Suffixes with a common prefix form an interval. If the interval of an ``n + 1``-byte prefix ends
    at a previously unseen boundary, the suffixes on either side of it share exactly ``n`` bytes.
    Only those intervals are extended further, so their total count is at most the number of
    suffixes.
    """
    rle_bwt = _RunLengthBWT(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[0] = 0
    starts, ends = np.array([0]), np.array([len(bwt)])
    for prefix_length in range(max_lcp):
        starts, ends = rle_bwt.extend_backward(starts, ends)
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = prefix_length
        if not len(ends):
            break
    return lcp[:-1]


class _RunLengthBWT:
    """A run-length encoded BWT. The LF mapping takes each run to a contiguous suffix range."""

    def __init__(self, bwt: np.ndarray) -> None:
        is_run_start = differs_from_previous(bwt)
        self._run_at = np.cumsum(is_run_start) - 1
        self._bounds = np.append(np.flatnonzero(is_run_start), len(bwt))
        run_values = bwt[is_run_start]
        order = np.argsort(run_values, kind="stable")
        is_first = differs_from_previous(run_values[order])
        self._shift, self._previous, self._next = (
            np.empty_like(order) for _ in range(3)
        )
        lf_starts = lengths_to_offsets(np.diff(self._bounds)[order])[:-1]
        self._shift[order] = lf_starts - self._bounds[order]
        self._previous[order] = np.where(is_first, -1, np.roll(order, 1))
        self._next[order] = np.where(
            np.roll(is_first, -1), len(run_values), np.roll(order, -1)
        )

    def extend_backward(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend disjoint intervals backward by each byte that precedes one of their suffixes.

        A byte's first run in an interval gives the new start, and its last run gives the new end.
        The new intervals are also disjoint, so sorting starts and ends separately aligns them.
        """
        first_run = self._run_at[starts]
        last_run = self._run_at[ends - 1]
        counts = last_run - first_run + 1
        runs = concat_ranges(first_run, counts)
        interval_idx = np.repeat(np.arange(len(counts)), counts)
        start_idx = np.flatnonzero(self._previous[runs] < first_run[interval_idx])
        end_idx = np.flatnonzero(self._next[runs] > last_run[interval_idx])
        clipped_starts = np.maximum(
            self._bounds[runs[start_idx]], starts[interval_idx[start_idx]]
        )
        clipped_ends = np.minimum(
            self._bounds[runs[end_idx] + 1], ends[interval_idx[end_idx]]
        )
        return np.sort(clipped_starts + self._shift[runs[start_idx]]), np.sort(
            clipped_ends + self._shift[runs[end_idx]]
        )
