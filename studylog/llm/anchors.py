"""Split texts into segments so that identical windows always get the same anchor.

A window's *anchor* is its minimizer: the smallest hash of any fixed-length substring, which depends
only on the window's bytes. A *segment* is a run of consecutive windows with the same anchor. Every
window is in exactly one segment, so duplicates can be detected per anchor without missing any.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from studylog.llm.arrays import GOLDEN_GAMMA, differs_from_previous, concat_ranges
from studylog.llm.tasks import CHUNK_BYTES

_BLOCK_SIZE = 15_000


class Segments(NamedTuple):
    """Each segment's text index, byte range in the concatenated texts, and anchor."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    may_repeat_itself: np.ndarray


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Iterator[Segments]:
    """Yield the segments of concatenated texts, processing a bounded number of windows at once."""
    span = window_size - anchor_length + 1
    for base in range(0, len(data) - window_size + 1, CHUNK_BYTES):
        hashes = _apply_sliding_window(
            _rolling_hashes,
            data[base : base + CHUNK_BYTES + window_size - 1],
            anchor_length,
        )
        anchors = _apply_sliding_window(_rolling_min, hashes, span)
        is_boundary = np.append(differs_from_previous(anchors), True)
        is_boundary[
            np.clip([offsets - base, offsets - base - window_size + 1], 0, len(anchors))
        ] = True
        boundaries = np.flatnonzero(is_boundary)

        # Only periodic text keeps the same anchor for more windows than a single occurrence spans.
        n_parts = -(-np.diff(boundaries) // span)
        starts = np.repeat(boundaries[:-1], n_parts) + concat_ranges(0, n_parts) * span
        ends = np.append(starts[1:], len(anchors)) + window_size - 1
        text_idx = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = base + ends <= offsets[text_idx + 1]
        text_idx = text_idx[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]

        nearby_hashes = sliding_window_view(
            np.pad(np.uint32(hashes), (0, span)), 2 * span - 1
        )[starts]
        may_repeat = (nearby_hashes == np.uint32(anchors[starts, None])).sum(
            axis=1, dtype=np.int32
        ) > 1
        yield Segments(
            text_idx,
            base + starts,
            base + ends,
            anchors[starts].view(np.int64),
            may_repeat,
        )


def _apply_sliding_window(
    func: Callable, values: np.ndarray, length: int
) -> np.ndarray:
    """Apply a rolling function over windows of ``length`` values, in CPU cache-sized blocks."""
    starts = range(0, len(values) - length + 1, _BLOCK_SIZE)
    return np.concatenate(
        [
            func(values[start : start + _BLOCK_SIZE + length - 1], length)
            for start in starts
        ]
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` bytes by repeatedly combining hashes of shorter windows."""
    span = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,)) * GOLDEN_GAMMA
    )
    while span < length:
        step = min(span, length - span)
        hashes ^= hashes >> 32
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
