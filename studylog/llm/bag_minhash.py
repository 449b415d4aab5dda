"""Vectorised BagMinHash signatures (Ertl, 2018) for batches of weighted sets.

Each integer unit of an element's weight, a *level*, has its own Poisson process whose points are
assigned to random slots. A signature stores the minimum point per slot, so the probability that two
bags match in a slot equals their weighted Jaccard similarity.

The per-level processes are the leaves of a tree. Each node holds the minimum point of its levels
and is split only if that point can still affect the signature, so large weights add little cost.
Random draws are seeded only by the element and the node, so they are identical across bags.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from studylog.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges

_SLOT_BITS = 24


class Bags(NamedTuple):
    """Distinct elements, each with its bag index and a weight from 1 to 2**31."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def subset(self, selector: np.ndarray) -> "Bags":
        """Select elements by boolean mask or index array."""
        return Bags(*(column[selector] for column in self))


def compute_signatures(
    bags: Bags, n_bags: int, n_slots: int, margin: float = 2.5
) -> np.ndarray:
    """Return a signature of ``n_slots`` points per bag. Empty bags get infinity in every slot.

    Points are drawn up to a time limit that fills all slots with a failure probability of
    ``exp(-margin)``. Bags with an empty slot are retried with double the limit, so the result does
    not depend on the margin.
    """
    signatures = np.full((n_bags, n_slots), np.inf)
    total_weights = np.maximum(np.bincount(bags.owners, bags.weights, n_bags), 1)
    limits = n_slots * (math.log(n_slots) + margin) / total_weights
    while len(bags.owners):
        for bag_idx, seeds, points in _iter_levels_within_limits(bags, limits):
            _record_points(signatures, bag_idx, seeds, points, limits)
        bags = bags.subset(np.isinf(signatures).any(axis=1)[bags.owners])
        limits = 2 * limits
    return signatures


def _iter_levels_within_limits(
    bags: Bags, limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the bag index, seed and first point of each level within its weight and time limit.

    The roots span the levels (0, 1], (1, 2], (2, 4], (4, 8] and so on. When a node is split, one
    child inherits its point, and the other's first point follows after an exponential waiting time.
    """
    n_roots = 1 + np.frexp(bags.weights - 1)[1]
    element_idx = np.repeat(np.arange(len(n_roots)), n_roots)
    high = 1 << concat_ranges(0, n_roots)
    low = high >> 1
    seeds = _derive_seeds(bags.elements[element_idx], low, high)
    points = _to_exponential(seeds) / (high - low)
    while len(element_idx):
        bag_idx = bags.owners[element_idx]
        is_active = (points <= limits[bag_idx]) & (low < bags.weights[element_idx])
        leaves = np.flatnonzero(is_active & (high - low == 1))
        yield bag_idx[leaves], seeds[leaves], points[leaves]

        parent = np.repeat(np.flatnonzero(is_active & (high - low > 1)), 2)
        is_upper = np.arange(len(parent)) % 2 == 1
        middle = (low[parent] + high[parent]) // 2
        inherits_point = (seeds[parent] & 1 == 1) == is_upper
        low = np.where(is_upper, middle, low[parent])
        high = np.where(is_upper, high[parent], middle)
        element_idx = element_idx[parent]
        seeds = _derive_seeds(bags.elements[element_idx], low, high)
        points = points[parent] + np.where(
            inherits_point, 0, _to_exponential(seeds) / (high - low)
        )


def _record_points(
    signatures: np.ndarray,
    bag_idx: np.ndarray,
    seeds: np.ndarray,
    points: np.ndarray,
    limits: np.ndarray,
) -> None:
    """Update the signatures in place, drawing points in growing batches up to each time limit."""
    cells = signatures.reshape(-1)
    n_slots = signatures.shape[1]
    n_drawn = 0
    while len(bag_idx):
        batch_size = 1 + n_drawn // 3
        draws = mix64(
            np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
            + seeds
        )
        slots = ((draws & (1 << _SLOT_BITS) - 1) * n_slots >> _SLOT_BITS).view(np.int64)
        times = np.vstack([points, _to_exponential(draws)])
        for step in range(batch_size):
            times[step + 1] += times[step]
        # Skip points beyond the limit, since an earlier one may not have been drawn yet.
        within_limit = times <= limits[bag_idx]
        valid_times = np.where(within_limit[:-1], times[:-1], np.inf)
        np.minimum.at(cells, (bag_idx * n_slots + slots).ravel(), valid_times.ravel())
        active = np.flatnonzero(within_limit[-1])
        bag_idx = bag_idx[active]
        seeds = seeds[active]
        points = times[-1, active]
        n_drawn += batch_size


def _derive_seeds(
    elements: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return mix64(elements + (low << 32 | high).view(np.uint64) * GOLDEN_GAMMA)


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    """Convert draws to Exp(1) samples, using only the bits that do not select a slot or child."""
    return -np.log(
        ((draws >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (_SLOT_BITS - 64)
    )
