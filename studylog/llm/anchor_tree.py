"""Top-k inner product search within score windows for many anchors, with spanning tree pruning.

By Cauchy-Schwarz, a candidate's scores for two anchors differ by at most the distance between the
anchors times the candidate's norm. While traversing a minimum spanning tree of the anchors, each
child derives score bounds from its parent and only scores candidates whose bounds overlap a window.
"""

from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
FULL_SCORE_RANGE = (NO_SCORE + 1, np.iinfo(np.int64).max)

# Below this limit, float64 sums of integers are exact and several times faster than int64 sums.
_FLOAT64_EXACT_LIMIT = 2.0**52

# Edges are padded by this fraction of their endpoints' norms to absorb rounding errors in bounds.
_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """Labelled integer vectors, one per row of ``values``."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    def norms(self) -> np.ndarray:
        """Return the L2 norm of each vector."""
        return np.linalg.norm(self.values, axis=1)


class AnchorTree:
    """A minimum spanning tree over the anchors, rooted at the first anchor.

    Attributes:
        order: Pre-order traversal that visits each node's largest subtree last. Releasing a
            parent's state at its last child keeps only O(log n) parents in memory.
    """

    def __init__(self, anchors: Vectors) -> None:
        self.anchors = anchors
        points = anchors.values.astype(np.float64)
        norms = anchors.norms()
        self.parents, insertion_order = _build_minimum_spanning_tree(points)
        distances = np.linalg.norm(points - points[self.parents], axis=1)
        self.edges = distances + _TOLERANCE * (norms + norms[self.parents])
        self.largest_norm = norms.max()

        subtree_sizes = np.ones(len(points), int)
        children = [[] for _ in points]
        for node in reversed(insertion_order[1:]):
            subtree_sizes[self.parents[node]] += subtree_sizes[node]
            children[self.parents[node]].append(node)
        self.n_children = np.array([len(child_nodes) for child_nodes in children])
        self.order, stack = [], [0]
        while stack:
            self.order.append(node := stack.pop())
            stack += sorted(children[node], key=subtree_sizes.__getitem__, reverse=True)


def _build_minimum_spanning_tree(points: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Run Prim's algorithm and return each point's parent and the insertion order."""
    squared_norms = (points**2).sum(axis=1)
    parents = np.zeros(len(points), int)
    min_distances = np.full(len(points), np.inf)
    is_unvisited = np.ones(len(points), bool)
    insertion_order = []
    for _ in points:
        insertion_order.append(node := int(min_distances.argmin()))
        is_unvisited[node], min_distances[node] = False, np.inf
        distances = squared_norms + squared_norms[node] - 2 * (points @ points[node])
        is_closer = is_unvisited & (distances < min_distances)
        min_distances[is_closer], parents[is_closer] = distances[is_closer], node
    return parents, insertion_order


class WindowSearch:
    """Tracks the running top-k candidates for each window of each anchor.

    Candidates are ranked by descending score, with ties broken by ascending id. Once a window is
    full, its lower bound rises to its lowest score, so later batches are pruned more aggressively.

    Args:
        tree: The spanning tree of the anchors.
        windows: Inclusive minimum and maximum scores, of shape (anchors, windows, 2).
        count: The number of candidates to keep per window.
        same_label: If true, candidates must have the anchor's label; otherwise a different one.
    """

    def __init__(
        self, tree: AnchorTree, windows: np.ndarray, count: int, same_label: bool
    ) -> None:
        self._tree, self._same_label = tree, same_label
        self._lows = windows[..., 0].copy()
        self._highs = windows[..., 1]
        self.scores = np.full((*self._lows.shape, count), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.n_scored = 0

    def offer(self, candidates: Vectors) -> None:
        """Traverse the tree with a batch of candidates and update the top-k results."""
        tree, norms = self._tree, candidates.norms()
        fits_float64 = norms.max(initial=0) * tree.largest_norm < _FLOAT64_EXACT_LIMIT
        values = candidates.values.astype(np.float64 if fits_float64 else np.int64)
        signed_norms = np.array([-norms, norms])
        n_unvisited = tree.n_children.copy()
        cache = {}
        for node in tree.order:
            if node == 0:
                bounds = np.repeat([[-np.inf], [np.inf]], len(norms), axis=1)
            else:
                parent = tree.parents[node]
                n_unvisited[parent] -= 1
                parent_bounds = (
                    cache[parent] if n_unvisited[parent] else cache.pop(parent)
                )
                bounds = parent_bounds + tree.edges[node] * signed_norms
            rows = self._worth_scoring(node, candidates, *bounds)
            if len(rows):
                scores = values.take(rows, axis=0) @ tree.anchors.values[node].astype(
                    values.dtype
                )
                bounds[0, rows] = bounds[1, rows] = scores
                self._keep_best(node, candidates.ids[rows], scores.astype(np.int64))
                self.n_scored += len(rows)
            if tree.n_children[node]:
                cache[node] = bounds

    def _worth_scoring(
        self,
        node: int,
        candidates: Vectors,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> np.ndarray:
        """Return indices of eligible candidates whose score bounds overlap an anchor's window."""
        anchors = self._tree.anchors
        is_nonempty = self._lows[node] <= self._highs[node]
        lows = self._lows[node, is_nonempty, None].astype(np.float64)
        highs = self._highs[node, is_nonempty, None].astype(np.float64)
        overlaps = ((upper_bounds >= lows) & (lower_bounds <= highs)).any(axis=0)
        is_eligible = (candidates.labels == anchors.labels[node]) == self._same_label
        return np.flatnonzero(
            overlaps & is_eligible & (candidates.ids != anchors.ids[node])
        )

    def _keep_best(self, node: int, ids: np.ndarray, scores: np.ndarray) -> None:
        in_window = (scores >= self._lows[node, :, None]) & (
            scores <= self._highs[node, :, None]
        )
        for window in np.flatnonzero(in_window.any(axis=1)):
            all_scores = np.concatenate(
                [self.scores[node, window], scores[in_window[window]]]
            )
            all_ids = np.concatenate([self.ids[node, window], ids[in_window[window]]])
            top_k = np.lexsort((all_ids, ~all_scores))[: self.scores.shape[2]]
            self.scores[node, window], self.ids[node, window] = (
                all_scores[top_k],
                all_ids[top_k],
            )
            self._lows[node, window] = max(
                self._lows[node, window], all_scores[top_k[-1]]
            )
