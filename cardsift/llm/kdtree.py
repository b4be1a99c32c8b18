"""KD-tree for batched k-nearest-neighbour search over one shard of integer vectors."""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_SIZE = 128
LOWEST, HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Metric:
    """A similarity metric in which higher scores mean closer points.

    `scores(queries, points)` returns pairwise scores, and `bounds(queries, low, high)` returns
    an upper bound on each query's score within a bounding box.
    """

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bounds: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)


INNER_PRODUCT = Metric(
    scores=lambda queries, points: queries @ points.T,
    bounds=lambda queries, low, high: queries @ low
    + np.maximum(queries, 0) @ (high - low),
)
# The score is the negative squared distance.
EUCLIDEAN = Metric(
    scores=lambda queries, points: (
        2 * queries @ points.T
        - _squared_norms(points)
        - _squared_norms(queries)[:, None]
    ),
    bounds=lambda queries, low, high: -_squared_norms(
        queries - np.clip(queries, low, high)
    ),
)


@dataclass(frozen=True)
class _Node:
    """A tree node with its points' minimum bounding box, smallest ID, and zero or two children."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    least_id: int
    children: tuple[_Node, ...]


class TopKResults:
    """Running top-k (score, id) pairs per query, ordered by descending score, then ascending ID.

    All k slots are initialized to the query's floor (the k-th best result found elsewhere), so only
    better candidates are accepted. `is_found` distinguishes real results from these placeholders.
    """

    def __init__(self, k: int, floor_scores: np.ndarray, floor_ids: np.ndarray):
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self.is_found = np.zeros(self.ids.shape, bool)

    def admits(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the `scores` (one row per query) that outrank the k-th best result."""
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def offer(
        self,
        query_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        allowed: np.ndarray,
    ):
        """Merge the allowed entries of `scores` (one column per ID in `ids`) into the top k."""
        k = self.ids.shape[1]
        accepted = self.admits(query_indices, scores, ids) & allowed
        changed = accepted.any(axis=1)
        query_indices = query_indices[changed]
        scores = np.where(accepted, scores, LOWEST)[changed]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        is_found = np.hstack([self.is_found[query_indices], accepted[changed]])
        scores = np.hstack([self.scores[query_indices], scores])
        order = np.lexsort((ids, ~scores))[:, :k]
        for target, merged in (
            (self.scores, scores),
            (self.ids, ids),
            (self.is_found, is_found),
        ):
            target[query_indices] = np.take_along_axis(merged, order, axis=1)


class KDTree:
    """KD-tree split at the median of the widest dimension, with up to `leaf_size` points per leaf."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        self._ids = ids
        self._points = points
        self._leaf_size = leaf_size
        self._root = self._grow(np.argsort(ids))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        top_k: TopKResults,
        metric: Metric,
    ) -> int:
        """Update `top_k` in place, excluding self-matches, and return the number of pairs scored.

        Nodes are visited best-first by upper bound. A node is pruned for a query once its bounding
        box cannot beat that query's k-th best result, and is skipped if pruned for all queries.
        """
        queue, tie_breaker, n_scored = [], count(), 0

        def enqueue(node: _Node, active: np.ndarray) -> None:
            bounds = _as_long(metric.bounds(queries[active], node.low, node.high))
            heapq.heappush(
                queue, (-int(bounds.max()), next(tie_breaker), node, active, bounds)
            )

        enqueue(self._root, np.arange(len(queries)))
        while queue:
            _, _, node, active, bounds = heapq.heappop(queue)
            active = active[top_k.admits(active, bounds[:, None], node.least_id)[:, 0]]
            if not len(active):
                continue
            for child in node.children:
                enqueue(child, active)
            if not node.children:
                ids = self._ids[node.rows]
                scores = _as_long(
                    metric.scores(queries[active], self._points[node.rows])
                )
                top_k.offer(active, scores, ids, allowed=ids != query_ids[active, None])
                n_scored += scores.size
        return n_scored

    def _grow(self, rows: np.ndarray) -> _Node:
        points = self._points[rows]
        low = points.min(axis=0)
        high = points.max(axis=0)
        children = ()
        if len(rows) > self._leaf_size:
            sorted_rows = rows[
                np.argsort(points[:, np.argmax(high - low)], kind="stable")
            ]
            children = tuple(map(self._grow, np.array_split(sorted_rows, 2)))
        return _Node(rows, low, high, self._ids[rows].min(), children)


def cast_to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast integer matrices to float64 if all scores stay exact, otherwise to Python integers."""
    max_abs = max(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    fits_float64 = 4 * max_abs**2 * matrices[0].shape[1] < 2**53
    return [
        matrix.astype(np.float64 if fits_float64 else object) for matrix in matrices
    ]


def _as_long(values: np.ndarray) -> np.ndarray:
    if values.dtype == object:
        values = np.clip(values, LOWEST + 1, HIGHEST)
    return values.astype(np.int64)
