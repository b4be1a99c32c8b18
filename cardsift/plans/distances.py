"""Per-task NumPy kernels that find the nearest neighbours between blocks of points.

Distance is Euclidean. If coordinates are missing, it is computed over those present in both points
and scaled up to the full number of dimensions. A matrix product prunes nearly all pairs, and exact
distances are computed only for the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCH_SCHEMA = "id long, needs int, neighbour_id long, neighbour_tag int, distance double, needed_value double"

_MATCH_DTYPE = [
    ("query", "i8"),
    ("distance", "f8"),
    ("id", "i8"),
    ("tag", "i4"),
    ("value", "f8"),
]
_PAIRS_PER_CHUNK = 2**19
_VECTORS_PER_BATCH = 2048
_SINGLE_PRECISION_RANGE = 1e15


class Points(NamedTuple):
    """A block of points; see `neighbours.as_points` for the fields."""

    id: np.ndarray
    tag: np.ndarray
    needs: np.ndarray
    vector: np.ndarray

    @classmethod
    def from_arrow(cls, block: pa.RecordBatch | pa.Table) -> Points:
        scalars = (np.asarray(block[name]) for name in ("id", "tag", "needs"))
        return cls(*scalars, to_matrix(block["vector"]))

    def take(self, indices: np.ndarray) -> Points:
        return Points(*(field[indices] for field in self))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length arrays to the rows of a matrix, replacing nulls with NaN."""
    flat = np.asarray(pc.list_flatten(vectors), dtype=float)
    return flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))


def chunk_slices(n_rows: int, n_candidates: int) -> Iterator[slice]:
    """Yield row slices that limit the size of the distance matrix against `n_candidates` points."""
    step = max(1, _PAIRS_PER_CHUNK // max(n_candidates, 1))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def batch_slices(n_rows: int) -> Iterator[slice]:
    """Yield row slices that limit memory use when copying one vector per row."""
    return (
        slice(i, i + _VECTORS_PER_BATCH) for i in range(0, n_rows, _VECTORS_PER_BATCH)
    )


def _rank_within_key(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based rank within its run of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def limit_duplicates(points: Points, limit: int) -> np.ndarray:
    """Return the row indices of the `limit` lowest ids for each distinct vector.

    Ties are broken by lowest id, so the remaining duplicates would never be selected.
    """
    vectors = np.ascontiguousarray(points.vector)
    _, groups = np.unique(
        vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True
    )
    order = np.lexsort((points.id, groups))
    return order[_rank_within_key(groups[order]) < limit]


def exact_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the distances between corresponding vectors of `left` and `right`."""
    sq_diffs = np.square(left - right)
    n_shared = np.count_nonzero(~np.isnan(sq_diffs), axis=-1)
    return np.sqrt(sq_diffs.shape[-1] / n_shared * np.nansum(sq_diffs, axis=-1))


def _pair_distances(
    queries: Points,
    candidates: Points,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute exact distances for index pairs, in batches to limit the memory for vector copies."""
    dists = np.empty(len(query_idx))
    for batch in batch_slices(len(query_idx)):
        dists[batch] = exact_distances(
            queries.vector[query_idx[batch]], candidates.vector[candidate_idx[batch]]
        )
    return dists


def squared_lower_bounds(
    left: np.ndarray, right: np.ndarray, dtype: type = np.float32
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield lower bounds on the squared distances from chunks of `left` to all of `right`.

    Uses |l|^2 + |r|^2 - 2 l.r, with the norms reduced by more than the maximum rounding error.
    Pairs with no coordinates in common get NaN.
    """
    for batch in batch_slices(len(left)):
        for rows, bounds in _lower_bounds(left[batch], right, dtype):
            start = batch.start + rows.start
            yield slice(start, start + len(bounds)), bounds


def _lower_bounds(
    left: np.ndarray, right: np.ndarray, dtype: type
) -> Iterator[tuple[slice, np.ndarray]]:
    n_dims = left.shape[1]
    origin = np.median(np.nan_to_num(right[:99]), axis=0)
    left_valid = ~np.isnan(left)
    right_valid = ~np.isnan(right)
    left = np.nan_to_num(left - origin)
    right = np.nan_to_num(right - origin)
    if max(np.abs(left).max(), np.abs(right).max()) > _SINGLE_PRECISION_RANGE:
        dtype = np.float64
    shrink_factor = 1 - 8 * (n_dims + 2) * float(np.finfo(dtype).eps)

    def norm_factors(
        vectors: np.ndarray, other_valid: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two factors of the squared norms over the other side's non-missing coordinates."""
        squares = shrink_factor * np.square(vectors)
        return (
            (squares.sum(axis=1), other_valid[:, 0])
            if other_valid.all()
            else (squares, other_valid)
        )

    left_norm, right_mask = norm_factors(left, right_valid)
    right_norm, left_mask = norm_factors(right, left_valid)
    lhs = np.column_stack([left, left_norm, left_mask]).astype(dtype)
    rhs = np.column_stack([-2 * right, right_mask, right_norm]).T.astype(
        dtype, order="C"
    )
    # If `right` has no missing values, one column can be broadcast across all of its points.
    right_indicator = (right_valid[:1] if right_valid.all() else right_valid).T.astype(
        dtype
    )
    has_missing = not (left_valid.all() and right_valid.all())
    for rows in chunk_slices(len(left), len(right)):
        bounds = lhs[rows] @ rhs
        if has_missing:
            n_shared = left_valid[rows] @ right_indicator
            bounds *= n_dims / np.where(n_shared > 0, n_shared, np.nan)
        yield rows, bounds


def _candidate_pairs(
    queries: Points, candidates: Points, radius: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs that include each query's `k` nearest candidates within its radius."""
    is_missing = np.isnan(candidates.vector).T
    has_missing = is_missing.any()
    for rows, bounds in squared_lower_bounds(queries.vector, candidates.vector):
        if has_missing:
            bounds[
                is_missing[queries.needs[rows]] & (queries.needs[rows, None] >= 0)
            ] = np.nan
        in_radius = bounds <= _squared_limit(radius[rows], bounds.dtype)
        if np.count_nonzero(in_radius) > 8 * k * len(in_radius):
            to_prune = np.flatnonzero(in_radius.sum(axis=1) > k)
            nearest = np.argpartition(bounds[to_prune], k, axis=1)[:, :k]
            pairs = (to_prune + rows.start).repeat(k), nearest.ravel()
            dists = _pair_distances(queries, candidates, *pairs).reshape(nearest.shape)
            in_radius[to_prune] &= bounds[to_prune] <= _squared_limit(
                dists.max(axis=1), bounds.dtype
            )
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(in_radius), in_radius.shape[1]
        )
        yield query_idx + rows.start, candidate_idx


def _squared_limit(radius: np.ndarray, dtype: np.dtype) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (np.square(radius[:, None]) + np.finfo(dtype).tiny).astype(dtype)


def _candidate_sets(blocks: Iterable[pa.RecordBatch], copies: int) -> Iterator[Points]:
    """Split each block into complete points and incomplete ones, which cost more to compare."""
    for block in filter(len, blocks):
        points = Points.from_arrow(block)
        rows = limit_duplicates(points, copies)
        has_missing = np.isnan(points.vector).any(axis=1)[rows]
        yield from map(
            points.take, filter(len, (rows[~has_missing], rows[has_missing]))
        )


def _top_k(matches: np.ndarray, k: int) -> np.ndarray:
    matches = matches[
        np.lexsort((matches["id"], matches["distance"], matches["query"]))
    ]
    return matches[_rank_within_key(matches["query"]) < k]


def find_nearest_matches(
    queries: Points,
    blocks: Iterable[pa.RecordBatch],
    k: int,
    skip_self: bool,
    radius: np.ndarray,
) -> pa.RecordBatch:
    """Return each query's `k` nearest candidates across all blocks, breaking ties by lowest id.

    Candidates outside a query's `radius` may be omitted. The radius shrinks as matches are
    found, so later blocks cost little more than their matrix product.
    """
    best = np.empty(0, _MATCH_DTYPE)
    radius = radius.copy()
    for candidates in _candidate_sets(blocks, k + 1):
        match_chunks = [best]
        for query_idx, candidate_idx in _candidate_pairs(
            queries, candidates, radius, k + 1
        ):
            matches = np.empty(len(query_idx), _MATCH_DTYPE)
            matches["query"] = query_idx
            matches["distance"] = _pair_distances(
                queries, candidates, query_idx, candidate_idx
            )
            matches["id"], matches["tag"] = (
                candidates.id[candidate_idx],
                candidates.tag[candidate_idx],
            )
            matches["value"] = candidates.vector[
                candidate_idx, queries.needs[query_idx]
            ]
            if skip_self:
                matches = matches[matches["id"] != queries.id[query_idx]]
            match_chunks.append(_top_k(matches, k))
        best = _top_k(np.concatenate(match_chunks), k)
        kth_matches = best[_rank_within_key(best["query"]) == k - 1]
        radius[kth_matches["query"]] = kth_matches["distance"]

    needs = queries.needs[best["query"]]
    return pa.record_batch(
        {
            "id": queries.id[best["query"]],
            "needs": needs,
            "neighbour_id": best["id"].copy(),
            "neighbour_tag": best["tag"].copy(),
            "distance": best["distance"].copy(),
            "needed_value": pa.array(best["value"].copy(), mask=needs < 0),
        }
    )
