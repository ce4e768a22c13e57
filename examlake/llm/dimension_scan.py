"""Nearest neighbour search within one block of vectors, reading as few dimensions as possible.

The method is from Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with
Reliable and Efficient Distance Comparison Operations" (2023). After a random rotation, the first d
of D dimensions hold about d / D of any squared distance. After each block of columns, a candidate
is pruned if its partial distance rejects the hypothesis that it lies within the query's radius.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Maximum number of array elements that a scan holds at once for its query-candidate pairs.
_WORKING_SET_SIZE = 2**22
# Rotated vectors are rounded, so each radius is widened by this fraction of itself and the query norm.
_ROUNDING_TOLERANCE = 1e-6


class VectorBlock(NamedTuple):
    """Stored vectors: their ids, rotated dimensions in column blocks, and original values."""

    ids: np.ndarray
    columns: Sequence[np.ndarray]
    vectors: np.ndarray


class QueryBatch(NamedTuple):
    """Query vectors, each with a search radius beyond which neighbours are not needed."""

    ids: np.ndarray
    rotated: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diffs = left - right
    return np.square(diffs, out=diffs).sum(axis=-1)


def _initial_radii(
    block: VectorBlock, queries: QueryBatch, partial_dists: np.ndarray, k: int
) -> np.ndarray:
    """Tighten each radius to the largest exact distance among the top k by partial distance."""
    if len(block.ids) <= k:
        return queries.radii
    seed_idx = np.argpartition(partial_dists, k, axis=1)[:, :k]
    exact_dists = _squared_distances(queries.vectors[:, None], block.vectors[seed_idx])
    exact_dists[block.ids[seed_idx] == queries.ids[:, None]] = np.inf
    return np.minimum(queries.radii, np.sqrt(exact_dists.max(axis=1)))


def prune_candidates(
    block: VectorBlock, queries: QueryBatch, k: int, epsilon: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the pairs that survive pruning, excluding self-matches.

    The probability of pruning a true neighbour decays exponentially in ``epsilon`` squared. With
    infinite ``epsilon``, only candidates whose partial distance already exceeds the radius are pruned.
    """
    first_columns, *remaining_columns = block.columns
    dims_read = first_columns.shape[1]
    total_dims = block.vectors.shape[1]
    partial_dists = _squared_distances(
        queries.rotated[:, None, :dims_read], first_columns
    )
    is_self_match = queries.ids[:, None] == block.ids
    partial_dists[is_self_match] = np.inf
    slack = _ROUNDING_TOLERANCE * np.linalg.norm(queries.vectors, axis=1)
    thresholds = (
        _initial_radii(block, queries, partial_dists, k) * (1 + _ROUNDING_TOLERANCE)
        + slack
    ) ** 2

    def threshold_ratio(num_dims: int) -> float:
        return min(1.0, num_dims / total_dims * (1 + epsilon / num_dims**0.5) ** 2)

    query_idx, row_idx = np.nonzero(
        (partial_dists <= thresholds[:, None] * threshold_ratio(dims_read))
        & ~is_self_match
    )
    partial_dists = partial_dists[query_idx, row_idx]
    for columns in remaining_columns:
        query_columns = np.ascontiguousarray(
            queries.rotated[:, dims_read : dims_read + columns.shape[1]]
        )
        partial_dists += _squared_distances(
            query_columns.take(query_idx, axis=0), columns.take(row_idx, axis=0)
        )
        dims_read += columns.shape[1]
        keep_idx = np.flatnonzero(
            partial_dists <= thresholds[query_idx] * threshold_ratio(dims_read)
        )
        query_idx = query_idx[keep_idx]
        row_idx = row_idx[keep_idx]
        partial_dists = partial_dists[keep_idx]
    return query_idx, row_idx


def nearest_in_block(
    block: VectorBlock, queries: QueryBatch, k: int, epsilon: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, neighbour ids and exact distances, up to k per query. Ties favour smaller ids."""
    chunk_size = max(1, _WORKING_SET_SIZE // block.vectors.size)
    results = []
    for start in range(0, len(queries.ids), chunk_size):
        chunk = QueryBatch(*(field[start : start + chunk_size] for field in queries))
        query_idx, row_idx = prune_candidates(block, chunk, k, epsilon)
        distances = np.sqrt(
            _squared_distances(chunk.vectors[query_idx], block.vectors[row_idx])
        )
        order = np.lexsort((block.ids[row_idx], distances, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        results.append(
            (chunk.ids[query_idx[top_k]], block.ids[row_idx[top_k]], distances[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))
