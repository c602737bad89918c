"""Task-local dominance sums: totals over the points strictly below a query on every axis."""

import math

import numpy as np


def compute_dominance_sums(
    points: np.ndarray, weights: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Sum the weights of the points each query strictly dominates. Inputs have a column per item.

    One rank is less than another if and only if it has a 0 at the highest bit where they differ.
    Each axis is therefore handled by grouping on the higher bits, once per bit, and the last axis
    by prefix sums. This takes O(n log n) per combination of bits instead of O(n^2).
    """
    if not points.size or not queries.size:
        return np.zeros((len(weights), queries.shape[1]))
    values, ranks = zip(*(np.unique(axis, return_inverse=True) for axis in points))
    if math.prod(len(axis) + 1 for axis in values) >= 1 << 62:
        halves = (slice(0, None, 2), slice(1, None, 2))
        return sum(
            compute_dominance_sums(points[:, half], weights[:, half], queries)
            for half in halves
        )
    axes = np.argsort([len(axis) for axis in values])
    query_ranks = np.array(
        [np.searchsorted(values[axis], queries[axis]) for axis in axes]
    )
    axis_sizes = [len(values[axis]) + 1 for axis in axes]
    return _grouped_dominance_sums(
        np.array(ranks)[axes], 0, weights, query_ranks, 0, axis_sizes
    )


def _grouped_dominance_sums(
    ranks: np.ndarray,
    point_group: np.ndarray | int,
    weights: np.ndarray,
    query_ranks: np.ndarray,
    query_group: np.ndarray | int,
    axis_sizes: list[int],
) -> np.ndarray:
    """Compute dominance sums over only the points in each query's group."""
    if len(axis_sizes) == 1:
        keys = point_group * axis_sizes[0] + ranks[0]
        order = np.argsort(keys)
        prefix_sums = np.zeros((len(weights), len(keys) + 1))
        np.cumsum(weights.take(order, axis=1), axis=1, out=prefix_sums[:, 1:])
        key_bounds = np.broadcast_arrays(
            query_group * axis_sizes[0], query_group * axis_sizes[0] + query_ranks[0]
        )
        start, end = np.searchsorted(keys[order], key_bounds)
        return prefix_sums.take(end, axis=1) - prefix_sums.take(start, axis=1)
    sums = np.zeros((len(weights), query_ranks.shape[1]))
    for bit in range(axis_sizes[0].bit_length()):
        point_idx = np.flatnonzero((ranks[0] >> bit) & 1 == 0)
        query_idx = np.flatnonzero((query_ranks[0] >> bit) & 1 == 1)
        if len(point_idx) and len(query_idx):
            sums[:, query_idx] += _grouped_dominance_sums(
                ranks[1:].take(point_idx, axis=1),
                (point_group * axis_sizes[0] + (ranks[0] >> (bit + 1)))[point_idx],
                weights.take(point_idx, axis=1),
                query_ranks[1:].take(query_idx, axis=1),
                (query_group * axis_sizes[0] + (query_ranks[0] >> (bit + 1)))[
                    query_idx
                ],
                axis_sizes[1:],
            )
    return sums
