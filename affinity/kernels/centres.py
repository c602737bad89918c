"""Nearest-centre search in 2D. Points and centres are arrays with two columns.

Distances are squared Euclidean, and ties go to the centre with the lowest index.
"""

import math

import numpy as np

from affinity.kernels.arrays import chunk_by_cost, expand_ranges, find_run_starts

_MAX_GRID_LINES = 96
_MAX_CENTRES_PER_CELL = 256
_PAIR_BATCH_SIZE = 1 << 18
_ROUNDING_MARGIN = 1 + 1e-9


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre and distance by brute force; suited to few centres."""
    x, y = np.ascontiguousarray(points.T)
    labels = np.zeros(len(points), np.int32)
    min_distance = np.full(len(points), np.inf)
    for centre_idx, (centre_x, centre_y) in enumerate(centres):
        distance = np.square(x - centre_x) + np.square(y - centre_y)
        np.putmask(labels, distance < min_distance, centre_idx)
        np.minimum(min_distance, distance, out=min_distance)
    return labels, min_distance


def compute_cluster_stats(
    points: np.ndarray, centres: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return each cluster's total weight and weighted sums of distance, x offset and y offset."""
    labels, distance = nearest(points, centres)
    offset = points - centres[labels]
    metrics = (np.ones(len(points)), distance, offset[:, 0], offset[:, 1])
    return np.column_stack(
        [np.bincount(labels, metric * weights, len(centres)) for metric in metrics]
    )


def compute_centre_shifts(stats: np.ndarray) -> np.ndarray:
    """Return each centre's shift to its cluster mean (0 if empty) from ``compute_cluster_stats``."""
    return stats[:, 2:] / np.maximum(stats[:, :1], 1)


def init_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, max_iterations: int, seed: int
) -> tuple[np.ndarray, int]:
    """Return up to ``k`` centres for weighted summary cells, and the number of iterations run.

    Centres are seeded with greedy k-means++ and refined with Lloyd's algorithm.
    """
    if len(cells) <= k:
        return cells, 0
    rng = np.random.default_rng([seed, k])
    selected = [rng.choice(len(cells), p=weights / weights.sum())]
    min_distance = np.square(cells - cells[selected[0]]).sum(axis=1)
    while len(selected) < k and (costs := weights * min_distance).sum() > 0:
        candidates = rng.choice(len(cells), 2 + int(math.log(k)), p=costs / costs.sum())
        trial_distances = [
            np.minimum(min_distance, nearest(cells, cells[[cell]])[1])
            for cell in candidates
        ]
        best_trial = int(
            np.argmin([distance @ weights for distance in trial_distances])
        )
        selected.append(candidates[best_trial])
        min_distance = trial_distances[best_trial]
    centres = cells[selected]
    for iteration in range(max_iterations):
        shifts = compute_centre_shifts(compute_cluster_stats(cells, centres, weights))
        if np.allclose(shifts, 0):
            return centres, iteration
        centres = centres + shifts
    return centres, max_iterations


class CentreGrid:
    """Grid index for exact nearest-centre search, with a short candidate list per cell.

    A centre is pruned from a cell if its minimum distance to the cell exceeds another centre's
    maximum distance. Cells widen away from the centres, and the outermost are unbounded. Cells
    with too many candidates share the list of all centres, which bounds the index size.
    """

    def __init__(self, centres: np.ndarray):
        _, unique_idx = np.unique(centres, axis=0, return_index=True)
        self._numbers = np.sort(unique_idx)
        self._x, self._y = np.ascontiguousarray(centres[self._numbers].T)
        self._lines = [_build_grid_lines(axis) for axis in (self._x, self._y)]
        (min_sq_x, max_sq_x), (min_sq_y, max_sq_y) = map(
            _squared_distance_bounds, self._lines, (self._x, self._y)
        )
        candidate_lists = [np.arange(len(unique_idx))]
        spans = []
        offset = len(unique_idx)
        for min_sq, max_sq in zip(min_sq_x, max_sq_x):
            threshold = (max_sq + max_sq_y).min(
                axis=1, keepdims=True
            ) * _ROUNDING_MARGIN
            for candidates in map(np.flatnonzero, min_sq + min_sq_y <= threshold):
                if len(candidates) > _MAX_CENTRES_PER_CELL:
                    spans.append((0, len(unique_idx)))
                else:
                    spans.append((offset, len(candidates)))
                    candidate_lists.append(candidates)
                    offset += len(candidates)
        self._starts, self._lengths = np.array(spans).T
        self._listed = np.concatenate(candidate_lists).astype(np.int32)

    def nearest(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centre and the distance to it."""
        column, row = map(np.searchsorted, self._lines, (x, y))
        cell = column * (len(self._lines[1]) + 1) + row
        labels = np.zeros(len(x), np.int64)
        min_distance = np.zeros(len(x))
        for batch in chunk_by_cost(self._lengths[cell], _PAIR_BATCH_SIZE):
            point, entry = expand_ranges(
                self._starts[cell[batch]], self._lengths[cell[batch]]
            )
            centre = self._listed[entry]
            distance = np.square(x[batch][point] - self._x[centre])
            distance += np.square(y[batch][point] - self._y[centre])
            min_distance[batch] = np.minimum.reduceat(distance, find_run_starts(point))
            nearest_pairs = np.flatnonzero(distance == min_distance[batch][point])
            labels[batch] = self._numbers[
                centre[nearest_pairs[find_run_starts(point[nearest_pairs])]]
            ]
        return labels, min_distance


def _build_grid_lines(values: np.ndarray) -> np.ndarray:
    n_lines = min(_MAX_GRID_LINES, 4 * math.isqrt(len(values)))
    quantiles = np.quantile(values, np.linspace(0, 1, n_lines), method="nearest")
    uniform = np.linspace(*np.quantile(values, [0.01, 0.99]), n_lines // 2)
    margins = (uniform[-1] - uniform[0]) / n_lines * 1.5 ** np.arange(12)
    return np.unique(
        np.concatenate(
            [uniform[0] - margins, quantiles, uniform, uniform[-1] + margins]
        )
    )


def _squared_distance_bounds(
    lines: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum squared distance from each grid interval to each value."""
    below = np.append(-np.inf, lines)[:, None] - values
    above = values - np.append(lines, np.inf)[:, None]
    return np.square(np.maximum(np.maximum(below, above), 0)), np.square(
        np.minimum(below, above)
    )
