"""Random projection trees, searched with a single priority queue shared by the whole forest."""

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete binary trees with one random direction per level and one threshold per node.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``. A leaf's *cost* for a
    point is the sum of squared margins over the splits where its path branches away from the point.
    """

    directions: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, n_trees: int, depth: int, seed: int) -> "Forest":
        """Build trees of the given ``depth``, splitting each node at its median projection."""
        directions = np.random.default_rng(seed).normal(
            size=(n_trees, depth, points.shape[1])
        )
        thresholds = np.zeros((n_trees, 1 << depth))
        for tree in range(n_trees):
            nodes = np.ones(len(points), np.intp)
            for projections in directions[tree] @ points.T:
                ordered = projections[np.lexsort((projections, nodes))]
                split_nodes, sizes = np.unique(nodes, return_counts=True)
                offsets = np.cumsum(sizes) - sizes
                middle_sums = (
                    ordered[offsets + (sizes - 1) // 2] + ordered[offsets + sizes // 2]
                )
                thresholds[tree, split_nodes] = middle_sums / 2
                nodes = 2 * nodes + (projections > thresholds[tree, nodes])
        return cls(directions, thresholds)

    @property
    def n_leaves(self) -> int:
        """The number of leaves per tree."""
        return self.thresholds.shape[1]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's zero-based leaf index, with one row per tree."""
        nodes = np.ones((len(self.directions), len(points)), np.intp)
        for directions in self.directions.swapaxes(0, 1):
            thresholds = np.take_along_axis(self.thresholds, nodes, axis=1)
            nodes = 2 * nodes + (directions @ points.T > thresholds)
        return nodes - self.n_leaves

    def costs(self, point: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Compute each leaf's cost for ``point``. ``leaves`` has one row per tree."""
        nodes = leaves.astype(np.intp) + self.n_leaves
        costs = np.zeros(leaves.shape)
        for projections in (self.directions @ point).T[::-1]:
            nodes, is_right = np.divmod(nodes, 2)
            margins = projections[:, None] - np.take_along_axis(
                self.thresholds, nodes, axis=1
            )
            costs += margins * margins * ((margins > 0) != is_right)
        return costs


class LeafQueue:
    """A priority queue of a query point's unvisited nodes across all trees, ordered by cost.

    Entries are popped in batches so that the work can be vectorized with numpy.
    """

    def __init__(self, forest: Forest, point: np.ndarray):
        self._forest = forest
        self._heights = (forest.directions @ point).T
        self._trees = np.arange(len(forest.directions))
        self._nodes, self._costs = np.ones_like(self._trees), np.zeros(len(self._trees))

    def cost_of(self, rank: int) -> float:
        """Return the cost at zero-based ``rank`` (clamped to the last), or infinity if empty."""
        rank = min(rank, len(self._costs) - 1)
        return np.partition(self._costs, rank)[rank] if rank >= 0 else np.inf

    def pop(self, max_cost: float) -> np.ndarray:
        """Remove all remaining leaves costing up to ``max_cost`` and return their global indices.

        An internal node within the limit is replaced by its children. The near child inherits its
        cost; the far child has a higher cost and stays queued unless it is also within the limit.
        """
        trees = self._trees
        nodes = self._nodes
        costs = self._costs
        for level, projections in enumerate(self._heights):
            idx = np.flatnonzero((nodes >> level == 1) & (costs <= max_cost))
            margins = (
                projections[trees[idx]]
                - self._forest.thresholds[trees[idx], nodes[idx]]
            )
            nodes[idx] = near = 2 * nodes[idx] + (margins > 0)
            trees = np.concatenate([trees, trees[idx]])
            nodes = np.concatenate([nodes, near ^ 1])
            costs = np.concatenate([costs, costs[idx] + margins * margins])
        pending = costs > max_cost
        self._trees, self._nodes, self._costs = (
            trees[pending],
            nodes[pending],
            costs[pending],
        )
        return ((trees - 1) * self._forest.n_leaves + nodes)[~pending]
