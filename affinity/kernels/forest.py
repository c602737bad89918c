"""Best-first search over k-d trees, vectorised across subjects."""

from collections.abc import Callable

import numpy as np

from affinity.kernels.arrays import (
    chunk_by_cost,
    iter_chunks,
    expand_ranges,
    search_sorted,
    positions_in_runs,
    find_run_starts,
)
from affinity.kernels.leaders import TopKCandidates

SUBJECT_BATCH_SIZE = 1024

_LEAF_SIZE = 16
_SORTED_AT_ONCE = 1 << 15
_TRAVERSAL_BATCH_SIZE = 4096
# Limit the frontier: when pruning is weak, open nodes per subject grow with the candidate count.
_OPEN_AT_ONCE = 1 << 16

BoundFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
VisitFn = Callable[[np.ndarray, np.ndarray], None]


class Forest:
    """One k-d tree per candidate list; a candidate may belong to several lists.

    Nodes are numbered breadth-first, with the roots in the order of ``lists``. Each node stores
    its ``list``, its ``size`` and the bounding ``box`` of its candidates.
    """

    def __init__(self, coordinates: np.ndarray, members: np.ndarray, lists: np.ndarray):
        """``coordinates`` has a row per axis; candidate ``members[i]`` is in list ``lists[i]``."""
        n = coordinates.shape[1]
        lists, self._members = np.divmod(np.sort(lists * n + members), n)
        start = find_run_starts(lists)
        size = np.diff(start, append=len(lists))
        self.lists = lists[start]

        # Measure boxes in rank space so that units and outliers don't decide the split axis.
        values, ranks = zip(
            *(np.unique(axis, return_inverse=True) for axis in coordinates)
        )
        ranks, cardinalities = np.array(ranks, np.int32), np.array(
            [[len(axis)] for axis in values]
        )
        sort_order = np.argsort(ranks, axis=1, kind="stable")
        position = np.argsort(sort_order, axis=1)

        def build_nodes(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
            """Sort each node's members along its widest axis and return the node metadata."""
            node, slot = expand_ranges(start, size)
            member = self._members[slot]
            offsets = np.cumsum(size) - size
            member_ranks = ranks.take(member, axis=1)
            low = np.minimum.reduceat(member_ranks, offsets, 1)
            high = np.maximum.reduceat(member_ranks, offsets, 1)
            axis = ((high - low) / cardinalities).argmax(axis=0)[node]
            sorted_positions = np.sort(node * n + position[axis, member]) - node * n
            self._members[slot] = sort_order[axis, sorted_positions]
            return start, size, np.minimum.reduceat(member, offsets), low, high

        node_batches = []
        while len(start):
            for batch in chunk_by_cost(size, _SORTED_AT_ONCE):
                node_batches.append(build_nodes(start[batch], size[batch]))
            start, size = start[size > _LEAF_SIZE], size[size > _LEAF_SIZE]
            start = np.column_stack([start, start + size // 2]).ravel()
            size = np.column_stack([size // 2, size - size // 2]).ravel()

        self._start, self.size, self._first, low, high = map(
            np.hstack, zip(*node_batches)
        )
        self._corners = [
            np.array(list(map(np.take, values, corner))) for corner in (low, high)
        ]
        self.list = lists[self._start]
        is_internal = self.size > _LEAF_SIZE
        self._left = np.where(
            is_internal, len(self.lists) + 2 * (np.cumsum(is_internal) - 1), -1
        )

    def box(self, node: np.ndarray) -> list[np.ndarray]:
        """Return each node's minimum and maximum coordinates, with a row per axis."""
        return [corner.take(node, axis=1) for corner in self._corners]

    def search(
        self,
        subject: np.ndarray,
        lists: np.ndarray,
        top_k: TopKCandidates,
        reach: BoundFn,
        visit: VisitFn,
    ) -> None:
        """Search list ``lists[i]`` for the best candidates of ``subject[i]``.

        ``reach(subject, node)`` returns an upper bound on a node's scores, and
        ``visit(subject, candidate)`` scores pairs and offers them to ``top_k``. Each is evaluated
        at most once per subject and node or list entry. Each round descends from a subject's
        highest-bound nodes, twice as many as in the previous round, until no node can improve its
        top k. If the frontier grows too large, half the subjects are deferred until the rest finish.
        """
        found, node = search_sorted(self.lists, lists)
        subject = subject[found]
        stack = [(subject, node, reach(subject, node), 1)]
        while stack:
            subject, node, bound, width = stack.pop()
            active = self._promising(subject, node, bound, top_k)
            min_candidate = self._first[node[active]]
            active = active[
                np.lexsort(
                    (node[active], min_candidate, -bound[active], subject[active])
                )
            ]
            if (
                len(active) > _OPEN_AT_ONCE
                and len(run_starts := find_run_starts(subject[active])) > 1
            ):
                halves = np.split(active, [run_starts[len(run_starts) // 2]])
                stack += [
                    (subject[half], node[half], bound[half], width) for half in halves
                ]
            elif len(active):
                should_expand = positions_in_runs(subject[active]) < width
                deferred = active[~should_expand]
                frontier = [(subject[deferred], node[deferred], bound[deferred])]
                for batch in iter_chunks(active[should_expand], _TRAVERSAL_BATCH_SIZE):
                    frontier += self._dive(
                        subject[batch], node[batch], top_k, reach, visit
                    )
                stack.append((*map(np.concatenate, zip(*frontier)), 2 * width))

    def _promising(
        self,
        subject: np.ndarray,
        node: np.ndarray,
        bound: np.ndarray,
        top_k: TopKCandidates,
    ) -> np.ndarray:
        best_case = self._first[node], top_k.grade(bound)
        return np.flatnonzero(top_k.is_worth_a_search(subject, *best_case))

    def _dive(
        self,
        subject: np.ndarray,
        node: np.ndarray,
        top_k: TopKCandidates,
        reach: BoundFn,
        visit: VisitFn,
    ) -> list[tuple]:
        """Follow the higher-bound child to a leaf, visit it, and return the skipped siblings."""
        siblings, leaves = [], []
        while len(subject):
            at_leaf = self._left[node] < 0
            leaves.append((subject[at_leaf], node[at_leaf]))
            subject = subject[~at_leaf]
            left = self._left[node[~at_leaf]]
            left_bound = reach(subject, left)
            right_bound = reach(subject, left + 1)
            siblings.append(
                (
                    subject,
                    left + (right_bound <= left_bound),
                    np.minimum(left_bound, right_bound),
                )
            )
            node = left + (right_bound > left_bound)
            active = self._promising(
                subject, node, np.maximum(left_bound, right_bound), top_k
            )
            subject, node = subject[active], node[active]
        subject, leaf = map(np.concatenate, zip(*leaves))
        leaf_idx, slot = expand_ranges(self._start[leaf], self.size[leaf])
        visit(subject[leaf_idx], self._members[slot])
        return siblings
