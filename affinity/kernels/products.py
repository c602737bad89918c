"""Maximum inner product search over one item shard for a task's users."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from affinity.kernels.arrays import (
    chunk_by_cost,
    iter_chunks,
    to_compact_matrix,
    expand_ranges,
    to_matrix,
    find_run_starts,
)
from affinity.kernels.leaders import TopKCandidates

# Sized so that a tile of scores fits in the CPU cache.
_TILE_SCORES = 1 << 19
_SEEN_BATCH_SIZE = 1 << 16
_ITEMS_PER_CLUSTER, _ITEMS_PER_GROUP = 1024, 512
_ROUNDING_MARGIN = 1e-12


class Balls(NamedTuple):
    """Bounding balls: the centre, radius and maximum vector norm of each item group."""

    centres: np.ndarray
    radii: np.ndarray
    longest: np.ndarray

    @classmethod
    def around(cls, groups: Iterable[np.ndarray]) -> "Balls":
        """Compute bounding balls one group at a time, so the groups need not all be in memory."""

        def compute_ball(group: np.ndarray) -> tuple:
            centre = group.mean(axis=0, dtype=float)
            return centre, _distances(group, centre).max(), _distances(group).max()

        return cls(*map(np.array, zip(*map(compute_ball, groups))))

    def reach(self, users: np.ndarray, sigmas: float) -> np.ndarray:
        """Return an upper bound on each user's score in each group.

        An item's offset from its centre, projected onto a user's direction, rarely exceeds
        ``sigmas`` times its per-axis RMS. The bound is guaranteed when ``sigmas`` is infinite.
        """
        norms = np.linalg.norm(users, axis=1, keepdims=True)
        radii = self.radii * min(1, sigmas / math.sqrt(users.shape[1]))
        bounds = np.minimum(
            users @ self.centres.T + norms * radii, norms * self.longest
        )
        return bounds + _ROUNDING_MARGIN * norms * self.longest


def fit_centres(vectors: np.ndarray, n: int, n_iterations: int = 5) -> np.ndarray:
    """Fit at most ``n`` centres with k-means, initialised from evenly spaced input rows."""
    centres = vectors[:: math.ceil(len(vectors) / n)].astype(float)
    for _ in range(n_iterations):
        groups = _group_indices(find_nearest_centres(vectors, centres))
        centres = np.array(
            [vectors[group].mean(axis=0, dtype=float) for group in groups]
        )
    return centres


def find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre."""
    half_sq_norms = (centres * centres).sum(axis=1) / 2
    batch_size = 1 + _TILE_SCORES // len(centres)
    score_tiles = (
        batch @ centres.T - half_sq_norms for batch in iter_chunks(vectors, batch_size)
    )
    return np.concatenate([tile.argmax(axis=1) for tile in score_tiles])


class ItemIndex:
    """A shard's items, clustered and split by norm into ``groups`` of indices into sorted ids."""

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        """Stream batches of ``id`` and ``factors``, so the index holds the only copy of the data."""
        ids = []

        def iter_factors() -> Iterator[pa.Array]:
            for batch in batches:
                # Copy the column; otherwise it keeps the whole batch in memory.
                ids.append(pa.concat_arrays([batch["id"]]))
                yield batch["factors"]

        self._vectors = to_compact_matrix(iter_factors())
        self._by_id = by_id = np.asarray(
            pc.sort_indices(pa.chunked_array(ids)), np.int64
        )
        self.items = pa.table({"id": pa.chunked_array(ids).take(by_id)})
        centres = fit_centres(
            self._vectors[by_id[::8]], math.ceil(len(by_id) / _ITEMS_PER_CLUSTER)
        )
        norms = _distances(self._vectors)[by_id]
        labels = find_nearest_centres(self._vectors, centres)[by_id]
        by_norm = (
            cluster[np.argsort(-norms[cluster], kind="stable")]
            for cluster in _group_indices(labels)
        )
        self.groups = [
            group
            for members in by_norm
            for group in iter_chunks(members, _ITEMS_PER_GROUP)
        ]
        self.balls = Balls.around(map(self.vectors, self.groups))

    def vectors(self, group: np.ndarray) -> np.ndarray:
        return self._vectors[self._by_id[group]]


def best_products(
    users: pa.Table,
    shard: pa.Table | ItemIndex,
    k: int,
    decimals: int,
    sigmas: float = math.inf,
) -> pa.Table:
    """Return each user's top ``k`` items in the shard by dot product.

    Users and items have ``id`` and ``factors``. Users also have a ``floor`` grade and an optional
    list of ``seen`` items to exclude. Each user's highest-bound item group is scored first, then
    any group whose upper bound (``Balls.reach``) meets the user's current top-k threshold.
    """
    index = ItemIndex(shard.to_batches()) if isinstance(shard, pa.Table) else shard
    items = index.items
    groups = index.groups
    balls = index.balls
    user_vectors = to_matrix(users["factors"])
    seen = _SeenPairs(users, items)
    top_k = TopKCandidates(np.asarray(users["floor"]), k, decimals)

    def score_group(user_rows: np.ndarray, group: np.ndarray) -> None:
        for tile in iter_chunks(user_rows, _TILE_SCORES // len(group)):
            scores = user_vectors[tile] @ index.vectors(group).astype(float).T
            seen.strike_out(scores, tile, group)
            row, column = _contenders(scores, top_k.bar(tile), k, 10.0**-decimals)
            top_k.offer(tile[row], group[column], scores[row, column])

    for batch in iter_chunks(np.arange(len(users)), 1 + _TILE_SCORES // len(groups)):
        bounds = balls.reach(user_vectors[batch], sigmas)
        best_group = bounds.argmax(axis=1)
        for rows in _group_indices(best_group):
            score_group(batch[rows], groups[best_group[rows[0]]])
        for group_idx in np.argsort(-balls.longest):
            eligible = (best_group != group_idx) & (
                bounds[:, group_idx] >= top_k.bar(batch)
            )
            score_group(batch[eligible], groups[group_idx])
    return top_k.table(users, items)


def _distances(vectors: np.ndarray, point: np.ndarray | float = 0.0) -> np.ndarray:
    """Compute each vector's distance to ``point``, in tiles to avoid copying the whole matrix."""
    tiles = iter_chunks(vectors, 1 + _TILE_SCORES // max(vectors.shape[1], 1))
    return np.concatenate(
        [np.linalg.norm(tile.astype(float) - point, axis=1) for tile in tiles]
    )


def _group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """Return an array of indices for each distinct key."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, find_run_starts(keys[order])[1:])


def _contenders(
    scores: np.ndarray, bar: np.ndarray, k: int, step: float
) -> tuple[np.ndarray, ...]:
    """Return the (row, column) indices of scores that may rank in their row's top ``k``."""
    if scores.shape[1] > k and np.isinf(bar).any():
        bar = np.maximum(bar, np.partition(scores, -k, axis=1)[:, -k] - 2 * step)
    meets_threshold = scores >= np.maximum(bar, np.finfo(float).min)[:, None]
    return np.divmod(np.flatnonzero(meets_threshold), scores.shape[1])


class _SeenPairs:
    """User-item pairs to exclude from recommendations."""

    def __init__(self, users: pa.Table, items: pa.Table):
        self._item = None
        if "seen" in users.column_names:
            self._item = np.asarray(
                pc.index_in(pc.list_flatten(users["seen"]), items["id"])
            )
            self._count = np.asarray(
                pc.fill_null(pc.list_value_length(users["seen"]), 0)
            )
            self._first = np.cumsum(self._count) - self._count
            self._column = np.full(len(items), -1)

    def strike_out(
        self, scores: np.ndarray, user_rows: np.ndarray, item_rows: np.ndarray
    ) -> None:
        if self._item is None:
            return
        starts = self._first[user_rows]
        counts = self._count[user_rows]
        self._column[item_rows] = np.arange(len(item_rows))
        for batch in chunk_by_cost(counts, _SEEN_BATCH_SIZE):
            row, entry = expand_ranges(starts[batch], counts[batch])
            column = self._column[self._item[entry]]
            scores[batch[row[column >= 0]], column[column >= 0]] = -np.inf
        self._column[item_rows] = -1
