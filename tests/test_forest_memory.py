"""Tests that a shard's trees are built in small batches of nodes to limit peak memory."""

import numpy as np

from affinity.kernels import forest
from tests.memory import measure_peak_memory


def test_batched_build_limits_peak_memory_and_matches_unbatched_build(monkeypatch):
    rng, n = np.random.default_rng(0), 36_000
    members = np.repeat(np.arange(n), 11)
    list_ids = (rng.integers(300, size=(n, 1)) + np.arange(11)).ravel()
    forest_args = rng.random((4, n)), members, list_ids
    batched, peak_bytes = measure_peak_memory(forest.Forest, *forest_args)
    assert peak_bytes < 90 * len(members)

    monkeypatch.setattr(forest, "_SORTED_AT_ONCE", len(members))
    unbatched = forest.Forest(*forest_args)
    nodes = np.arange(len(batched.size))
    assert np.array_equal(batched._members, unbatched._members)
    assert np.array_equal(batched.box(nodes), unbatched.box(nodes))
