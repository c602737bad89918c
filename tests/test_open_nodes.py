"""Test that match search bounds the number of open nodes even when pruning is ineffective."""

import numpy as np
import pyarrow as pa

from affinity.functions.scoring import ScoringConfig
from affinity.kernels import forest
from affinity.kernels.leaders import TopKCandidates
from affinity.kernels.matches import best_matches
from tests.memory import measure_peak_memory, generate_random_profiles


def test_peak_memory_is_bounded_when_every_leaf_is_visited():
    n_subjects, n_points = 1024, 32_768
    points = np.random.default_rng(0).random((4, n_points))
    trees = forest.Forest(points, np.arange(n_points), np.zeros(n_points, np.int64))
    top_k = TopKCandidates(np.ones(n_subjects), 1, 9)
    visit_counts = np.zeros(n_subjects, np.int64)

    def compute_upper_bound(subject_indices: np.ndarray, _: np.ndarray) -> np.ndarray:
        return np.ones(len(subject_indices))

    def count_visits(subject_indices: np.ndarray, _: np.ndarray) -> None:
        visit_counts[:] += np.bincount(subject_indices, minlength=n_subjects)

    subject_tree_pairs = np.arange(n_subjects), np.zeros(n_subjects, np.int64)
    _, peak_bytes = measure_peak_memory(
        trees.search, *subject_tree_pairs, top_k, compute_upper_bound, count_visits
    )
    assert (visit_counts == n_points).all()
    assert peak_bytes < 25e6


def test_open_node_limit_does_not_change_matches(monkeypatch):
    def search() -> pa.Table:
        return best_matches(
            generate_random_profiles(40, 3, 5),
            generate_random_profiles(900, 3, 5),
            ScoringConfig(),
            10,
        )

    expected = search()
    monkeypatch.setattr(forest, "_OPEN_AT_ONCE", 8)
    assert search() == expected
