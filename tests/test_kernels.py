"""Test the task-level kernels against brute-force reference implementations."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity.functions.scoring import MICROS_PER_HOUR, ScoringConfig
from affinity.kernels.centres import CentreGrid, nearest
from affinity.kernels.dominance import compute_dominance_sums
from affinity.kernels.extremes import find_worst_matches
from affinity.kernels.matches import best_matches
from affinity.kernels.products import best_products
from affinity.operators import shards

seeds = st.integers(0, 2**32)
sizes = st.sampled_from([1, 2, 17, 120, 400])
fast_settings = settings(
    max_examples=25, deadline=None, derandomize=True, database=None
)


def generate_profiles(rng: random.Random, n: int) -> pa.Table:
    vocabulary = rng.choice(["", "abc", "abcdefghijklmnop"])
    entry_type = pa.struct([("keyword", pa.string()), ("weight", pa.float64())])

    def generate_keywords() -> list[tuple]:
        words = rng.sample(vocabulary, rng.randint(0, min(4, len(vocabulary))))
        return [(word, rng.choice([1, 1, 2, 3, 0, -1, rng.random()])) for word in words]

    def generate_column(*generators) -> list:
        return [rng.choice(generators)() for _ in range(n)]

    time_generators = (
        lambda: rng.randrange(12) * MICROS_PER_HOUR,
        lambda: rng.randrange(40 * MICROS_PER_HOUR),
    )
    coord_generators = [
        lambda: float(rng.randrange(4)),
        lambda: rng.uniform(-3, 3),
    ] * 9 + [lambda: 1e6]
    return pa.table(
        {
            "id": [f"r{i}" for i in rng.sample(range(n), n)],
            "keywords": pa.array(
                generate_column(generate_keywords), pa.list_(entry_type)
            ),
            **{name: generate_column(*time_generators) for name in ("starts", "ends")},
            **{name: generate_column(*coord_generators) for name in ("lat", "lng")},
            "floor": [1.0] * n,
        }
    )


def grade(score: float) -> int:
    return math.floor(score * 1e9 + 0.5)


def compute_cosine_similarity(subject: dict, candidate: dict) -> tuple[float, int]:
    left, right = (
        {entry["keyword"]: entry["weight"] for entry in profile["keywords"]}
        for profile in (subject, candidate)
    )
    shared = left.keys() & right.keys()
    norm_product = math.hypot(*(left[k] for k in shared)) * math.hypot(
        *(right[k] for k in shared)
    )
    return (
        sum(left[k] * right[k] for k in shared) / norm_product if norm_product else 0.0
    ), len(shared)


def score(subject: dict, candidate: dict) -> float:
    s1 = subject["starts"]
    e1 = subject["ends"]
    s2 = candidate["starts"]
    e2 = candidate["ends"]
    time_score = float(s2 >= s1 and e2 <= e1)
    if s1 < s2 < e1 < e2:
        time_score = (e1 - s2) // MICROS_PER_HOUR * MICROS_PER_HOUR / (e2 - s2)
    elif s2 < s1 < e2 < e1:
        time_score = (e2 - s1) // MICROS_PER_HOUR * MICROS_PER_HOUR / (e1 - s1)
    squared_distance = (subject["lat"] - candidate["lat"]) ** 2 + (
        subject["lng"] - candidate["lng"]
    ) ** 2
    location_score = (
        1 / (1 + squared_distance) if candidate["lat"] and candidate["lng"] else 0.0
    )
    return (
        0.5 * compute_cosine_similarity(subject, candidate)[0]
        + 0.2 * time_score
        + 0.3 * location_score
    )


def rank_positive_candidates(subject: dict, candidates: list[dict]) -> list[str]:
    ranked = sorted(
        (-grade(score(subject, candidate)), candidate["id"]) for candidate in candidates
    )
    return [candidate_id for negated_score, candidate_id in ranked if negated_score < 0]


def get_subject_values(
    matches: pa.Table, subject: dict, column: str = "candidate_id"
) -> list:
    return matches.filter(pa.compute.equal(matches["subject_id"], subject["id"]))[
        column
    ].to_pylist()


@fast_settings
@given(seeds, sizes)
def test_pruned_search_matches_brute_force(seed, n):
    rng = random.Random(seed)
    subjects = generate_profiles(rng, 25)
    candidates = generate_profiles(rng, n)
    matches = best_matches(subjects, candidates, ScoringConfig(), 10)
    candidate_rows = candidates.to_pylist()
    for subject in subjects.to_pylist():
        assert (
            get_subject_values(matches, subject)
            == rank_positive_candidates(subject, candidate_rows)[:10]
        )


@fast_settings
@given(seeds, sizes)
def test_find_worst_matches_returns_lowest_positive_matches_and_positive_count(seed, n):
    rng = random.Random(seed)
    subjects = generate_profiles(rng, 25)
    candidates = generate_profiles(rng, n)
    matches = find_worst_matches(subjects, candidates, 9)
    candidate_rows = candidates.to_pylist()
    for subject in subjects.to_pylist():
        ranking = rank_positive_candidates(subject, candidate_rows)
        assert get_subject_values(matches, subject) == ranking[::-1][:9]
        assert sum(get_subject_values(matches, subject, "n_positive")) == len(ranking)


@fast_settings
@given(seeds, st.sampled_from([1, 4, 300, 2500]))
def test_best_products_excludes_seen_items_and_breaks_ties_by_id(seed, n):
    rng = np.random.default_rng(seed)
    users, items = (rng.integers(-2, 3, (size, 4)).astype(float) for size in (20, n))
    items *= rng.choice([0.25, 1, 4], (n, 1))
    seen = [rng.permutation(n)[: rng.integers(n + 1)] for _ in users]
    top_items = best_products(
        pa.table(
            {
                "id": range(20),
                "factors": list(users),
                "seen": seen,
                "floor": [-np.inf] * 20,
            }
        ),
        pa.table({"id": range(n), "factors": list(items)}).take(rng.permutation(n)),
        k=5,
        decimals=9,
    )
    for user, vector in enumerate(users):
        ranking = np.argsort(-(items @ vector), kind="stable")
        assert (
            get_subject_values(top_items, {"id": user})
            == ranking[~np.isin(ranking, seen[user])][:5].tolist()
        )


@fast_settings
@given(seeds, st.sampled_from([1, 2, 17, 120, 1500]))
def test_grid_finds_nearest_centre_and_breaks_ties_by_index(seed, n):
    rng = np.random.default_rng(seed)
    centres, points = (
        rng.integers(-8, 9, (size, 2)) * rng.choice([0.5, 0.5, 0.01, 300], (size, 1))
        for size in (n, 500)
    )
    distances = np.square(points[:, None] - centres).sum(axis=2)
    for indices, min_distances in (
        CentreGrid(centres).nearest(*points.T),
        nearest(points, centres),
    ):
        assert indices.tolist() == distances.argmin(axis=1).tolist()
        assert min_distances.tolist() == distances.min(axis=1).tolist()


@fast_settings
@given(seeds, sizes)
def test_dominance_sums_use_strict_inequality_on_every_axis(seed, n):
    rng = np.random.default_rng(seed)
    spans = rng.choice([1, 3, 50, 10**12], (3, 1))
    points = rng.integers(0, spans, (3, n))
    corners = rng.integers(-1, spans + 2, (3, 60))
    weights = rng.normal(size=(2, n))
    dominated = (points[:, :, None] < corners[:, None, :]).all(axis=0)
    assert compute_dominance_sums(points, weights, corners) == pytest.approx(
        weights @ dominated, abs=1e-9
    )
