"""Measuring the memory of the steps that run inside tasks."""

import tracemalloc
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa

from affinity.functions.scoring import MICROS_PER_HOUR


def measure_peak_memory(step: Callable, *arguments: Any) -> tuple[Any, int]:
    """The step's result, and the most that Python and numpy had allocated for it at a time."""
    tracemalloc.start()
    try:
        return step(*arguments), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def generate_random_profiles(n: int, n_keywords: int, n_terms: int) -> pa.Table:
    """Profiles that each hold ``n_keywords`` of ``n_terms`` keywords."""
    draw = np.random.default_rng(n)
    terms = (
        draw.integers(n_terms, size=(n, 1)) + np.arange(n_keywords)
    ).ravel() % n_terms
    fields = [pa.array(terms).cast(pa.string()), pa.array(1 + draw.random(len(terms)))]
    entries = pa.StructArray.from_arrays(fields, ["keyword", "weight"])
    starts = draw.integers(1000, size=n) * MICROS_PER_HOUR
    return pa.table(
        {
            "id": draw.permutation(n),
            "keywords": pa.ListArray.from_arrays(
                np.arange(n + 1) * n_keywords, entries
            ),
            "starts": starts,
            "ends": starts + draw.integers(1, 200, size=n) * MICROS_PER_HOUR,
            "lat": draw.uniform(20, 50, n),
            "lng": draw.uniform(90, 120, n),
            "floor": np.ones(n),
        }
    )
