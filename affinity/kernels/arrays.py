"""Helpers for converting Arrow columns to NumPy and working with flat arrays."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def columns(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    """Return the named columns as the rows of a 2D array."""
    return np.array([np.asarray(table[name]) for name in names])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a 2D float64 array."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def to_compact_matrix(chunks: Iterable[pa.Array]) -> np.ndarray:
    """Like ``to_matrix``, but preserve float32 and stream the input chunks to limit memory use."""
    buffer, n_rows = bytearray(), 0
    for vectors in chunks:
        dtype = np.float32 if vectors.type.value_type == pa.float32() else np.float64
        buffer += np.asarray(vectors.flatten(), dtype).data
        n_rows += len(vectors)
    return np.frombuffer(buffer, dtype).reshape(n_rows, -1)


def list_parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each element in a list column."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
    return np.repeat(np.arange(len(lists)), lengths)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel (range index, position) arrays."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    offsets = starts - (np.cumsum(lengths) - lengths)
    return range_idx, np.arange(len(range_idx)) + offsets[range_idx]


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``np.unique`` on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the queries found in a sorted array, and their positions in it."""
    positions = np.searchsorted(sorted_values, queries)
    found = np.flatnonzero(
        sorted_values.take(positions, mode="clip") == queries
        if len(sorted_values)
        else []
    )
    return found, positions[found]


def iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield consecutive chunks of at most ``size`` elements."""
    for start in range(0, len(values), size):
        yield values[start : start + size]


def chunk_by_cost(costs: np.ndarray, budget: int) -> list[np.ndarray]:
    """Split row indices into consecutive chunks, over budget by at most their last row's cost."""
    starts = find_run_starts((np.cumsum(costs) - costs) // budget)
    return np.split(np.arange(len(costs)), starts[1:]) if len(costs) else []


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run of equal values in a sorted array."""
    starts = find_run_starts(sorted_values)
    return np.arange(len(sorted_values)) - np.repeat(
        starts, np.diff(starts, append=len(sorted_values))
    )
