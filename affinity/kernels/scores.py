"""Vectorized match scoring, with score bounds over bounding boxes of candidates.

A bounding box has a ``lower`` and an ``upper`` corner, each with four rows: start, end, lat, lng.
"""

import numpy as np
import pyarrow as pa

from affinity.functions.scoring import MICROS_PER_HOUR, ScoringConfig
from affinity.kernels.arrays import columns
from affinity.kernels.keywords import Keywords, cosine_similarities, build_vocabulary


class Candidates:
    """Precomputed scoring features for a table of candidates, independent of the subjects."""

    def __init__(self, profiles: pa.Table):
        self.vocabulary = build_vocabulary(profiles["keywords"])
        self.keywords = Keywords(profiles["keywords"], self.vocabulary)
        self.ids = profiles.select(["id"])
        self.facts = _extract_time_and_location(profiles)
        # Treat candidates with a missing location as infinitely far from every subject.
        self.facts[2:, (self.facts[2:] == 0).any(axis=0)] = np.inf


class Scorer:
    """Scores a task's subject-candidate pairs, with both sides identified by row index."""

    def __init__(
        self, subjects: pa.Table, candidates: Candidates, scoring: ScoringConfig
    ):
        self.scoring = scoring
        self.theirs = candidates.keywords
        self.mine = Keywords(subjects["keywords"], candidates.vocabulary)
        self.subjects = _extract_time_and_location(subjects)
        self.candidates = candidates.facts

    def keyword_term(
        self, subject_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        """Return the weighted keyword similarity for each pair."""
        sums = self.mine.shared_sums(subject_idx, self.theirs, candidate_idx)
        return self.scoring.keywords * cosine_similarities(sums)

    def fit(self, subject_idx: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
        """Return the weighted time and location score for each pair."""
        point = self.candidates.take(candidate_idx, axis=1)
        return self.best_fit(subject_idx, point, point)

    def best_fit(
        self, subject_idx: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the time and location score in a box (exact for a point)."""
        features = self.subjects.take(subject_idx, axis=1)
        delta = np.maximum(
            np.maximum(lower[2:] - features[2:], features[2:] - upper[2:]), 0
        )
        overlap = _max_overlap(features, lower, upper) if self.scoring.time else 0
        return self.scoring.time * overlap + self._place_term(delta)

    def least_fit(
        self, subject_idx: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the time and location score in a box."""
        features = self.subjects.take(subject_idx, axis=1)
        delta = np.maximum(features[2:] - lower[2:], upper[2:] - features[2:])
        return self.scoring.time * _min_overlap(
            features, lower, upper
        ) + self._place_term(delta)

    def _place_term(self, delta: np.ndarray) -> np.ndarray:
        return self.scoring.place / (1 + np.square(delta).sum(axis=0))


def _extract_time_and_location(profiles: pa.Table) -> np.ndarray:
    return columns(profiles, ("starts", "ends", "lat", "lng")).astype(float)


def _max_overlap(
    features: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    (start, end), (min_start, min_end), (max_start, max_end) = (
        features[:2],
        lower[:2],
        upper[:2],
    )
    # Intervals that cross the subject's end score highest with the earliest start and end.
    overlap = _floor_to_hours(end - np.maximum(min_start, start))
    length = np.maximum(overlap, end - max_start) + (min_end - end)
    ends_later = overlap / np.maximum(length, 1) * (max_start > start)
    # Intervals that cross the subject's start score highest with the latest end.
    overlap_ratio = _floor_to_hours(np.minimum(max_end, end) - start) / np.maximum(
        end - start, 1
    )
    starts_earlier = overlap_ratio * ((min_start < start) & (min_end < end))
    is_contained = (max_start >= start) & (min_end <= end)
    return np.where(is_contained, 1.0, np.maximum(ends_later, starts_earlier))


def _min_overlap(
    features: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    (start, end), (min_start, min_end), (max_start, max_end) = (
        features[:2],
        lower[:2],
        upper[:2],
    )
    overlap = _floor_to_hours(end - max_start)
    ends_later = (
        overlap
        / (overlap + MICROS_PER_HOUR + np.maximum(max_end - end, 0))
        * (min_start > start)
    )
    starts_earlier = (
        _floor_to_hours(min_end - start) / np.maximum(end - start, 1) * (max_end < end)
    )
    is_contained = (min_start >= start) & (max_end <= end)
    return np.where(is_contained, 1.0, np.maximum(ends_later, starts_earlier))


def _floor_to_hours(duration: np.ndarray) -> np.ndarray:
    """Round durations down to whole hours, clamping negative values to 0."""
    return np.maximum(np.floor(duration / MICROS_PER_HOUR), 0) * MICROS_PER_HOUR
