"""Score a candidate against a subject by keyword similarity, time overlap and proximity.

The ``subject`` and ``candidate`` arguments are structs with the matching profile schema.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from affinity.functions.numbers import safe_divide, squared_distance

# Timestamps are in microseconds.
MICROS_PER_HOUR = 3_600_000_000

# Computes a similarity from a dot product and two norms.
ScoreFormula = Callable[[Column, Column, Column], Column]


class ScoringConfig(NamedTuple):
    """Score component weights, comparison precision, and whether a match needs a positive score."""

    keywords: float = 0.5
    time: float = 0.2
    place: float = 0.3
    decimals: int = 9
    positive_only: bool = True

    @property
    def least_grade(self) -> float:
        """The minimum quantized score for a match, in units of ``10**-decimals``."""
        return 1.0 if self.positive_only else -math.inf


def cosine(dot: Column, norm: Column, other_norm: Column) -> Column:
    """Return the cosine similarity, between -1 and 1. This is the default keyword formula."""
    return safe_divide(dot, norm * other_norm)


def sum_form(dot: Column, norm: Column, other_norm: Column) -> Column:
    """Divide the dot product by the sum of the norms; scales with the weights and may exceed 1."""
    return safe_divide(dot, norm + other_norm)


def keyword_similarity(
    subject: Column, candidate: Column, form: ScoreFormula = cosine
) -> Column:
    """Compute weight similarity, using only shared keywords for the dot product and both norms."""

    def get_weight(profile: Column, keyword: Column) -> Column:
        return F.element_at(
            profile, F.array_position(profile.keyword, keyword).cast("int")
        ).weight

    def accumulate(acc: Column, keyword: Column) -> Column:
        w1 = get_weight(subject.keywords, keyword)
        w2 = get_weight(candidate.keywords, keyword)
        return F.array(acc[0] + w1 * w2, acc[1] + w1 * w1, acc[2] + w2 * w2)

    def finish(acc: Column) -> Column:
        return form(acc[0], F.sqrt(acc[1]), F.sqrt(acc[2]))

    keyword_arrays = subject.keywords.keyword, candidate.keywords.keyword
    similarity = F.aggregate(
        F.array_intersect(*keyword_arrays), F.lit([0.0] * 3), accumulate, finish
    )
    # Most pairs share no keywords, so short-circuit with the much cheaper overlap check.
    return F.when(F.arrays_overlap(*keyword_arrays), similarity).otherwise(0.0)


def time_overlap(subject: Column, candidate: Column) -> Column:
    """Score the overlap between the candidate's and the subject's time intervals.

    A candidate interval contained in the subject's scores 1. A partial overlap scores the overlap
    in whole hours divided by the duration of the later-starting interval. A candidate interval
    that contains and extends beyond the subject's scores 0, as does a disjoint one.
    """
    s1 = subject.starts
    e1 = subject.ends
    s2 = candidate.starts
    e2 = candidate.ends
    return (
        F.when((s2 >= s1) & (e2 <= e1), 1.0)
        .when(
            (s1 < s2) & (s2 < e1) & (e1 < e2),
            F.floor((e1 - s2) / MICROS_PER_HOUR) / ((e2 - s2) / MICROS_PER_HOUR),
        )
        .when(
            (s2 < s1) & (s1 < e2) & (e2 < e1),
            F.floor((e2 - s1) / MICROS_PER_HOUR) / ((e1 - s1) / MICROS_PER_HOUR),
        )
        .otherwise(0.0)
    )


def proximity(subject: Column, candidate: Column) -> Column:
    """Return ``1 / (1 + squared degree distance)``, or 0 if the candidate's location is unknown."""
    dist_sq = squared_distance(subject.lat, subject.lng, candidate.lat, candidate.lng)
    return F.when((candidate.lat == 0) | (candidate.lng == 0), 0.0).otherwise(
        1 / (1 + dist_sq)
    )


def match_score(
    subject: Column,
    candidate: Column,
    scoring: ScoringConfig = ScoringConfig(),
    form: ScoreFormula = cosine,
) -> Column:
    """Return the weighted sum of keyword similarity, time overlap and proximity."""
    return (
        scoring.keywords * keyword_similarity(subject, candidate, form)
        + scoring.time * time_overlap(subject, candidate)
        + scoring.place * proximity(subject, candidate)
    )
