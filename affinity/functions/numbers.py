"""Numeric helpers shared by the operators."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null input."""
    return (number > -math.inf) & (number < math.inf)


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(is_finite(number), number + 0.0).otherwise(0.0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def grade(score: Column, decimals: int) -> Column:
    """Quantize a score by scaling it by ``10**decimals`` and rounding, matching the kernels."""
    scaled = score * 10.0**decimals + 0.5
    return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")).otherwise(
        scaled
    )


def round_score(score: Column, decimals: int) -> Column:
    """Round a score to its comparison precision; equal quantized scores give equal results."""
    return grade(score, decimals) / 10.0**decimals


def squared_distance(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the squared Euclidean distance in unprojected degrees."""
    return (lat - other_lat) * (lat - other_lat) + (lon - other_lon) * (lon - other_lon)


def integer_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal that is a single plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def double_array(values: Iterable[float]) -> Column:
    """Build a double array literal that is a single plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")
