"""Matching profiles: the non-null features used to score demand and supply records.

A profile has ``id``, ``keywords``, ``starts`` and ``ends`` in microseconds, ``lat`` and ``lng``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.numbers import finite_or_zero

# Sentinel value for a missing timestamp.
UNKNOWN_TIME = "1988-01-01 00:00:00"
FEATURE_COLUMNS = ["lat", "lng", "starts", "ends", "keywords"]


def build_subject_profiles(records: DataFrame, keywords: Column) -> DataFrame:
    """Build subject profiles, setting both timestamps to ``UNKNOWN_TIME`` if either is null."""
    has_both_times = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    start, end = (
        F.when(has_both_times, F.col(name)) for name in ("start_time", "end_time")
    )
    return _build_profiles(records, keywords, start, end)


def build_candidate_profiles(records: DataFrame, keywords: Column) -> DataFrame:
    """Build candidate profiles, replacing only null timestamps with ``UNKNOWN_TIME``."""
    return _build_profiles(records, keywords, F.col("start_time"), F.col("end_time"))


def has_location() -> Column:
    """Return whether a record has a known location. A coordinate of 0 means it is missing."""
    return (F.col("lat") != 0) & (F.col("lng") != 0)


def _build_profiles(
    records: DataFrame, keywords: Column, start: Column, end: Column
) -> DataFrame:
    return records.select(
        "id",
        keywords.alias("keywords"),
        _to_epoch_micros(start).alias("starts"),
        _to_epoch_micros(end).alias("ends"),
        finite_or_zero(F.col("lat")).alias("lat"),
        finite_or_zero(F.col("lng")).alias("lng"),
    )


def _to_epoch_micros(timestamp: Column) -> Column:
    """Convert wall-clock time to epoch microseconds, ignoring time zones and daylight saving."""
    filled = F.coalesce(
        timestamp.cast("timestamp_ntz"), F.lit(UNKNOWN_TIME).cast("timestamp_ntz")
    )
    seconds = (filled - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")
