"""Bus position reports: validation, outlier filtering, date extraction and per-route summaries.

The coordinate names are swapped, as in the source feed: ``lon`` holds the latitude.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.numbers import is_finite
from affinity.functions.parsing import is_date_time
from affinity.operators.checked import ValidationResult, validate_condition

# Positions with ``lon`` at or above a threshold are outside the town and excluded from training.
OUTLIER_THRESHOLD = 34.35
STRICT_OUTLIER_THRESHOLD = 34.30
UNKNOWN_DAY = "unknown"

# The rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 4_000
# Length of each bus's time buckets, as a multiple of the maximum move duration.
_MOVES_PER_STRETCH = 48


def has_valid_coordinates() -> Column:
    """Return whether both coordinates are finite; null if one is missing."""
    return is_finite(F.col("lat")) & is_finite(F.col("lon"))


def validate(reports: DataFrame) -> ValidationResult:
    """Reject reports without finite coordinates and reset ``status`` to 0 on the valid ones."""
    valid, rejected = validate_condition(
        reports, has_valid_coordinates(), "coordinates are missing or not finite"
    )
    return ValidationResult(valid.withColumn("status", F.lit(0)), rejected)


def remove_outliers(
    reports: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Keep reports with valid coordinates and ``lon`` below ``threshold``."""
    return reports.filter(has_valid_coordinates() & (F.col("lon") < threshold))


def extract_day(timestamp_col: str) -> Column:
    """Return the date part of a valid timestamp string, otherwise 'unknown'."""
    text = F.col(timestamp_col)
    return F.when(is_date_time(text), F.substring(text, 1, 10)).otherwise(UNKNOWN_DAY)


def filter_by_update_day(reports: DataFrame, day: str) -> DataFrame:
    """Keep reports whose ``updateat`` falls on ``day``."""
    if day != UNKNOWN_DAY:
        # Unlike the exact filter below, this predicate is pushed down to skip other days' row groups.
        reports = reports.filter(F.col("updateat").startswith(day))
    return reports.filter(extract_day("updateat") == day)


def summarize_outliers(reports: DataFrame) -> DataFrame:
    """Count reports per route that are invalid or pass both thresholds, only the looser, or neither."""
    is_valid = has_valid_coordinates()
    lon = F.col("lon")
    return reports.groupBy(_route_code()).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - F.count_if(is_valid)).alias("n_unusable"),
        F.count_if(is_valid & (lon < STRICT_OUTLIER_THRESHOLD)).alias("n_kept"),
        F.count_if(
            is_valid & (lon >= STRICT_OUTLIER_THRESHOLD) & (lon < OUTLIER_THRESHOLD)
        ).alias("n_between"),
        F.count_if(is_valid & (lon >= OUTLIER_THRESHOLD)).alias("n_outliers"),
        F.count_if((F.col("lat") == 0) & (lon == 0)).alias("n_zero"),
    )


def estimate_coordinate_quantiles(
    reports: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of both coordinates per route, using sketches merged across tasks."""
    probabilities = [percentile / 100 for percentile in percentiles]
    axes = ["lat", "lon"]
    quantiles = (
        F.percentile_approx(axis, probabilities, _QUANTILE_ACCURACY).alias(axis)
        for axis in axes
    )
    by_axis = (
        reports.filter(has_valid_coordinates())
        .groupBy(_route_code())
        .agg(F.count("*").alias("n_points"), *quantiles)
        .unpivot(["code", "n_points"], axes, "axis", "estimates")
    )
    exploded = by_axis.select("*", F.posexplode("estimates").alias("place", "estimate"))
    percentile = F.get(F.lit(list(percentiles)), F.col("place")).alias("pct")
    return exploded.select("code", "axis", percentile, "n_points", "estimate")


def summarize_late_arrivals(labelled: DataFrame) -> DataFrame:
    """Count total rows and late arrivals (a later ``load_day``) per report day and stop."""
    with_report_day = labelled.withColumn("report_day", extract_day("createat"))
    load_day = F.col("load_day")
    report_day = F.col("report_day")
    is_late = (
        (load_day != UNKNOWN_DAY)
        & (report_day != UNKNOWN_DAY)
        & (load_day > report_day)
    )
    return with_report_day.groupBy("report_day", "site_no").agg(
        F.count("*").alias("n_points"), F.count_if(is_late).alias("n_late")
    )


def deduplicate_positions(reports: DataFrame) -> DataFrame:
    """Keep the latest version per ``bus_id`` and ``second``, breaking ties by largest coordinates."""
    is_valid = (
        has_valid_coordinates()
        & F.col("bus_id").isNotNull()
        & is_date_time(F.col("createat"))
    )
    since_epoch = F.col("createat").try_cast("timestamp_ntz") - F.lit("1970").cast(
        "timestamp_ntz"
    )
    grouped = reports.filter(is_valid).groupBy(
        "bus_id", since_epoch.cast("bigint").alias("second")
    )
    latest = grouped.agg(F.max(F.struct("version_no", "lat", "lon")).alias("kept"))
    return latest.select("bus_id", "second", "kept.lat", "kept.lon")


def aggregate_area_flows(labelled_tracks: DataFrame, max_seconds: int) -> DataFrame:
    """Aggregate moves, distinct buses and total seconds per observed ``from_area``/``to_area`` pair.

    A move is two consecutive positions of a bus at most ``max_seconds`` apart. The window is also
    partitioned by time bucket to avoid skew from a shared bus id. Positions near the end of a
    bucket are replicated into the next to capture moves across the boundary.
    """
    bucket_seconds = _MOVES_PER_STRETCH * max(max_seconds, 1)
    second = F.col("second")
    primary_bucket = F.floor(second / bucket_seconds)
    buckets = F.explode(
        F.sequence(primary_bucket, F.floor((second + max_seconds) / bucket_seconds))
    )
    bucketed = labelled_tracks.select(
        "bus_id", "second", "classification", buckets.alias("stretch")
    )
    window = Window.partitionBy("bus_id", "stretch").orderBy("second")
    transitions = bucketed.select(
        "*",
        F.lag("classification").over(window).alias("from_area"),
        (second - F.lag(second).over(window)).alias("seconds"),
    )
    moves = transitions.filter(
        (F.col("stretch") == primary_bucket) & (F.col("seconds") <= max_seconds)
    )
    return moves.groupBy("from_area", F.col("classification").alias("to_area")).agg(
        F.count("*").alias("n_moves"),
        F.count_distinct("bus_id").alias("n_buses"),
        F.sum("seconds").alias("total_seconds"),
    )


def _route_code() -> Column:
    return F.coalesce("code", F.lit("")).alias("code")
