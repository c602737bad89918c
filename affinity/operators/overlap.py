"""Compute each subject's total time score over all candidates without a cross join.

Each overlap case is a rectangle in the (start, end) plane, so its totals follow by
inclusion-exclusion from the dominance sums at its corners. Truncating an overlap to whole hours is
also linear: it is the difference of the two hour buckets, minus 1 if the later timestamp has the
smaller offset within its hour. That offset comparison is the third axis.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.scoring import MICROS_PER_HOUR
from affinity.operators.dominance import AXES, compute_partial_sums
from affinity.runtime import materialize_with_metrics, repartition_small_scan

_INSIDE, _ENDS_LATER, _STARTS_EARLIER = range(3)
_COUNT_COLUMNS = {
    _INSIDE: "n_inside",
    _ENDS_LATER: "n_ends_later",
    _STARTS_EARLIER: "n_starts_earlier",
}
_MAX_TIME = 1 << 62
# Per-candidate weights: 1, rate (1 / duration in hours), rate * start hour, and end hour.
_WEIGHT_COLUMNS = ("n", "rate", "rated_start", "end_hour")

Time = Column | int


def summarize_overlaps(subjects: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``n_inside``, ``n_ends_later``, ``n_starts_earlier`` and ``overlap_sum`` per subject."""
    starts, ends = F.col("starts"), F.col("ends")
    rate = F.when(
        ends - starts > MICROS_PER_HOUR,
        F.col("count") * MICROS_PER_HOUR / (ends - starts),
    ).otherwise(0.0)
    # Centre hours on the weighted mean start hour to limit floating-point error in the sums.
    intervals, (mean_start_hour,) = materialize_with_metrics(
        candidates.groupBy("starts", "ends").count().withColumn("rate", rate),
        middle=F.try_divide(F.sum(F.col("rate") * _hour_bucket(starts)), F.sum("rate")),
    )
    origin = round(mean_start_hour)
    subjects = repartition_small_scan(subjects.select("id", "starts", "ends"))
    partial_sums = compute_partial_sums(
        _build_weighted_points(intervals, origin), _corners(subjects), _WEIGHT_COLUMNS
    )

    def signed_sum(case: int, weight_col: str) -> Column:
        signed = F.when(F.col("case") == case, F.col("sign") * F.col(weight_col))
        return F.coalesce(F.sum(signed), F.lit(0.0))

    sums = (
        partial_sums.unionByName(subjects, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("starts").alias("starts"),
            F.max("ends").alias("ends"),
            *(
                signed_sum(case, "n").cast("bigint").alias(name)
                for case, name in _COUNT_COLUMNS.items()
            ),
            signed_sum(_ENDS_LATER, "rate").alias("rate"),
            signed_sum(_ENDS_LATER, "rated_start").alias("rated_start"),
            signed_sum(_STARTS_EARLIER, "end_hour").alias("end_hour"),
        )
    )
    return sums.select(
        "id", *_COUNT_COLUMNS.values(), _total_score(origin).alias("overlap_sum")
    )


def _total_score(origin: int) -> Column:
    starts, ends = F.col("starts"), F.col("ends")
    ends_later_score = (_hour_bucket(ends) - origin) * F.col("rate") - F.col(
        "rated_start"
    )
    ends_later_score = F.when(
        F.col("n_ends_later") > 0, F.greatest(ends_later_score, F.lit(0.0))
    ).otherwise(0.0)
    starts_earlier_hours = F.col("end_hour") - (_hour_bucket(starts) - origin) * F.col(
        "n_starts_earlier"
    )
    partial_overlap_score = (
        ends_later_score + starts_earlier_hours * MICROS_PER_HOUR / (ends - starts)
    )
    return F.col("n_inside") + F.when(
        ends - starts > MICROS_PER_HOUR, partial_overlap_score
    ).otherwise(0.0)


def _hour_bucket(micros: Column) -> Column:
    return F.rint((micros - _offset_in_hour(micros)) / MICROS_PER_HOUR)


def _offset_in_hour(micros: Column) -> Column:
    return F.pmod(micros, F.lit(MICROS_PER_HOUR))


def _build_weighted_points(intervals: DataFrame, origin: int) -> DataFrame:
    """Expand each interval into a base point (below every corner's z) and truncation corrections."""
    starts, ends, n, rate = (
        F.col(name) for name in ("starts", "ends", "count", "rate")
    )

    def make_point(z: Column, **weights: Column) -> Column:
        weight_columns = (
            weights.get(name, F.lit(0)).cast("double").alias(name)
            for name in _WEIGHT_COLUMNS
        )
        return F.struct(
            starts.alias("x"), (-ends).alias("y"), z.alias("z"), *weight_columns
        )

    base_point = make_point(
        F.lit(-2 * MICROS_PER_HOUR),
        n=n,
        rate=rate,
        rated_start=rate * (_hour_bucket(starts) - origin),
        end_hour=n * (_hour_bucket(ends) - origin),
    )
    start_correction = F.when(
        _offset_in_hour(starts) > 0,
        make_point(-_offset_in_hour(starts), rated_start=rate),
    )
    end_correction = make_point(_offset_in_hour(ends), end_hour=-n)
    return intervals.select(
        F.inline(F.array(base_point, start_correction, end_correction))
    ).dropna(subset="x")


def _corners(subjects: DataFrame) -> DataFrame:
    """Build the query corners per subject and ``case``, with their inclusion-exclusion ``sign``."""
    starts, ends = F.col("starts"), F.col("ends")

    def make_corner(
        case: int, sign: int, starts_before: Time, ends_after: Time, z: Time
    ) -> Column:
        coordinates = (F.lit(starts_before), -F.lit(ends_after), F.lit(z))
        axis_columns = (value.alias(axis) for axis, value in zip(AXES, coordinates))
        return F.struct(
            F.lit(case).alias("case"), F.lit(sign).alias("sign"), *axis_columns
        )

    containment_corners = F.array(
        make_corner(_INSIDE, 1, _MAX_TIME, -_MAX_TIME, -MICROS_PER_HOUR),
        make_corner(_INSIDE, -1, starts, -_MAX_TIME, -MICROS_PER_HOUR),
        make_corner(_INSIDE, -1, _MAX_TIME, ends, -MICROS_PER_HOUR),
        make_corner(_INSIDE, 1, starts, ends, -MICROS_PER_HOUR),
    )
    partial_overlap_corners = F.array(
        make_corner(_ENDS_LATER, 1, ends, ends, -_offset_in_hour(ends)),
        make_corner(_ENDS_LATER, -1, starts + 1, ends, -_offset_in_hour(ends)),
        make_corner(_STARTS_EARLIER, 1, starts, starts, _offset_in_hour(starts)),
        make_corner(_STARTS_EARLIER, -1, starts, ends - 1, _offset_in_hour(starts)),
    )
    corners = F.when(
        starts < ends, F.concat(containment_corners, partial_overlap_corners)
    ).otherwise(containment_corners)
    return subjects.select("id", F.inline(corners))
