"""Sharding of candidate profiles, and indexes for pruning the shards searched per subject."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.numbers import double_array, grade, squared_distance
from affinity.functions.scoring import ScoringConfig
from affinity.kernels.matches import ROUNDING_MARGIN
from affinity.operators.joins import LookupTable
from affinity.operators.profiles import has_location
from affinity.operators.ranking import bucket_index, compute_quantile_boundaries
from affinity.runtime import Limit, materialize, parallelism

FAN_OUT = Limit("search.directoryFanOut", 32)

# Real keywords are never empty, so the empty string can represent all candidates.
_WILDCARD_KEYWORD = ""


def assign_spatiotemporal_shards(candidates: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` by range partitioning on spatial grid cell, then start time.

    The id is the last sort key, so even rows with the same location and time are split evenly.
    """
    axes = ["lng", "lat"]
    boundaries = compute_quantile_boundaries(
        candidates, axes, math.ceil(math.cbrt(n_shards))
    )
    grid_cell = (
        bucket_index(F.col(axis), axis_boundaries)
        for axis, axis_boundaries in zip(axes, boundaries)
    )
    return _assign_range_shards(candidates, n_shards, *grid_cell, "starts")


def assign_spatial_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` by range partitioning in serpentine order over longitude strips."""
    if n_shards <= 1:
        return df.withColumn("shard", F.lit(0))
    (boundaries,) = compute_quantile_boundaries(
        df, ["lng"], math.ceil(math.sqrt(n_shards))
    )
    strip = bucket_index(F.col("lng"), boundaries)
    return _assign_range_shards(
        df, n_shards, strip, F.col("lat") * (1 - 2 * (strip % 2))
    )


def _assign_range_shards(
    df: DataFrame, n_shards: int, *sort_keys: Column | str
) -> DataFrame:
    tasks_per_shard = math.ceil(parallelism(df.sparkSession) / n_shards)
    partitioned = df.repartitionByRange(n_shards * tasks_per_shard, *sort_keys, "id")
    shard = F.floor(F.spark_partition_id() / tasks_per_shard).cast("int")
    return materialize(partitioned.withColumn("shard", shard))


class ShardBoundingBoxes:
    """Per-shard bounding boxes, used to sort shards by distance from a row."""

    def __init__(self, sharded: DataFrame):
        bounds = (agg_fn(axis) for axis in ("lat", "lng") for agg_fn in (F.min, F.max))
        boxes = sharded.groupBy("shard").agg(*bounds).collect()
        self.shards = [box.shard for box in boxes]
        self._columns = [
            double_array(box[column] for box in boxes) for column in range(5)
        ]

    def nearest_first(self) -> Column:
        """Return each ``shard`` with the minimum squared ``distance`` to its box, ascending."""
        return self._sorted(
            lambda x, low, high: F.greatest(low - x, x - high, F.lit(0.0)), True
        )

    def farthest_first(self) -> Column:
        """Return each ``shard`` with the maximum squared ``distance`` to its box, descending."""
        return self._sorted(lambda x, low, high: F.greatest(x - low, high - x), False)

    def _sorted(self, axis_distance: Callable[..., Column], ascending: bool) -> Column:
        shards, min_lat, max_lat, min_lng, max_lng = self._columns

        def build_entry(shard: Column, i: Column) -> Column:
            d_lat = axis_distance(F.col("lat"), min_lat[i], max_lat[i])
            d_lng = axis_distance(F.col("lng"), min_lng[i], max_lng[i])
            distance = (d_lat * d_lat + d_lng * d_lng).alias("distance")
            return F.struct(distance, shard.cast("int").alias("shard"))

        return F.sort_array(F.transform(shards, build_entry), ascending)


class ShardDirectory:
    """A tree index over shards that stores the candidates' bounding box per node and keyword.

    Level 0 nodes are the shards. Each higher-level node groups consecutive nodes of the level
    below. The root is node 0 at level ``height``.
    """

    def __init__(self, sharded: DataFrame, n_shards: int):
        fan_out = FAN_OUT.of(sharded.sparkSession)
        self.height = next(
            level for level in range(1, n_shards) if fan_out**level >= n_shards
        )

        def get_ancestor(level: int) -> Column:
            return F.floor(F.col("shard") / fan_out**level).cast("int")

        def build_edge(level: int) -> Column:
            node = get_ancestor(level).alias("node")
            child = get_ancestor(level - 1).alias("child")
            return F.struct(F.lit(level).alias("level"), node, child)

        bound_aggs = {"first_id": (F.min, F.col("id"))}
        for axis in ("starts", "ends", "lat", "lng"):
            value = (
                F.when(has_location(), F.col(axis))
                if axis in ("lat", "lng")
                else F.col(axis)
            )
            bound_aggs |= {f"min_{axis}": (F.min, value), f"max_{axis}": (F.max, value)}
        entries = (
            sharded.select("*", _explode_index_keywords())
            .groupBy("keyword", "shard")
            .agg(
                *(
                    agg_fn(value).alias(name)
                    for name, (agg_fn, value) in bound_aggs.items()
                )
            )
            .select("*", F.inline(F.array(*map(build_edge, range(1, self.height + 1)))))
            .groupBy("keyword", "level", "node", "child")
            .agg(
                *(agg_fn(name).alias(name) for name, (agg_fn, _) in bound_aggs.items())
            )
        )
        self._entries = LookupTable(entries, "keyword", "level", "node")

    def children(self, subjects: DataFrame, scoring: ScoringConfig) -> DataFrame:
        """Return the child nodes of each subject's ``level`` and ``node``.

        Each child has ``reach``, an upper bound on the subject's quantized score in that subtree,
        and ``first_id``, its smallest candidate id, which is used for tie-breaking.
        """
        entries = self._entries.attach(
            subjects.select("*", _explode_index_keywords()).drop("keywords")
        )
        upper_bound = F.max(grade(_score_upper_bound(scoring), scoring.decimals)).alias(
            "reach"
        )
        child_keys = (F.col("level") - 1).alias("level"), F.col("child").alias("node")
        return entries.groupBy("id", *child_keys).agg(
            upper_bound, F.min("first_id").alias("first_id")
        )


def _explode_index_keywords() -> Column:
    return F.explode(
        F.array_append(F.col("keywords.keyword"), _WILDCARD_KEYWORD)
    ).alias("keyword")


def _score_upper_bound(scoring: ScoringConfig) -> Column:
    """Return an upper bound on a subject's score against the candidates of one index entry."""
    starts, ends = F.col("starts"), F.col("ends")
    may_be_contained = (F.col("max_starts") >= starts) & (F.col("min_ends") <= ends)
    may_overlap = (
        (F.col("min_starts") < ends) & (F.col("max_ends") > starts) & (starts < ends)
    )
    closest_point = (
        F.least(F.greatest(axis, f"min_{axis}"), f"max_{axis}")
        for axis in ("lat", "lng")
    )
    proximity = 1 / (1 + squared_distance(F.col("lat"), F.col("lng"), *closest_point))
    return (
        F.when(F.col("keyword") != _WILDCARD_KEYWORD, scoring.keywords).otherwise(0.0)
        + F.when(may_be_contained | may_overlap, scoring.time).otherwise(0.0)
        + F.when(F.col("min_lat").isNotNull(), scoring.place * proximity).otherwise(0.0)
    ) * (1 + ROUNDING_MARGIN)
