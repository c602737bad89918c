"""3D dominance sums: the total weight of the points below each corner, without a cross join.

Each axis is split into slabs (quantile buckets) with roughly equal point counts. Points in a lower
slab than the corner on every axis are covered by prefix sums over the slab grid. Points that share
a slab with the corner on some axis are compared with it in that slab's task.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.kernels.arrays import columns
from affinity.kernels.dominance import compute_dominance_sums
from affinity.operators import shards
from affinity.operators.joins import LookupTable
from affinity.operators.ranking import bucket_index, compute_quantile_boundaries
from affinity.runtime import run_concurrently, materialize_counting, parallelism

AXES = ("x", "y", "z")


def compute_partial_sums(
    points: DataFrame, corners: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Return partial sums of the ``weights`` of the points strictly below each corner.

    Both DataFrames have integer ``x``, ``y`` and ``z``, and corners have an ``id``. The result has
    the corners' non-axis columns and the weights, with zero or more rows to be summed per corner.
    """
    spark = points.sparkSession
    passthrough_columns = [name for name in corners.columns if name not in AXES]
    (points, n_points), n_corners = run_concurrently(
        spark, lambda: materialize_counting(points), corners.count
    )
    types = dict(corners.dtypes) | dict.fromkeys(weights, "double")
    schema = ", ".join(
        f"{name} {types[name]}" for name in [*passthrough_columns, *weights]
    )

    def kernel(shard_corners: pa.Table, shard_points: pa.Table) -> pa.Table:
        sums = compute_dominance_sums(
            columns(shard_points, AXES),
            columns(shard_points, weights),
            columns(shard_corners, AXES),
        )
        return pa.table(
            [*shard_corners.select(passthrough_columns).columns, *sums],
            [*passthrough_columns, *weights],
        )

    n_shards = math.ceil(n_points / shards.ROWS_PER_SHARD.of(spark))
    if n_shards <= 1:
        probes, shard = (df.withColumn("shard", F.lit(0)) for df in (corners, points))
        return shards.scan_shards(probes, shard, kernel, schema, {0: n_corners})

    # Cap the bucket count so the grid does not grow larger than the data.
    n_buckets = min(
        max(n_shards, parallelism(spark)), math.ceil(math.cbrt(n_points) / 2)
    )
    slabs_per_axis = 2 * n_buckets + 1
    boundaries = dict(zip(AXES, compute_quantile_boundaries(points, AXES, n_buckets)))
    slabs = {f"{axis}_slab": _slab(F.col(axis), boundaries[axis]) for axis in AXES}
    points, corners = points.withColumns(slabs), corners.withColumns(slabs)
    probes = _explode_by_slab(corners, passthrough_columns, slabs_per_axis)
    sharded = _explode_by_slab(points, weights, slabs_per_axis)
    same_slab_sums = shards.scan_shards(probes, sharded, kernel, schema)
    lower_slab_sums = LookupTable(
        _compute_prefix_sums(points, list(slabs), weights, slabs_per_axis), *slabs
    ).attach(corners)
    return same_slab_sums.unionByName(
        lower_slab_sums.select(*passthrough_columns, *weights)
    )


def _slab(value: Column, boundaries: Column) -> Column:
    """Return the slab index: even for values between boundaries, odd for values on a boundary.

    A very frequent value becomes a boundary. Values on the same boundary are equal, so none is
    strictly below another. Odd slabs therefore need no task, and hot values cause no skew.
    """
    return 2 * bucket_index(value, boundaries) + F.array_contains(
        boundaries, value
    ).cast("int")


def _explode_by_slab(
    df: DataFrame, passthrough_columns: Sequence[str], slabs_per_axis: int
) -> DataFrame:
    """Replicate each row to its slab on each axis, skipping odd slabs.

    A point-corner pair is counted only on the first axis where it shares a slab, so each replica
    uses slab indices instead of coordinates on the preceding axes.
    """
    replicas = []
    for shared_axis_index, shared_axis in enumerate(AXES):
        coordinates = (
            F.col(f"{axis}_slab" if axis_index < shared_axis_index else axis)
            .cast("bigint")
            .alias(axis)
            for axis_index, axis in enumerate(AXES)
        )
        slab = F.col(f"{shared_axis}_slab")
        shard = F.when(slab % 2 == 0, shared_axis_index * slabs_per_axis + slab).alias(
            "shard"
        )
        replicas.append(F.struct(shard, *coordinates))
    return df.select(*passthrough_columns, F.inline(F.array(*replicas))).dropna(
        subset="shard"
    )


def _compute_prefix_sums(
    points: DataFrame, slabs: list[str], weights: Sequence[str], slabs_per_axis: int
) -> DataFrame:
    """For each grid cell, sum the weights of the cells that are strictly lower on all axes."""
    slab_exprs = (
        f"int(id div {slabs_per_axis**axis_index} % {slabs_per_axis}) AS {slab}"
        for axis_index, slab in enumerate(slabs)
    )
    all_cells = points.sparkSession.range(slabs_per_axis ** len(slabs)).selectExpr(
        *slab_exprs
    )
    cell_sums = points.groupBy(*slabs).agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    grid = all_cells.join(cell_sums, slabs, "left")
    for order_column in slabs:
        axis_window = Window.partitionBy(
            *(slab for slab in slabs if slab != order_column)
        ).orderBy(order_column)
        preceding_window = axis_window.rowsBetween(Window.unboundedPreceding, -1)
        grid = grid.withColumns(
            {name: F.sum(name).over(preceding_window) for name in weights}
        )
    return grid.dropna()
