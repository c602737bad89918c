"""K-means clustering for points with finite ``lat`` and ``lon``.

Every iteration is a full scan, so the goal is to minimize iterations. Centres are initialized on a
bounded-size grid aggregate and start close to convergence, and models for different k share each
scan. Unlike Spark ML's k-means, this implementation also accepts explicit initial centres.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.numbers import double_array
from affinity.functions.splits import DEFAULT_SEED
from affinity.kernels.centres import (
    compute_centre_shifts,
    nearest,
    init_centres,
    compute_cluster_stats,
)
from affinity.runtime import cached, create_small_dataframe

SCHEMA = "classification int, centre_lat double, centre_lon double, n_points bigint, cost double"
# A fit has converged when no centre would shift by more than this many degrees.
TOLERANCE = 1e-4

_MAX_SUMMARY_CELLS = 100_000
_MAX_GRID_REFINEMENTS = 12


@dataclass(frozen=True)
class Clustering:
    """Cluster centres with their point counts and costs, indexed by ``classification``."""

    centres: np.ndarray
    n_points: np.ndarray
    cost: np.ndarray

    def label(self, points: DataFrame) -> DataFrame:
        """Add the nearest centre's ``classification``, ``centre_lat`` and ``centre_lon``."""
        centres = self.centres

        @F.arrow_udf("int")
        def classify(lat: pa.Array, lon: pa.Array) -> pa.Array:
            return pa.array(nearest(np.column_stack([lat, lon]), centres)[0])

        cluster_id = classify("lat", "lon") if len(centres) else F.lit(None).cast("int")
        lat, lon = (
            F.get(double_array(axis), F.col("classification")) for axis in centres.T
        )
        classified = points.withColumn("classification", cluster_id)
        return classified.withColumns({"centre_lat": lat, "centre_lon": lon})

    def rows(self) -> list[tuple]:
        """Return the centres as rows matching ``SCHEMA``."""
        columns = (*self.centres.T.tolist(), self.n_points.tolist(), self.cost.tolist())
        return list(zip(range(len(self.centres)), *columns))

    def table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(spark, self.rows(), SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.table(spark).coalesce(1).write.parquet(f"{path}/centres")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clustering":
        rows = sorted(spark.read.schema(SCHEMA).parquet(f"{path}/centres").collect())
        values = np.array(rows, float).reshape(-1, 5)
        return cls(values[:, 1:3], values[:, 3].astype(np.int64), values[:, 4])


def fit(
    points: DataFrame, k: int, max_iterations: int, seed: int = DEFAULT_SEED
) -> Clustering:
    """Fit a model with ``k`` centres, or fewer if there are fewer distinct points."""
    return fit_many(points, [k], max_iterations, seed)[0]


def fit_many(
    points: DataFrame,
    k_values: Sequence[int],
    max_iterations: int,
    seed: int = DEFAULT_SEED,
) -> list[Clustering]:
    """Fit one model for each k in ``k_values``.

    Initialization on the grid counts towards ``max_iterations``; the remaining iterations are
    available for the full dataset.
    """
    with cached(points.select("lat", "lon")) as cached_points:
        cells, weights = _aggregate_to_grid(
            cached_points, max(_MAX_SUMMARY_CELLS, 100 * max(k_values))
        )
        initializations = (
            init_centres(cells, weights, k, max_iterations * 3 // 4, seed)
            for k in k_values
        )
        fit_specs = [
            (centres, max_iterations - iterations_used)
            for centres, iterations_used in initializations
        ]
        return _refine_many(cached_points, fit_specs, TOLERANCE)


def refine(
    points: DataFrame, centres: Sequence[Sequence[float]], iterations: int
) -> Clustering:
    """Run ``iterations`` steps of Lloyd's algorithm from the given centres.

    The centre of an empty cluster is left unchanged.
    """
    with cached(points.select("lat", "lon")) as cached_points:
        return _refine_many(
            cached_points, [(np.array(centres, float), iterations)], tolerance=0.0
        )[0]


def _refine_many(
    points: DataFrame, fit_specs: Sequence[tuple[np.ndarray, int]], tolerance: float
) -> list[Clustering]:
    """Refine each set of centres until it converges or reaches its iteration limit."""
    active = {
        model_idx: centres
        for model_idx, (centres, _) in enumerate(fit_specs)
        if len(centres)
    }
    fitted = [Clustering(np.zeros((0, 2)), np.zeros(0, np.int64), np.zeros(0))] * len(
        fit_specs
    )
    iteration = 0
    while active:
        current, active = active, {}
        for (model_idx, centres), totals in zip(
            current.items(), _compute_cluster_stats(points, [*current.values()])
        ):
            fitted[model_idx] = Clustering(
                centres, totals[:, 0].astype(np.int64), totals[:, 1]
            )
            shifts = compute_centre_shifts(totals)
            max_iterations = fit_specs[model_idx][1]
            if (
                iteration < max_iterations
                and np.linalg.norm(shifts, axis=1).max() > tolerance
            ):
                active[model_idx] = centres + shifts
        iteration += 1
    return fitted


def _compute_cluster_stats(
    points: DataFrame, centre_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute cluster statistics for all sets of centres in one scan, pre-aggregating per task."""
    stat_columns = ["n_points", "cost", "lat_offset", "lon_offset"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((sum(map(len, centre_sets)), len(stat_columns)))
        for batch in batches:
            coordinates = np.column_stack([batch["lat"], batch["lon"]])
            totals += np.concatenate(
                [compute_cluster_stats(coordinates, centres) for centres in centre_sets]
            )
        yield pa.record_batch(
            [np.arange(len(totals)), *totals.T], ["centre", *stat_columns]
        )

    schema = ", ".join(["centre bigint", *(f"{name} double" for name in stat_columns)])
    partial_sums = points.select("lat", "lon").mapInArrow(aggregate_partition, schema)
    totals = np.array(
        sorted(partial_sums.groupBy("centre").sum(*stat_columns).collect())
    )[:, 1:]
    return np.split(totals, np.cumsum([len(centres) for centres in centre_sets])[:-1])


def _aggregate_to_grid(
    points: DataFrame, max_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate all points into at most ``max_cells`` grid cells and return their means and counts.

    Extreme outliers would make a fixed grid too coarse, so the grid starts as a single cell and is
    refined iteratively, by a factor that keeps the number of non-empty cells within the limit.
    """
    extent = F.greatest(*(F.max(axis) - F.min(axis) for axis in ("lat", "lon")))
    agg_exprs = [F.avg("lat"), F.avg("lon"), F.count("*"), extent]
    grid_keys: list[Column] = [F.lit("everything")]
    for _ in range(_MAX_GRID_REFINEMENTS):
        rows = (
            points.groupBy(*grid_keys)
            .agg(F.array(*agg_exprs).alias("cell"))
            .select("cell")
            .collect()
        )
        cells = np.array(sorted(row.cell for row in rows)).reshape(-1, len(agg_exprs))
        max_extent = cells[:, 3].max(initial=0)
        refinement_factor = math.isqrt(max_cells // max(len(cells), 1)) - 2
        if max_extent == 0 or refinement_factor < 2:
            break
        grid_keys = [
            F.rint(F.col(axis) / float(max_extent / refinement_factor))
            for axis in ("lat", "lon")
        ]
    return cells[:, :2], cells[:, 2]
