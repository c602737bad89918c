"""Parsing and nearest-neighbour search for bus stops (sites)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.parsing import decimal_value, field
from affinity.kernels.arrays import columns
from affinity.kernels.centres import CentreGrid
from affinity.operators import shards
from affinity.operators.checked import ValidationResult, parse_and_validate
from affinity.operators.directory import ShardBoundingBoxes, assign_spatial_shards
from affinity.operators.joins import LookupTable, estimate_total_bytes
from affinity.operators.kmeans import Clustering
from affinity.runtime import broadcast_value, materialize, materialize_with_metrics

_NEAREST_SCHEMA = "site_no bigint, sq_distance double"


def parse_lines(lines: DataFrame) -> ValidationResult:
    """Read numbered ``name,lat,lon`` lines; a site's ``site_no`` is its line number."""

    def rejection_reason(site: Column) -> Column:
        return F.when(
            site.lat.isNull() | site.lon.isNull(), "no pair of numbers after the name"
        )

    name, lat, lon = (field(F.col("line"), position) for position in range(3))
    coords = {"lat": decimal_value(lat), "lon": decimal_value(lon)}
    return parse_and_validate(
        lines, rejection_reason, site_no=F.col("line_no"), site_name=name, **coords
    )


class NearestSiteFinder:
    """Finds each position's nearest site by squared distance, breaking ties by lowest ``site_no``.

    If the sites fit in one shard, they are broadcast to avoid shuffling the positions. Otherwise
    they are sharded spatially: each point probes its nearest shard, then any other shard whose
    bounding box is within the best distance found so far.
    """

    def __init__(self, sites: DataFrame):
        spark = sites.sparkSession
        self.sites, (n_sites, n_bytes) = materialize_with_metrics(
            sites, n_sites=F.count("*"), n_bytes=estimate_total_bytes(sites)
        )
        self.names = LookupTable(
            self.sites.select("site_no", "site_name"), "site_no", n_bytes=n_bytes
        )
        self._places = self.sites.select("site_no", "lat", "lon")
        self._n_shards = math.ceil(n_sites / shards.ROWS_PER_SHARD.of(spark))
        if self._n_shards == 1:
            self._index = broadcast_value(spark, _index(self._places.toArrow()))

    def label(self, positions: DataFrame) -> DataFrame:
        """Add ``site_no`` and ``sq_distance`` to positions with finite ``lat`` and ``lon``.

        The result is empty if there are no sites.
        """
        if self._n_shards != 1:
            return self._label_by_shard(positions)
        broadcast_index = self._index

        @F.arrow_udf(_NEAREST_SCHEMA)
        def nearest_site(lat: pa.Array, lon: pa.Array) -> pa.Array:
            return pa.record_batch(
                _find_nearest(broadcast_index.value, lat, lon)
            ).to_struct_array()

        labelled_df = positions.withColumn("nearest", nearest_site("lat", "lon"))
        return labelled_df.select(*positions.columns, "nearest.*")

    def _label_by_shard(self, positions: DataFrame) -> DataFrame:
        def kernel(points: pa.Table, shard: pa.Table) -> pa.Table:
            coords = {"lat": points["lat"], "lon": points["lon"]}
            return pa.table(coords | _find_nearest(_index(shard), **coords))

        def probe_shards(points: DataFrame, target_boxes: Column) -> DataFrame:
            points = points.withColumns(
                {"id": F.xxhash64("lat", "lon"), "lng": F.col("lon")}
            )
            probes = points.withColumn("shard", F.explode(target_boxes["shard"]))
            return shards.scan_shards(
                probes, sites, kernel, f"lat double, lon double, {_NEAREST_SCHEMA}"
            )

        sites = self._places.withColumns({"id": F.col("site_no"), "lng": F.col("lon")})
        sites = assign_spatial_shards(sites, self._n_shards)
        boxes = ShardBoundingBoxes(sites).nearest_first()
        initial_matches = materialize(
            probe_shards(
                positions.select("lat", "lon").distinct(), F.slice(boxes, 1, 1)
            )
        )
        boxes_in_range = F.filter(
            boxes, lambda box, i: (i > 0) & (box.distance <= F.col("sq_distance"))
        )
        candidates = initial_matches.union(
            probe_shards(initial_matches, boxes_in_range)
        )
        best_match = F.min(F.struct("sq_distance", "site_no")).alias("best")
        labelled_df = LookupTable(
            candidates.groupBy("lat", "lon").agg(best_match), "lat", "lon"
        ).attach(positions)
        return labelled_df.select(
            *positions.columns, "best.site_no", "best.sq_distance"
        )


def compute_site_stats(positions: DataFrame, finder: NearestSiteFinder) -> DataFrame:
    """Compute the position count, distinct bus count and total squared distance for every site."""
    site_stats = (
        finder.label(positions)
        .groupBy("site_no")
        .agg(
            F.count("*").alias("n_points"),
            F.count_distinct("bus_id").alias("n_buses"),
            F.sum("sq_distance").alias("cost"),
        )
    )
    return finder.names.table.join(site_stats, "site_no", "left").fillna(0)


def coverage(clustering: Clustering, finder: NearestSiteFinder) -> DataFrame:
    """Return every cluster with its site count and the site nearest to its centroid."""
    centroids = clustering.table(finder.sites.sparkSession).drop("cost")
    site_counts = (
        clustering.label(finder.sites)
        .groupBy("classification")
        .agg(F.count("*").alias("n_sites"))
    )
    centroid_positions = centroids.drop("n_points").toDF("classification", "lat", "lon")
    nearest_sites = finder.names.attach(finder.label(centroid_positions))
    nearest_sites = nearest_sites.select(
        "classification", "site_no", "site_name", "sq_distance"
    )
    cluster_stats = centroids.join(site_counts, "classification", "left").fillna(
        {"n_sites": 0}
    )
    return cluster_stats.join(nearest_sites, "classification", "left")


def _index(sites: pa.Table) -> tuple[np.ndarray, CentreGrid]:
    sites = sites.sort_by("site_no")
    return np.asarray(sites["site_no"]), CentreGrid(columns(sites, ["lat", "lon"]).T)


def _find_nearest(
    index: tuple[np.ndarray, CentreGrid], lat: pa.Array, lon: pa.Array
) -> dict:
    site_numbers, grid = index
    nearest_indices, sq_distances = grid.nearest(np.asarray(lat), np.asarray(lon))
    return {"site_no": site_numbers[nearest_indices], "sq_distance": sq_distances}
