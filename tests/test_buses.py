"""Tests for clustering, labelling and loading bus positions."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from affinity.jobs import buses as jobs
from affinity.operators import kmeans, positions, shards
from affinity.plans import buses, buses_sql
from affinity.runtime import create_small_dataframe
from tests.support import (
    parametrize_with_sql,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)

LOCATED_REPORTS_SQL = f"SELECT * REPLACE (0 AS status) FROM bus_positions WHERE {buses_sql.HAS_VALID_COORDINATES}"


def load_points_below_cutoff(data_dir: str, lon_cutoff: float) -> np.ndarray:
    points = np.array(
        fetch_sql_rows(data_dir, f"SELECT lat, lon FROM ({LOCATED_REPORTS_SQL})")
    )
    return points[points[:, 1] < lon_cutoff]


def extract_centroids(rows) -> np.ndarray:
    return np.array(
        sorted({(r.classification, r.centre_lat, r.centre_lon) for r in rows})
    )[:, 1:]


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids).sum(axis=2)


def assert_converged(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[list[int], float]:
    """Assert that each centroid is near its cluster mean; return cluster sizes and inertia."""
    sq_dists = compute_squared_distances(points, centroids)
    labels = sq_dists.argmin(axis=1)
    means = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(len(centroids))]
    )
    assert np.linalg.norm(means - centroids, axis=1).max() < 0.002
    return np.bincount(labels).tolist(), sq_dists.min(axis=1).sum()


def assert_assigned_to_nearest_centroid(rows) -> None:
    points = np.array([(row.lat, row.lon) for row in rows])
    sq_dists = np.square(
        points - [(row.centre_lat, row.centre_lon) for row in rows]
    ).sum(axis=1)
    assert (
        sq_dists.tolist()
        == compute_squared_distances(points, extract_centroids(rows))
        .min(axis=1)
        .tolist()
    )


def compute_town_inertia(points: np.ndarray) -> float:
    nonzero_points = points[points.any(axis=1)]
    return np.square(nonzero_points - nonzero_points.mean(axis=0)).sum()


@parametrize_with_sql(
    {
        buses.bus_outlier_report: buses_sql.OUTLIER_COUNTS,
        buses.bus_nearest_site: buses_sql.NEAREST_SITES,
        buses.bus_site_sizes_cost: buses_sql.SITE_SIZES,
        buses.bus_centres_refine: buses_sql.REFINED_CENTRES,
        buses.bus_daily_label_load: buses_sql.DAILY_SITE_COUNTS,
        buses.bus_site_hourly_stream: buses_sql.HOURLY_SITE_COUNTS,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_labels_match_when_sites_are_too_large_to_broadcast(spark, odd_dir, configure):
    configure(shards.ROWS_PER_SHARD, 10)
    assert_matches_sql(
        buses.bus_nearest_site(spark, odd_dir), odd_dir, buses_sql.NEAREST_SITES
    )


def test_saved_model_has_converged_with_low_inertia(spark, data_dir):
    rows = sorted(buses.bus_model_train_job(spark, data_dir).collect())
    points = load_points_below_cutoff(data_dir, 34.3)
    sizes, inertia = assert_converged(points, extract_centroids(rows))
    assert [row.n_points for row in rows] == sizes and len(rows) == 28
    assert sum(row.cost for row in rows) == pytest.approx(inertia)
    assert inertia < compute_town_inertia(points) / 4


@pytest.mark.parametrize(
    ("query", "cut"), [(buses.bus_cluster_job, 34.35), (buses.bus_label_job, 34.3)]
)
def test_outliers_are_labelled_but_excluded_from_training(spark, data_dir, query, cut):
    labelled_df = query(spark, data_dir)
    assert_matches_sql(
        labelled_df.select(labelled_df.columns[:9]), data_dir, LOCATED_REPORTS_SQL
    )
    rows = labelled_df.collect()
    assert_assigned_to_nearest_centroid(rows)
    assert_converged(load_points_below_cutoff(data_dir, cut), extract_centroids(rows))


def test_sweep_converges_for_every_k(spark, data_dir):
    by_k = defaultdict(list)
    points = load_points_below_cutoff(data_dir, 34.35)
    for row in sorted(buses.bus_k_sweep(spark, data_dir).collect()):
        by_k[row.k].append(row)
    assert [len(rows) for rows in by_k.values()] == list(by_k) == list(range(3, 31))
    for k, rows in by_k.items():
        sizes, inertia = assert_converged(points, extract_centroids(rows))
        assert [row.n_points for row in rows] == sizes
        assert [row.total_cost for row in rows] == pytest.approx([inertia] * k)
        assert k < 10 or inertia < compute_town_inertia(points) / 2


@pytest.mark.parametrize(("n_distinct", "n_centres"), [(1, 1), (4, 4), (9, 6)])
def test_centroid_count_is_min_of_k_and_distinct_points(spark, n_distinct, n_centres):
    nearby_points = [(151 + step * 1e-9, 34.2) for step in range(n_distinct - 1)]
    df = create_small_dataframe(
        spark, [(0.0, 0.0), *nearby_points] * 3, "lat double, lon double"
    )
    assert len(np.unique(kmeans.fit(df, 6, 20).centres, axis=0)) == n_centres


def test_sites_are_assigned_to_clusters_and_counted_per_cluster(spark, odd_dir):
    sites = sorted(buses.site_label_job(spark, odd_dir).collect())
    clusters = sorted(buses.bus_cluster_site_coverage(spark, odd_dir).collect())
    sq_dists = compute_squared_distances(
        np.array([(site.lat, site.lon) for site in sites]), extract_centroids(clusters)
    )
    assert len(sites) == 38
    assert_assigned_to_nearest_centroid(sites)
    sites_per_cluster = np.bincount(sq_dists.argmin(axis=1), minlength=28)
    assert [row.n_sites for row in clusters] == sites_per_cluster.tolist()
    assert [row.site_no for row in clusters] == [
        sites[i].line_no for i in sq_dists.argmin(axis=0)
    ]
    assert [row.sq_distance for row in clusters] == sq_dists.min(axis=0).tolist()


def test_approx_percentiles_are_within_rank_error(spark, large_dir):
    sql = f"SELECT coalesce(code, ''), list(lat), list(lon) FROM ({LOCATED_REPORTS_SQL}) GROUP BY 1"
    routes = {
        code: {"lat": np.sort(lat), "lon": np.sort(lon)}
        for code, lat, lon in fetch_sql_rows(large_dir, sql)
    }
    rows = collect_sorted_rows(buses.bus_coordinate_quantiles(spark, large_dir))
    assert len(rows) == 10 * len(routes)
    for code, axis, percentile, n, estimate in rows:
        ranks = 1 + np.flatnonzero(routes[code][axis] == estimate)
        assert n == len(routes[code][axis])
        assert np.abs(ranks - n * percentile / 100).min() <= 0.001 * n + 1


def test_training_exports_centroids_and_labelling_quarantines_invalid_rows(workspace):
    jobs.train(workspace, k=5)
    (centroids_path,) = Path(workspace.model(jobs.MODEL).latest()).glob(
        "centres_text/*.txt"
    )
    exported_centroids = np.loadtxt(centroids_path, delimiter=",")[:, 1:]
    assert exported_centroids.tolist() == jobs.load_model(workspace).centres.tolist()
    for _ in range(2):
        n_labelled = jobs.label_positions(workspace).count()
        n_rejected = workspace.read("bus_positions_quarantine").count()
        assert (
            n_labelled + n_rejected
            == workspace.read("bus_positions").count()
            > n_labelled
        )


def test_compaction_preserves_all_rows_and_values(spark, workspace):
    reports_df = workspace.read("bus_positions")
    landing_path = workspace.path("landing")
    reports_df.repartition(20).write.parquet(landing_path)
    stats_df = jobs.compact(workspace, landing_path).select("report_day", "n_files")
    assert collect_sorted_rows(stats_df) == [
        ("2024-05-06", 1),
        ("2024-05-07", 1),
        ("unknown", 1),
    ]
    compacted_df = spark.read.parquet(jobs.compacted_folder(workspace).latest()).drop(
        "report_day"
    )
    row_json_expr = "to_json(struct(*)) AS row"
    assert_same_rows(
        compacted_df.selectExpr(row_json_expr), reports_df.selectExpr(row_json_expr)
    )


def test_area_flows_match_reference_sql_for_fitted_centroids(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(positions, "_MOVES_PER_STRETCH", 1)
    flows = buses.bus_area_flows_job(spark, data_dir).collect()
    centroids = sorted(
        {(row.from_area, str(row.from_lat), str(row.from_lon)) for row in flows}
    )
    flows_sql = f"""
        WITH timed AS (
            SELECT bus_id, lat, lon, try_strptime(createat, '%Y-%m-%d %H:%M:%S') AS t
            FROM ({LOCATED_REPORTS_SQL}) WHERE bus_id IS NOT NULL AND t::VARCHAR = createat
            QUALIFY 1 = row_number() OVER (PARTITION BY bus_id, createat
                                           ORDER BY version_no DESC, lat DESC, lon DESC)),
        placed AS (
            SELECT bus_id, t, arg_min(n, (lat - a::DOUBLE) ** 2 + (lon - b::DOUBLE) ** 2) AS area
            FROM timed, (VALUES {str(centroids)[1:-1]}) centres(n, a, b) GROUP BY ALL)
        SELECT origin, area, count(*), count(DISTINCT bus_id), sum(seconds)
        FROM (SELECT *, lag(area) OVER w AS origin, epoch(t - lag(t) OVER w) AS seconds
              FROM placed WINDOW w AS (PARTITION BY bus_id ORDER BY t))
        WHERE seconds <= 1800 GROUP BY ALL"""
    expected = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, flows_sql)}
    assert len({row[:2] for row in flows}) == len(flows) == 28 * 28
    assert {row[:2]: row[4:] for row in flows if any(row[4:])} == expected
