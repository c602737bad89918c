"""Queries that cluster bus positions and match them to stops."""

from pyspark.sql import DataFrame, SparkSession

from affinity.jobs import buses
from affinity.operators import kmeans, positions, sites
from affinity.operators.sites import NearestSiteFinder
from affinity.runtime import create_small_dataframe
from affinity.sources.inputs import read_input
from affinity.streaming import feeds, upkeep
from affinity.workspace import Workspace

SWEEP_K_VALUES = range(3, 31)
SWEEP_ITERATIONS = 30
REFINING_ITERATIONS = 10


def bus_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the position reports kept or dropped by each of the two outlier thresholds per route."""
    return positions.summarize_outliers(_read_positions(spark, data_dir))


def bus_coordinate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coordinate percentiles per route to help choose the outlier threshold."""
    return positions.estimate_coordinate_quantiles(_read_positions(spark, data_dir))


def bus_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest stop for each position report with valid coordinates."""
    finder = NearestSiteFinder(_read_sites(spark, data_dir))
    position_cols = ["bus_id", "createat", "lat", "lon"]
    valid_df = positions.validate(_read_positions(spark, data_dir)).valid.select(
        *position_cols
    )
    enriched_df = finder.names.attach(finder.label(valid_df), "left")
    return enriched_df.select(*position_cols, "site_no", "site_name", "sq_distance")


def bus_site_sizes_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and cost of each cluster, using the stops as cluster centres."""
    return sites.compute_site_stats(
        _read_inlier_positions(spark, data_dir),
        NearestSiteFinder(_read_sites(spark, data_dir)),
    )


def bus_centres_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten k-means iterations, initialized from the first 28 stops for reproducibility."""
    initial_centres = (
        _read_sites(spark, data_dir)
        .orderBy("site_no")
        .select("lat", "lon")
        .take(buses.N_AREAS)
    )
    return kmeans.refine(
        _read_inlier_positions(spark, data_dir), initial_centres, REFINING_ITERATIONS
    ).table(spark)


def bus_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centres and total cost for each k from 3 to 30 to help choose the cluster count."""
    models = kmeans.fit_many(
        _read_inlier_positions(spark, data_dir), SWEEP_K_VALUES, SWEEP_ITERATIONS
    )
    rows = [
        (k, cluster_id, lat, lon, n_points, float(model.cost.sum()))
        for k, model in zip(SWEEP_K_VALUES, models)
        for cluster_id, lat, lon, n_points, _ in model.rows()
    ]
    sweep_df = create_small_dataframe(spark, rows, f"k int, {kmeans.SCHEMA}")
    return sweep_df.withColumnRenamed("cost", "total_cost")


def bus_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 28 area clusters, label every position and return the result table."""
    return buses.cluster(Workspace.fresh_catalog(spark, data_dir, "bus_positions"))


def bus_model_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the area model, and return its cluster centres."""
    return buses.load_model(_prepare_trained_workspace(spark, data_dir)).table(spark)


def bus_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every position with the saved model and return the result table."""
    return buses.label_positions(_prepare_trained_workspace(spark, data_dir))


def bus_area_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bus transitions between the saved model's areas, including self-transitions."""
    return buses.area_flows(_prepare_trained_workspace(spark, data_dir))


def site_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stop in the stop file to an area using the saved model."""
    workspace = _prepare_trained_workspace(spark, data_dir, "bus_sites")
    return buses.label_sites(workspace, workspace.as_text_files("bus_sites"))


def bus_cluster_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's stop count and the stop nearest to its centre."""
    model = buses.load_model(_prepare_trained_workspace(spark, data_dir))
    return sites.coverage(model, NearestSiteFinder(_read_sites(spark, data_dir)))


def bus_daily_label_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incrementally by arrival day, then count total and late reports per day and stop.

    The first day is loaded twice to simulate a rerun after an interruption.
    """
    workspace = Workspace.fresh(spark, data_dir)
    finder = buses.load_site_finder(workspace)
    days = buses.load_days(workspace) or [positions.UNKNOWN_DAY]
    for day in [days[0], *days]:
        buses.load_day(workspace, day, finder)
    return positions.summarize_late_arrivals(workspace.read(buses.SITE_TABLE))


def bus_site_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all positions as a stream and count distinct reports per stop and hour."""
    workspace = Workspace.fresh(spark, data_dir)
    feeds.replay(workspace, "bus_positions", upkeep.count_site_hours)
    return upkeep.site_hours_table(workspace).read()


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bus_positions")


def _read_inlier_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.remove_outliers(_read_positions(spark, data_dir))


def _read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.parse_lines(read_input(spark, data_dir, "bus_sites")).valid


def _prepare_trained_workspace(
    spark: SparkSession, data_dir: str, *extra_inputs: str
) -> Workspace:
    workspace = Workspace.fresh_catalog(spark, data_dir, "bus_positions", *extra_inputs)
    buses.train(workspace)
    return workspace
