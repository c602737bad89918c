"""Jobs that cluster, label, load and compact the ``bus_positions`` table."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.parsing import join_fields
from affinity.operators import kmeans, positions, sites
from affinity.operators.kmeans import Clustering
from affinity.operators.sites import NearestSiteFinder
from affinity.runtime import run_concurrently, create_small_dataframe
from affinity.sources.compaction import write_compacted
from affinity.sources.folders import VersionedFolder, get_size_bytes
from affinity.sources.inputs import SCHEMAS
from affinity.sources.text_files import TextFiles
from affinity.workspace import Workspace

log = logging.getLogger(__name__)

N_AREAS = 28
MODEL = "bus_areas"
AREA_TABLE = "bus_position_areas"
SITE_TABLE = "bus_position_sites"


def cluster(
    workspace: Workspace, k: int = N_AREAS, max_iterations: int = 100
) -> DataFrame:
    """Fit ``k`` areas excluding outliers, label all positions, and overwrite the result table."""
    model = kmeans.fit(
        positions.remove_outliers(workspace.read("bus_positions")), k, max_iterations
    )
    for area_id, lat, lon, n_points, _ in model.rows():
        log.info("area %d: centre (%f, %f), %d positions", area_id, lat, lon, n_points)
    return _store_labels(workspace, model)


def train(workspace: Workspace, k: int = N_AREAS, max_iterations: int = 1000) -> None:
    """Fit ``k`` areas with the strict outlier threshold; publish the model and a centroid list."""
    points_df = positions.remove_outliers(
        workspace.read("bus_positions"), positions.STRICT_OUTLIER_THRESHOLD
    )
    model = kmeans.fit(points_df, k, max_iterations)
    line = join_fields(
        F.col("classification"), F.col("centre_lat"), F.col("centre_lon")
    )
    with workspace.model(MODEL).publish() as folder:
        model.save(workspace.spark, folder)
        model.table(workspace.spark).select(line).coalesce(1).write.text(
            f"{folder}/centres_text"
        )


def load_model(workspace: Workspace) -> Clustering:
    """Load the latest published k-means model."""
    return Clustering.load(workspace.spark, workspace.model(MODEL).latest())


def label_positions(workspace: Workspace) -> DataFrame:
    """Label all positions with the saved model's areas, then overwrite and return the result."""
    return _store_labels(workspace, load_model(workspace))


def area_flows(workspace: Workspace, max_seconds: int = 1800) -> DataFrame:
    """Count bus movements between and within the saved model's areas; zero-fill missing pairs."""
    model = load_model(workspace)
    labelled_df = model.label(
        positions.deduplicate_positions(workspace.read("bus_positions"))
    )
    area_pairs = [
        (src, dst, lat, lon)
        for src, lat, lon, *_ in model.rows()
        for dst in range(len(model.centres))
    ]
    schema = "from_area int, to_area int, from_lat double, from_lon double"
    area_pairs_df = create_small_dataframe(workspace.spark, area_pairs, schema)
    flows_df = positions.aggregate_area_flows(labelled_df, max_seconds)
    return area_pairs_df.join(flows_df, ["from_area", "to_area"], "left").fillna(0)


def label_sites(workspace: Workspace, files: TextFiles) -> DataFrame:
    """Place each stop of a ``name,lat,lon`` file in an area of the saved model."""
    stops = sites.parse_lines(files.numbered_lines())
    workspace.quarantine("bus_sites", stops.rejected)
    return (
        load_model(workspace).label(stops.valid).withColumnRenamed("site_no", "line_no")
    )


def load_site_finder(workspace: Workspace) -> NearestSiteFinder:
    """Build a nearest-stop lookup from the ``bus_sites`` table for labelling positions."""
    return NearestSiteFinder(sites.parse_lines(workspace.read("bus_sites")).valid)


def load_day(
    workspace: Workspace, day: str, finder: NearestSiteFinder | None = None
) -> None:
    """Load the position reports stored on ``day``, with their nearest stops, into the result table.

    ``day`` is ``yyyy-MM-dd`` or 'unknown'. Reloading a day overwrites only that day's rows.
    """
    if day != positions.UNKNOWN_DAY:
        day = date.fromisoformat(day).isoformat()
    reports_df = positions.filter_by_update_day(workspace.read("bus_positions"), day)
    valid_df, rejected_df = positions.validate(
        reports_df.withColumn("load_day", F.lit(day))
    )
    labelled_df = (finder or load_site_finder(workspace)).label(valid_df)
    run_concurrently(
        workspace.spark,
        partial(workspace.table(SITE_TABLE).load_slice, labelled_df, "load_day", day),
        partial(
            workspace.table(f"{SITE_TABLE}_quarantine").load_slice,
            rejected_df,
            "load_day",
            day,
        ),
    )


def load_days(workspace: Workspace) -> list[str]:
    """Return the distinct days on which reports were stored, sorted with 'unknown' last.

    Collecting is safe because the result is bounded by calendar days, not by the report count.
    """
    days_df = (
        workspace.read("bus_positions")
        .select(positions.extract_day("updateat"))
        .distinct()
    )
    return sorted(day for (day,) in days_df.collect())


def compacted_folder(workspace: Workspace) -> VersionedFolder:
    """Return the versioned folder of the compacted table, partitioned by ``report_day``."""
    return VersionedFolder(
        workspace.spark, workspace.path("tables", "bus_positions_by_day")
    )


def compact(workspace: Workspace, small_files: str) -> DataFrame:
    """Compact a folder of small Parquet files into a table with a few large files per report day.

    The new version is published only after its row count is verified against the input.
    Returns daily counts of rows, distinct buses, rows with valid coordinates, and files.
    """
    spark = workspace.spark
    schema = SCHEMAS["bus_positions"]
    raw_df = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(small_files)
    )
    reports_df = raw_df.withColumn("report_day", positions.extract_day("createat"))
    with compacted_folder(workspace).publish() as folder:
        n_before = write_compacted(
            reports_df, "report_day", folder, get_size_bytes(spark, small_files)
        )
        compacted_df = spark.read.schema(f"{schema}, report_day string").parquet(folder)
        if (n_after := compacted_df.count()) != n_before:
            raise RuntimeError(f"compaction read {n_before} rows but wrote {n_after}")
    return compacted_df.groupBy("report_day").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("bus_id").alias("n_buses"),
        F.count_if(positions.has_valid_coordinates()).alias("n_located"),
        F.count_distinct("_metadata.file_path").cast("int").alias("n_files"),
    )


def _store_labels(workspace: Workspace, model: Clustering) -> DataFrame:
    valid_df, rejected_df = positions.validate(workspace.read("bus_positions"))
    stored_df, _ = run_concurrently(
        workspace.spark,
        partial(workspace.store, AREA_TABLE, model.label(valid_df)),
        partial(workspace.quarantine, "bus_positions", rejected_df),
    )
    return stored_df
