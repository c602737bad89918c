"""Queries that prepare, profile and export the movie ratings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from affinity.jobs import ratings as rating_jobs
from affinity.operators import ratings
from affinity.operators.joins import LookupTable
from affinity.runtime import run_concurrently
from affinity.sources.inputs import read_input
from affinity.sources.text_files import TextFiles
from affinity.streaming import feeds, upkeep
from affinity.workspace import Workspace


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings with typed columns, without writing any output."""
    return ratings.validate(read_input(spark, data_dir, "movie_ratings")).valid


def ratings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings, typed for training, and quarantine the rest with a reason."""
    return rating_jobs.clean_ratings(Workspace.fresh(spark, data_dir))


def ratings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw ratings, queried with SQL through a view of the catalog table."""
    return rating_jobs.preview(
        Workspace.fresh_catalog(spark, data_dir, "movie_ratings")
    )


def ratings_text_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog's ratings table as text and return the exported lines."""
    export_dir = rating_jobs.export_as_text(
        Workspace.fresh_catalog(spark, data_dir, "movie_ratings")
    )
    return TextFiles(spark, export_dir).lines()


def user_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user ID to a contiguous, deterministic index."""
    return ratings.index_users(read_valid_ratings(spark, data_dir))


def rating_id_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distinct movie IDs and user indices to check that they fit in 32 bits."""
    return rating_jobs.profile_ids(Workspace.fresh(spark, data_dir))


def movie_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current title and list score of each listed movie."""
    return ratings.get_movie_titles(read_input(spark, data_dir, "keyed_cells"))


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid rating with its user index and movie title."""
    valid_df = read_valid_ratings(spark, data_dir)
    user_lookup, title_lookup = run_concurrently(
        spark,
        lambda: LookupTable(ratings.index_users(valid_df), "user_id"),
        partial(ratings.title_lookup, read_input(spark, data_dir, "keyed_cells")),
    )
    enriched_df = ratings.with_titles(user_lookup.attach(valid_df), title_lookup)
    return enriched_df.select(
        "user_id", "user_no", "movie_id", "title", "listed", "rating"
    )


def keyed_ratings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest rating from the keyed rating store."""
    return ratings.get_keyed_ratings(read_input(spark, data_dir, "keyed_cells"))


def movie_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count per movie and overall."""
    return ratings.estimate_distinct_users(read_valid_ratings(spark, data_dir))


def movie_rating_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ratings as a stream and return each movie's rating count and mean."""
    workspace = Workspace.fresh(spark, data_dir)
    feeds.replay(workspace, "movie_ratings", upkeep.total_ratings)
    return upkeep.rating_totals_table(workspace).read()
