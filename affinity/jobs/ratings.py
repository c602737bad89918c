"""Jobs that validate, preview and export the ``movie_ratings`` table."""

from pyspark.sql import DataFrame

from affinity.operators import ratings
from affinity.sources.text_files import export_lines
from affinity.workspace import Workspace

RATINGS_VIEW = "ratings_view"


def clean_ratings(workspace: Workspace) -> DataFrame:
    """Quarantine invalid ratings and return the valid ones with typed columns."""
    validated = ratings.validate(workspace.read("movie_ratings"))
    workspace.quarantine("movie_ratings", validated.rejected)
    return validated.valid


def profile_ids(workspace: Workspace) -> DataFrame:
    """Profile the distinct numeric movie and user IDs, which must fit in 32 bits for training."""
    return ratings.compute_id_stats(
        ratings.validate(workspace.read("movie_ratings")).valid
    )


def preview(workspace: Workspace, n_rows: int = 10) -> DataFrame:
    """Register raw ratings as temp view ``ratings_view``; return the first rows in string order."""
    workspace.read("movie_ratings").createOrReplaceTempView(RATINGS_VIEW)
    return workspace.spark.sql(
        f"SELECT user_id, movie_id, score FROM {RATINGS_VIEW} "
        "ORDER BY user_id NULLS LAST, movie_id NULLS LAST, score NULLS LAST LIMIT :n_rows",
        {"n_rows": n_rows},
    )


def export_as_text(workspace: Workspace) -> str:
    """Export raw ratings as comma-separated lines to a new timestamped folder; return its path."""
    lines_df = ratings.format_rating_lines(workspace.read("movie_ratings"))
    return export_lines(lines_df, workspace.path("exports", "movie_ratings"))
