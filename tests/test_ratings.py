"""Test ratings preparation, profiling and export."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from affinity.jobs import ratings as jobs
from affinity.operators.ratings import estimate_distinct_users
from affinity.plans import ratings, ratings_sql
from tests.support import parametrize_with_sql, assert_matches_sql, collect_sorted_rows


@parametrize_with_sql(
    {
        ratings.ratings_clean: ratings_sql.VALID_RATINGS,
        ratings.ratings_preview: ratings_sql.FIRST_RATINGS,
        ratings.ratings_text_export_job: ratings_sql.RATING_LINES,
        ratings.user_id_map: ratings_sql.USER_INDEX,
        ratings.rating_id_stats_job: ratings_sql.ID_STATS,
        ratings.movie_title_lookup: ratings_sql.MOVIE_TITLES,
        ratings.ratings_with_titles: ratings_sql.TITLED_RATINGS,
        ratings.keyed_ratings_scan: ratings_sql.KEYED_RATINGS,
        ratings.movie_audience_approx: ratings_sql.EXACT_DISTINCT_USERS,
        ratings.movie_rating_totals_stream: ratings_sql.MOVIE_RATING_STATS,
    }
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_invalid_ratings_are_quarantined_unchanged(workspace):
    n_valid = jobs.clean_ratings(workspace).count()
    raw_df = workspace.read("movie_ratings")
    quarantine_df = workspace.read("movie_ratings_quarantine")
    assert n_valid + quarantine_df.count() == raw_df.count()
    assert Counter(collect_sorted_rows(quarantine_df.drop("reason"))) <= Counter(
        collect_sorted_rows(raw_df)
    )
    assert quarantine_df.select("reason").dropna().distinct().count() == 3


def test_preview_registers_sql_view(spark, workspace):
    jobs.preview(workspace)
    view_df = spark.sql("SELECT * FROM ratings_view")
    assert collect_sorted_rows(view_df) == collect_sorted_rows(
        workspace.read("movie_ratings")
    )


def test_distinct_user_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    movie_id_col = (F.col("id") % 100 == 0).cast("int").alias("movie_id")
    ratings_df = spark.range(150_000).select(
        F.col("id").cast("string").alias("user_id"), movie_id_col
    )
    estimates, estimates_with_duplicates = (
        collect_sorted_rows(estimate_distinct_users(df).drop("n_ratings"))
        for df in (ratings_df, ratings_df.union(ratings_df).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    exact = [(0, 148_500, 150_000), (1, 1_500, 150_000)]
    assert estimates == [pytest.approx(row, rel=0.03) for row in exact]
