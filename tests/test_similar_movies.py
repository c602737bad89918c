"""Test the shuffle size of the movie similarity aggregation."""

from collections import Counter

from affinity.operators import joins, movies
from affinity.runtime import create_small_dataframe
from tests.support import assert_same_rows, get_shuffle_file_sizes


def test_deferred_normalization_reduces_shuffle_size_without_changing_results(
    spark, configure
):
    id_exprs = "id % 100 AS user_id", "pmod(hash(id), 900) AS movie_id"
    ratings_df = spark.range(10_000).selectExpr(
        *id_exprs, "1D + pmod(hash(id, 1), 5) AS rating"
    )
    title_lookup = joins.LookupTable(
        create_small_dataframe(spark, [], "movie_id int, title string"), "movie_id"
    )
    results, max_shuffle_bytes = [], []
    for broadcast_bytes in (joins.BROADCAST_BYTES.default, 0):
        configure(joins.BROADCAST_BYTES, broadcast_bytes)
        existing_files = get_shuffle_file_sizes(spark)
        bytes_by_shuffle = Counter()
        similar_df = movies.similar_movies(ratings_df, title_lookup)
        results.append(similar_df.toArrow())
        for path, size in get_shuffle_file_sizes(spark).items():
            bytes_by_shuffle[path.name.split("_")[1]] += size * (
                path not in existing_files
            )
        max_shuffle_bytes.append(max(bytes_by_shuffle.values()))
    assert_same_rows(*results)
    assert max_shuffle_bytes[0] < 0.7 * max_shuffle_bytes[1]
