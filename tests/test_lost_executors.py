"""Test that results remain correct when partitions are recomputed after executor loss."""

from pyspark import SparkContext

from affinity.operators import joins, shards
from affinity.plans import (
    articles,
    articles_sql,
    matching,
    matching_sql,
    ratings,
    ratings_sql,
)
from tests.support import parametrize_with_sql, assert_matches_sql


def simulate_executor_loss(sc: SparkContext) -> int:
    """Drop all cached blocks and one map output per shuffle; return the number of outputs lost."""
    for cached_rdd in sc._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = sc._jsc.sc().env()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    n_lost = 0
    shuffle_statuses = spark_env.mapOutputTracker().shuffleStatuses().valuesIterator()
    while shuffle_statuses.hasNext():
        status = shuffle_statuses.next()
        if n_outputs_before := status.numAvailableMapOutputs():
            status.removeMapOutput(0, shuffle_server_id)
            n_lost += n_outputs_before - status.numAvailableMapOutputs()
    return n_lost


@parametrize_with_sql(
    {
        ratings.ratings_with_titles: ratings_sql.TITLED_RATINGS,
        articles.article_tfidf: articles_sql.TERM_WEIGHTS,
        matching.match_legacy_cut: matching_sql.HIGHEST_AND_NINE_LOWEST,
    }
)
def test_row_indexing_salting_and_sharding_are_deterministic(
    spark, odd_dir, configure, query, sql
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure(joins.BROADCAST_BYTES, 0)
    configure(joins.ROWS_PER_SALT, 20)
    configure(shards.ROWS_PER_SHARD, 40)
    result_df = query(spark, odd_dir)
    result_df.toArrow()
    assert simulate_executor_loss(spark.sparkContext) > 0
    assert_matches_sql(result_df, odd_dir, sql)
