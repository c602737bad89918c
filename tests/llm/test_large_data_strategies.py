"""Test that results are unchanged with broadcast joins disabled and after executor loss."""

import pytest

from affinity.llm import queries, simhash
from affinity.llm.tables import read_documents
from affinity.operators import joins
from tests.support import collect_sorted_rows
from tests.test_lost_executors import simulate_executor_loss


def deduplicated(spark, data_dir):
    docs = read_documents(spark, data_dir)
    return simhash.drop_near_duplicates(docs.union(docs))


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        deduplicated,
        queries.source_mix,
        queries.benchmark_leaks,
    ],
)
def test_results_unchanged_by_salted_joins_and_executor_loss(
    spark, tiny_dir, configure, query
):
    expected = collect_sorted_rows(query(spark, tiny_dir))
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure(joins.BROADCAST_BYTES, 0)
    configure(joins.ROWS_PER_SALT, 3)
    result = query(spark, tiny_dir)
    result.toArrow()
    assert simulate_executor_loss(spark.sparkContext) > 0
    assert collect_sorted_rows(result) == expected
