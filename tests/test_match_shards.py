"""Test that candidate shard size is limited by keyword count as well as row count."""

from affinity.operators.matching import CandidateIndex, top_matches
from affinity.runtime import materialize_counting
from tests.support import collect_sorted_rows


def test_candidates_with_many_keywords_are_split_into_more_shards(spark, configure):
    entry_expr = "named_struct('keyword', string(n * 10 + id % 7), 'weight', 1D + pmod(hash(id, n), 9))"
    profiles_df = spark.range(300).selectExpr(
        "id",
        f"transform(sequence(1, 19), n -> {entry_expr}) AS keywords",
        "id AS starts",
        "id + 50 AS ends",
        "1 + pmod(hash(id, 1), 1000) / 50 AS lat",
        "1 + pmod(hash(id, 2), 1000) / 50 AS lng",
    )
    single_shard_matches = collect_sorted_rows(top_matches(profiles_df, profiles_df))
    configure("spark.affinity.search.entriesPerShard", 2000)
    index = CandidateIndex(profiles_df)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(index._shards.groupBy("shard").count())
        )
        <= 120
    )
    assert (
        collect_sorted_rows(index.search(materialize_counting(profiles_df)))
        == single_shard_matches
    )
