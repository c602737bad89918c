"""Test that searching for unseen items shuffles a user's factors about once per probed shard."""

import numpy as np
import pyarrow as pa
import pytest

from affinity.operators import factor_search, joins, shards
from affinity.runtime import create_small_dataframe
from tests.support import collect_sorted_rows, get_shuffle_write_bytes


def test_excluding_seen_items_does_not_reshuffle_probes(spark, configure):
    configure(joins.BROADCAST_BYTES, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(shards.ROWS_PER_SHARD, 200)
    configure(shards.PROBES_PER_TASK, 100)
    rng = np.random.default_rng(0)
    users, items = (rng.normal(size=(n, 200)).astype(np.float32) for n in (800, 2000))
    scores = users.astype(float) @ items.T
    top_items_by_user = np.argsort(-scores)[:, :8].tolist()
    schema = "id int, factors array<float>"
    factor_dfs = [
        create_small_dataframe(spark, enumerate(vectors.tolist()), schema)
        for vectors in (users, items)
    ]
    seen_pairs = [
        (user, item)
        for user, top_items in enumerate(top_items_by_user)
        for item in top_items[: user % 4]
    ]
    seen_df = create_small_dataframe(spark, seen_pairs, "user int, item int")
    baseline_bytes = get_shuffle_write_bytes(spark)
    factor_search.find_top_items(*factor_dfs, 5).collect()
    bytes_without_seen = get_shuffle_write_bytes(spark) - baseline_bytes
    top_items_df = factor_search.find_top_items(*factor_dfs, 5, seen_df).select(
        "subject_id", "rank", "candidate_id"
    )
    assert collect_sorted_rows(top_items_df) == [
        (user, rank, item)
        for user, top_items in enumerate(top_items_by_user)
        for rank, item in enumerate(top_items[user % 4 :][:5], 1)
    ]
    bytes_with_seen = (
        get_shuffle_write_bytes(spark) - baseline_bytes - bytes_without_seen
    )
    # Each user probes at least ten shards over three search rounds.
    assert bytes_with_seen - bytes_without_seen < 4 * users.nbytes


def test_shard_replication_respects_min_probes_per_replica(spark, configure):
    configure(shards.PROBES_PER_TASK, 50)
    probes_df, candidates_df = (
        spark.range(n).selectExpr("id", "int(id % 2) AS shard") for n in (1200, 20)
    )

    def count_probes(probe_batch: pa.Table, _: pa.Table) -> pa.Table:
        return pa.table({"probes": [len(probe_batch)]})

    tasks = shards.scan_shards(
        probes_df, candidates_df, count_probes, "probes long", worth_a_copy=300
    ).collect()
    assert len(tasks) == 4 and sum(task.probes for task in tasks) == 1200


@pytest.mark.parametrize(
    ("broadcast_bytes", "id_type"), [(1000, "int"), (0, "int"), (0, "long")]
)
def test_lookup_joins_on_each_element_of_exploded_key(
    spark, configure, broadcast_bytes, id_type
):
    configure(joins.BROADCAST_BYTES, broadcast_bytes)
    rows = [(1, [0, 1]), (1, [1]), (2, []), (None, [0])]
    df = create_small_dataframe(spark, rows, "id int, part array<int>")
    lookup_df = create_small_dataframe(
        spark, [(1, 1, 7), (None, 0, 8)], f"id {id_type}, part int, value int"
    )
    joined_df = joins.LookupTable(lookup_df, "id", "part").attach_to_exploded(
        df, "part"
    )
    assert collect_sorted_rows(joined_df) == [
        (1, 0, None),
        (1, 1, 7),
        (1, 1, 7),
        (None, 0, None),
    ]
