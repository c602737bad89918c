"""Test that a search task uses little memory beyond its shard."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from affinity.kernels.products import ItemIndex, best_products
from affinity.operators import shards


def test_probes_are_streamed_to_kernel_in_batches(spark, configure):
    configure("spark.affinity.search.resultsAtOnce", 100)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    probes_df, candidates_df = (
        spark.range(n).withColumn("shard", F.lit(0)) for n in (1000, 70)
    )

    def describe_batch(probe_batch: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.table(
            {"ids": [probe_batch["id"].to_pylist()], "members": [len(shard)]}
        )

    schema = "ids array<long>, members long"
    calls = shards.scan_shards(
        probes_df, candidates_df, describe_batch, schema, k=5
    ).collect()
    assert sorted(id_ for call in calls for id_ in call.ids) == list(range(1000))
    assert all(len(call.ids) <= 20 and call.members == 70 for call in calls)


def test_factor_search_copies_shard_only_once():
    rng = np.random.default_rng(0)
    users, items = (rng.normal(size=(n, 50)).astype(np.float32) for n in (20, 200_000))

    def make_factors_table(vectors: np.ndarray) -> pa.Table:
        ids = rng.permutation(len(vectors))
        factors = pa.ListArray.from_arrays(
            np.arange(len(ids) + 1) * 50, vectors[ids].ravel()
        )
        table = pa.table(
            {"id": ids, "factors": factors, "floor": np.full(len(ids), -np.inf)}
        )
        return pa.Table.from_batches(table.to_batches(10_000))

    tables = make_factors_table(users), make_factors_table(items)
    tracemalloc.start()
    try:
        top_items = best_products(*tables, 5, 9)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    top_items = top_items.sort_by([("subject_id", "ascending"), ("rank", "ascending")])
    expected_ids = np.argsort(-users.astype(float) @ items.T)[:, :5]
    assert top_items["candidate_id"].to_pylist() == expected_ids.ravel().tolist()
    assert peak_bytes < 2 * items.nbytes


def test_shard_is_prepared_once_per_task(spark, configure):
    configure(shards.MAX_RESULTS_PER_BATCH, 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    probes_df, candidates_df = (
        spark.range(n).withColumn("shard", F.lit(0)) for n in (10, 70)
    )

    def prepare(batches) -> dict:
        return {"members": sum(map(len, batches)), "calls": 0}

    def count_calls(_: pa.Table, shard: dict) -> pa.Table:
        shard["calls"] += 1
        return pa.Table.from_pylist([shard])

    schema = "members long, calls long"
    calls = shards.scan_shards(
        probes_df, candidates_df, count_calls, schema, prepare=prepare
    ).collect()
    assert sorted(calls) == [(70, call) for call in range(1, 6)]


def test_item_index_releases_input_batches():
    def generate_batches():
        for ids in np.arange(200_000).reshape(20, -1):
            values = np.random.default_rng(ids[0]).standard_normal(
                len(ids) * 50, np.float32
            )
            factors = pa.ListArray.from_arrays(np.arange(len(ids) + 1) * 50, values)
            batch = pa.record_batch({"id": ids, "factors": factors})
            yield pa.ipc.read_record_batch(batch.serialize().to_pybytes(), batch.schema)

    tracemalloc.start()
    try:
        index = ItemIndex(generate_batches())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(map(len, index.groups)) == 200_000
    assert peak_bytes < 2 * 200_000 * 50 * 4
