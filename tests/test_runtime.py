"""Test checkpointing, lookup joins, row indexing and shard scans."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from affinity import runtime
from affinity.operators import itemsets, joins, kmeans, ranking, shards
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows where a third share one hot key and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 100 != 1, F.col("id") % 50)
    return spark.range(0, 3000, numPartitions=24).select(key.alias("key"))


def test_materialize_writes_reliable_checkpoint_to_shared_dir(spark):
    materialized_df = runtime.materialize(spark.range(5))
    assert "ReliableCheckpointRDD" in materialized_df.rdd.toDebugString().decode()
    assert runtime.get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_checkpoint_dir_is_required_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=fake_sc, conf={}))


@pytest.mark.parametrize(
    ("condition", "expected"),
    [("id < 4", (4, 6)), ("id < 0", (0, 0)), ("false", (0, 0))],
)
def test_metrics_are_collected_during_materialization(spark, condition, expected):
    df = spark.range(10).filter(condition).distinct()
    materialized_df, metrics = runtime.materialize_with_metrics(
        df, n=F.count("*"), total=F.sum("id")
    )
    assert metrics == expected
    assert materialized_df.count() == metrics.n


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_on_large_lookup_matches_plain_join(spark, configure, skewed, how):
    lookup_df = spark.range(40).select(
        (F.col("id") % 30).alias("key"), F.col("id").alias("value")
    )
    assert joins.LookupTable(lookup_df, "key").fits_broadcast
    configure(joins.BROADCAST_BYTES, 100)
    configure(joins.ROWS_PER_SALT, 100)
    lookup = joins.LookupTable(lookup_df, "key")
    assert not lookup.fits_broadcast
    assert_same_rows(lookup.attach(skewed, how), skewed.join(lookup_df, "key", how))


def test_salt_distributes_duplicate_rows_deterministically(skewed):
    salt_counts_df = (
        skewed.filter("key = 0").groupBy(joins.compute_salt(skewed, F.lit(8))).count()
    )
    assert max(size for _, size in collect_sorted_rows(salt_counts_df)) < 400
    assert collect_sorted_rows(salt_counts_df) == collect_sorted_rows(
        salt_counts_df.select("*")
    )


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    top_k_df = ranking.top_k_per_group(
        skewed.withColumn("x", F.hash("key")), ["key"], ["x"], 2, "rank"
    )
    _, pre_shuffle_plan = get_physical_plan(top_k_df).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert top_k_df.filter("key = 0").count() == 2


def test_row_index_is_contiguous_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    indexed_df = ranking.with_row_index(
        spark.range(1000).repartition(5), [F.desc("id")], "position"
    )
    assert indexed_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(indexed_df) == [
        (value, 999 - value) for value in range(1000)
    ]


def test_row_index_distributes_duplicate_rows_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(8000, numPartitions=8).selectExpr("sign(id) AS value")
    indexed_df = ranking.with_row_index(df, ["value"], "position")
    assert collect_sorted_rows(indexed_df) == [
        (min(position, 1), position) for position in range(8000)
    ]
    partition_sizes = indexed_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) <= 3000


def test_hot_shard_probes_are_split_across_tasks(spark, configure):
    configure(shards.PROBES_PER_TASK, 100)
    probes_df = spark.range(1020).withColumn(
        "shard", F.when(F.col("id") < 1000, 2).otherwise(0)
    )
    candidates_df = spark.range(40).withColumn("shard", (F.col("id") % 4).cast("int"))

    def count_rows(probe_batch: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.table({"probes": [len(probe_batch)], "candidates": [len(shard)]})

    tasks = shards.scan_shards(
        probes_df, candidates_df, count_rows, "probes long, candidates long"
    ).collect()
    assert sum(task.probes for task in tasks) == 1020
    assert all(task.probes < 150 and task.candidates == 10 for task in tasks)


def test_missing_metric_is_computed_instead_of_defaulting_to_zero(spark, monkeypatch):
    df = spark.range(7)
    monkeypatch.setattr(type(df), "observe", lambda self, *_: self)
    assert runtime.materialize_counting(df).n_rows == 7


def test_iterative_fits_persist_and_unpersist_input(spark, monkeypatch):
    df = spark.range(50).selectExpr(
        "id / 7 AS lat", "id / 2 AS lon", "array(id % 2) AS items"
    )
    cached_dfs = []
    original_persist = type(df).persist
    monkeypatch.setattr(
        type(df),
        "persist",
        lambda self: cached_dfs.append(self) or original_persist(self),
    )
    kmeans.fit(df, 3, 10)
    itemsets.mine(df, 0.1)
    assert len(cached_dfs) == 2 and not any(
        cached_df.storageLevel.useMemory for cached_df in cached_dfs
    )
