"""Top-k items per user by predicted rating, from DataFrames of ``id`` and ``factors``.

Results have ``subject_id`` (the user), ``candidate_id`` (the item), ``score`` and ``rank``.
Scores are compared after rounding to nine decimals, and ties go to the smaller item id.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.numbers import integer_array
from affinity.kernels.arrays import iter_chunks, to_compact_matrix, to_matrix
from affinity.kernels.products import (
    Balls,
    ItemIndex,
    best_products,
    fit_centres,
    find_nearest_centres,
)
from affinity.operators import shards
from affinity.operators.joins import LookupTable
from affinity.operators.ranking import with_row_index
from affinity.runtime import broadcast_value, run_concurrently, materialize

DECIMALS = 9

_SAMPLES_PER_SHARD = 64
_MAX_BOUNDS_PER_BATCH = 1 << 20
# Item and user rows are the same size, so a shard replica should serve more users than it has items.
_USERS_PER_REPLICATED_ITEM = 2


def find_top_items(
    users: DataFrame,
    items: DataFrame,
    k: int,
    seen: DataFrame | None = None,
    sigmas: float = math.inf,
) -> DataFrame:
    """Return the top ``k`` items per user, excluding ``seen`` pairs of ``user`` and ``item``.

    Items are sharded by cluster, and each shard's bounding ball gives an upper bound on a user's
    score. Shards are scanned in descending bound order and pruned by the user's k-th best score.
    The result is exact unless ``sigmas`` tightens the bounds; see ``Balls.reach``.
    """
    spark = users.sparkSession
    users, items = users.select("id", "factors"), items.select("id", "factors")
    n_users, n_items = run_concurrently(spark, users.count, items.count)
    n_clusters = math.ceil(n_items / shards.ROWS_PER_SHARD.of(spark))
    items = (
        _assign_shards(items, n_clusters)
        if n_clusters > 1
        else items.withColumn("shard", F.lit(0))
    )
    if seen is not None:
        seen = _group_seen_by_shard(seen, items)
    kernel = partial(best_products, k=k, decimals=DECIMALS, sigmas=sigmas)
    min_users_per_replica = _USERS_PER_REPLICATED_ITEM * min(
        n_items, shards.ROWS_PER_SHARD.of(spark)
    )

    def scan(
        routed: DataFrame, probes_per_shard: dict[int, int] | None = None
    ) -> DataFrame:
        routed = routed if probes_per_shard else materialize(routed)
        if seen is None:
            probes = routed.withColumn("shard", F.explode("shard"))
        else:
            probes = seen.attach_to_exploded(routed, "shard")
        probes_per_shard = probes_per_shard or dict(
            routed.select(F.explode("shard")).groupBy("col").count().collect()
        )
        schema = shards.ranked_schema(users, items)
        return shards.scan_shards(
            probes,
            items,
            kernel,
            schema,
            probes_per_shard,
            k,
            ItemIndex,
            min_users_per_replica,
        )

    unbounded_users = users.withColumn("floor", F.lit(-math.inf))
    if n_clusters <= 1:
        return scan(unbounded_users.withColumn("shard", F.lit([0])), {0: n_users})
    router = _ShardRouter(items, sigmas)
    top_items = scan(router.with_shards(unbounded_users, slice(0, 1)))
    start = 1
    while start < router.n_shards:
        top_items = materialize(top_items)
        rank_range = slice(start, start * shards.WAVE_GROWTH)
        bounded_users = users.join(
            shards.get_top_k_thresholds(top_items, k, DECIMALS), "id", "left"
        )
        routed = router.with_shards(
            bounded_users.fillna({"floor": -math.inf}), rank_range
        )
        top_items = shards.merge_top_k(top_items.unionByName(scan(routed)), k, DECIMALS)
        start = rank_range.stop
    return top_items


def find_approximate_top_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return approximate top ``k`` items per user, with exact scores, from the likeliest clusters.

    Bounds are tightened to a deviation that fewer than ``k`` items are expected to exceed by chance.
    """
    return find_top_items(
        users, items, k, sigmas=math.sqrt(2 * math.log1p(items.count() / k))
    )


class _ShardRouter:
    """Routes users to shards using broadcast bounding balls, one small row per shard."""

    def __init__(self, items: DataFrame, sigmas: float):
        def compute_bounding_ball(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            ball = Balls.around(
                [to_compact_matrix(batch["factors"] for batch in batches)]
            )
            yield pa.record_batch(
                [pa.array(key), *map(list, ball)], ["shard", *Balls._fields]
            )

        schema = "shard int, centres array<double>, radii double, longest double"
        ball_table = (
            items.groupBy("shard")
            .applyInArrow(compute_bounding_ball, schema)
            .toArrow()
            .sort_by("shard")
        )
        balls = Balls(
            to_matrix(ball_table["centres"]), *map(np.asarray, ball_table.columns[2:])
        )
        self.n_shards = len(ball_table)
        self._sigmas = sigmas
        self._shared = broadcast_value(
            items.sparkSession, (np.asarray(ball_table["shard"]), balls)
        )

    def with_shards(self, users: DataFrame, rank_range: slice) -> DataFrame:
        """Add ``shard``, an array of the shards to scan for each user.

        Shards are ranked by score upper bound. Those in ``rank_range`` are selected unless the
        user's ``floor`` threshold prunes them.
        """
        broadcast_balls = self._shared
        sigmas = self._sigmas

        @F.arrow_udf("array<int>")
        def select_shards(factors: pa.Array, floors: pa.Array) -> pa.Array:
            (shard_ids, balls), selected = broadcast_balls.value, []
            vectors = to_matrix(factors)
            thresholds = (np.asarray(floors) - 1) / 10.0**DECIMALS
            for row_indices in iter_chunks(
                np.arange(len(thresholds)), 1 + _MAX_BOUNDS_PER_BATCH // len(shard_ids)
            ):
                upper_bounds = balls.reach(vectors[row_indices], sigmas)
                shard_indices = np.argsort(-upper_bounds, axis=1, kind="stable")[
                    :, rank_range
                ]
                meets_threshold = (
                    np.take_along_axis(upper_bounds, shard_indices, axis=1)
                    >= thresholds[row_indices, None]
                )
                offsets = np.append(0, np.cumsum(meets_threshold.sum(axis=1)))
                selected.append(
                    pa.ListArray.from_arrays(
                        offsets, shard_ids[shard_indices[meets_threshold]]
                    )
                )
            return pa.concat_arrays(selected)

        return users.withColumn("shard", select_shards("factors", "floor"))


def _assign_shards(items: DataFrame, n_clusters: int) -> DataFrame:
    """Add ``shard`` by nearest cluster centre, splitting large clusters by vector norm."""
    spark = items.sparkSession
    sample = items.orderBy(F.xxhash64("id"), "id").limit(
        n_clusters * _SAMPLES_PER_SHARD
    )
    centres = broadcast_value(
        spark, fit_centres(to_matrix(sample.toArrow()["factors"]), n_clusters)
    )

    @F.arrow_udf("int")
    def assign_cluster(factors: pa.Array) -> pa.Array:
        return pa.array(
            find_nearest_centres(to_matrix(factors), centres.value), pa.int32()
        )

    clustered = materialize(items.withColumn("cluster", assign_cluster("factors")))
    counts = dict(clustered.groupBy("cluster").count().collect())
    sizes = [counts.get(cluster, 0) for cluster in range(n_clusters)]
    rows_per_shard = shards.ROWS_PER_SHARD.of(spark)
    row_offset, shard_offset = (
        F.get(integer_array(accumulate(values, initial=0)), F.col("cluster"))
        for values in (sizes, [math.ceil(size / rows_per_shard) for size in sizes])
    )
    squared_norm = F.aggregate("factors", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    ordered = with_row_index(clustered, ["cluster", squared_norm.desc(), "id"], "place")
    shard = (
        shard_offset + F.floor((F.col("place") - row_offset) / rows_per_shard)
    ).cast("int")
    return ordered.select("id", "factors", shard.alias("shard"))


def _group_seen_by_shard(seen: DataFrame, items: DataFrame) -> LookupTable:
    """Group seen items by user and shard, so each list is bounded by the shard size."""
    item_shards = LookupTable(items.select(F.col("id").alias("item"), "shard"), "item")
    grouped = item_shards.attach(seen).groupBy(F.col("user").alias("id"), "shard")
    return LookupTable(grouped.agg(F.collect_set("item").alias("seen")), "id", "shard")
