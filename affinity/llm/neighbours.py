"""Approximate nearest neighbour search by inner product, using a random-projection forest.

The trees share their top levels, a *router* that partitions the space into cells. Each cell is
stored once, in shards of bounded size, and the trees diverge within each shard. A query is routed
only to low-cost cells, where it visits the leaves of all trees from one priority queue and reranks
their vectors exactly. There is no cap on candidates: the search stops when the next leaf is too
distant relative to the neighbours already found. That threshold is calibrated against brute force.
"""

import io
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.numbers import integer_array, is_finite
from affinity.kernels.arrays import iter_chunks, expand_ranges, to_matrix
from affinity.llm.parameters import load_parameters, save_parameters
from affinity.llm.projection_forest import Forest, LeafQueue
from affinity.operators.ranking import top_k_per_group
from affinity.runtime import Limit, arrow_schema, materialize, materialize_with_metrics

VALUES_PER_SHARD = Limit("neighbours.valuesPerShard", 1 << 20)
QUERIES_PER_TASK = Limit("neighbours.queriesPerTask", 2048)

_SHARD_SCHEMA = "cell int, part long, shard binary"
_HIT_SCHEMA = "query_id long, vec_id long, score double"
_AUDIT_SCHEMA = f"{_HIT_SCHEMA}, cell_cost double, leaf_cost double"
_SAMPLES_PER_CELL = 16
_ROUNDING_MARGIN = 1e-9
_CACHE_BLOCK_SIZE = 1024


class SearchLimits(NamedTuple):
    """Maximum costs of the cells and leaves that a search visits.

    The leaf limit is relative to the squared distance of the farthest neighbour found so far. With
    neither limit set, the search is exact.
    """

    cells: float = math.inf
    leaves: float = math.inf


@dataclass(frozen=True)
class ForestIndex:
    """Sharded vector index. ``parts`` holds the number of ``shards`` in each router cell.

    Inputs need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id
    is null, or if its vector is null or zero, has a null or non-finite component, or does not have
    the index's most common length. Rows are deduplicated. Empty inputs return no neighbours.
    """

    router: Forest
    parts: list[int]
    shards: DataFrame
    dimensions: int

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        n_trees: int = 32,
        leaf_size: int = 64,
        max_sample_values: int = 1 << 21,
    ) -> "ForestIndex":
        """Index all vectors, fitting the router on at most ``max_sample_values`` components."""
        lengths_df = (
            _filter_valid_vectors(vectors_df)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        dimensions, _ = lengths_df.orderBy(F.desc("count"), "length").first() or (1, 0)
        squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
        valid_df, (n_rows, max_norm) = materialize_with_metrics(
            _deduplicate_vectors(vectors_df, dimensions),
            n_rows=F.count("*"),
            longest=F.max(F.sqrt(squared_norm)),
        )
        rows_per_shard = max(
            1, VALUES_PER_SHARD.of(vectors_df.sparkSession) // dimensions
        )
        row_hash = F.xxhash64("vec_id", "vector")
        sample = (
            valid_df.orderBy(row_hash)
            .limit(max(1, max_sample_values // dimensions))
            .toArrow()["vector"]
        )
        points = (
            _lift_to_unit_sphere(to_matrix(sample), max_norm)
            if n_rows
            else np.empty((0, dimensions + 1))
        )
        n_cells = max(1, min(n_rows / rows_per_shard, len(points) / _SAMPLES_PER_CELL))
        router = Forest.grow(points, 1, math.ceil(math.log2(n_cells)), seed=0)

        @F.arrow_udf("int")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(
                router.leaves_of(_lift_to_unit_sphere(to_matrix(vectors), max_norm))[0],
                pa.int32(),
            )

        def build_shard(table: pa.Table) -> pa.Table:
            shard = _Shard.of(table, max_norm, n_trees, leaf_size)
            return table.select(["cell", "part"])[:1].append_column(
                "shard", [[shard.packed()]]
            )

        assigned_df = valid_df.withColumn("cell", assign_cell("vector"))
        parts = _count_parts_per_cell(assigned_df, router.n_leaves, rows_per_shard)
        assigned_df = assigned_df.withColumn(
            "part", F.pmod(row_hash, _lookup_by_cell(parts))
        )
        shards_df = assigned_df.groupBy("cell", "part").applyInArrow(
            build_shard, _SHARD_SCHEMA
        )
        return cls(router, parts, materialize(shards_df), dimensions)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the index to a new folder."""
        self.shards.write.parquet(f"{folder}/shards")
        summary = {
            "router": self.router,
            "parts": self.parts,
            "dimensions": self.dimensions,
        }
        save_parameters(spark, f"{folder}/summary", **summary)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ForestIndex":
        """Load a saved index. Only the router is collected to the driver; shards are read lazily."""
        summary = load_parameters(spark, f"{folder}/summary")
        directions, thresholds = map(np.array, summary["router"])
        router = Forest(
            directions.reshape(1, -1, summary["dimensions"] + 1), thresholds
        )
        shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
        return cls(router, summary["parts"], shards_df, summary["dimensions"])

    def calibrate(
        self,
        queries_df: DataFrame,
        k: int,
        target_recall: float = 0.98,
        n_audited: int = 256,
    ) -> SearchLimits:
        """Return search limits that achieve ``target_recall`` on ``n_audited`` sampled queries."""
        shuffled_df = _deduplicate_vectors(queries_df, self.dimensions).orderBy(
            F.xxhash64("vec_id", "vector")
        )
        router = self.router

        def audit_shard(
            shard: _Shard, cell: int, query_id: int, query: np.ndarray
        ) -> tuple:
            ids, scores, leaf_costs = shard.audit(query_id, query, k)
            cell_costs = router.costs(
                _normalize_query(query), np.full((1, len(ids)), cell)
            )[0]
            return ids, scores, cell_costs, leaf_costs

        hits_df = self._visit(
            shuffled_df.limit(n_audited), math.inf, audit_shard, _AUDIT_SCHEMA
        )
        costs = _top_k_hits(hits_df, k).select("cell_cost", "leaf_cost").collect()
        if not costs:
            return SearchLimits()
        cost_limits = np.quantile(
            costs, (1 + target_recall) / 2, axis=0, method="higher"
        )
        return SearchLimits(*(cost_limits + _ROUNDING_MARGIN).tolist())

    def search(self, queries_df: DataFrame, k: int, reach: SearchLimits) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` of each query's top ``k`` hits.

        Ties are broken by the smaller id, and a query's own id is excluded from its neighbours.
        """

        def search_shard(
            shard: _Shard, _: int, query_id: int, query: np.ndarray
        ) -> tuple:
            return shard.search(query_id, query, k, reach.leaves)

        hits_df = self._visit(
            _deduplicate_vectors(queries_df, self.dimensions),
            reach.cells,
            search_shard,
            _HIT_SCHEMA,
        )
        return _top_k_hits(hits_df, k).select("query_id", "rank", "vec_id", "score")

    def _visit(
        self, queries_df: DataFrame, reach: float, search_fn: Callable, schema: str
    ) -> DataFrame:
        """Route each query to the shards within ``reach`` and run ``search_fn`` on them.

        Queries for a hot cell are split into blocks to limit task skew.
        """
        router = self.router
        nonempty_cells = np.flatnonzero(self.parts)
        output_schema = arrow_schema(schema)

        @F.arrow_udf("array<int>")
        def route_to_cells(vectors: pa.Array) -> pa.Array:
            costs = (
                router.costs(_normalize_query(query), nonempty_cells[None])[0]
                for query in to_matrix(vectors)
            )
            target_cells = [
                nonempty_cells[cost <= max(reach, cost.min(initial=math.inf))]
                for cost in costs
            ]
            return pa.array(target_cells, pa.list_(pa.int32()))

        def search_block(
            key: tuple, query_table: pa.Table, shard_table: pa.Table
        ) -> pa.Table:
            shard = _Shard.unpacked(shard_table["shard"][0].as_py())
            batches = []
            for query_id, query in zip(
                query_table["vec_id"].to_pylist(), to_matrix(query_table["vector"])
            ):
                hit_columns = search_fn(shard, key[0].as_py(), query_id, query)
                batches.append(
                    pa.record_batch(
                        [np.full(len(hit_columns[0]), query_id), *hit_columns],
                        output_schema,
                    )
                )
            return pa.Table.from_batches(batches).combine_chunks()

        routed_df = materialize(
            queries_df.withColumn("cell", F.explode(route_to_cells("vector")))
        )
        block_counts = _count_parts_per_cell(
            routed_df, router.n_leaves, QUERIES_PER_TASK.of(routed_df.sparkSession)
        )
        query_side = routed_df.withColumn(
            "block",
            F.pmod(F.xxhash64("vec_id", "vector"), _lookup_by_cell(block_counts)),
        )
        query_side = query_side.withColumn(
            "part", _explode_range(_lookup_by_cell(self.parts))
        )
        shard_side = self.shards.withColumn(
            "block", _explode_range(_lookup_by_cell(block_counts))
        )
        task_keys = ("cell", "part", "block")
        n_partitions = 2 * int(np.dot(self.parts, block_counts)) + 1
        query_side, shard_side = (
            df.repartition(n_partitions, *task_keys).groupBy(*task_keys)
            for df in (query_side, shard_side)
        )
        return query_side.cogroup(shard_side).applyInArrow(search_block, schema)


class _Shard(NamedTuple):
    """Deduplicated vectors and the trees that index them.

    ``ids`` concatenates each vector's ids in ascending order, and ``members`` each leaf's vector
    indices. ``id_bounds`` and ``member_bounds`` hold the offsets into those arrays. ``rough`` is a
    scaled float32 copy of the vectors, precise enough to prune all but a few candidates.
    """

    longest: float
    vectors: np.ndarray
    rough: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    directions: np.ndarray
    thresholds: np.ndarray
    members: np.ndarray
    member_bounds: np.ndarray

    @classmethod
    def of(
        cls, table: pa.Table, max_norm: float, n_trees: int, leaf_size: int
    ) -> "_Shard":
        ids = np.asarray(table["vec_id"])
        vectors, vector_idx = np.unique(
            to_matrix(table["vector"]), axis=0, return_inverse=True
        )
        order = np.lexsort((ids, vector_idx))
        id_bounds = np.searchsorted(vector_idx[order], np.arange(len(vectors) + 1))
        points = _lift_to_unit_sphere(vectors, max_norm)
        depth = math.ceil(math.log2(len(vectors) / leaf_size))
        forest = Forest.grow(points, n_trees, max(depth, 0), seed=1)
        leaves = (
            forest.leaves_of(points) + forest.n_leaves * np.arange(n_trees)[:, None]
        ).ravel()
        leaf_order = np.argsort(leaves, kind="stable")
        member_bounds = np.searchsorted(
            leaves[leaf_order], np.arange(n_trees * forest.n_leaves + 1)
        )
        members = np.int32(leaf_order % len(vectors))
        approx_vectors = np.float32(vectors / max_norm)
        return cls(
            max_norm,
            vectors,
            approx_vectors,
            ids[order],
            id_bounds,
            *forest,
            members,
            member_bounds,
        )

    @classmethod
    def unpacked(cls, payload: bytes) -> "_Shard":
        return cls(**np.load(io.BytesIO(payload)))

    def packed(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def search(self, query_id: int, query: np.ndarray, k: int, reach: float) -> tuple:
        """Return the ids and scores of the top ``k`` hits in the leaves within ``reach``."""
        queue = LeafQueue(
            Forest(self.directions, self.thresholds), _normalize_query(query)
        )
        is_seen = np.zeros(len(self.vectors), bool)
        approx_query = np.float32(_normalize_query(query)[:-1])
        candidates = np.empty(0, np.intp)
        cosines = np.empty(0, np.float32)
        cost_limit = math.inf
        batch_size = len(self.directions)
        while queue.cost_of(0) < cost_limit:
            leaves = queue.pop(min(queue.cost_of(batch_size - 1), cost_limit))
            starts = self.member_bounds[leaves]
            was_seen = is_seen.copy()
            _, positions = expand_ranges(
                starts, self.member_bounds[leaves + 1] - starts
            )
            is_seen[self.members[positions]] = True
            new_candidates = np.flatnonzero(is_seen != was_seen)
            new_cosines = (
                self.rough.take(chunk, axis=0) @ approx_query
                for chunk in iter_chunks(new_candidates, _CACHE_BLOCK_SIZE)
            )
            candidates = np.concatenate([candidates, new_candidates])
            cosines = np.concatenate([cosines, *new_cosines])
            keep_mask, squared_radius = self._leading(cosines, k)
            candidates = candidates[keep_mask]
            cosines = cosines[keep_mask]
            cost_limit = reach * squared_radius
            batch_size = 4 * batch_size
        return self._reranked(candidates, query_id, query, k)[:2]

    def audit(self, query_id: int, query: np.ndarray, k: int) -> tuple:
        """Return the exact top ``k`` by brute force, with the leaf limit needed to find each."""
        keep_mask, squared_radius = self._leading(
            self.rough @ np.float32(_normalize_query(query)[:-1]), k
        )
        ids, scores, vector_idx = self._reranked(
            np.flatnonzero(keep_mask), query_id, query, k
        )
        forest = Forest(self.directions, self.thresholds)
        leaves = forest.leaves_of(
            _lift_to_unit_sphere(self.vectors[vector_idx], self.longest)
        )
        return (
            ids,
            scores,
            forest.costs(_normalize_query(query), leaves).min(axis=0) / squared_radius,
        )

    def _leading(self, cosines: np.ndarray, k: int) -> tuple[np.ndarray, float]:
        """Return a mask of the approximate cosines that could be in the top ``k``, allowing for
        rounding error and a self-match, and the squared distance at that cutoff."""
        if len(cosines) <= k:
            return np.ones(len(cosines), bool), math.inf
        error_bound = (self.rough.shape[1] + 4) * np.finfo(np.float32).eps
        cutoff = np.partition(cosines, -k - 1)[-k - 1] - 2 * error_bound
        return cosines >= cutoff, 2 - 2 * float(cutoff)

    def _reranked(
        self, candidates: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple:
        # Sum from left to right so that equal vectors get identical scores in every shard.
        scores = np.cumsum(self.vectors[candidates] * query, axis=1)[:, -1]
        starts = self.id_bounds[candidates]
        candidate_idx, positions = expand_ranges(
            starts, np.minimum(self.id_bounds[candidates + 1] - starts, k + 1)
        )
        ids = self.ids[positions]
        order = np.lexsort((ids, -scores[candidate_idx]))
        order = order[ids[order] != query_id][:k]
        return (
            ids[order],
            scores[candidate_idx[order]],
            candidates[candidate_idx[order]],
        )


def _lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Lift vectors onto a unit sphere, where a larger inner product means a smaller distance."""
    scaled = vectors / max_norm
    return np.c_[scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]


def _normalize_query(query: np.ndarray) -> np.ndarray:
    """L2-normalize a query and append a zero to match the lifted vectors."""
    return np.append(query / np.linalg.norm(query), 0)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    vectors_df = df.select(F.col("vec_id").cast("long"), vector).filter(
        "vec_id IS NOT NULL"
    )
    all_finite = F.forall("vector", is_finite)
    return vectors_df.filter(all_finite & F.exists("vector", lambda x: x != 0))


def _deduplicate_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    return _filter_valid_vectors(df).filter(F.size("vector") == dimensions).distinct()


def _top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        hits_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )


def _count_parts_per_cell(df: DataFrame, n_cells: int, rows_per_part: int) -> list[int]:
    row_counts = dict(df.groupBy("cell").count().collect())
    return [
        math.ceil(row_counts.get(cell, 0) / rows_per_part) for cell in range(n_cells)
    ]


def _lookup_by_cell(values: list[int]) -> Column:
    return F.get(integer_array(values), F.col("cell"))


def _explode_range(stop: Column) -> Column:
    return F.explode(F.when(stop > 0, F.sequence(F.lit(0), stop - 1)))
