"""Connected components by iterative graph contraction.

Each task computes the components of its own edges. A node that appears in several tasks connects
their local components, and these cross-partition edges form the next, smaller graph. A task emits
each node once regardless of its degree, so no group has more rows than there are tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.joins import LookupTable
from affinity.runtime import Limit, materialize_with_metrics

LINKS_PER_TASK = Limit("components.linksPerTask", 1_000_000)

MEMBERS_SCHEMA = "node long, root long"


def find_local_components(edges: np.ndarray) -> np.ndarray:
    """Map each node in a 2 x N edge array to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[parent]])


def to_members_table(edges: np.ndarray) -> pa.Table:
    """Return the local components of a task's edges as a table with ``MEMBERS_SCHEMA``."""
    return pa.table(list(find_local_components(edges)), ["node", "root"])


def merge_components(members: DataFrame) -> DataFrame:
    """Merge ``MEMBERS_SCHEMA`` rows into ``node`` and ``component`` (smallest reachable node)."""
    levels = []
    while True:
        min_root = F.min("root").over(Window.partitionBy("node"))
        is_cross_edge = F.col("root") != F.col("component")
        level, (n_cross_edges,) = materialize_with_metrics(
            members.repartition("node").distinct().withColumn("component", min_root),
            n_ties=F.count_if(is_cross_edge),
        )
        levels.append(level.filter(~is_cross_edge).drop("root"))
        if not n_cross_edges:
            break
        members = _contract_links(
            level.filter(is_cross_edge).drop("node"), n_cross_edges, seed=len(levels)
        )

    components = levels.pop()
    for level in reversed(levels):
        merged = LookupTable(
            components.toDF("component", "merged"), "component"
        ).attach(level, "left")
        components = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def _contract_links(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    """Partition edges by a random endpoint and contract them, shortening chains in any node order.

    Range partitioning on that endpoint and then on the edge spreads the edges of a high-degree
    node across tasks.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.array(batch.columns) for batch in batches]
        if edge_arrays:
            yield from to_members_table(np.hstack(edge_arrays)).to_batches()

    partition_key = F.least(
        *(F.xxhash64(endpoint, F.lit(seed)) for endpoint in edges.columns)
    )
    n_partitions = math.ceil(n_edges / LINKS_PER_TASK.of(edges.sparkSession))
    partitioned = edges.distinct().repartitionByRange(
        n_partitions, partition_key, *edges.columns
    )
    return partitioned.mapInArrow(contract_partition, MEMBERS_SCHEMA)
