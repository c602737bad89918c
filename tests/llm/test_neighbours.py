import math

import numpy as np
import pytest

from affinity.llm import neighbours, queries
from affinity.llm.neighbours import ForestIndex, SearchLimits
from affinity.llm.projection_forest import Forest, LeafQueue
from affinity.runtime import create_small_dataframe
from tests.llm.support import add_conflicting_columns
from tests.support import fetch_sql_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: np.ndarray, k: int) -> dict[int, list[int]]:
    ids = np.arange(len(vectors))
    ranked = {
        q: np.lexsort((ids, -(vectors * vectors[q]).sum(axis=1))) for q in ids[::20]
    }
    return {int(q): order[order != q][:k].tolist() for q, order in ranked.items()}


def collect_neighbours(result) -> dict[int, list[int]]:
    neighbours_by_query = {}
    for query_id, _, vec_id, _ in sorted(result.collect()):
        neighbours_by_query.setdefault(query_id, []).append(vec_id)
    return neighbours_by_query


def compute_recall(retrieved: dict, ground_truth: dict) -> float:
    return np.mean(
        [
            len({*retrieved[q]} & {*top_k}) / len(top_k)
            for q, top_k in ground_truth.items()
        ]
    )


def build_index_and_queries(spark, vectors: np.ndarray):
    df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    return ForestIndex.build(df, n_trees=8, leaf_size=8), df.filter("vec_id % 20 = 0")


def test_leaf_queue_pops_each_leaf_once_in_cost_order():
    points = np.random.default_rng(0).normal(size=(200, 5))
    forest = Forest.grow(points, n_trees=3, depth=4, seed=0)
    costs = forest.costs(points[0], np.tile(np.arange(16), (3, 1))).ravel()
    queue, leaves = LeafQueue(forest, points[0]), []
    while queue.cost_of(0) < math.inf:
        leaves += queue.pop(queue.cost_of(0)).tolist()
    assert leaves == np.argsort(costs, kind="stable").tolist()
    assert [leaf % 16 for leaf in leaves[:3]] == forest.leaves_of(points)[:, 0].tolist()
    assert (
        sorted(LeafQueue(forest, points[0]).pop(3.0))
        == np.flatnonzero(costs <= 3.0).tolist()
    )


def test_embedding_search_has_high_recall_and_exact_scores(spark, large_dir):
    rows = fetch_sql_rows(large_dir, "SELECT embedding FROM embeddings ORDER BY vec_id")
    vectors = np.array([vector for (vector,) in rows])
    result = queries.nearest_neighbours(spark, large_dir).cache()
    assert (
        compute_recall(collect_neighbours(result), brute_force_knn(vectors, 20)) >= 0.95
    )
    for query_id, _, vec_id, score in result.collect():
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-14)
    result.unpersist()


def test_prunes_cells_for_clustered_vectors_with_varying_norms(spark, configure):
    configure(neighbours.VALUES_PER_SHARD, 16 * 300)
    configure(neighbours.QUERIES_PER_TASK, 60)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))[rng.integers(40, size=4000)]
    vectors = (centres + 0.1 * rng.normal(size=(4000, 16))) * rng.uniform(
        0.8, 1, (4000, 1)
    )
    index, query_df = build_index_and_queries(spark, vectors)
    limits = index.calibrate(query_df, 10, n_audited=60)
    assert (
        compute_recall(
            collect_neighbours(index.search(query_df, 10, limits)),
            brute_force_knn(vectors, 10),
        )
        >= 0.93
    )
    cells = np.arange(index.router.n_leaves)[None]
    costs = [
        index.router.costs(np.append(v / np.linalg.norm(v), 0), cells)
        for v in vectors[::20]
    ]
    assert np.mean(np.array(costs) <= limits.cells) < 0.8


def test_unbounded_search_is_exact_with_heavily_duplicated_vector(spark, configure):
    configure(neighbours.VALUES_PER_SHARD, 4 * 150)
    vectors = np.random.default_rng(2).integers(1, 6, (600, 4)).astype(float)
    vectors[::3] = 5
    index, query_df = build_index_and_queries(spark, vectors)
    assert max(index.parts) > 1
    assert collect_neighbours(
        index.search(query_df, 20, SearchLimits())
    ) == brute_force_knn(vectors, 20)


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [],
        [9.0] * 3,
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (1, [2.0, 5.0]),
        (3, [-1.0, 0.0]),
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 20)]
    vectors = add_conflicting_columns(
        create_small_dataframe(spark, rows, VECTORS_SCHEMA)
    )
    index = ForestIndex.build(vectors)
    query_df = vectors.filter("vec_id = 0 OR vec_id >= 20")
    actual = index.search(query_df, 20, index.calibrate(query_df, 20)).collect()
    assert sorted(actual) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    assert (
        index.search(
            query_df.limit(0), 20, index.calibrate(query_df.limit(0), 20)
        ).count()
        == 0
    )


def test_empty_index_returns_no_results(spark):
    index = ForestIndex.build(create_small_dataframe(spark, [], VECTORS_SCHEMA))
    query_df = create_small_dataframe(spark, [(0, [1.0])], VECTORS_SCHEMA)
    assert index.search(query_df, 5, index.calibrate(query_df, 5)).count() == 0
