"""Test recommendations against brute-force search over the fitted factors and held-out ratings."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from affinity.kernels import products
from affinity.operators import factor_search, joins, movies, shards
from affinity.plans import ratings_sql
from affinity.runtime import create_small_dataframe
from tests.support import collect_sorted_rows, fetch_sql_rows

RATINGS_SCHEMA = "user string, item int, rating double"


@pytest.fixture(scope="module")
def ratings(small_dir) -> list[tuple]:
    return fetch_sql_rows(small_dir, ratings_sql.VALID_RATINGS)


@pytest.fixture(scope="module")
def variance(ratings) -> float:
    return np.var([rating for *_, rating in ratings])


def make_factors_df(spark, vectors: np.ndarray):
    return create_small_dataframe(
        spark, enumerate(vectors.tolist()), "id int, factors array<double>"
    )


def group_by_user(rows: list[tuple]) -> dict[str, list[tuple]]:
    grouped = defaultdict(list)
    for user, *rest in rows:
        grouped[user].append(rest)
    return grouped


def assert_five_ranked_movies_each(rows: list[tuple], ratings: list[tuple]) -> None:
    assert group_by_user(rows).keys() == group_by_user(ratings).keys()
    for recommendations in group_by_user(rows).values():
        ranks, movie_ids, scores = zip(*recommendations)
        assert ranks == (1, 2, 3, 4, 5) and len(set(movie_ids)) == 5
        assert list(scores) == sorted(scores, reverse=True)


def test_counts_cowatch_pairs_for_thousands_of_frequent_movies(spark):
    rows = [(f"u{movie // 40}", movie) for movie in range(2400)]
    rows += [("buff", movie) for movie in range(1000)]
    title_lookup = joins.LookupTable(
        create_small_dataframe(spark, [], "movie_id int, title string"), "movie_id"
    )
    rules_df = movies.mine_cowatch_rules(
        create_small_dataframe(spark, rows, "user_id string, movie_id int"),
        title_lookup,
    )
    assert collect_sorted_rows(
        rules_df.groupBy("n_users", "confidence", "lift").count()
    ) == [
        (1, 1.0, 61.0, 35 * 40 * 39),
        (1, 0.5, 15.25, 1000 * 960),
        (2, 1.0, 30.5, 25 * 40 * 39),
    ]


def generate_clustered_factors(
    n: int, seed: int, cluster_std: float = 0.55
) -> np.ndarray:
    centres = np.random.default_rng(0).normal(size=(16, 48))
    rng = np.random.default_rng(seed)
    return centres[rng.integers(16, size=n)] + cluster_std * rng.normal(size=(n, 48))


def test_exact_search_prunes_clustered_items_and_approximate_search_prunes_more(
    monkeypatch,
):
    users = generate_clustered_factors(300, 1, 0.65)
    items = generate_clustered_factors(20_000, 2, 0.65)
    tables = [
        pa.table(
            {
                "id": range(len(vectors)),
                "factors": list(vectors),
                "floor": [-np.inf] * len(vectors),
            }
        )
        for vectors in (users, items)
    ]
    expected_ids = np.argsort(-users @ items.T)[:, :5]
    original_contenders = products._contenders
    n_scored = Counter()

    def spy_contenders(scores, *args):
        n_scored[sigmas] += scores.size
        return original_contenders(scores, *args)

    monkeypatch.setattr(products, "_contenders", spy_contenders)
    for sigmas, min_recall in ((np.inf, 1), (3.5, 0.99)):
        actual_ids = products.best_products(*tables, 5, 9, sigmas)["candidate_id"]
        assert (
            np.mean(np.reshape(actual_ids, expected_ids.shape) == expected_ids)
            >= min_recall
        )
    assert n_scored[3.5] < 0.8 * n_scored[np.inf] < 0.3 * len(users) * len(items)


def test_search_prunes_most_shards_of_clustered_items(spark, configure, monkeypatch):
    configure(shards.ROWS_PER_SHARD, 60)
    probe_counts = []
    original_scan = shards.scan_shards

    def spy_scan_shards(probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_scan(probes_df, *args)

    monkeypatch.setattr(shards, "scan_shards", spy_scan_shards)
    users_df, items_df = (
        make_factors_df(spark, generate_clustered_factors(n, n)) for n in (100, 3000)
    )
    assert factor_search.find_top_items(users_df, items_df, 5).count() == 500
    assert sum(probe_counts) < 100 * 50 / 3


def test_popularity_fallback_finds_low_ranked_unseen_movies(spark):
    titles_df = spark.range(300).selectExpr("int(id) AS movie_id", "'t' AS title")
    seen_df = titles_df.filter("movie_id < 297").withColumn("user_id", F.lit("buff"))
    recommendations_df = movies.recommend_popular_unseen(seen_df, titles_df)
    assert collect_sorted_rows(recommendations_df.select("movie_id")) == [
        (297,),
        (298,),
        (299,),
    ]


@pytest.mark.parametrize("rows_per_shard", [1000, 15])
def test_top_items_match_brute_force(spark, configure, rows_per_shard):
    configure(shards.ROWS_PER_SHARD, rows_per_shard)
    rng = np.random.default_rng(1)
    users = np.vstack([np.zeros(6), rng.integers(-3, 4, (39, 6))])
    items = rng.integers(-3, 4, (200, 6)) * rng.choice([0.125, 1, 2], (200, 1))
    items[::3] = items[0]
    seen_mask = rng.random((40, 200)) < rng.choice([0, 0.5, 0.99], (40, 1))
    seen_df = create_small_dataframe(
        spark, np.argwhere(seen_mask).tolist() * 2, "user int, item int"
    )

    factor_dfs = make_factors_df(spark, users), make_factors_df(spark, items)
    top_items_df = factor_search.find_top_items(*factor_dfs, k=5, seen=seen_df)
    expected = []
    for user, scores in enumerate(users @ items.T):
        unseen = [
            item
            for item in np.argsort(-scores, kind="stable")
            if not seen_mask[user, item]
        ]
        expected += [
            (user, item, scores[item], rank) for rank, item in enumerate(unseen[:5], 1)
        ]
    assert collect_sorted_rows(top_items_df) == sorted(expected)


@pytest.mark.parametrize("rows_per_shard", [10_000, 400])
def test_approximate_top_items_meet_recall_target(spark, configure, rows_per_shard):
    configure(shards.ROWS_PER_SHARD, rows_per_shard)
    rng = np.random.default_rng(2)
    users = rng.normal(size=(900, 12))
    items = rng.normal(size=(2500, 12))
    items[::3] = items[0]
    exact_scores = users @ items.T
    factor_dfs = make_factors_df(spark, users), make_factors_df(spark, items)
    user_ids, item_ids, scores, _ = zip(
        *collect_sorted_rows(factor_search.find_approximate_top_items(*factor_dfs, k=5))
    )
    assert len(set(zip(user_ids, item_ids))) == len(user_ids) == 5 * len(users)
    assert scores == pytest.approx(exact_scores[user_ids, item_ids])
    assert np.mean(scores >= np.sort(exact_scores)[user_ids, -5] - 1e-9) >= 0.9
